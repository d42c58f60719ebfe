"""Individual normalization steps, for tracing how a record is transformed into table rows.

Every result includes the record's ``ord`` and ``snapshot_id``. Redelivered rows are deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from atlasmill.functions import coercion, json
from atlasmill.model import COUNTRIES, CURRENCIES, LANGUAGES
from atlasmill.operators import normalize, parsing
from atlasmill.operators.records import first_records, load_records
from atlasmill.sources.tables import read_feed
from atlasmill.spec import Field, KeyedAttribute


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each well-formed record's key and eight attributes; type mismatches become null."""
    return _project_records(spark, data_dir, *COUNTRIES.columns("countries"))


def nested_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three fields nested under ``name`` and ``flags``."""
    return _project_records(
        spark, data_dir, "country_name", "official_country_name", "flag_url"
    )


def first_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first capital from each well-formed record."""
    return _project_records(spark, data_dir, "capital")


def first_map_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each well-formed record's first gini value in document order, regardless of year."""
    return _project_records(spark, data_dir, "gini")


def parse_int_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON type of each well-formed record's key and its parsed country code, if any."""
    key_type = json.json_type(json.nested_field(col("document"), COUNTRIES.key.path))
    return _project_records(spark, data_dir, key_type.alias("key_type"), "country_code")


def filter_valid_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw key and parsed numeric code for each record with a valid key."""
    return _project_records(spark, data_dir, "raw_key", "country_code").dropna(
        subset="country_code"
    )


def keep_object_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency codes that map to a JSON object in each well-formed record."""
    return _explode_typed_codes(spark, data_dir, CURRENCIES)


def keep_string_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language codes that map to a JSON string in each well-formed record."""
    return _explode_typed_codes(spark, data_dir, LANGUAGES)


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per raw key and snapshot with its status, even if it is invalid."""
    deduplicated = first_records(
        parsing.parse_records(read_feed(spark, data_dir), COUNTRIES), []
    )
    status = col("status_alone").alias("status")
    return deduplicated.dropna(subset="raw_key").select("ord", "snapshot_id", status)


def flatten_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each loaded record into a country row."""
    records = _load_country_records(spark, data_dir, *COUNTRIES.columns("countries"))
    return normalize.flatten_entity(records, COUNTRIES)


def bridge_struct_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country-currency bridge table from the loaded records."""
    records = _load_country_records(spark, data_dir, "country_code", "currencies")
    return normalize.build_bridge(records, COUNTRIES, CURRENCIES)


def bridge_scalar_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country-language bridge table from the loaded records."""
    records = _load_country_records(spark, data_dir, "country_code", "languages")
    return normalize.build_bridge(records, COUNTRIES, LANGUAGES)


def dimension_struct_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the currency dimension per snapshot, using each code's first-seen name and symbol."""
    return normalize.build_dimension(
        _load_country_records(spark, data_dir, "currencies"), CURRENCIES
    )


def dimension_scalar_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the language dimension per snapshot, using each code's first-seen name."""
    return normalize.build_dimension(
        _load_country_records(spark, data_dir, "languages"), LANGUAGES
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each loaded country's numeric fields to their column types; overflows become null."""
    fields = COUNTRIES.parents["countries"]
    return _coerce_fields(
        spark, data_dir, [field for field in fields if field.raw_type != "string"]
    )


def enforce_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each loaded country's bounded strings to their maximum length; violations become null."""
    return _coerce_fields(
        spark, data_dir, [field for field in COUNTRIES.fields if field.max_length]
    )


def _project_records(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    records = parsing.project_fields(read_feed(spark, data_dir), COUNTRIES)
    well_formed = records.filter(col("document").isNotNull())
    return well_formed.select("ord", "snapshot_id", *columns).distinct()


def _explode_typed_codes(
    spark: SparkSession, data_dir: str, attribute: KeyedAttribute
) -> DataFrame:
    codes = json.filter_typed_entries(col(attribute.table))["key"]
    return _project_records(spark, data_dir, explode(codes).alias(attribute.code.name))


def _load_country_records(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return load_records(read_feed(spark, data_dir), COUNTRIES, columns)


def _coerce_fields(
    spark: SparkSession, data_dir: str, fields: Sequence[Field]
) -> DataFrame:
    records = _load_country_records(spark, data_dir, *(field.name for field in fields))
    return records.select(
        "ord",
        "snapshot_id",
        *(coercion.coerce(field).alias(field.name) for field in fields),
    )
