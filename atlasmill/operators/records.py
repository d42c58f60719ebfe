"""Deduplicate parsed records and classify them as loaded or rejected.

Only the first record per raw key and snapshot is considered for loading. If it is invalid, a later
valid record does not replace it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, sha2, unhex, when

from atlasmill.operators.dedup import dedup_first
from atlasmill.operators.frames import union_all
from atlasmill.operators.joins import join_skewed
from atlasmill.operators.parsing import DUPLICATE, OK, is_loadable, parse_records
from atlasmill.sources.scratch import materialize, with_size_stats
from atlasmill.spec import StarSpec

RAW_KEY_COLUMNS = ["snapshot_id", "raw_key"]
STATUS_COLUMNS = ["ord", *RAW_KEY_COLUMNS, "status_alone"]


def value_columns(spec: StarSpec) -> list[str]:
    """Return the names of the parsed columns used to build the tables."""
    return [*spec.columns(spec.entity), *(attr.table for attr in spec.attributes)]


def first_records(parsed: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Return the first record per raw key and snapshot, valid or not, with the given columns."""
    return dedup_first(parsed.select(*STATUS_COLUMNS, *columns), RAW_KEY_COLUMNS)


def filter_loadable(deduplicated: DataFrame) -> DataFrame:
    """Filter :func:`first_records` to those that yield an entity row, with their ``status``."""
    loadable = deduplicated.filter(is_loadable("status_alone"))
    return loadable.drop("raw_key").withColumnRenamed("status_alone", "status")


def load_records(
    feed: DataFrame, spec: StarSpec, columns: Sequence[Column | str] | None = None
) -> DataFrame:
    """Return a feed's loadable records, using one pass and one shuffle pruned to ``columns``."""
    columns = value_columns(spec) if columns is None else columns
    return filter_loadable(first_records(parse_records(feed, spec), columns))


def classify_records(parsed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Add the final ``status`` to every row, including redeliveries. Inputs should be materialized.

    Rows are also deduplicated against ``existing``, the first records from earlier batches. An
    existing record is returned only if a new row supersedes it, and is then marked as a duplicate.
    """
    if existing is None:
        return _with_status(parsed, _find_duplicate_keys(parsed)).drop("first_ord")
    candidates = union_all([parsed, existing.withColumn("held_ord", col("ord"))])
    duplicate_keys = _find_duplicate_keys(
        candidates, F.min("held_ord").alias("held_ord")
    )
    superseded = duplicate_keys.filter(col("held_ord") > col("first_ord"))
    superseded_keys = with_size_stats(
        superseded.select(*RAW_KEY_COLUMNS, col("held_ord").alias("ord"))
    )
    superseded_records = join_skewed(
        existing, superseded_keys, superseded_keys.columns, "left_semi"
    )
    classified = _with_status(parsed, duplicate_keys.drop("held_ord")).drop("first_ord")
    return classified.unionByName(
        superseded_records.withColumn("status", lit(DUPLICATE))
    )


def split_loaded_and_rejected(
    parsed: DataFrame, spec: StarSpec
) -> tuple[DataFrame, DataFrame]:
    """Return the loaded and rejected records, sharing one aggregation to find the first records.

    The aggregation reads only the keys and ``ord``, so ``parsed`` should be materialized. Rows with
    a unique key are never sorted.
    """
    grouped = parsed.dropna(subset="raw_key").groupBy(*RAW_KEY_COLUMNS)
    key_counts = grouped.agg(
        F.min("ord").alias("first_ord"), count("*").alias("row_count")
    )
    duplicate_keys = materialize(
        key_counts.filter(col("row_count") > 1).drop("row_count")
    )
    loadable = parsed.select(*STATUS_COLUMNS, *value_columns(spec)).filter(
        is_loadable("status_alone")
    )
    unique_rows = join_skewed(loadable, duplicate_keys, RAW_KEY_COLUMNS, "left_anti")
    first_rows = join_skewed(
        loadable, duplicate_keys.select("first_ord").toDF("ord"), ["ord"], "left_semi"
    )
    classified = _with_status(
        parsed.select(*STATUS_COLUMNS, spec.fields[0].name, "record"), duplicate_keys
    )
    loaded = filter_loadable(unique_rows.unionByName(dedup_first(first_rows, ["ord"])))
    return loaded, quarantine_records(classified, spec)


def quarantine_records(classified: DataFrame, spec: StarSpec) -> DataFrame:
    """Return distinct non-``ok`` rows of :func:`classify_records`, with status, name and text."""
    rejected = classified.filter(col("status") != OK)
    return rejected.select(
        "ord", "snapshot_id", "status", spec.fields[0].name, "record"
    ).distinct()


def find_duplicate_records(feed: DataFrame, spec: StarSpec) -> DataFrame:
    """Return each duplicate record with details of the first occurrence of its raw key.

    Raw text is compared by SHA-256 digest to avoid shuffling it.
    """
    name_column = spec.fields[0].name
    digest = unhex(sha2("record", 256)).alias("_digest")
    parsed = materialize(
        parse_records(feed, spec).select(*STATUS_COLUMNS, name_column, digest)
    )
    duplicate_keys = _find_duplicate_keys(
        parsed,
        min_by("status_alone", "ord").alias("first_status"),
        min_by("_digest", "ord").alias("_first_digest"),
    )
    same_text = (col("_digest") == col("_first_digest")).alias("same_text")
    return (
        join_skewed(parsed, duplicate_keys, RAW_KEY_COLUMNS)
        .filter(col("ord") != col("first_ord"))
        .select(
            "ord",
            "snapshot_id",
            "first_ord",
            "first_status",
            same_text,
            name_column,
            "status_alone",
        )
        .distinct()
    )


def _with_status(parsed: DataFrame, first_ords: DataFrame) -> DataFrame:
    status = when(col("ord") > col("first_ord"), DUPLICATE).otherwise(
        col("status_alone")
    )
    return join_skewed(parsed, first_ords, RAW_KEY_COLUMNS, "left").withColumn(
        "status", status
    )


def _find_duplicate_keys(parsed: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the raw keys shared by multiple records in a snapshot, with their ``first_ord``.

    The result is usually small enough to broadcast, which avoids shuffling the records.
    """
    is_repeated = (F.max("ord") > F.min("ord")).alias("is_repeated")
    grouped = parsed.dropna(subset="raw_key").groupBy(*RAW_KEY_COLUMNS)
    key_stats = grouped.agg(F.min("ord").alias("first_ord"), *aggregates, is_repeated)
    return with_size_stats(key_stats.filter("is_repeated").drop("is_repeated"))
