"""Graph analysis of countries connected by shared currencies, languages, names and flags.

Country pairs are never generated. Countries with the same set of codes are equivalent here, so
graph traversals run on the much smaller number of distinct code sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    get,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from atlasmill.model import COUNTRIES, CURRENCIES, LANGUAGES
from atlasmill.operators.dedup import latest_first_sort_key
from atlasmill.operators.frames import Tables, create_local_dataframe
from atlasmill.operators.graph import connected_components, hop_counts
from atlasmill.operators.joins import join_skewed
from atlasmill.operators.records import load_records
from atlasmill.sources.scratch import materialize, materialize_all
from atlasmill.spec import KeyedAttribute

# Long language lists are split into chunks of this size to spread pair generation across tasks.
PAIRING_CHUNK_SIZE = 64


def find_currency_zones(tables: Tables) -> DataFrame:
    """Assign each country a zone: its connected component in the graph of shared currencies."""
    countries = _collect_code_sets(tables, CURRENCIES)
    memberships = materialize(_build_memberships(countries).drop("countries"))
    components = connected_components(memberships)

    def add_component(df: DataFrame) -> DataFrame:
        joined = join_skewed(df, components, ["node"], "left")
        return joined.withColumn("component", coalesce("component", "node"))

    # All of a country's currencies are in the same component, so looking up the first is enough.
    country_components = add_component(
        countries.select("country_code", get("codes", 0).alias("node"))
    )
    currency_counts = (
        add_component(memberships.select("node").distinct())
        .groupBy("component")
        .count()
    )
    zones = materialize(
        country_components.groupBy("component")
        .agg(F.min("country_code").alias("zone_id"), count("*").alias("zone_size"))
        .join(currency_counts, "component")
    )
    return join_skewed(country_components, zones, ["component"], "left").select(
        "country_code",
        coalesce("zone_id", "country_code").alias("zone_id"),
        coalesce("zone_size", lit(1)).alias("zone_size"),
        coalesce("count", lit(0)).alias("zone_currencies"),
    )


def compute_language_hops(tables: Tables) -> DataFrame:
    """Count shared-language hops to each country from those using the most common language."""
    countries = _collect_code_sets(tables, LANGUAGES)
    memberships = materialize(_build_memberships(countries))
    country_counts = memberships.groupBy("node").agg(F.sum("countries").alias("users"))
    most_common = country_counts.orderBy(desc("users"), "node").select("node").take(1)
    start_nodes = create_local_dataframe(
        countries.sparkSession, most_common, "node string"
    )
    distances = hop_counts(memberships.drop("countries"), start_nodes)
    country_languages = countries.select(
        "country_code", explode_outer("codes").alias("node")
    )
    start_language = lit(most_common[0].node if most_common else None).cast("string")
    return (
        join_skewed(country_languages, distances, ["node"], "left")
        .groupBy("country_code")
        .agg(start_language.alias("start_language"), F.min("hops").alias("hops"))
    )


def compute_language_pairs(links: DataFrame) -> DataFrame:
    """Return co-occurring language pairs with the Jaccard similarity of their country sets.

    Pairs are generated once per distinct language set and pre-aggregated map-side. Every
    generated pair appears in the result.
    """
    language_sets = materialize(
        links.dropna()
        .groupBy("country_code")
        .agg(sort_array(collect_set("language_code")).alias("codes"))
        .groupBy("codes")
        .count()
    )
    country_counts = (
        language_sets.select(explode("codes").alias("code"), "count")
        .groupBy("code")
        .sum("count")
    )
    chunk_starts = sequence(lit(1), size("codes"), lit(PAIRING_CHUNK_SIZE))
    chunk = F.slice("codes", col("start"), PAIRING_CHUNK_SIZE)
    later_codes = F.slice("codes", col("start") + col("place") + 1, size("codes"))
    pairs = (
        language_sets.filter(size("codes") > 1)
        .withColumn("start", explode(chunk_starts))
        .repartition("codes", "start")
        .select("*", posexplode(chunk).alias("place", "language_a"))
        .select("language_a", explode(later_codes).alias("language_b"), "count")
        .groupBy("language_a", "language_b")
        .agg(F.sum("count").alias("shared_countries"))
    )
    shared_count = col("shared_countries")
    jaccard = shared_count / (col("users_a") + col("users_b") - shared_count)
    return (
        pairs.join(country_counts.toDF("language_a", "users_a"), "language_a")
        .join(country_counts.toDF("language_b", "users_b"), "language_b")
        .select(*pairs.columns, jaccard.alias("overlap"))
    )


def resolve_country_identities(feed: DataFrame) -> DataFrame:
    """Group codes that ever shared an official name or flag, and find each group's current code."""
    match_cols = ["official_country_name", "flag_url"]
    records = materialize(load_records(feed, COUNTRIES, ["country_code", *match_cols]))
    match_keys = array(
        *(
            when(col(name) != "", concat(lit(f"{index}:"), name))
            for index, name in enumerate(match_cols)
        )
    )
    node = col("country_code").alias("node")
    graph = materialize_all(
        {
            "codes": records.groupBy(node).agg(
                F.min(latest_first_sort_key()).alias("recency")
            ),
            "traits": records.select(explode(match_keys).alias("group"), node)
            .dropna()
            .distinct(),
        }
    )
    codes = materialize(
        graph["codes"]
        .join(connected_components(graph["traits"]), "node", "left")
        .select(
            col("node").alias("country_code"),
            coalesce("component", "node").alias("identity_id"),
            "recency",
        )
    )
    identities = codes.groupBy("identity_id").agg(
        count("*").alias("code_count"),
        min_by("country_code", "recency").alias("current_code"),
    )
    resolved = join_skewed(
        codes, identities, ["identity_id"], spread_by=["country_code"]
    )
    return resolved.drop("recency")


def _collect_code_sets(tables: Tables, attribute: KeyedAttribute) -> DataFrame:
    """Return one row per country with its sorted linked ``codes``, or null if it has none.

    Only codes present in the dimension are included, so the dimension's size bounds each array.
    """
    code_col = attribute.code.name
    known_codes = tables[attribute.table].select(code_col)
    code_sets = (
        join_skewed(
            tables[COUNTRIES.link_table(attribute)],
            known_codes,
            [code_col],
            "left_semi",
        )
        .groupBy("country_code")
        .agg(sort_array(collect_set(code_col)).alias("codes"))
    )
    countries = tables["countries"].select("country_code").dropna().distinct()
    return materialize(countries.join(code_sets, "country_code", "left"))


def _build_memberships(countries: DataFrame) -> DataFrame:
    """Explode each distinct code set into a ``group`` identified by its minimum country code."""
    return (
        countries.groupBy("codes")
        .agg(F.min("country_code").alias("group"), count("*").alias("countries"))
        .select("group", explode("codes").alias("node"), "countries")
    )
