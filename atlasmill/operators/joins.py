"""Equi-joins that handle data skew by salting hot keys.

If either side is within Spark's broadcast threshold, these are plain joins. Otherwise the most
frequent keys are counted and salted: their rows are distributed across salt buckets ("lanes"), and
matching rows on the other side are replicated to each bucket. Adaptive query execution alone is
not enough: it cannot split a join that reads directly from an aggregate, as most lookups here do.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    equal_null,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nullifzero,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from atlasmill.operators.frames import Tables, is_small, union_tables

ROWS_PER_LANE = 1_000

# Caps the broadcast list of hot keys. Any key beyond the cap has under 0.01% of the rows and is
# joined without salting.
MAX_HOT_KEYS = 10_000


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    spread_by: Sequence[str] = (),
    merge_hot_copies: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join where ``left`` may have hot keys.

    For inner and left joins, ``right`` should have few rows per key. ``left`` may be read twice,
    so it should be materialized or cheap to recompute. Pass ``spread_by`` to derive the salt from
    columns that distinguish rows with the same key. Without it, even exact duplicates are
    distributed, but downstream filters are no longer pushed down to the scan.

    If duplicate counts don't matter, set ``merge_hot_copies`` to deduplicate hot-key rows and join
    them separately. Other rows are not shuffled for deduplication, and can reuse the partitioning
    of a ``right`` that is already grouped by ``on``.
    """
    if is_small(right):
        return _join(left, right, on, how, null_safe)
    if how in ("left_semi", "left_anti"):
        right = right.select(*on).distinct()
    if is_small(left):
        return _join(left, right, on, how, null_safe)
    # Cast to string so int and bigint keys hash identically. A hash collision only causes an
    # extra key to be salted.
    key_hash = xxhash64(*(col(key).cast("string") for key in on))
    counts = left.groupBy(key_hash.alias("_hot_key")).count()
    row_count = col("count")
    hot_keys = _find_hot_keys(
        counts, row_count, {"_lane": _salt_bucket_count(counts, row_count)}
    )
    left_tagged, right_tagged = (
        _with_salt_counts(df, hot_keys, key_hash) for df in (left, right)
    )

    def join_salted(rows: DataFrame, lookup: DataFrame) -> DataFrame:
        salted = _assign_salt(rows, "_lane", spread_by)
        replicated = _replicate_across_salts(lookup, "_lane")
        return _join(salted, replicated, [*on, "_lane"], how, null_safe).drop("_lane")

    if not merge_hot_copies:
        return join_salted(left_tagged, right_tagged)
    is_hot = col("_lane").isNotNull()
    non_hot_joined = _join(
        left_tagged.filter(~is_hot).drop("_lane"), right, on, how, null_safe
    )
    hot_deduped = left_tagged.filter(is_hot).distinct()
    return non_hot_joined.unionByName(
        join_salted(hot_deduped, right_tagged.filter(is_hot))
    )


def join_many_to_many(
    left: DataFrame, right_dfs: Sequence[DataFrame], key: str
) -> DataFrame:
    """Left join several tables on one key, which may be skewed in any or all of them.

    The output of a hot key is partitioned over a salt grid with one axis (salt column) per table.
    Each table is salted on its own axis and replicated along the others, so it is shuffled once
    and no single task produces all matches. All tables are read twice and should be materialized.
    """
    tables = [left, *(df.dropna(subset=key) for df in right_dfs)]
    if not right_dfs or all(map(is_small, tables)):
        return reduce(lambda joined, rows: _join(joined, rows, [key], "left"), tables)
    tables_by_axis = {f"_axis_{index}": df for index, df in enumerate(tables)}
    grids = _build_salt_grids(tables_by_axis, key)

    def salt_table(own_axis: str) -> DataFrame:
        salted = _assign_salt(
            _with_salt_counts(tables_by_axis[own_axis], grids, col(key)), own_axis
        )
        return reduce(
            _replicate_across_salts,
            [axis for axis in tables_by_axis if axis != own_axis],
            salted,
        )

    left_axis, *right_axes = tables_by_axis
    joined = salt_table(left_axis)
    for axis in right_axes:
        matched = _join(
            joined,
            salt_table(axis).withColumn("_found", lit(1)),
            [key, *tables_by_axis],
            "left",
        )
        # A replicated row matches in at least one bucket, so its unmatched replicas can be dropped.
        joined = matched.filter(col("_found").isNotNull() | (col(axis) == 0)).drop(
            "_found"
        )
    return joined.drop(*tables_by_axis)


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join, preserving the column order of ``left`` and appending non-key columns of ``right``."""
    aliases = {key: f"_right_{key}" for key in on}
    eq_op = "<=>" if null_safe else "="
    condition = expr(
        " AND ".join(f"`{key}` {eq_op} `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _salt_bucket_count(counts: DataFrame, rows: Column) -> Column:
    max_buckets = 4 * int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ceil(least(rows / ROWS_PER_LANE, lit(max_buckets)))


def _find_hot_keys(
    counts: DataFrame, rows: Column, lanes: Mapping[str, Column]
) -> DataFrame:
    """Return the hot keys with the most ``rows``, with their salt bucket count for each axis."""
    hot_keys = counts.filter(rows > ROWS_PER_LANE).orderBy(rows.desc(), "_hot_key")
    return broadcast(
        hot_keys.limit(MAX_HOT_KEYS).withColumns(lanes).select("_hot_key", *lanes)
    )


def _build_salt_grids(tables_by_axis: Tables, key: str) -> DataFrame:
    """Size a salt grid for each high-fan-out key. Tables with more of its rows get more buckets."""
    counts = (
        union_tables({axis: df.select(key) for axis, df in tables_by_axis.items()})
        .groupBy(col(key).alias("_hot_key"))
        .agg(
            *(
                count_if(col("table_name") == axis).alias(axis)
                for axis in tables_by_axis
            )
        )
    )
    log_matches = sum(log(greatest(axis, lit(1))) for axis in tables_by_axis)
    exponent = log(_salt_bucket_count(counts, exp(log_matches))) / log_matches
    left_axis, *right_axes = tables_by_axis
    # A hot key missing from the left table gets zero buckets, so its rows are never shuffled.
    n_buckets = {left_axis: ceil(F.pow(left_axis, exponent))}
    n_buckets |= {
        axis: when(col(axis) > 0, ceil(F.pow(axis, exponent))) for axis in right_axes
    }
    return _find_hot_keys(counts, exp(log_matches), n_buckets)


def _with_salt_counts(rows: DataFrame, hot_keys: DataFrame, key: Column) -> DataFrame:
    """Add one column per axis with its salt bucket count, which is null unless the key is hot."""
    return rows.join(hot_keys, equal_null(key, "_hot_key"), "left").drop("_hot_key")


def _assign_salt(
    rows: DataFrame, axis: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Assign each hot-key row to a 1-based salt bucket, and all other rows to bucket 0.

    Without ``spread_by``, buckets are assigned round-robin. Rows are sorted first so that task
    retries produce the same assignment regardless of input order.
    """
    n_buckets = col(axis)
    if spread_by:
        raw_salt = xxhash64(*spread_by)
    else:
        hot_row = when(n_buckets.isNotNull(), struct(*rows.columns))
        rows = rows.sortWithinPartitions(xxhash64(hot_row), hot_row)
        raw_salt = monotonically_increasing_id() + spark_partition_id()
    return rows.withColumn(
        axis, coalesce(pmod(raw_salt, nullifzero(n_buckets)) + 1, lit(0))
    )


def _replicate_across_salts(rows: DataFrame, axis: str) -> DataFrame:
    n_buckets = col(axis)
    salts = when(n_buckets.isNull(), lit([0])).when(
        n_buckets > 0, sequence(lit(1), n_buckets)
    )
    return rows.withColumn(axis, explode(salts))
