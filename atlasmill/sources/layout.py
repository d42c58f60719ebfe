"""A partitioned, sorted file layout that replaces indexes on a filter column and a sort column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    lit,
    lower,
    md5,
    regexp_replace,
    spark_partition_id,
    substring,
    xxhash64,
)

from atlasmill.operators.frames import create_local_dataframe
from atlasmill.sources.store import PARTITION_COLUMN, Store, TableFiles
from atlasmill.spec import StarSpec

_PARTITION_LABEL_PATTERN = "none|.*-[0-9a-f]{16}"


def cluster_for_write(
    entities: DataFrame, spec: StarSpec, shuffle: bool = True
) -> DataFrame:
    """Partition entity rows by ``cluster_by`` and sort by ``order_by`` for :meth:`Store.write`.

    Range partitioning spreads a large cluster across several tasks and files, each covering its own
    sort key range. A trailing salt column splits even heavily skewed keys. The ``shuffle`` can be
    skipped for rows that were read from a table with this layout and only filtered.
    """
    sort_columns = []
    if spec.cluster_by:
        entities = entities.withColumn(
            PARTITION_COLUMN, _partition_label(col(spec.cluster_by))
        )
        sort_columns.append(col(PARTITION_COLUMN))
    if spec.order_by:
        sort_columns.append(asc_nulls_last(spec.order_by))
    if not sort_columns:
        return entities
    if shuffle:
        salted_df = entities.withColumn(
            "_salt", xxhash64(spark_partition_id(), spec.key.name)
        )
        entities = salted_df.repartitionByRange(*sort_columns, "_salt").drop("_salt")
    return entities.sortWithinPartitions(*sort_columns)


def read_cluster(
    store: Store, files: TableFiles, spec: StarSpec, value: str | None
) -> DataFrame:
    """Read the entity rows for one ``cluster_by`` value, pruning partitions if clustered."""
    if files.has_labels_like(_PARTITION_LABEL_PATTERN):
        value_df = create_local_dataframe(store.spark, [(value,)], "value string")
        files = files.partition(
            value_df.select(_partition_label(col("value"))).first()[0]
        )
    return store.read(files).filter(col(spec.cluster_by).eqNullSafe(value))


def partition_by_snapshot(df: DataFrame) -> DataFrame:
    """Add the partition column so that :meth:`Store.write` writes one folder per snapshot."""
    return df.withColumn(PARTITION_COLUMN, col("snapshot_id"))


def _partition_label(value: Column) -> Column:
    """Build a short ASCII partition label, such as ``upper-thessik-1f0e3dad99908345``.

    The raw value is unsafe: Spark writes null and the empty string to the same partition, and file
    systems differ in case sensitivity, length limits and allowed characters.
    """
    text = value.cast("string")
    slug = substring(lower(regexp_replace(text, "[^A-Za-z0-9]+", "-")), 1, 24)
    return coalesce(concat(slug, lit("-"), substring(md5(text), 1, 16)), lit("none"))
