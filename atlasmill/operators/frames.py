"""General-purpose DataFrame and Column helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, explode, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Tables = Mapping[str, DataFrame]

# Files below this size often contain a single row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 64 * 1024 * 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tables(tables: Tables) -> DataFrame:
    """Union tables, adding a leading ``table_name`` column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and reads need no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def evaluate_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Predicate pushdown through a plain projection recomputes the expression for each reference.
    Wrapping it in a generator blocks the pushdown.
    """
    return rows.withColumn(name, explode(array(value)))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes for materialized tables."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    Larger inputs already have enough splits and are not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    has_few_splits = (
        estimated_bytes(rows) < cores * _ROW_GROUP_BYTES
        and len(rows.inputFiles()) < cores
    )
    return rows.repartition(cores) if has_few_splits else rows


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, treating null as false."""
    return coalesce(reduce(operator.or_, conditions, lit(False)), lit(False))


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, preserving input order."""
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    return array_compact(labels.cast("array<string>"))
