"""Split documents into contiguous shards of nearly equal size using a global byte prefix sum."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)

from atlasmill.llm.expressions import (
    int_array_literal,
    temp_column_name,
    with_struct_fields,
)
from atlasmill.llm.prefix_sums import range_partition, partition_prefix_sums
from atlasmill.llm.tasks import stored

# Bytes of storage per document in addition to its text.
RECORD_OVERHEAD = 8


def assign_shards(
    docs: DataFrame, n_shards: int, order_by: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Add each document's ``size`` in bytes, its ``shard``, and its 0-based ``slot`` in the shard.

    Documents are sorted by ``order_by`` and the total byte range is split evenly. Each document is
    assigned by its midpoint, so no shard misses its target size by more than the largest document.
    Rows are shuffled once and materialized so the totals stay correct across task retries.

    Null text counts as empty, and null keys sort first. Ties and duplicate rows each get their own
    slot. Shards can be empty if a document exceeds the target size or there are too few documents.
    Other columns pass through unless an output column has the same name.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + RECORD_OVERHEAD
    totals_col = temp_column_name()
    partition_col = temp_column_name()
    sorted_df = range_partition(docs, order_by).withColumn(
        totals_col, _partition_running_totals(size)
    )
    df = stored(sorted_df.withColumn(partition_col, spark_partition_id()))

    totals = col(totals_col)
    partition_id = col(partition_col)
    byte_offsets, row_offsets = partition_prefix_sums(
        df, partition_id, totals["size"], lit(1)
    )
    start = int_array_literal(byte_offsets)[partition_id] + totals["bytes_before"]
    row_index = int_array_literal(row_offsets)[partition_id] + totals["rows_before"]
    scaled_midpoint = (2 * start + totals["size"]).cast("decimal(20,0)") * n_shards
    shard = call_function("div", scaled_midpoint, lit(2 * int(byte_offsets[-1]))).cast(
        "int"
    )

    (shard_offsets,) = partition_prefix_sums(df, shard, lit(1))
    slot = row_index - int_array_literal(shard_offsets)[shard]
    result = struct(
        totals["size"].alias("size"), shard.alias("shard"), slot.alias("slot")
    )
    return with_struct_fields(df, result).drop(totals_col, partition_col)


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write the :func:`assign_shards` output to a new directory ``path``, partitioned by shard."""
    sharded_df = assign_shards(docs, n_shards).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(path)


def _partition_running_totals(size: Column) -> Column:
    """Return each row's size and its byte and row offsets within its partition.

    Uses a UDF because a window function would trigger another shuffle.
    """

    def compute_running_totals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        n_bytes = n_rows = 0
        for batch in batches:
            sizes = batch.to_numpy()
            columns = [
                sizes,
                n_bytes + np.cumsum(sizes) - sizes,
                n_rows + np.arange(len(sizes)),
            ]
            yield pa.StructArray.from_arrays(
                columns, ["size", "bytes_before", "rows_before"]
            )
            n_bytes = n_bytes + sizes.sum()
            n_rows = n_rows + len(sizes)

    schema = "size bigint, bytes_before bigint, rows_before bigint"
    return arrow_udf(compute_running_totals, schema).asNondeterministic()(size)
