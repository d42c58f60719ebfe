"""Table-wide prefix sums computed from per-partition totals."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from atlasmill.llm.arrays import lengths_to_offsets


def range_partition(docs: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the documents by ``order_by`` and sort within each partition.

    A hash of the text breaks ties, which also lets a skewed key span several partitions.
    """
    sort_keys = [*order_by, xxhash64("text")]
    return docs.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def partition_prefix_sums(
    df: DataFrame, partition_id: Column, *value_columns: Column
) -> list[np.ndarray]:
    """Return each column's exclusive prefix sums by partition, followed by its grand total.

    ``df`` must be materialized so that its partitioning does not change after the totals are
    computed. One row per partition is collected to the driver.
    """
    rows = df.groupBy(partition_id).agg(*map(F.sum, value_columns)).collect()
    totals = np.zeros(
        (max((row[0] + 1 for row in rows), default=0), len(value_columns)), np.int64
    )
    for index, *sums in rows:
        totals[index] = sums
    return [lengths_to_offsets(column) for column in totals.T]
