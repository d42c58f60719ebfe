"""Read and write a corpus as compressed token ids, sorted by ascending ``doc_id``.

Each file holds a contiguous ``doc_id`` range as range-coded blocks of whole documents. Parquet is
only the container: one row per block, with its document index. This lets Spark commit the files
together on any file system, and lets readers plan from the index without decoding any blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from atlasmill.llm.arrays import RaggedArray
from atlasmill.llm.expressions import int_array_literal
from atlasmill.llm.prefix_sums import range_partition, partition_prefix_sums
from atlasmill.llm.range_coder import CorruptBlockError, decode_block, encode_block
from atlasmill.llm.tasks import ColumnBatch, map_partitions, split_batches
from atlasmill.llm.tokens import broadcast_library_encoder

# ``ids_before`` is the block's token offset within its partition (``part``).
BLOCK_SCHEMA = (
    "part int, ids_before bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "block binary"
)

# Blocks are already compressed, and row groups of only a few blocks keep reader memory low.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids to a new directory ``path``.

    Null or empty text encodes to just ``end_id``, and very long text produces a larger block. Null
    ``doc_id`` values sort first. Rows with a duplicate ``doc_id`` are all written, ordered by text
    hash. Other columns are ignored, and empty input produces a directory with no blocks.
    """
    encoder = broadcast_library_encoder(docs.sparkSession, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        token_offset = 0
        for batch in split_batches(batches, "text"):
            ids = encoder.value.encode_with_end(batch["text"], end_id)
            yield {
                "part": [TaskContext.get().partitionId()],
                "ids_before": [token_offset],
                "n_ids": [len(ids.values)],
                "doc_ids": [batch["doc_id"].to_pylist()],
                "lengths": [ids.lengths],
                "block": [encode_block(ids.values)],
            }
            token_offset += len(ids.values)

    sorted_df = range_partition(docs.select("doc_id", "text"), ["doc_id"])
    map_partitions(sorted_df, encode_partition, BLOCK_SCHEMA).write.options(
        **_WRITE_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` rows, where ``start`` is the global token offset.

    A corrupt block fails the read instead of returning incorrect ids.
    """
    blocks_df = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    (partition_offsets,) = partition_prefix_sums(blocks_df, col("part"), col("n_ids"))
    start = int_array_literal(partition_offsets)[col("part")] + col("ids_before")
    with_offsets_df = blocks_df.select(
        start.alias("start"), "doc_ids", "lengths", "block"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_partitions(with_offsets_df, _decode_documents, schema)


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in split_batches(batches, "block"):
        for row in batch.to_pylist():
            ids = RaggedArray.from_lengths(
                decode_block(row["block"]), np.array(row["lengths"])
            )
            if ids.offsets[-1] != len(ids.values):
                raise CorruptBlockError(
                    "the index of documents does not match the block"
                )
            yield {
                "doc_id": row["doc_ids"],
                "start": row["start"] + ids.offsets[:-1],
                "n_tokens": ids.lengths,
                "ids": ids.to_binary(),
            }
