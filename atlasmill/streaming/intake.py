"""Read the input tables as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atlasmill.operators.frames import estimated_bytes
from atlasmill.sources.scratch import scratch_path
from atlasmill.sources.tables import SCHEMAS, read_with_schema

REPLAY_BATCHES = 3

_FILE_BYTES = 8 * 1024 * 1024


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the input table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Replay a stored table as a stream of about :data:`REPLAY_BATCHES` batches, for backfills.

    A table with enough files is streamed in place. Otherwise it is first repartitioned into a
    scratch directory.
    """
    source_df = read_with_schema(spark, path, table)
    num_files = len(source_df.inputFiles())
    if num_files < REPLAY_BATCHES:
        num_files = REPLAY_BATCHES * (
            1 + estimated_bytes(source_df) // (REPLAY_BATCHES * _FILE_BYTES)
        )
        path = scratch_path(spark, table)
        source_df.repartition(num_files).write.parquet(path)
    return read_stream(spark, path, table, round(num_files / REPLAY_BATCHES))
