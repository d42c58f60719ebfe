"""Helpers to run Arrow code in Spark tasks with bounded memory and materialize the results."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from atlasmill.llm.arrays import run_start_mask
from atlasmill.llm.expressions import with_struct_fields
from atlasmill.sources.files import Folder
from atlasmill.sources.scratch import (
    IterationCheckpointer,
    application_folder,
    materialize,
)

ColumnBatch = Mapping[str, object]

# Process text in slices of about this size, since NumPy needs several times as much memory.
SLICE_BYTES = 4 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def slice_by_bytes(column: pa.Array) -> Iterator[slice]:
    """Split a string or binary column into slices of at most :data:`SLICE_BYTES` plus one row."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        run_start_mask(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(column)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch by the byte size of ``column``, using :func:`slice_by_bytes`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column])
    )


def with_computed_columns(
    df: DataFrame, func: Callable[..., ColumnBatch], schema: str, *inputs: Column | str
) -> DataFrame:
    """Apply ``func`` to slices of the ``inputs`` columns and add the columns it returns.

    Slices are sized by the first input, which should be the largest. Only ``inputs`` leave the JVM.
    """
    ship_package(df.sparkSession)
    to_batch = _record_batch_factory(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slice_by_bytes(columns[0]):
                yield to_batch(
                    func(*(column[row_slice] for column in columns))
                ).to_struct_array()

    return with_struct_fields(
        df, arrow_udf(process_batches, StructType.fromDDL(schema))(struct(*inputs))
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield name-to-column mappings."""
    ship_package(df.sparkSession)
    to_batch = _record_batch_factory(schema)
    return df.mapInArrow(lambda batches: map(to_batch, func(batches)), schema)


def stored(
    df: DataFrame, checkpointer: IterationCheckpointer | None = None
) -> DataFrame:
    """Materialize ``df`` to shared storage and immediately clean up its upstream shuffle files.

    If ``checkpointer`` is given, the result replaces its previous checkpoint.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpointer.store(df) if checkpointer else materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@cache
def ship_package(spark: SparkSession) -> None:
    """Ship the package sources to the executors so it does not have to be installed there."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, application_folder(spark))
    filename = f"sources-{uuid.uuid4().hex}.zip"
    folder.create(filename, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{filename}")


def _record_batch_factory(schema: str) -> Callable[[ColumnBatch], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
