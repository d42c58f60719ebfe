"""Land fetched JSON as files and split it into records.

A *pages* DataFrame has the columns ``page_no`` (the sort key), ``body`` (a JSON array of records)
and ``string_marks`` (from validating the body with :func:`~atlasmill.functions.json.string_marks`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    zip_with,
)

from atlasmill.functions import json
from atlasmill.operators.frames import evaluate_once

# The ASCII record separator, which cannot appear unescaped in valid JSON.
_PAGE_SEPARATOR = "\x1e"


class FetchError(RuntimeError):
    """Part of a snapshot is missing or unreadable, so the whole snapshot must be rejected."""


def land_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write pages to a new folder, and read back each ``record`` with its ``element_no``.

    Pages are written to a few splittable files. Unlike ``from_json``, Spark's JSON file reader
    extracts array elements verbatim, which preserves numeric precision. Only string elements need
    to be re-quoted. Any additional page columns are passed through to the records.

    Raises :class:`FetchError` if a page has no readable body.
    """
    page_metadata = struct(*pages.drop("body").columns).alias("page")
    page_json = concat(
        lit('{"page":'), to_json(page_metadata), lit(',"body":'), "body", lit("}")
    )
    observation = Observation()
    observed_df = pages.observe(
        observation, count_if(isnull("string_marks")).alias("missing")
    )
    observed_df.select(page_json).write.text(path, lineSep=_PAGE_SEPARATOR)
    if missing_count := observation.get["missing"]:
        raise FetchError(f"{missing_count} page(s) have no readable JSON array")

    schema = f"{pages.select(page_metadata).schema.toDDL()}, body array<string>"
    landed_df = pages.sparkSession.read.json(
        path, schema, mode="FAILFAST", lineSep=_PAGE_SEPARATOR
    )
    records = zip_with("body", "page.string_marks", json.element_text)
    exploded_df = landed_df.select(
        "page.*", posexplode(records).alias("element_no", "record")
    )
    return exploded_df.drop("string_marks")


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files containing one JSON array each as pages, using the file path as ``page_no``.

    Raises :class:`FetchError` if a file is empty, since Spark would silently skip it.
    """
    files_df = spark.read.text(path, wholetext=True)
    non_empty_df = spark.read.format("binaryFile").load(path).filter(col("length") > 0)
    if empty_count := len(files_df.inputFiles()) - non_empty_df.count():
        raise FetchError(f"{empty_count} file(s) in {path} are empty")
    pages = files_df.select("_metadata.file_path", "value").toDF("page_no", "body")
    return evaluate_once(pages, "string_marks", json.string_marks(col("body")))


def scan_json_snapshot(pages: DataFrame, path: str, snapshot_id: int = 0) -> DataFrame:
    """Return the records from :func:`land_pages` as a single-snapshot feed.

    ``ord`` is a ``(page_no, element_no)`` struct, which gives source order without counting rows.
    """
    return land_pages(pages, path).select(
        lit(snapshot_id).cast("bigint").alias("snapshot_id"),
        struct("page_no", "element_no").alias("ord"),
        "record",
    )
