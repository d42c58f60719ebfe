"""Validate the raw responses of a paginated fetch and determine the order of their records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, struct, when

from atlasmill.functions import json
from atlasmill.operators.dedup import dedup_first, descending_sort_key
from atlasmill.operators.frames import evaluate_once, repartition_small_input, union_all
from atlasmill.operators.ordering import SortedRows
from atlasmill.sources.scratch import materialize, with_size_stats

MIN_HTTP_ERROR_STATUS = 400


def decode_responses(responses: DataFrame) -> DataFrame:
    """Add ``string_marks`` and ``record_count`` to valid responses, and ``failure`` to the rest.

    The failure is ``http_error`` for an error status, regardless of the body, or ``unreadable``
    if the body is not exactly one JSON array.
    """
    is_http_ok = col("http_status") < MIN_HTTP_ERROR_STATUS
    string_marks = when(is_http_ok, json.string_marks(col("body")))
    count = array_size("string_marks").cast("bigint")
    failure = when(
        count.isNull(), when(is_http_ok, "unreadable").otherwise("http_error")
    )
    parsed = evaluate_once(
        repartition_small_input(responses), "string_marks", string_marks
    )
    return parsed.withColumns({"record_count": count, "failure": failure})


def get_latest_valid_responses(decoded: DataFrame, *columns: str) -> DataFrame:
    """Return the latest valid response for each page, including the given columns."""
    valid_responses = decoded.filter(col("failure").isNull()).select(
        "page_no", "response_id", *columns
    )
    return dedup_first(valid_responses, ["page_no"], descending_sort_key("response_id"))


def check_responses(responses: DataFrame) -> DataFrame:
    """Return each response's ``state`` and, if used, the global offset of its first record."""
    status_cols = ["response_id", "page_no", "record_count", "failure"]
    decoded = materialize(decode_responses(responses).select(*status_cols))
    sorted_pages = SortedRows(
        get_latest_valid_responses(decoded, "record_count").orderBy("page_no")
    )
    offsets = sorted_pages.with_total_before("record_count", "first_position")
    with_offsets = decoded.join(
        offsets.select("response_id", "first_position"), "response_id", "left"
    )
    return with_offsets.select(
        "response_id",
        "page_no",
        _state().alias("state"),
        "record_count",
        "first_position",
    )


def get_fetched_pages(
    responses: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return every requested page with the ``body`` of its latest valid response, or null.

    ``expected`` lists additional ``page_no`` values that must be present. Responses are selected
    by ID alone, and the bodies are joined back afterwards.
    """
    valid_response = when(
        col("failure").isNull(), struct("response_id", "string_marks")
    )
    candidates = decode_responses(responses).select(
        "page_no", valid_response.alias("answer")
    )
    if expected is not None:
        candidates = union_all([candidates, expected.select("page_no")])
    latest = with_size_stats(
        candidates.groupBy("page_no").agg(F.max("answer").alias("answer"))
    )
    bodies = repartition_small_input(responses.select("response_id", "body"))
    matched = bodies.join(latest.select("page_no", "answer.*"), "response_id").drop(
        "response_id"
    )
    return union_all([latest.filter(col("answer").isNull()).select("page_no"), matched])


def _state() -> Column:
    valid_state = when(col("first_position").isNotNull(), "used").otherwise(
        "superseded"
    )
    return coalesce("failure", valid_state)
