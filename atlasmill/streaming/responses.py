"""Split a stream of fetched responses into records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from atlasmill.operators.dedup import dedup_first, descending_sort_key
from atlasmill.operators.frames import union_all
from atlasmill.operators.joins import join_skewed
from atlasmill.plans.responses import decode_responses, get_latest_valid_responses
from atlasmill.sources.landing import land_pages
from atlasmill.sources.scratch import materialize, with_size_stats, scratch_path
from atlasmill.sources.store import Store, TableFiles, Version
from atlasmill.streaming import batches
from atlasmill.streaming.batches import MergeOnReadTable, with_version_stamp


def _get_latest_response_records(rows: DataFrame) -> DataFrame:
    """Return the records of each page's latest response, deduplicating replayed batches."""
    join_keys = ["page_no", "response_id", "written_in"]
    sort_key = struct(descending_sort_key("response_id"), "written_in")
    latest_df = with_size_stats(
        dedup_first(rows.select(*join_keys), ["page_no"], sort_key)
    )
    return join_skewed(
        rows, latest_df, join_keys, "left_semi", spread_by=["element_no"]
    )


RECORDS = MergeOnReadTable("records", _get_latest_response_records)
REJECTS = MergeOnReadTable("rejects", lambda rows: rows.dropDuplicates(["response_id"]))


def start_intake(
    responses: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Ingest the records of each page's latest valid response. Failures go to :data:`REJECTS`."""

    def apply_batch(rows: DataFrame, base: Version) -> dict[str, TableFiles]:
        decoded_df = materialize(decode_responses(rows))
        latest_df = materialize(get_latest_valid_responses(decoded_df, "string_marks"))
        pages = decoded_df.select("response_id", "body").join(latest_df, "response_id")
        # Add a marker row per response so that an empty response still supersedes earlier ones.
        landed_df = land_pages(pages, scratch_path(store.spark, "pages"))
        records = union_all([landed_df, latest_df.drop("string_marks")])
        failures = decoded_df.filter(col("failure").isNotNull()).drop(
            "record_count", "string_marks"
        )
        return batches.append_all(
            store, base, {RECORDS: with_version_stamp(records, base), REJECTS: failures}
        )

    return batches.start(responses, store, apply_batch, interval)


def page_records(store: Store) -> DataFrame:
    """Return the JSON text of every current ``record``, keyed by ``page_no`` and ``element_no``."""
    records = RECORDS.read(store).dropna(subset="element_no")
    return records.select("page_no", "element_no", "response_id", "record")
