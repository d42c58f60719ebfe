"""Serve a stream of dashboard requests from the version pinned by the session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from atlasmill.plans.dashboard import Dashboard
from atlasmill.sources.store import Store, TableFiles, Version
from atlasmill.streaming import batches
from atlasmill.streaming.batches import MergeOnReadTable

ANSWERS = MergeOnReadTable("answers", lambda df: df.dropDuplicates(["request_id"]))


def open_session(target: Store, answer_store: Store) -> Dashboard:
    """Load the summary and region options from the pinned version of ``target``.

    The pinned version is the one that was live when ``answer_store`` was initialized.
    """
    if not answer_store.live().number:
        answer_store.commit(Version(), {}, target_version=target.live().number)
    session = Dashboard.open(
        target, target.version(answer_store.version(1).notes["target_version"])
    )
    session.region_options()
    return session


def start_answers(
    requests: DataFrame,
    session: Dashboard,
    answer_store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain :data:`ANSWERS` with one row per request, reusing the summary across batches."""
    answer_requests = session.log_answerer()

    def apply_batch(batch_df: DataFrame, base: Version) -> dict[str, TableFiles]:
        return {
            ANSWERS.name: ANSWERS.add(answer_store, base, answer_requests(batch_df))
        }

    return batches.start(requests, answer_store, apply_batch, interval)
