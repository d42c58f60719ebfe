"""Expose the summary as a non-materialized, session-scoped temporary view."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame

from atlasmill.operators.frames import Tables
from atlasmill.operators.mart import rename_for_display, summary_columns, summary_mart
from atlasmill.spec import StarSpec

# Jobs in the same session share the view name, so updates must be serialized.
_view_lock = Lock()


def create_view(tables: Tables, spec: StarSpec) -> DataFrame:
    """Create or replace ``<entity>_summary`` over these tables, with display labels as column names.

    The returned DataFrame is bound to the current definition and is unaffected by later replacements.
    """
    summary = rename_for_display(summary_mart(tables, spec), spec)
    with _view_lock:
        summary.createOrReplaceTempView(spec.view)
        return summary.sparkSession.table(spec.view)


def scan_view(view: DataFrame, spec: StarSpec) -> DataFrame:
    """Return all rows of the view, renaming its display labels back to the summary column names."""
    return view.toDF(*summary_columns(spec))
