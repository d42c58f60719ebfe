"""Spark ETL from nested JSON snapshots to a validated star schema, summary mart and dashboard."""

from atlasmill.model import COUNTRIES
from atlasmill.session import get_session
from atlasmill.sources.store import Store
from atlasmill.spec import Field, KeyedAttribute, Rule, StarSpec

__all__ = [
    "COUNTRIES",
    "Field",
    "KeyedAttribute",
    "Rule",
    "StarSpec",
    "Store",
    "get_session",
]
