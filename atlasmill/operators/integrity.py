"""Primary key, foreign key and range constraint checks, implemented as queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from atlasmill.operators.frames import (
    Tables,
    any_of,
    labels_where,
    union_tables,
    sum_or_zero,
    union_all,
)
from atlasmill.operators.joins import join_skewed
from atlasmill.spec import Rule, StarSpec

PRIMARY_KEY = "primary_key"


class ConstraintError(RuntimeError):
    """Raised when tables about to be published violate their constraints."""


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the simple or composite key values that contain a null or are duplicated.

    Each is reported with its ``problem``, ``row_count`` and number of ``distinct_rows``.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("row_count"))
        .groupBy(*keys)
        .agg(F.sum("row_count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(_violates_primary_key(keys, "row_count"))
        .withColumn(
            "problem", when(_has_null(keys), "null_key").otherwise("repeated_key")
        )
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the orphaned rows of ``child``, whose non-null ``key`` is missing from ``parent``."""
    non_null_df = child.filter(col(key).isNotNull())
    return join_skewed(non_null_df, parent.select(key), [key], "left_anti")


def check_predicates(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once per rule it violates, with a ``rule_name`` column."""
    violated_rules = labels_where({rule.name: breaks(rule) for rule in rules})
    return df.filter(any_of(map(breaks, rules))).withColumn(
        "rule_name", explode(violated_rules)
    )


def breaks(rule: Rule) -> Column:
    """Return a predicate that is true if a row violates the rule, and false or null otherwise."""
    return ~expr(rule.condition)


def count_violations(
    tables: Tables, spec: StarSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Count the violating rows per ``table_name`` and ``rule_name``.

    ``by`` lists grouping columns, such as ``snapshot_id``; each group is validated independently.
    There is no join, and keys are partially aggregated before the shuffle, so skew adds no cost.
    """
    counts = [_parent_violations(tables, spec, parent, by) for parent in spec.parents]
    for table, keys in spec.primary_keys.items():
        if table not in spec.parents:
            key_counts = (
                tables[table].groupBy(*by, *keys).agg(F.count("*").alias("row_count"))
            )
            pk_violations = when(
                _violates_primary_key(keys, "row_count"), col("row_count")
            )
            counts.append(
                _totals(key_counts, by, {(table, PRIMARY_KEY): pk_violations})
            )
    if spec.rules:
        range_violations = {
            (spec.entity, r.name): breaks(r).cast("int") for r in spec.rules
        }
        counts.append(_totals(tables[spec.entity], by, range_violations))
    return union_all(counts)


def validate_star(tables: Tables, spec: StarSpec) -> DataFrame:
    """Return one row per constraint with its ``violations`` and an overall ``all_passed`` flag."""
    report = count_violations(tables, spec).agg(
        collect_list(struct("table_name", "rule_name", "violations")).alias(
            "constraints"
        ),
        (F.sum("violations") == 0).alias("all_passed"),
    )
    return report.select(inline("constraints"), "all_passed")


def require_valid(tables: Tables, spec: StarSpec, by: Sequence[str] = ()) -> None:
    """Raise :class:`ConstraintError` if any constraint is violated."""
    totals = (
        count_violations(tables, spec, by)
        .groupBy("table_name", "rule_name")
        .sum("violations")
    )
    errors = [
        f"{table}.{rule}: {count}" for table, rule, count in totals.collect() if count
    ]
    if errors:
        raise ConstraintError(", ".join(sorted(errors)))


def _parent_violations(
    tables: Tables, spec: StarSpec, parent: str, by: Sequence[str]
) -> DataFrame:
    """Check a parent's primary key and all foreign keys to it using one per-key aggregation."""
    (key,) = spec.primary_keys[parent]
    foreign_keys = [fk for fk in spec.foreign_keys if fk.parent == parent]
    table_names = [parent, *(fk.table for fk in foreign_keys)]
    key_counts = (
        union_tables({name: tables[name].select(*by, key) for name in table_names})
        .groupBy(*by, key)
        .agg(*(count_if(col("table_name") == name).alias(name) for name in table_names))
    )
    is_orphan = col(key).isNotNull() & (col(parent) == 0)
    violations = {
        (parent, PRIMARY_KEY): when(_violates_primary_key([key], parent), col(parent))
    }
    for fk in foreign_keys:
        violations[fk.table, fk.name] = when(is_orphan, col(fk.table))
    return _totals(key_counts, by, violations)


def _totals(
    df: DataFrame, by: Sequence[str], violations: Mapping[tuple[str, str], Column]
) -> DataFrame:
    totals = (
        struct(
            lit(table).alias("table_name"),
            lit(rule).alias("rule_name"),
            sum_or_zero(count).alias("violations"),
        )
        for (table, rule), count in violations.items()
    )
    return (
        df.groupBy(*by)
        .agg(array(*totals).alias("_totals"))
        .select(*by, inline("_totals"))
    )


def _has_null(keys: Sequence[str]) -> Column:
    return any_of(col(key).isNull() for key in keys)


def _violates_primary_key(keys: Sequence[str], count_column: str) -> Column:
    return _has_null(keys) | (col(count_column) > 1)
