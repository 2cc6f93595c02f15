"""Violation counts for key, format and vector length constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    inline,
    lit,
    map_from_arrays,
    nullif,
    struct,
    when,
)

from vitrine.functions.ids import is_uuid
from vitrine.sources.tables import ASSET_VECTOR_WIDTHS


@dataclass(frozen=True)
class TableConstraints:
    """A table's primary key, foreign keys (column -> parent table) and expected vector lengths."""

    key: str | None = None
    parents: Mapping[str, str] = field(default_factory=dict)
    widths: Mapping[str, int] = field(default_factory=dict)

    def checks(self) -> list[tuple[str, str]]:
        """Return every (column, check kind) pair implied by these constraints."""
        uniqueness_checks = [(self.key, "duplicate")] if self.key else []
        foreign_key_checks = [
            (column, kind)
            for column in self.parents
            for kind in ("null", "format", "orphan")
        ]
        return (
            uniqueness_checks
            + foreign_key_checks
            + [(column, "length") for column in self.widths]
        )


def _extract_values_to_check(
    name: str, table: DataFrame, rules: TableConstraints
) -> DataFrame:
    """Unpivot the constrained columns to one row per value. A vector yields its length if invalid, otherwise null."""
    values = {column: col(column) for column in (rules.key, *rules.parents) if column}
    values |= {
        column: nullif(array_size(column), lit(width))
        for column, width in rules.widths.items()
    }
    structs = [
        struct(
            lit(column).alias("column_name"),
            lit(rules.parents.get(column, "")).alias("parent"),
            value.cast("string").alias("value"),
        )
        for column, value in values.items()
    ]
    return table.select(lit(name).alias("table_name"), inline(array(*structs)))


def count_violations(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableConstraints]
) -> DataFrame:
    """Count checked rows and violations per table, column and check kind.

    Values are aggregated before the join to parent keys, so a heavily skewed value is looked up only once.
    """
    unpivoted = reduce(
        DataFrame.union,
        [
            _extract_values_to_check(name, tables[name], rule)
            for name, rule in rules.items()
        ],
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    parents = sorted(
        {parent for rule in rules.values() for parent in rule.parents.values()}
    )
    key_dfs = [
        tables[parent].select(lit(parent), col(rules[parent].key).cast("string"))
        for parent in parents
    ]
    parent_keys = reduce(
        DataFrame.union, key_dfs, unpivoted.select("parent", "value").limit(0)
    ).distinct()
    joined = value_counts.join(
        parent_keys.withColumn("known", lit(True)), ["parent", "value"], "left"
    )

    value, count = col("value"), col("count")
    violation_exprs = {
        "duplicate": count - 1,
        "null": when(value.isNull(), count),
        "format": when(value.isNotNull() & ~is_uuid(value, any_case=False), count),
        "orphan": when(value.isNotNull() & col("known").isNull(), count),
        "length": when(value.isNotNull(), count),
    }
    by_kind = map_from_arrays(
        lit(list(violation_exprs)), array(*map(F.sum, violation_exprs.values()))
    )
    stats = joined.groupBy("table_name", "column_name").agg(
        F.sum(count).alias("checked"), by_kind.alias("by_kind")
    )
    checks = [
        {"table_name": name, "column_name": column, "kind": kind}
        for name, rule in rules.items()
        for column, kind in rule.checks()
    ]
    report = unpivoted.sparkSession.createDataFrame(pa.Table.from_pylist(checks))
    results = report.join(stats, ["table_name", "column_name"], "left")
    return results.select(
        *report.columns, "checked", col("by_kind")[col("kind")].alias("violations")
    ).fillna(0)


def first_invalid_asset_column() -> Column:
    """Return the name of the first asset column that violates the catalog schema, or null if none does."""
    invalid_column = when(~is_uuid(col("asset_id")), "asset_id")
    for column, width in ASSET_VECTOR_WIDTHS.items():
        invalid_column = invalid_column.when(array_size(column) != width, column)
    return invalid_column
