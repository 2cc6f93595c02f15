"""Insert-if-absent loads with column defaults."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    lit,
)

from vitrine.runtime import materialize_with_metrics
from vitrine.sources.store import StoredTable


def insert_missing(
    table: StoredTable, df: DataFrame, defaults: Mapping[str, Column] | None = None
) -> Counter[str]:
    """Insert one row per new key, filling nulls from ``defaults``. Existing rows are never updated.

    Returns the ``offered`` (input), ``inserted``, ``ignored`` and ``defaulted`` row counts.
    """
    defaults = defaults or {}
    needs_default = array_contains(
        array(lit(False), *[col(name).isNull() for name in defaults]), True
    )
    new_rows = table.unknown(df).dropDuplicates(list(table.keys))
    new_rows, metrics = materialize_with_metrics(
        new_rows, inserted=count("*"), defaulted=count_if(needs_default)
    )
    num_input = df.count()
    num_inserted = metrics["inserted"]
    if num_inserted:
        table.append(
            new_rows.withColumns(
                {name: coalesce(name, default) for name, default in defaults.items()}
            )
        )
    return Counter(
        offered=num_input,
        inserted=num_inserted,
        ignored=num_input - num_inserted,
        defaulted=metrics["defaulted"],
    )
