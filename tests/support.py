"""Shared test helpers for the Spark session, sample tables, DuckDB queries and result comparison."""

from __future__ import annotations

import importlib.util
import math
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.runtime import configure
from vitrine.sources.tables import SCHEMAS, get_schema


def create_local_session() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.driver.memory": "8g",
        # Tests run many short jobs, for which the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    spark = SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def get_sample_dir(name: str) -> str:
    """Return a sample dataset's directory. The "odd" edge-case dataset falls back to sf0.01 if not installed."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return str(
        root / ("sf0.01" if name == "odd" and not (root / name).exists() else name)
    )


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write the given rows as Parquet tables, write all other tables empty, and return the directory."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(get_schema(name))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference SQL query, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{job.__name__.upper()}_SQL", None
    )


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def _exact_parts(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, (float, list, dict))])


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return sorted((tuple(row.values()) for row in to_records(result)), key=_exact_parts)


def _close(left: object, right: object) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_close, left, right))
    return False


def assert_rows_equal(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows = to_sorted_tuples(result)
    expected_rows = sorted(expected, key=_exact_parts)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _close(
            actual_row, expected_row
        ), f"{str(actual_row)[:600]} differs from {str(expected_row)[:600]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB result, and return the row count."""
    expected = run_sql(data_dir, sql)
    actual = result.toArrow()
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(
        actual,
        to_sorted_tuples(
            expected.cast(
                pa.schema([field.with_nullable(True) for field in actual.schema])
            )
        ),
    )
    return len(actual)


def assert_counts_near_expected(counts: Mapping, expected: Mapping) -> None:
    """Assert that counts are within about six standard deviations of their means, with no unexpected keys."""
    assert set(counts) <= {key for key, mean in expected.items() if mean > 0}
    for key, mean in expected.items():
        assert abs(counts.get(key, 0) - mean) <= 6 * math.sqrt(mean) + 6, key


def collect_ranked_lists(
    result: DataFrame | pa.Table, key_col: str, rank_col: str = "rank"
) -> dict[object, list[dict]]:
    """Group rows by key in rank order, asserting that ranks are consecutive and start at 1."""
    rows_by_key = defaultdict(list)
    for row in sorted(to_records(result), key=lambda row: row[rank_col]):
        rows_by_key[row[key_col]].append(row)
        assert row[rank_col] == len(rows_by_key[row[key_col]])
    return dict(rows_by_key)


def write_reordered_copy(data_dir: str, output_dir: Path, **overrides: pa.Table) -> str:
    """Copy each table, or its override, with the rows reversed and split across two files."""
    for name in SCHEMAS:
        table = (
            overrides[name]
            if name in overrides
            else pq.read_table(f"{data_dir}/{name}.parquet")
        )
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in (1, 2):
            pq.write_table(
                table[-part::-2], output_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    return str(output_dir)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of shuffle bytes it writes."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def make_uuid(number: int) -> str:
    return f"{number:08x}-0000-4000-8000-00000000abcd"
