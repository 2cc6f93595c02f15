"""Compare each job with its reference SQL on edge-case and empty inputs, and check its physical plans."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_records,
    get_sample_dir,
    get_reference_sql,
    to_sorted_tuples,
    write_tables,
)
from vitrine.__main__ import main
from vitrine.jobs import get_all_jobs
from vitrine.operators import search, skew

TABLE_JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if "data_dir" in job.__annotations__
}
JOBS_WITH_REFERENCE_SQL = [
    name for name, job in TABLE_JOBS.items() if get_reference_sql(job)
]
# Physical operators for cross joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that a job checkpoints or writes."""
    captured_plans = []
    original_checkpoint = DataFrame.checkpoint
    original_save = DataFrameWriter.save

    def capture_and_checkpoint(df):
        captured_plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def capture_and_save(writer, *args, **kwargs):
        captured_plans.append(get_physical_plan(writer._df))
        return original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrame, "checkpoint", capture_and_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "save", capture_and_save)
    return captured_plans


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, odd_dir, plans, name):
    result_df = TABLE_JOBS[name](spark, odd_dir)
    assert (
        assert_matches_sql(result_df, odd_dir, get_reference_sql(TABLE_JOBS[name])) > 0
    )
    for plan in [*plans, get_physical_plan(result_df)]:
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name", ["encoded_ratings", "negative_samples", "walk_neighbors"]
)
def test_large_data_code_paths_return_same_rows(
    spark, odd_dir, settings, monkeypatch, name
):
    expected = to_sorted_tuples(TABLE_JOBS[name](spark, odd_dir))
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(skew, "LARGE_GROUP", 25)
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(
        search,
        "SearchLimits",
        partial(search.SearchLimits, broadcast_items=0, shard_items=60),
    )
    assert_rows_equal(TABLE_JOBS[name](spark, odd_dir), expected)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    result_df = TABLE_JOBS[name](spark, empty_dir)
    sql = get_reference_sql(TABLE_JOBS[name])
    if sql:
        assert_matches_sql(result_df, empty_dir, sql)
    else:
        assert to_records(result_df) == []


def test_cli_runs_job_with_options(spark, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "split_statistics",
            get_sample_dir("sf0.001"),
            "--test-percents",
            "10",
            "50",
            "--result",
            result_path,
        ]
    )
    assert sorted(
        row["test_percent"] for row in to_records(spark.read.parquet(result_path))
    ) == [10, 50]


def test_cli_and_docs_list_every_job(capsys):
    main([])
    for listing in (
        capsys.readouterr().out,
        (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(),
    ):
        assert [name for name in get_all_jobs() if name not in listing] == []
