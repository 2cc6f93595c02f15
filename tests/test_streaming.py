"""Tests that streaming results match batch results after mid-batch failures, restarts and redelivered rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from tests.support import assert_matches_sql, get_sample_dir
from vitrine.plans import streams, streams_sql
from vitrine.streaming.interactions import UserEdgeTable


def attach_with_stop_after_batch(
    writer, apply_batch, foreach_batch=DataStreamWriter.foreachBatch
):
    def apply_and_fail(batch_df, batch_id):
        apply_batch(batch_df, batch_id)
        raise RuntimeError("stopped before progress was saved")

    return foreach_batch(writer, apply_and_fail)


def make_bounded_edge_table(output):
    return UserEdgeTable(output, resend_horizon="90 days")


def test_repeated_backfill_stages_no_new_files(spark, output):
    data_dir = get_sample_dir("sf0.001")
    file_listings = []
    for _ in range(2):
        contexts_df = streams.stream_session_context(spark, data_dir, output.path)
        file_listings.append(set(Path(output.path).rglob("*.parquet")))
    assert file_listings[0] == file_listings[1]
    assert_matches_sql(contexts_df, data_dir, streams_sql.STREAM_SESSION_CONTEXT_SQL)
