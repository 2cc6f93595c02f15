"""Tests that shuffle files on disk and Arrow batch sizes stay bounded."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, arrow_udf, col

from tests.support import assert_rows_equal
from vitrine.runtime import materialize


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


def test_iterative_materialization_leaves_no_shuffle_files(spark):
    files_before = list_shuffle_files(spark)
    iteration_dfs = [spark.range(1000)]
    for _ in range(3):
        iteration_dfs.append(
            materialize(iteration_dfs[-1])
            .repartition(4, "id")
            .withColumn("id", col("id") + 1)
        )
    materialized_df = materialize(iteration_dfs[-1])
    assert list_shuffle_files(spark) <= files_before
    for df in (materialized_df, iteration_dfs[-1]):
        assert_rows_equal(df, list(zip(range(3, 1003))))


def test_arrow_batch_size_is_bounded_for_wide_vectors(spark):
    @arrow_udf("bigint")
    def get_batch_bytes(vectors: pa.Array) -> pa.Array:
        return pa.repeat(vectors.nbytes, len(vectors))

    sizes_df = spark.range(0, 10_000, 1, 1).select(
        get_batch_bytes(array_repeat(col("id") / 2, 384)).alias("bytes")
    )
    assert sizes_df.agg(F.max("bytes")).first()[0] < 10_000_000
