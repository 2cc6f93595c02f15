"""Read and export movie rating CSV dumps: ``ratings.csv`` and ``movies.csv``, each a file or a directory of files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitrine.runtime import run_in_parallel, new_shared_path
from vitrine.sources import files
from vitrine.sources.csv_files import read_csv, write_csv
from vitrine.sources.tables import read_table, read_tables, get_schema

_TABLES = ("ratings", "movies")
# Maps the lowercased headers used by public rating datasets to schema column names.
HEADER_ALIASES = {"userid": "user_id", "movieid": "movie_id", "timestamp": "rated_at"}


def read_rating_files(
    spark: SparkSession, data_dir: str, multiline_tables: Sequence[str] = ("movies",)
) -> Sequence[DataFrame]:
    """Read the ratings and movies from a CSV dump, using their declared schemas.

    Only ``multiline_tables`` may have line breaks within fields. The other tables' files are split across tasks.
    """

    def read_csv_table(name: str) -> DataFrame:
        return read_csv(
            spark,
            f"{data_dir}/{name}.csv",
            get_schema(name),
            HEADER_ALIASES,
            name in multiline_tables,
        )

    return run_in_parallel(spark, *[partial(read_csv_table, name) for name in _TABLES])


def _has_csv_dump(spark: SparkSession, data_dir: str) -> bool:
    return files.exists(spark, f"{data_dir}/ratings.csv")


def read_rating_tables(spark: SparkSession, data_dir: str) -> Sequence[DataFrame]:
    """Read the ratings and movies from the CSV dump in ``data_dir`` if present, otherwise from its Parquet tables."""
    if _has_csv_dump(spark, data_dir):
        return read_rating_files(spark, data_dir)
    return read_tables(spark, data_dir, *_TABLES)


def ensure_rating_files(spark: SparkSession, data_dir: str) -> str:
    """Return ``data_dir`` if it has a CSV dump; otherwise export its Parquet tables and return the new directory."""
    if _has_csv_dump(spark, data_dir):
        return data_dir
    export_dir = new_shared_path(spark, "rating-files")
    writes = [
        partial(
            write_csv, read_table(spark, data_dir, name), f"{export_dir}/{name}.csv"
        )
        for name in _TABLES
    ]
    run_in_parallel(spark, *writes)
    return export_dir
