from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import create_local_session, get_sample_dir
from vitrine.sources.store import OutputFolder, StoredTable


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return create_local_session()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return get_sample_dir("odd")


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_before_writing(monkeypatch) -> Callable[[str], None]:
    """Return a function that makes the next write to the named table fail, simulating a crash just before the write."""
    original_write = StoredTable._write
    tables_to_fail = []

    def write_or_fail(table: StoredTable, *args) -> None:
        if tables_to_fail and table.path.endswith(f"/{tables_to_fail[0]}"):
            raise RuntimeError(f"stopped before {tables_to_fail.pop()}")
        original_write(table, *args)

    monkeypatch.setattr(StoredTable, "_write", write_or_fail)
    return tables_to_fail.append
