"""Streaming queries over the interaction feed, which may contain duplicate and arbitrarily late records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.times import DAY, HOUR, floor_to_multiple, utc_date
from vitrine.operators.filters import apply_allow_deny_lists
from vitrine.operators.interactions import USER_EDGE_KEY, user_edges
from vitrine.operators.skew import get_distinct_keys
from vitrine.operators.trends import (
    get_most_used_assets,
    sum_slots_into_windows,
    window_starts,
)
from vitrine.sources import files
from vitrine.sources.store import OutputFolder
from vitrine.sources.tables import SCHEMAS
from vitrine.streaming.runner import start

# Each slot count bucket spans this many window lengths, so a batch usually reads only one bucket.
PERIODS_PER_BUCKET = 4


def deduplicate_stream(
    stream: DataFrame, resend_horizon: str | None = None
) -> DataFrame:
    """Deduplicate the stream by ``interaction_id``.

    State grows without bound unless the feed guarantees a ``resend_horizon`` such as '7 days': the maximum time by
    which a row's ``logged_at`` can lag the latest one received. It is used as the watermark delay.
    """
    if resend_horizon is None:
        return stream.dropDuplicates(["interaction_id"])
    return stream.withWatermark(
        "logged_at", resend_horizon
    ).dropDuplicatesWithinWatermark(["interaction_id"])


class InteractionLog:
    """A plain Parquet table with one row per interaction id, partitioned by log date.

    Duplicates share a log date, so each batch is deduplicated against its date partitions without streaming state.
    This also makes retries idempotent: a replayed batch appends only the rows that have not been written yet.
    """

    def __init__(self, output: OutputFolder):
        self._output = output
        self._spark = output.spark
        self._path = f"{output.path}/interactions"

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that appends new interactions to the log."""
        return start(
            stream.withColumn("log_date", utc_date("logged_at")),
            self._apply,
            self._output,
            interval,
        )

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the current log. If ``dates`` is given, only those partitions are listed and read."""
        paths = (
            [self._path]
            if dates is None
            else [f"{self._path}/log_date={day}" for day in dates]
        )
        existing_paths = [
            files.escape_glob(path) for path in paths if files.exists(self._spark, path)
        ]
        reader = self._spark.read.schema(f"{SCHEMAS['interactions']}, log_date date")
        return (
            reader.option("basePath", self._path).parquet(*existing_paths)
            if existing_paths
            else reader.parquet()
        )

    def _apply(self, batch_df: DataFrame, batch_name: str) -> None:
        dates = [day for (day,) in batch_df.select("log_date").distinct().collect()]
        new_rows = apply_allow_deny_lists(
            batch_df.distinct(), deny=self.read(dates).select("interaction_id")
        )
        new_rows.hint("rebalance", "log_date").write.save(
            self._path, "parquet", "append", partitionBy="log_date"
        )


class UserEdgeTable:
    """A table of typed user-asset edges. Each batch upserts only the changed edges."""

    def __init__(self, output: OutputFolder, resend_horizon: str | None = None):
        self._output = output
        self._resend_horizon = resend_horizon
        self._edges = output.table(
            "user_edges", keys=USER_EDGE_KEY, bucket_by="user_id"
        )

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that aggregates interactions into edges and upserts them."""
        edges = user_edges(
            deduplicate_stream(
                stream.dropna(subset=USER_EDGE_KEY), self._resend_horizon
            )
        )
        return start(edges, self._edges.upsert, self._output, interval, "update")

    def read(self) -> DataFrame:
        """Read the current edges."""
        return self._edges.read()


class TrendingAssetsTable:
    """A table of the top ``k`` assets per sliding window.

    Streaming state holds one count per asset and slot (slide interval) rather than per window. Each batch re-ranks
    only the windows that contain an updated slot, so a late row corrects only the rankings it affects.
    """

    def __init__(
        self,
        output: OutputFolder,
        period: int = DAY,
        slide: int = HOUR,
        k: int = 20,
        resend_horizon: str | None = None,
    ):
        self._output = output
        self._resend_horizon = resend_horizon
        self._period = period
        self._slide = slide
        self._k = k
        bucket_options = {
            "bucket_by": "slot_start",
            "bucket_span": PERIODS_PER_BUCKET * period,
        }
        self._slots = output.table(
            "slot_counts", keys=["slot_start", "asset_id"], **bucket_options
        )
        self._lists = output.table("top_assets", keys=["window_start"])

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that counts interactions per slot and asset and updates the rankings."""
        interactions = deduplicate_stream(
            stream.dropna(subset=["asset_id", "event_time"]), self._resend_horizon
        )
        slot_start = floor_to_multiple(col("event_time"), self._slide).alias(
            "slot_start"
        )
        slot_counts = interactions.groupBy(slot_start, "asset_id").agg(
            count("*").alias("interaction_count")
        )
        return start(slot_counts, self._apply, self._output, interval, "update")

    def read(self) -> DataFrame:
        """Read the current rankings."""
        return self._lists.read()

    def _apply(self, slot_counts: DataFrame, batch_name: str) -> None:
        self._slots.upsert(slot_counts, batch_name)
        slot_windows = explode(
            window_starts(col("slot_start"), self._period, self._slide)
        ).alias("window_start")
        windows = get_distinct_keys(
            slot_counts.select("slot_start").distinct().select(slot_windows),
            "window_start",
        )
        window_start = col("window_start")
        slots = explode(
            sequence(window_start, window_start + (self._period - 1), lit(self._slide))
        ).alias("slot_start")
        totals = sum_slots_into_windows(
            self._slots.read(only=windows.select(slots).distinct()),
            self._period,
            self._slide,
        )
        top_assets = get_most_used_assets(
            totals.join(windows, "window_start", "left_semi"), ["window_start"], self._k
        )
        self._lists.upsert(
            top_assets.select("window_start", "rank", "asset_id", "interaction_count"),
            batch_name,
        )
