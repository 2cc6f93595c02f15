"""Tests comparing serving results with a per-request reference over the full catalog."""

import json
import math
import random
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    frame,
    to_records,
    run_sql,
    to_sorted_tuples,
)
from vitrine.operators.trends import top_assets_per_period
from vitrine.plans import user_lists
from vitrine.plans.user_lists_sql import USER_TOP_ASSETS_SQL

NOON = datetime(2024, 1, 5, 12, tzinfo=UTC)


def apply_reference_rules(request: dict, ranked: list[str], catalog: dict) -> list[str]:
    eligible = [
        asset
        for asset in dict.fromkeys(request["promoted_items"] + ranked)
        if asset not in request["excluded_items"]
    ]
    return [asset for asset in eligible[: request["k"]] if asset in catalog]


@pytest.mark.parametrize("anchors", [1, 7])
def test_pruned_trends_match_brute_force_counts_per_period(spark, anchors):
    rng = random.Random(anchors)
    events = [
        (str(n), f"a{int(rng.random() ** 2 * 60)}", rng.randrange(1001))
        for n in range(1500)
    ]
    periods = [*rng.sample(range(1, 1200), 90), 0]
    expected = []
    for period in periods:
        counts = Counter(
            asset for _, asset, event_time in events if event_time >= 1000 - period
        )
        top_assets = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:5]
        expected += [(period, rank, *entry) for rank, entry in enumerate(top_assets, 1)]
    dirty_events = [
        *events[:50],
        ("x", None, 1000),
        ("y", "a1", None),
        ("z", "a1", 1001),
    ]
    interactions_df = frame(
        spark,
        events + dirty_events,
        "interaction_id string, asset_id string, event_time bigint",
    )
    periods_df = frame(spark, [(period,) for period in periods * 2], "time_period int")
    assert_rows_equal(
        top_assets_per_period(interactions_df, periods_df, 1000, 5, anchors), expected
    )


def test_allow_and_deny_lists_filter_retrieval(spark, odd_dir):
    assets = sorted(
        asset
        for (asset,) in to_sorted_tuples(
            run_sql(odd_dir, "SELECT asset_id FROM assets")
        )
    )
    allow_df, deny_df = (
        frame(spark, zip(ids), "asset_id string") for ids in (assets[:100], assets[:30])
    )
    served = {
        row["asset_id"]
        for row in to_records(
            user_lists.retrieve_then_rank(spark, odd_dir, allow=allow_df, deny=deny_df)
        )
    }
    assert served
    assert served <= set(assets[30:100])
