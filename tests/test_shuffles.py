"""Tests that rows that cannot affect a job's result are not shuffled, even without broadcast joins."""

from hashlib import sha256

import numpy as np
import pytest

from tests.support import frame, measure_shuffle_bytes, to_sorted_tuples, write_tables
from vitrine.plans import user_lists


@pytest.fixture(autouse=True)
def large_tables(settings) -> None:
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )


def generate_random_ids(count: int) -> list[str]:
    """Generate synthetic 64-byte IDs that compress poorly."""
    return [sha256(str(i).encode()).hexdigest() for i in range(count)]


def make_event(session_id: str, asset_id: str) -> dict:
    return {"session_id": session_id, "asset_id": asset_id, "event_order": 1}


def test_popularity_fallback_shuffles_only_fallback_user_interactions(spark, tmp_path):
    events = [
        {"interaction_id": id_, "user_id": "known", "asset_id": id_}
        for id_ in generate_random_ids(100)
    ] * 1000
    users = [
        {"user_id": "known", "behavior_embedding": [1.0] * 256},
        {"user_id": "new"},
    ]
    assets = [{"asset_id": "a", "structural_embedding": [1.0] * 64}]
    data_dir = write_tables(
        tmp_path, assets=assets, user_profiles=users, interactions=events
    )
    rows = []
    assert measure_shuffle_bytes(
        spark,
        lambda: rows.extend(
            to_sorted_tuples(user_lists.user_top_assets(spark, data_dir))
        ),
    ) < len(events)
    assert rows == [("known", 1, "a", 64.0, "model"), ("new", 1, "a", 0.0, "popular")]


def test_exposure_shuffles_each_interaction_id_once(spark, tmp_path):
    events = [
        {"interaction_id": id_, "user_id": "known", "asset_id": "a", "rating": 5}
        for id_ in generate_random_ids(5000)
    ]
    users = [
        {"user_id": "known", "behavior_embedding": [1.0] * 256},
        {"user_id": "new"},
    ]
    assets = [
        {"asset_id": asset_id, "structural_embedding": [1.0] * 64} for asset_id in "ab"
    ]
    data_dir = write_tables(
        tmp_path, assets=assets, user_profiles=users, interactions=events
    )
    job, rows = user_lists.recommendation_exposure, []
    assert measure_shuffle_bytes(
        spark, lambda: rows.extend(to_sorted_tuples(job(spark, data_dir)))
    ) < 1.5 * 64 * len(events)
    assert rows == [("a", 1, 1 / 3, 1.0, 5.0, False), ("b", 2, 2 / 3, 0.0, 0.0, False)]
