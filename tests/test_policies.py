"""Compare off-policy estimates with the true click rates used to generate a synthetic log."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.support import frame, to_records
from vitrine.operators.policies import get_logged_candidates, estimate_policy_values
from vitrine.sources.tables import SCHEMAS


def test_inverse_propensity_weighting_corrects_logging_bias(spark):
    rng, entries = random.Random(1), []
    for list_id in range(8000):
        for movie_id, (propensity, click_prob) in enumerate([(0.9, 0.1), (0.2, 0.6)]):
            outcome = (
                (1, rng.random() < click_prob)
                if rng.random() < propensity
                else (None, None)
            )
            entries.append((len(entries), list_id, movie_id, propensity, *outcome))
    candidates_df = get_logged_candidates(
        frame(spark, entries, SCHEMAS["served_entries"])
    )
    policies = {"usual": -col("movie_id"), "rare": col("movie_id"), "any": lit(0)}
    policy_values = to_records(estimate_policy_values(candidates_df, policies))
    for metric in ("click_rate", "normalized_click_rate"):
        estimates = {row["policy"]: row[metric] for row in policy_values}
        assert estimates == pytest.approx(
            {"usual": 0.1, "rare": 0.6, "any": 0.35}, abs=0.05
        )
