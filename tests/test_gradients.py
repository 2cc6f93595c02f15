"""Check each model's gradients against finite differences on one small shard in double precision."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from vitrine.functions.matrices import unique_with_inverse

FINITE_DIFFERENCE_STEP = 1e-6


def features(seed: int, dim: int = 3) -> list[float]:
    return np.random.default_rng(seed).normal(size=dim).tolist()


def negatives(num_examples: int, num_negatives: int) -> list[dict]:
    return [
        {"example": n, "draw": k, "negative_id": (3 * n + k) % 8}
        for n in range(num_examples)
        for k in range(num_negatives)
    ]


def make_graph_frames() -> dict[str, list[dict]]:
    def make_neighbors(item_id: int) -> list[dict] | None:
        return (
            [
                {"neighbor_id": (item_id + offset) % 9, "weight": 1.0 / offset}
                for offset in (1, 3)
            ]
            if item_id
            else None
        )

    items = [
        {
            "item_id": n,
            "genre": n % 3 or None,
            "features": features(n),
            "neighbors": make_neighbors(n),
        }
        for n in range(9)
    ]
    users = [{"user_id": n, "features": features(20 + n)} for n in range(4)]
    examples = [
        {
            "example": n,
            "query_id": n % 4,
            "item_id": (2 * n + 1) % 9,
            "weight": 1.0 + n % 2,
        }
        for n in range(7)
    ]
    return {
        "examples": examples,
        "items": items,
        "users": users,
        "negatives": negatives(6, 3),
    }


def make_sequence_frames() -> dict[str, list[dict]]:
    def make_history(n: int) -> list[dict]:
        return [
            {"slot": slot, "asset_id": (n + 2 * slot) % 8, "share": 1 / (slot + 1)}
            for slot in range(1 + n % 3)
        ]

    examples = [
        {
            "target_id": n,
            "weight": 0.5,
            "user_id": n % 2 or None,
            "features": features(n),
            "history": make_history(n),
        }
        for n in range(7)
    ]
    examples = [
        row | {"example": n, "offset": features(n, 5) if n % 2 else None}
        for n, row in enumerate(examples)
    ]
    assets = [
        {"asset_id": n, "known_id": n or None, "features": features(n)}
        for n in range(8)
    ]
    return {"examples": examples, "assets": assets, "negatives": negatives(7, 2)}


def make_rating_frames() -> dict[str, list[dict]]:
    return {
        "examples": [
            {
                "user_id": n % 3,
                "asset_id": n % 4,
                "label": n / 7,
                "features": features(n),
            }
            for n in range(7)
        ],
        "users": [{"user_id": n, "device": ["p", None, "p"][n]} for n in range(3)],
        "assets": [{"asset_id": n, "features": features(n)} for n in range(4)],
    }


@pytest.mark.parametrize("shape", [(0,), (1,), (300,), (40, 3)])
def test_unique_with_inverse_matches_numpy(shape):
    row_indices = np.random.default_rng(1).integers(-1, 20, shape)
    for actual, expected in zip(
        unique_with_inverse(row_indices, 20),
        np.unique(row_indices, return_inverse=True),
    ):
        assert np.array_equal(actual, expected)
