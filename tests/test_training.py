"""Tests that training and scoring behave the same regardless of catalog size, user activity and history length."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import frame
from vitrine.functions.matrices import compress_rows, decompress_rows, to_vectors
from vitrine.models import training
from vitrine.operators.search import SearchLimits

NUM_ITEMS = 5000


@pytest.fixture
def sent_frames(monkeypatch) -> list:
    """Capture the input frames of every training or inference pass."""
    captured, original_run = [], training._run
    monkeypatch.setattr(
        training,
        "_run",
        lambda model, frames, *args: captured.append(frames)
        or original_run(model, frames, *args),
    )
    return captured


def test_row_compression_round_trip_is_bit_exact():
    matrix = np.random.default_rng(9).normal(size=(5, 40)).astype(np.float32)
    matrix[1, :4] = [-0.0, np.nan, np.inf, 1e-45]
    assert (
        decompress_rows(compress_rows(to_vectors(matrix)[1:]), 40).tobytes()
        == matrix[1:].tobytes()
    )
