"""A task-local view of a model: one bounded shard of the data and the parameters it references."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from vitrine.functions.matrices import decompress_rows, find_indices, to_matrix
from vitrine.models.layers import Backward, Parameters

INITIAL_EMBEDDING_RANGE = 0.05
# The frame of existing (feature, value, vector) embedding rows.
STORED_FRAME = "stored"
# The frame of (example, draw, negative_id) negative samples. It is by far the largest and does not need sorting.
NEGATIVES_FRAME = "negatives"

_EMPTY_EMBEDDINGS = pa.schema(
    {"feature": "string", "value": "string", "vector": pa.list_(pa.float32())}
).empty_table()
_INIT_BATCH_ROWS = 4096


@dataclass(frozen=True)
class InputSpec:
    """The model inputs from one frame: embedded columns with their dimensions, and a dense ``features`` vector.

    If the frame may hold rows for a whole task, ``narrow`` takes all of a shard's frames and returns only the rows
    that shard needs.
    """

    frame: str
    embedded: Mapping[str, int] = field(default_factory=dict)
    feature_width: int = 0
    narrow: Callable[[Mapping[str, pa.Table]], pa.Table] | None = None

    @property
    def width(self) -> int:
        """The total dimension of the concatenated embeddings and dense features."""
        return sum(self.embedded.values()) + self.feature_width


def _init_embeddings(
    feature: str, values: pa.Array, width: int, seed: int
) -> np.ndarray:
    """Generate small pseudorandom vectors by hashing the values, so all shards initialize a new row identically."""
    value_hashes = pd.util.hash_array(
        np.array([f"{seed}:{feature}:{value}" for value in values.to_pylist()], object)
    )
    element_hashes = pd.util.hash_array(
        (value_hashes[:, None] + np.arange(width, dtype=np.uint64)).ravel()
    )
    return ((element_hashes / 2.0**63 - 1) * INITIAL_EMBEDDING_RANGE).reshape(-1, width)


def _extract_frame(structs: pa.ChunkedArray) -> pa.Table:
    """Extract a frame's non-null rows from its struct column. Chunks without nulls are not copied."""
    batches = [
        pa.RecordBatch.from_struct_array(chunk.drop_null()) for chunk in structs.chunks
    ]
    return pa.Table.from_batches(batches, pa.schema(list(structs.type)))


def filter_by_keys(frame: pa.Table, key: str, *key_arrays: pa.ChunkedArray) -> pa.Table:
    """Return the rows whose ``key`` value appears in any of ``key_arrays``."""
    return frame.filter(
        np.any(
            [find_indices(frame[key], key_array) >= 0 for key_array in key_arrays],
            axis=0,
        )
    )


def _feature_matrix(features: pa.ChunkedArray, width: int) -> np.ndarray:
    if pa.types.is_nested(features.type):
        return to_matrix(features, np.float32).reshape(-1, width)
    return decompress_rows(features, width)


class Shard:
    """A shard's named frames in deterministic row order, and the ``parameters`` their rows reference.

    With a ``seed`` (training), values with no stored embedding get a newly initialized row. Without one, they are
    treated as out of vocabulary.
    """

    def __init__(
        self,
        input_specs: Sequence[InputSpec],
        weights: Mapping[str, np.ndarray],
        rows: pa.Table,
        seed: int | None = None,
    ):
        self.frames: dict[str, pa.Table] = {
            name: _extract_frame(rows[name])
            for name in set(rows.column_names) - {"shard"}
        }
        stored = self.frames.pop(STORED_FRAME, _EMPTY_EMBEDDINGS)
        for spec in (
            spec for spec in input_specs if spec.narrow and spec.frame in self.frames
        ):
            self.frames[spec.frame] = spec.narrow(self.frames)
        for name, frame in self.frames.items():
            sort_keys = [
                (column.name, "ascending")
                for column in frame.schema
                if not pa.types.is_nested(column.type)
            ]
            self.frames[name] = (
                frame.combine_chunks()
                if name == NEGATIVES_FRAME
                else frame.combine_chunks().sort_by(sort_keys)
            )

        self.values = {}
        self._codes = {}
        self._features = {}
        tables = {}
        for spec in (spec for spec in input_specs if spec.frame in self.frames):
            frame = self.frames[spec.frame]
            if spec.feature_width:
                self._features[spec.frame] = _feature_matrix(
                    frame["features"], spec.feature_width
                )
            for feature, width in spec.embedded.items():
                column = frame[feature].cast(pa.string())
                values = self.values[feature] = column.drop_null().unique()
                matched = stored.filter(
                    pc.and_(
                        pc.equal(stored["feature"], feature),
                        pc.is_in(stored["value"], values),
                    )
                )
                table = tables[feature] = np.zeros((len(values) + 1, width), np.float32)
                if seed is not None and len(matched) < len(values):
                    new_indices = np.flatnonzero(
                        find_indices(values, matched["value"]) < 0
                    )
                    for batch in np.array_split(
                        new_indices, 1 + len(new_indices) // _INIT_BATCH_ROWS
                    ):
                        table[batch] = _init_embeddings(
                            feature, values.take(batch), width, seed
                        )
                table[find_indices(matched["value"], values)] = to_matrix(
                    matched["vector"], np.float32
                ).reshape(-1, width)
                self._codes[feature] = find_indices(column, values)
        self.parameters = Parameters(
            {name: weight.copy() for name, weight in weights.items()}, tables
        )

    def negatives(
        self, item_ids: pa.ChunkedArray, epoch: int, num_negatives: int
    ) -> np.ndarray:
        """Return each example's negative samples for an epoch as indices into ``item_ids``, or -1 where missing."""
        samples = self.frames[NEGATIVES_FRAME]
        example_ids = self.frames["examples"]["example"]
        samples = samples.filter(samples["draw"].to_numpy() // num_negatives == epoch)
        item_indices = np.full((len(example_ids), num_negatives), -1)
        row_indices = find_indices(samples["example"], example_ids)
        col_indices = samples["draw"].to_numpy() % num_negatives
        item_indices[row_indices, col_indices] = find_indices(
            samples["negative_id"], item_ids
        )
        return item_indices

    def _embeddings(
        self, spec: InputSpec, rows: np.ndarray
    ) -> list[tuple[np.ndarray, Backward]]:
        return [
            self.parameters.embed(feature, self._codes[feature][rows])
            for feature in spec.embedded
        ]

    def summed(self, spec: InputSpec, rows: np.ndarray) -> tuple[np.ndarray, Backward]:
        """Sum each row's embeddings and its dense features projected by the ``<frame>_projection`` weight."""
        components = self._embeddings(spec, rows)
        if spec.feature_width:
            features = self._features[spec.frame][rows]
            components.append(
                self.parameters.dense(f"{spec.frame}_projection", features, learned=0)
            )

        def backward(gradient: np.ndarray) -> None:
            for _, backward_fn in components:
                backward_fn(gradient)

        return sum(outputs for outputs, _ in components), backward

    def stacked(
        self, inputs: Sequence[tuple[InputSpec, np.ndarray]]
    ) -> tuple[np.ndarray, Backward]:
        """Concatenate the embeddings, then the dense features, of aligned rows from several frames."""
        components = [
            component
            for spec, rows in inputs
            for component in self._embeddings(spec, rows)
        ]
        features = [
            self._features[spec.frame][rows]
            for spec, rows in inputs
            if spec.feature_width
        ]
        empty_matrix = np.zeros((len(inputs[0][1]), 0), np.float32)

        def backward(gradient: np.ndarray) -> None:
            for outputs, backward_fn in components:
                backward_fn(gradient[:, : outputs.shape[1]])
                gradient = gradient[:, outputs.shape[1] :]

        return (
            np.hstack(
                [empty_matrix, *[outputs for outputs, _ in components], *features]
            ),
            backward,
        )
