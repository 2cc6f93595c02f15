"""Executor-side vector search: find the top-k items for a batch of queries in size-limited item blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitrine.functions.matrices import find_indices, to_matrix
from vitrine.operators.ranking import SCORE_SCALE

# Maximum number of scores a task computes at once.
MAX_SCORES_PER_BATCH = 4_000_000
# Scores within this margin may tie when rounded to nine decimal places.
TIE_MARGIN = 2 / SCORE_SCALE
RESULT_COLUMNS = ["query_id", "rank", "item_id", "score"]

# Parallel arrays of query row indices, item row indices and scores.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def _kth_score_lower_bound(scores: np.ndarray, k: int) -> np.ndarray | float:
    """Return a close lower bound on each row's k-th highest score: the k-th highest of its column-group maxima."""
    num_cols = scores.shape[1]
    num_groups = max(8 * k, 256)
    if num_cols <= k:
        return -np.inf
    if num_cols >= 2 * num_groups:
        scores = (
            scores[:, : num_cols - num_cols % num_groups]
            .reshape(len(scores), -1, num_groups)
            .max(axis=1)
        )
    return np.partition(scores, -k, axis=1)[:, -k]


def _get_score_thresholds(queries: pa.RecordBatch | pa.Table) -> np.ndarray:
    thresholds = np.full(len(queries), np.finfo(float).min)
    if "floor" in queries.column_names:
        thresholds = np.fmax(
            thresholds, queries["floor"].to_numpy(zero_copy_only=False)
        )
    return thresholds


@dataclass(frozen=True)
class ItemBlock:
    """A block of item vectors sorted by index cell, with each item's ID rank for tie-breaking."""

    ids: pa.Array
    id_order: np.ndarray
    matrix: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> ItemBlock:
        """Build a block from (item_id, vector) rows with an optional ``cell`` column."""
        has_cells = "cell" in items.column_names
        items = items.sort_by("cell") if has_cells else items
        ids = items["item_id"].combine_chunks()
        cells = (
            items["cell"].to_numpy() if has_cells else np.zeros(len(items), np.int32)
        )
        return cls(ids, pc.rank(ids).to_numpy(), to_matrix(items["vector"]), cells)

    def search(
        self, queries: pa.RecordBatch, k: int, probe_mask: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` items as (query_id, rank, item_id, score).

        ``probe_mask`` selects the cells to scan per query. A query may have a ``floor``, below which scores can be
        pruned, and ``adjustments``: items to exclude (null bonus) or to score with a bonus, regardless of cell.
        """
        vectors = to_matrix(queries["vector"])
        (query_rows, item_rows, scores), ranks = self.matches(
            vectors,
            _get_score_thresholds(queries),
            self._adjustments(queries),
            k,
            probe_mask,
        )
        columns = [
            queries["query_id"].take(query_rows),
            ranks.astype(np.int32),
            self.ids.take(item_rows),
            scores,
        ]
        return pa.record_batch(columns, names=RESULT_COLUMNS)

    def matches(
        self,
        vectors: np.ndarray,
        thresholds: np.ndarray,
        adjustments: Matches,
        k: int,
        probe_mask: np.ndarray | None,
    ) -> tuple[Matches, np.ndarray]:
        """Return each query's top ``k`` matches and ranks, raising ``thresholds`` in place as scores improve."""
        candidates = [self._with_bonus(vectors, adjustments)]
        num_buffered = 0
        for query_rows, start, end in self._tiles(len(vectors), probe_mask):
            scores = vectors[query_rows] @ self.matrix[start:end].T
            scores[self._within(adjustments, query_rows, start, end)] = -np.inf
            active_rows = np.flatnonzero(scores.max(axis=1) >= thresholds[query_rows])
            if len(active_rows) < len(query_rows):
                query_rows = query_rows[active_rows]
                scores = scores[active_rows]
            if len(query_rows):
                thresholds[query_rows] = np.maximum(
                    thresholds[query_rows],
                    _kth_score_lower_bound(scores, k) - TIE_MARGIN,
                )
                row, column = np.divmod(
                    np.flatnonzero(scores >= thresholds[query_rows, None]), end - start
                )
                candidates.append(
                    (query_rows[row], column + start, scores[row, column])
                )
                num_buffered += len(row)
            if num_buffered > 3 * k * len(vectors):
                top_matches, ranks = self._best(candidates, k)
                np.maximum.at(
                    thresholds,
                    top_matches[0][ranks == k],
                    top_matches[2][ranks == k] - TIE_MARGIN,
                )
                candidates, num_buffered = [top_matches], 0
        return self._best(candidates, k)

    def _adjustments(self, queries: pa.RecordBatch) -> Matches:
        if "adjustments" not in queries.column_names:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        counts = pc.list_value_length(queries["adjustments"]).fill_null(0).to_numpy()
        entries = pc.list_flatten(queries["adjustments"])
        bonuses = entries.field("bonus").to_numpy(zero_copy_only=False)
        return (
            np.repeat(np.arange(len(queries)), counts),
            find_indices(entries.field("item_id"), self.ids),
            bonuses,
        )

    def _with_bonus(self, vectors: np.ndarray, adjustments: Matches) -> Matches:
        query_rows, item_rows, scores = (
            values[~np.isnan(adjustments[2])] for values in adjustments
        )
        for chunk in np.array_split(
            np.arange(len(query_rows)),
            1 + len(query_rows) * vectors.shape[1] // MAX_SCORES_PER_BATCH,
        ):
            scores[chunk] += np.einsum(
                "ij,ij->i", vectors[query_rows[chunk]], self.matrix[item_rows[chunk]]
            )
        return query_rows, item_rows, scores

    @staticmethod
    def _within(
        adjustments: Matches, tile_rows: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of adjusted pairs in a tile's score matrix. ``tile_rows`` must be sorted query rows."""
        query_rows, item_rows, _ = adjustments
        in_bounds = np.flatnonzero(
            (item_rows >= start)
            & (item_rows < end)
            & (query_rows >= tile_rows[0])
            & (query_rows <= tile_rows[-1])
        )
        positions = np.searchsorted(tile_rows, query_rows[in_bounds])
        is_in_tile = tile_rows[positions] == query_rows[in_bounds]
        return positions[is_in_tile], item_rows[in_bounds][is_in_tile] - start

    def _tiles(
        self, query_count: int, probe_mask: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, int, int]]:
        """Yield batches of query row indices, each with the item range of the cell being probed."""
        for cell, start, cell_size in zip(
            *np.unique(self.cells, return_index=True, return_counts=True)
        ):
            query_rows = (
                np.arange(query_count)
                if probe_mask is None
                else np.flatnonzero(probe_mask[:, cell])
            )
            batch_size = max(1, MAX_SCORES_PER_BATCH // cell_size)
            for offset in range(0, len(query_rows), batch_size):
                yield query_rows[offset : offset + batch_size], start, start + cell_size

    def _best(self, candidates: list[Matches], k: int) -> tuple[Matches, np.ndarray]:
        query_rows, item_rows, scores = map(np.concatenate, zip(*candidates))
        order = np.lexsort(
            (self.id_order[item_rows], -np.rint(scores * SCORE_SCALE), query_rows)
        )
        ranks = (
            np.arange(len(order))
            - np.searchsorted(query_rows[order], query_rows[order])
            + 1
        )
        top_indices = order[ranks <= k]
        return (
            query_rows[top_indices],
            item_rows[top_indices],
            scores[top_indices],
        ), ranks[ranks <= k]


def _take_top_k(candidates: list[pa.Table], k: int) -> tuple[pa.Table, np.ndarray]:
    sort_keys = [
        ("row", "ascending"),
        ("rounded", "descending"),
        ("item_id", "ascending"),
    ]
    sorted_candidates = pa.concat_tables(candidates).combine_chunks().sort_by(sort_keys)
    query_rows = sorted_candidates["row"].to_numpy()
    ranks = np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows) + 1
    return sorted_candidates.filter(ranks <= k), ranks[ranks <= k]


def search_blocks(
    queries: pa.Table,
    adjustments: pa.Table,
    blocks: Iterable[ItemBlock],
    k: int,
    probe_mask: np.ndarray,
) -> pa.Table:
    """Run the equivalent of ``ItemBlock.search`` across multiple blocks, keeping one in memory at a time.

    ``adjustments`` contains (query_id, item_id, bonus) rows and may reference items outside the blocks.
    """
    vectors = to_matrix(queries["vector"])
    thresholds = _get_score_thresholds(queries)
    adjusted_query_rows = find_indices(adjustments["query_id"], queries["query_id"])
    adjustments, adjusted_query_rows = (
        adjustments.filter(adjusted_query_rows >= 0),
        adjusted_query_rows[adjusted_query_rows >= 0],
    )
    adjusted_item_ids = adjustments["item_id"].unique()
    bonuses = adjustments["bonus"].to_numpy()
    item_codes = find_indices(adjustments["item_id"], adjusted_item_ids)
    candidates, num_buffered = [], 0
    for block in blocks:
        adjusted_item_rows = find_indices(adjusted_item_ids, block.ids)[item_codes]
        block_adjustments = tuple(
            values[adjusted_item_rows >= 0]
            for values in (adjusted_query_rows, adjusted_item_rows, bonuses)
        )
        (query_rows, item_rows, scores), _ = block.matches(
            vectors, thresholds, block_adjustments, k, probe_mask
        )
        rounded = np.rint(scores * SCORE_SCALE)
        candidates.append(
            pa.table(
                {
                    "row": query_rows,
                    "rounded": rounded,
                    "item_id": block.ids.take(item_rows),
                    "score": scores,
                }
            )
        )
        num_buffered += len(query_rows)
        if num_buffered > k * len(queries):
            top_matches, ranks = _take_top_k(candidates, k)
            kth_matches = top_matches.filter(ranks == k)
            np.maximum.at(
                thresholds,
                kth_matches["row"].to_numpy(),
                kth_matches["score"].to_numpy() - TIE_MARGIN,
            )
            candidates, num_buffered = [top_matches], 0
    top_matches, ranks = _take_top_k(candidates, k)
    columns = [
        queries["query_id"].take(top_matches["row"]),
        ranks.astype(np.int32),
        top_matches["item_id"],
        top_matches["score"],
    ]
    return pa.table(columns, names=RESULT_COLUMNS)
