"""SentencePiece BPE encoding and decoding, with merges vectorised across words in NumPy.

The distinct words in a batch of texts are stored in one flat symbol array. Each iteration merges the best-ranked
pair in every word (leftmost on ties) and compacts the array, until no mergeable pairs remain. The sentencepiece
library is only used to read the model file, so executors do not need it.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from vitrine.functions.matrices import to_list_array
from vitrine.llm.texts import (
    byte_sizes,
    flatten_bytes,
    counts_to_offsets,
    ranges,
    slice_by_size,
    to_binary_array,
)
from vitrine.runtime import BroadcastDataclass

DEFAULT_MODEL = "piece_bpe_32k.model"
# Words are deduplicated within a batch, so larger batches need fewer merges overall.
ENCODE_BATCH_BYTES = 1 << 20
# The vectorised path takes one iteration per merge, so words with more characters than this use a heap instead.
LONG_WORD_THRESHOLD = 128

_SPACE_MARKER = "▁"
_NUM_CODE_POINTS = 0x110000
_NO_MERGE = np.iinfo(np.int32).max
_VALIDATION_TEXT = "  Spaces  stay,\tas do ﬁ and Ａ; \U0001f9ec 12.5\r\n"


@dataclass(frozen=True)
class Vocabulary:
    """An array-backed BPE model. A symbol is a piece id, or the bitwise NOT of an out-of-vocabulary code point."""

    characters: dict[int, int]
    # Mergeable symbol pairs, encoded as left * vocab_size + right, with the rank and merged piece id of each.
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    # Per character id: whether it precedes another character, follows one, or precedes a space in any piece.
    leads: np.ndarray
    follows: np.ndarray
    leads_space: np.ndarray
    byte_ids: np.ndarray
    surfaces: list[bytes]
    opens_with_space: np.ndarray

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _symbol_of_code_point(self) -> np.ndarray:
        symbols = ~np.arange(_NUM_CODE_POINTS, dtype=np.int32)
        symbols[list(self.characters)] = list(self.characters.values())
        symbols[ord(" ")] = symbols[ord(_SPACE_MARKER)]
        return symbols

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in ``pairs``, or -1 (which has rank ``_NO_MERGE``) if it cannot be merged."""
        return self._pair_index.get_indexer(
            left.astype(np.int64) * len(self.surfaces) + right
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        prefixed = [f" {text}" if text else "" for text in texts.to_pylist()]
        text_offsets = counts_to_offsets(
            np.array([len(text) for text in prefixed], np.int64)
        )
        symbols = self._symbol_of_code_point[
            np.frombuffer("".join(prefixed).encode("utf-32-le"), "<i4")
        ]

        # Split words wherever no piece can span two adjacent characters, so each word can be merged independently.
        char_ids = np.maximum(symbols, -1)
        before_space = symbols[1:] == self.characters[ord(_SPACE_MARKER)]
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            ~(self.leads[char_ids[:-1]] & self.follows[char_ids[1:]])
            | before_space & ~self.leads_space[char_ids[:-1]]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = to_binary_array(symbols, 4 * word_offsets).dictionary_encode()
        distinct_word_bytes, byte_offsets = flatten_bytes(words.dictionary)
        encoded = self._encode_words(
            distinct_word_bytes.view(np.int32), byte_offsets // 4
        ).take(words.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return pa.ListArray.from_arrays(token_offsets, encoded.values)

    def _encode_words(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        lengths = np.diff(offsets)
        can_batch = (lengths <= LONG_WORD_THRESHOLD) & (symbols[offsets[:-1]] >= 0)
        parts = [(np.zeros(0, np.int64), symbols[:0], lengths[:0])]
        parts += self._merge_together(
            np.flatnonzero(can_batch),
            symbols[np.repeat(can_batch, lengths)],
            lengths[can_batch],
        )
        for word_idx in np.flatnonzero(~can_batch):
            word = symbols[offsets[word_idx] : offsets[word_idx + 1]].tolist()
            ids = (
                self.byte_ids[list(chr(~word[0]).encode())]
                if word[0] < 0
                else self._merge_by_heap(word)
            )
            parts.append(([word_idx], ids, [len(ids)]))
        word_indices, ids, counts = map(np.concatenate, zip(*parts))
        return to_list_array(ids.astype(np.int32), counts).take(
            np.argsort(word_indices)
        )

    def _merge_together(
        self, word_indices: np.ndarray, symbols: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Apply merges to all words at once, yielding (word indices, token ids, lengths) as words finish."""
        merges = self._find(symbols, np.roll(symbols, -1))
        while len(word_indices):
            offsets = counts_to_offsets(lengths)
            merges[offsets[1:] - 1] = -1
            # Pack the position into the low bits so one minimum per word finds the leftmost best-ranked pair.
            best = np.minimum.reduceat(
                self.ranks[merges] << 32 | np.arange(len(symbols)), offsets[:-1]
            )
            done = best >> 32 == _NO_MERGE
            done_pos = ranges(offsets[:-1][done], lengths[done])
            yield word_indices[done], symbols[done_pos], lengths[done]

            merge_pos = best[~done] & 0xFFFFFFFF
            symbols[merge_pos] = self.results[merges[merge_pos]]
            merges[merge_pos] = self._find(
                symbols[merge_pos], symbols.take(merge_pos + 2, mode="clip")
            )
            merges[merge_pos - 1] = self._find(
                symbols[merge_pos - 1], symbols[merge_pos]
            )
            keep = np.ones(len(symbols), bool)
            keep[done_pos] = keep[merge_pos + 1] = False
            word_indices = word_indices[~done]
            lengths = lengths[~done] - 1
            symbols = symbols[keep]
            merges = merges[keep]

    @cached_property
    def _merge_table(self) -> dict[tuple[int, int], tuple[int, int]]:
        pairs = (divmod(pair, len(self.surfaces)) for pair in self.pairs.tolist())
        return dict(zip(pairs, zip(self.ranks.tolist(), self.results.tolist())))

    def _merge_by_heap(self, symbols: list[int | None]) -> list[int]:
        """Apply BPE merges to a single long word in O(n log n) time."""
        symbols = [*symbols, None]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if merge := self._merge_table.get(pair := (symbols[left], symbols[right])):
                heapq.heappush(heap, (merge[0], left, right, pair, merge[1]))

        for left, right in pairwise(range(len(symbols))):
            push_candidate(left, right)
        while heap:
            _, left, right, pair, merged_id = heapq.heappop(heap)
            if (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = merged_id, None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return [symbol for symbol in symbols if symbol is not None]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.surfaces):
            raise ValueError(
                f"token ids must lie between 0 and {len(self.surfaces) - 1}"
            )
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        data, byte_offsets = flatten_bytes(
            pa.array(self.surfaces, pa.large_binary()).take(ids)
        )
        control_counts = np.diff(
            np.searchsorted(np.flatnonzero(np.diff(byte_offsets) == 0), offsets)
        )
        texts = []
        for (start, end), has_controls in zip(
            pairwise(offsets.tolist()), control_counts.tolist()
        ):
            piece_ids = ids[start:end]
            if has_controls:
                # Control pieces decode to nothing, but bytes on either side must not combine into one character.
                runs = groupby(
                    (self.surfaces[piece_id] for piece_id in piece_ids), bool
                )
                text = "".join(_decode_utf8(b"".join(run)) for _, run in runs)
            else:
                text = _decode_utf8(
                    data[byte_offsets[start] : byte_offsets[end]].tobytes()
                )
            first_id = next(
                (piece_id for piece_id in piece_ids if self.surfaces[piece_id]), None
            )
            texts.append(
                text[1:]
                if first_id is not None and self.opens_with_space[first_id]
                else text
            )
        return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


def read_vocabulary(model_path: str) -> Vocabulary:
    """Read a BPE model that has byte fallback, adds a leading space and leaves text otherwise unnormalised."""
    model = SentencePieceProcessor(model_file=model_path)
    vocab_size = model.get_piece_size()
    pieces = model.id_to_piece(list(range(vocab_size)))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = {
        piece: i
        for i, piece in enumerate(pieces)
        if not any(check(i) for check in special_checks)
    }
    byte_ids = np.array(
        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    if _SPACE_MARKER not in piece_ids or any(
        char not in piece_ids for piece in piece_ids for char in piece
    ):
        raise ValueError(
            f"{model_path} must hold the space and every character of its pieces as pieces"
        )

    _, piece_ranks = np.unique(
        [-model.get_score(i) for i in range(vocab_size)], return_inverse=True
    )
    splits = (
        (piece[:pos], piece[pos:], i)
        for piece, i in piece_ids.items()
        for pos in range(1, len(piece))
    )
    merges = {
        piece_ids[left] * vocab_size + piece_ids[right]: i
        for left, right, i in splits
        if {left, right} <= piece_ids.keys()
    }
    merged_ids = np.array(list(merges.values()), np.int32)
    bigrams = {pair for piece in piece_ids for pair in pairwise(piece)}

    def build_char_mask(chars: Iterator[str]) -> np.ndarray:
        return np.isin(np.arange(vocab_size + 1), [piece_ids[char] for char in chars])

    surfaces = [
        piece.replace(_SPACE_MARKER, " ") if piece in piece_ids else model.decode([i])
        for i, piece in enumerate(pieces)
    ]
    surfaces = [surface.encode() for surface in surfaces]
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    vocabulary = Vocabulary(
        characters={ord(piece): i for piece, i in piece_ids.items() if len(piece) == 1},
        pairs=np.array(list(merges), np.int64),
        ranks=np.append(piece_ranks[merged_ids], _NO_MERGE),
        results=merged_ids,
        leads=build_char_mask(left for left, _ in bigrams),
        follows=build_char_mask(right for _, right in bigrams),
        leads_space=build_char_mask(
            left for left, right in bigrams if right == _SPACE_MARKER
        ),
        byte_ids=byte_ids,
        surfaces=surfaces,
        opens_with_space=np.array(
            [piece in piece_ids and piece.startswith(_SPACE_MARKER) for piece in pieces]
        ),
    )
    if vocabulary.encode(pa.array([_VALIDATION_TEXT])).to_pylist() != [
        model.encode(_VALIDATION_TEXT)
    ]:
        raise ValueError(
            f"{model_path} is not a BPE model with byte fallback that leaves text unnormalised"
        )
    return vocabulary


class PieceTokenizer:
    """Column functions for a SentencePiece model, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        model_path = model_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL
        )
        self._vocabulary = BroadcastDataclass(spark, read_vocabulary(model_path))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without truncation or BOS/EOS tokens.

        Null and empty texts return an empty array. Invalid UTF-8 bytes are read as the replacement character.
        """
        broadcast_vocabulary = self._vocabulary

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = broadcast_vocabulary.value
            for texts in batches:
                slices = slice_by_size(byte_sizes(texts), ENCODE_BATCH_BYTES)
                yield pa.concat_arrays(
                    [vocabulary.encode(texts[row_slice]) for row_slice in slices]
                )

        return arrow_udf(encode, "array<int>")(make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null or empty arrays return an empty string; null or out-of-range ids raise."""
        broadcast_vocabulary = self._vocabulary

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(broadcast_vocabulary.value.decode, batches)

        return arrow_udf(decode, "string")(ids)
