"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document is split at pre-token boundaries into leaves of a few words, and a segment tree sums their character
and token counts. The tree is a regular column, meant to be stored alongside the text. An edit locates the affected
leaves by character offset, re-encodes only those, and updates their ancestors' sums.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, make_valid_utf8, struct

from vitrine.llm.corpus import from_keyed_corpus

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 128
# Byte-level BPE pre-tokenization: contractions, letters, digits, other symbols and whitespace.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that end a pre-token regardless of context: between non-whitespace and whitespace,
# and between a letter or digit and punctuation.
_BOUNDARY_PATTERN = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[,.;:!?/\"、。，])")
# tiktoken's regex engine overflows its stack on whitespace runs much longer than this.
_LONG_LEAF_THRESHOLD = 100_000

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_EDITS_SCHEMA = "array<struct<start: bigint, length: bigint, text: string>>"
_TREE_ARROW_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_EDIT_RESULT_ARROW_TYPE = pa.struct(
    {"text": pa.string(), "tree": _TREE_ARROW_TYPE, "reencoded": pa.int64()}
)


class _LeafEncoder:
    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._splitting = self._encoding(PRE_TOKENIZER_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "leaves", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _count(self, leaf: str) -> int:
        if len(leaf) <= _LONG_LEAF_THRESHOLD:
            return len(self._splitting.encode_ordinary(leaf))
        return sum(
            len(self._unsplit.encode_ordinary(pre_token))
            for pre_token in regex.findall(PRE_TOKENIZER_PATTERN, leaf)
        )

    def leaves(
        self, text: str, min_chars: int = LEAF_CHARS
    ) -> tuple[list[int], list[int]]:
        """Return character and token counts per leaf. Every leaf but the last has at least ``min_chars`` characters."""
        char_counts, token_counts, start = [], [], 0
        while start < len(text):
            boundary = _BOUNDARY_PATTERN.search(text, start + min_chars)
            end = boundary.start() if boundary else len(text)
            char_counts.append(end - start)
            token_counts.append(self._count(text[start:end]))
            start = end
        return char_counts, token_counts


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


@dataclass
class _SegmentTree:
    """Sums in binary heap layout: node 1 is the root, n has children 2n and 2n + 1, and leaves fill the second half."""

    chars: list[int]
    tokens: list[int]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``, clamped to the text bounds."""
        position = max(min(position, self.chars[1] - 1), 0)
        node = 1
        start = 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def _set_leaves(
        self,
        first_leaf: int,
        last_leaf: int,
        char_counts: list[int],
        token_counts: list[int],
    ) -> None:
        for sums, values in ((self.chars, char_counts), (self.tokens, token_counts)):
            if len(values) > last_leaf - first_leaf + 1:
                leaves = (
                    sums[len(sums) // 2 : first_leaf] + values + sums[last_leaf + 1 :]
                )
                sums[:] = _build_sum_tree([value for value in leaves if value])
                continue
            for node in range(first_leaf, last_leaf + 1):
                delta = (
                    values[node - first_leaf] if node - first_leaf < len(values) else 0
                ) - sums[node]
                while node:
                    sums[node] += delta
                    node //= 2

    def replace(
        self, text: str, start: int, end: int, replacement: str, encoder: _LeafEncoder
    ) -> int:
        """Update the tree for a replacement of ``text[start:end]`` and return the number of re-encoded characters."""
        # Extend by one character on each side so the character pairs at both outer boundaries are unchanged.
        (first_leaf, region_start), (last_leaf, last_start) = self._leaf_at(
            start - 1
        ), self._leaf_at(end)
        region = (
            text[region_start:start]
            + replacement
            + text[end : last_start + self.chars[last_leaf]]
        )
        chars_per_leaf = -(-len(region) // (last_leaf - first_leaf + 1))
        min_chars = (
            chars_per_leaf
            if LEAF_CHARS < chars_per_leaf <= 4 * LEAF_CHARS
            else LEAF_CHARS
        )
        self._set_leaves(first_leaf, last_leaf, *encoder.leaves(region, min_chars))
        return len(region)


def _apply_text_edits(
    text: str | None,
    stored_tree: dict | None,
    edits: list[dict | None] | None,
    encoder: _LeafEncoder,
) -> dict:
    reencoded_chars = 0
    if stored_tree is None or stored_tree["chars"][1] != len(text or ""):
        tree = _SegmentTree(*map(_build_sum_tree, encoder.leaves(text or "")))
        reencoded_chars = len(text or "")
    else:
        tree = _SegmentTree(**stored_tree)
    for edit in edits or []:
        if edit is not None and edit["start"] is not None:
            text, replacement = text or "", edit["text"] or ""
            start = min(max(edit["start"], 0), len(text))
            end = min(start + max(edit["length"] or 0, 0), len(text))
            reencoded_chars += tree.replace(text, start, end, replacement, encoder)
            text = text[:start] + replacement + text[end:]
    return {"text": text, "tree": vars(tree), "reencoded": reencoded_chars}


class TokenCounter:
    """Counts tokens using a tiktoken rank file, loaded from the ``TOKENIZER_DIR`` directory by default."""

    def __init__(self, spark: SparkSession, ranks_path: str | None = None):
        lines = (
            Path(ranks_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self._ranks = spark.sparkContext.broadcast(ranks)

    def index(self, docs: DataFrame) -> DataFrame:
        """Add ``token_tree`` and ``n_tokens``, computed from the full text. Null and empty texts have no tokens.

        Rows are processed independently, so ids may be null or duplicated. Special tokens are treated as ordinary text.
        """
        ranks = self._ranks

        def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _LeafEncoder(ranks.value)
            for texts in batches:
                yield pa.array(
                    [
                        _apply_text_edits(text, None, None, encoder)["tree"]
                        for text in texts.to_pylist()
                    ],
                    _TREE_ARROW_TYPE,
                )

        return _with_token_count(
            docs.withColumn(
                "token_tree",
                arrow_udf(build_trees, _TREE_SCHEMA)(make_valid_utf8("text")),
            )
        )

    def apply_edits(self, indexed_docs: DataFrame, edits: Column | str) -> DataFrame:
        """Update ``text``, ``token_tree`` and ``n_tokens``, and add the re-encoded character count as ``n_reencoded``.

        ``edits`` is an array of (start, length, text), each replacing a code point range in the previous edit's result.
        Ranges are clamped to the text. A null length deletes nothing, a null text inserts nothing, and an edit with a
        null start is skipped. A null document is treated as empty when edited. The tree is rebuilt if it is null or its
        character count does not match the text length.
        """
        ranks = self._ranks

        def edit_batches(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            encoder = _LeafEncoder(ranks.value)
            for columns in batches:
                rows = zip(*(column.to_pylist() for column in columns))
                yield pa.array(
                    [_apply_text_edits(*row, encoder) for row in rows],
                    _EDIT_RESULT_ARROW_TYPE,
                )

        edit_udf = arrow_udf(
            edit_batches,
            f"struct<text: string, tree: {_TREE_SCHEMA}, reencoded: bigint>",
        )
        edits = (col(edits) if isinstance(edits, str) else edits).cast(_EDITS_SCHEMA)
        edited_docs = indexed_docs.select(
            struct("*").alias("row"),
            edit_udf(make_valid_utf8("text"), "token_tree", edits).alias("edited"),
        )
        edited = col("edited")
        return _with_token_count(
            from_keyed_corpus(
                edited_docs,
                text=edited.text,
                token_tree=edited.tree,
                n_reencoded=edited.reencoded,
            )
        )


def _with_token_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_tokens", get("token_tree.tokens", 1).cast("bigint"))
