"""Small test corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "variant",
    "start",
    "end",
    "bucket",
    "draw",
    "key",
    "size",
    "copies",
    "count",
    "component",
    "a.b",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def make_shingles(text: str | None, width: int) -> list[str]:
    words = split_words(lowered(text))
    return [
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    ]


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic random words. Texts from different seeds share no long word sequence."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Return the text with the words at the given positions replaced."""
    replacement = f"new{positions}".replace(" ", "")
    return " ".join(
        replacement if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and duplicate IDs."""
    return [
        (-5, None),
        (1001, ""),
        (1002, " \t\r\n\x0b\x0c"),
        (1003, "One"),
        (1004, "ÉÉ x \x00 ▁ 汉字 \U0001f9ec\x1c"),
        (1005, generate_text("long", 60_000)),
        (1006, "x" * 3000 + " " * 3000 + "ab" * 2000),
        (1007, generate_text("twice", 70)),
        (1007, generate_text("twice", 70)),
        (1007, generate_text("same id", 70)),
        (None, generate_text("no id", 70)),
        (None, generate_text("twice", 70)),
        (None, None),
        ((1 << 63) - 1, generate_text("last id", 70)),
    ]


def create_corpus_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame from the rows, adding each of ``CONFLICTING_COLUMNS`` with its name as its value."""
    return (
        frame(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def assert_extra_columns_unchanged(rows: Iterable[dict]) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def brute_force_components(
    nodes: Sequence[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to the set of nodes in its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
