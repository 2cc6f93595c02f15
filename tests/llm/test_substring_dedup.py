import random
import re
from itertools import combinations

import pytest

from tests.llm.support import (
    assert_extra_columns_unchanged,
    replace_words,
    brute_force_components,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    make_shingles,
)
from tests.support import frame, to_records
from vitrine.llm.paragraphs import tune_bands
from vitrine.llm.prefix_filter import build_candidate_blocks
from vitrine.llm.substring_dedup import remove_repeated_passages


def reference_dedup(rows: list[tuple], min_words: int = 50) -> dict[tuple, str | None]:
    docs = sorted(
        {row for row in rows if row[1]}, key=lambda row: (row[0] is None, row[0] or 0)
    )
    masks = {doc: bytearray(len(doc[1].encode())) for doc in docs}
    seen, paragraphs = set(), []
    for doc in docs:
        data = doc[1].encode().lower()
        word_matches = list(re.finditer(rb"\S+", data))
        words = [match[0] for match in word_matches]
        for i in range(len(word_matches) - min_words + 1):
            start = word_matches[i].start()
            end = word_matches[i + min_words - 1].end()
            if (passage := tuple(words[i : i + min_words])) in seen:
                masks[doc][start:end] = b"\1" * (end - start)
            seen.add(passage)
        lines = (
            line
            for line in re.finditer(rb"[^\n]+\n?", data)
            if len(line[0].split()) >= min_words
        )
        paragraphs += [
            (doc, line.span(), set(make_shingles(line[0].decode(), 5)))
            for line in lines
        ]

    def is_near_duplicate(left: int, right: int) -> bool:
        overlap = len(paragraphs[left][2] & paragraphs[right][2])
        return 5 * overlap >= 4 * (
            len(paragraphs[left][2]) + len(paragraphs[right][2]) - overlap
        )

    for i, group in brute_force_components(
        range(len(paragraphs)), is_near_duplicate
    ).items():
        doc, (start, end), _ = paragraphs[i]
        if i != min(group):
            masks[doc][start:end] = b"\1" * (end - start)
    deduped = {
        doc: bytes(
            byte
            for byte, is_removed in zip(doc[1].encode(), masks[doc])
            if not is_removed
        ).decode()
        for doc in docs
    }
    return {row: deduped.get(row, row[1]) for row in rows}


def run_dedup(spark, rows: list[tuple], **options) -> dict[int | None, str | None]:
    expected = reference_dedup(rows)
    actual = to_records(
        remove_repeated_passages(create_corpus_df(spark, rows), **options)
    )
    assert_extra_columns_unchanged(actual)
    texts = [(row["doc_id"], row["text"]) for row in actual]
    assert sorted(texts, key=repr) == sorted(
        ((row[0], expected[row]) for row in rows), key=repr
    )
    return dict(texts)


def test_dedup_matches_brute_force(spark):
    base = generate_text("base", 90)
    quote = generate_text("quote", 50)
    lines = "\n".join(generate_text(line, 12) for line in range(8))
    rows = [
        *make_edge_case_rows(),
        (1, f"Title\n{base}\nFooter"),
        (2, f"Other\n{replace_words(base, 45)}\nFooter"),
        (3, replace_words(replace_words(base, 45), 20).upper().replace("É", "é")),
        (4, replace_words(base, 10, 30, 50, 70)),
        (10, f"{generate_text(10, 80)} {quote} {generate_text(-10, 80)}"),
        (11, f"Before {quote} after {generate_text(11, 80)}"),
        (12, f"{generate_text(12, 80)} {quote.partition(' ')[2]}"),
        (20, lines),
        (21, f"{lines}\nEnd"),
        (30, "echo " * 300),
    ]
    texts = run_dedup(spark, rows)
    assert (texts[2], texts[3], texts[21]) == ("Other\nFooter", "", "\nEnd")
    assert texts[11] == f"Before  after {generate_text(11, 80)}"
    assert all(
        texts[doc_id] == text
        for doc_id, text in rows
        if doc_id in (1, 4, 10, 12, 20, 1005)
    )


def test_oversized_buckets_with_false_positives_miss_no_duplicates(spark):
    rng = random.Random(3)
    variants = [generate_text("crowd", 64)]
    for _ in range(150):
        variants.append(
            replace_words(
                rng.choice(variants[:25]),
                *rng.sample(range(15, 49), rng.choice([1, 1, 2])),
            )
        )
    rng.shuffle(variants)
    texts = run_dedup(spark, list(enumerate(variants)), block_size=3, recall=0.99999)
    assert 5 < sum(map(bool, texts.values())) < 100


def test_prefix_filter_keeps_all_similar_pairs_and_prunes_dissimilar_pairs(spark):
    rng = random.Random(9)
    base = generate_text("template", 70)
    variants = [
        replace_words(base, *(offset + rng.randrange(12) for offset in (5, 25, 45)))
        for _ in range(400)
    ]
    texts = sorted(
        {
            *variants,
            *(
                " ".join(rng.choice([base, *variants[:9]]).split()[start:])
                for start in range(25)
            ),
        }
    )
    rows = [(0, node, node, 1, text) for node, text in enumerate(texts)]
    paragraphs = frame(
        spark,
        rows,
        "group bigint, node bigint, component bigint, load bigint, text string",
    )
    blocks = to_records(
        build_candidate_blocks(paragraphs, 5, 0.8, block_size=4).select("members.node")
    )
    candidate_pairs = {
        pair for block in blocks for pair in combinations(block["node"], 2)
    }
    shingle_sets = enumerate(set(make_shingles(text, 5)) for text in texts)
    similar_pairs = {
        (left, right)
        for (left, a), (right, b) in combinations(shingle_sets, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    }
    assert (
        len(similar_pairs) > 15
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < 3 * len(texts)
    )


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.999), (0.5, 0.99), (0.95, 0.9999)]
)
def test_lsh_bands_meet_target_recall(threshold, recall):
    bands, rows_per_band = tune_bands(threshold, recall)
    assert (
        bands * rows_per_band <= 128
        and 1 - (1 - threshold**rows_per_band) ** bands >= recall
    )
    assert (
        1 - (1 - threshold ** (rows_per_band + 1)) ** (128 // (rows_per_band + 1))
        < recall
    )
