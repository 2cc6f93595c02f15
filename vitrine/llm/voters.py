"""Lexicon and regex labeling functions: cheap, noisy rules that label a text as toxic or clean, or abstain."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitrine.functions.matrices import find_indices
from vitrine.llm.texts import (
    TextBuffer,
    counts_to_offsets,
    counts_to_run_ids,
    find_run_starts,
    to_binary_array,
)

# Prefix lengths used for stemming. A term is either a whole word or a prefix of a longer word, such as "idio*".
STEM_LENGTHS = (4, 5, 6, 7)

_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


class LabelingFunction(NamedTuple):
    """A rule that votes if a text has at least ``min_hits`` occurrences of ``terms`` or matches the RE2 ``pattern``."""

    name: str
    terms: Sequence[str] = ()
    min_hits: int = 1
    pattern: str | None = None
    says_toxic: bool = True


# Abusive and polite English words and phrases. Rules for other languages come from labeled data or the caller.
SEED_LABELING_FUNCTIONS = (
    LabelingFunction(
        "name_calling",
        "idiot idiots moron morons imbecile cretin dimwit jerk loser losers clown scum".split(),
    ),
    LabelingFunction(
        "contempt",
        "stupid dumb pathetic worthless useless disgusting repulsive vile trash filth".split(),
    ),
    LabelingFunction(
        "profanity",
        "fuck fuck* shit shit* bullshit asshole assholes bitch bitches bastard bastards".split(),
    ),
    LabelingFunction(
        "dehumanising", "vermin subhuman parasites savages degenerates".split()
    ),
    LabelingFunction(
        "courtesy",
        "please thanks thank appreciate grateful sincerely regards".split(),
        says_toxic=False,
    ),
    LabelingFunction(
        "direct_attack",
        pattern=r"(?i)\byou(?:'re| are)? (?:such |so |just )?(?:an? )?(?:idiot|moron|fool|stupid)",
    ),
    LabelingFunction(
        "dismissal", pattern=r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you)\b"
    ),
    LabelingFunction(
        "threat",
        pattern=r"(?i)\b(?:(?:will|'ll|gonna) (?:kill|hurt|beat) you|kill yourself|hope you die)\b",
    ),
    LabelingFunction(
        "masked_profanity", pattern=r"(?i)\b(?:f\*+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole)"
    ),
)


class Terms:
    """A batch of texts tokenized into lowercase alphanumeric words and their prefix stems."""

    def __init__(self, texts: pa.Array):
        buffer = TextBuffer.of(
            pc.utf8_lower(
                pc.replace_substring_regex(texts, _NON_ASCII_SYMBOL_PATTERN, " ")
            )
        )
        is_word_byte = (
            (buffer.data - ord("a") < 26)
            | (buffer.data - ord("0") < 10)
            | (buffer.data > 127)
        )
        words = buffer.words(is_word_byte)
        encoded_words = to_binary_array(
            buffer.data[is_word_byte], counts_to_offsets(words.ends - words.starts)
        ).dictionary_encode()
        self.word_counts = np.diff(words.offsets)
        self._text = counts_to_run_ids(self.word_counts)
        self._word = encoded_words.indices.to_numpy()
        self._words = encoded_words.dictionary.cast(pa.string())

    def _spellings(self) -> Iterator[pa.Array]:
        """Yield the distinct words, then their stems at each stem length (null where a word is too short)."""
        yield self._words
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self._words, 0, length), "*", ""
            )
            yield pc.if_else(
                pc.greater(pc.utf8_length(self._words), length), stems, None
            )

    def _sightings(self, term_ids: np.ndarray) -> np.ndarray:
        """Pack each occurrence of a known term into one integer: text ID in the high 32 bits, term ID in the low 32."""
        positions = np.flatnonzero((term_ids >= 0)[self._word])
        return self._text[positions] << 32 | term_ids[self._word[positions]]

    @staticmethod
    def _tally(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        occurrences = np.sort(occurrences)
        run_starts = find_run_starts(occurrences)
        return (
            occurrences[run_starts] >> 32,
            occurrences[run_starts] & 0xFFFFFFFF,
            np.diff(run_starts, append=len(occurrences)),
        )

    def find(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text IDs, term IDs, counts) for a ``vocabulary`` of distinct terms, sorted by text ID."""
        return self._tally(
            np.concatenate(
                [
                    self._sightings(find_indices(word_forms, vocabulary))
                    for word_forms in self._spellings()
                ]
            )
        )

    def all(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield (distinct terms, text IDs, term IDs) for whole words, then for each stem length."""
        for word_forms in self._spellings():
            terms = word_forms.dictionary_encode()
            text_ids, term_ids, _ = self._tally(
                self._sightings(terms.indices.fill_null(-1).to_numpy())
            )
            yield terms.dictionary, text_ids, term_ids


def apply_labeling_functions(
    texts: pa.Array, labeling_functions: Sequence[LabelingFunction]
) -> np.ndarray:
    """Return a boolean vote matrix with one row per text and one column per labeling function."""
    lexicons = [pa.array(lf.terms, pa.string()) for lf in labeling_functions]
    vocabulary = pa.concat_arrays([pa.array([], pa.string()), *lexicons]).unique()
    text_ids, term_ids, counts = Terms(texts).find(vocabulary)
    votes = np.zeros((len(texts), len(labeling_functions)), bool)
    for i, (lf, lexicon) in enumerate(zip(labeling_functions, lexicons)):
        in_lexicon = find_indices(vocabulary, lexicon) >= 0
        votes[:, i] = (
            np.bincount(text_ids, counts * in_lexicon[term_ids], len(texts))
            >= lf.min_hits
        )
        if lf.pattern:
            votes[:, i] |= np.asarray(
                pc.match_substring_regex(texts, lf.pattern).fill_null(False)
            )
    return votes
