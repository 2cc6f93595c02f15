"""Mixes the sources of a corpus to target weights, with a cap on the number of epochs per source.

Everything here uses DataFrame functions, and text is never shuffled unless there are too many sources to
broadcast. Sizes are word counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
)

from vitrine.functions.draws import DEFAULT_SEED, random_key
from vitrine.llm.corpus import from_keyed_corpus
from vitrine.operators.skew import (
    BROADCAST_KEYS,
    skew_join,
    with_row_number,
    with_running_total,
)
from vitrine.runtime import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)

Weights = Mapping[str | None, float] | Sequence[float]

# Random draws have 63 bits. Dropping this many low bits divides each source into 256 bins.
_BITS_WITHIN_BIN = 55


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def _sampling_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("key")


def _find_sampling_cutoffs(seed: int) -> Column:
    return shiftrightunsigned(random_key(seed, "mix", "doc_id"), 1).alias("draw")


def _last_draws(draws: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find each source's cutoff draw, ``last``, at which its (key, draw, size) rows best fill the budget ``rest``.

    Per-bin totals identify the bin that contains the cutoff, so only that bin's rows need sorting.
    """
    size = col("size")
    running_total = col("so_far")
    remainder = col("rest")
    draws = draws.withColumn("bin", shiftright("draw", _BITS_WITHIN_BIN))
    bins = (
        draws.groupBy("key", "bin")
        .agg(F.sum(size).alias("size"))
        .join(remainders, "key")
    )
    bins = bins.withColumn(
        "rest",
        remainder - (F.sum(size).over(Window.partitionBy("key").orderBy("bin")) - size),
    )
    cutoff_bins = materialize(
        bins.filter((remainder > 0) & (remainder <= size)).select("key", "bin", "rest")
    )
    candidates = (
        skew_join(draws, cutoff_bins, ["key", "bin"])
        .groupBy("key", "rest", "draw")
        .agg(F.sum(size).alias("size"))
    )
    selected = with_running_total(candidates, ["key"], ["draw"], size, "so_far").filter(
        running_total - size / 2 < remainder
    )
    fallback_cutoffs = cutoff_bins.select("key", shiftleft("bin", _BITS_WITHIN_BIN) - 1)
    return (
        selected.select("key", "draw")
        .union(fallback_cutoffs)
        .groupBy("key")
        .agg(F.max("draw").alias("last"))
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``weight`` to each source.

    A mapping assigns weights by name, defaulting to 0. A sequence is assigned round-robin in source order, nulls last.
    """
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    source = col("key.source")
    if isinstance(weights, Mapping):
        name_matches = transform(
            array(*map(lit, weights)), lambda name: name.eqNullSafe(source)
        )
        weight_idx = array_position(name_matches, True) - 1
    else:
        sources = with_row_number(sources, [], [source.asc_nulls_last()], "place")
        weight_idx = (col("place") - 1) % len(values)
    weight = coalesce(get(lit(values), weight_idx.cast("int")), lit(0.0))
    return sources.select("key", "source_size", weight.alias("weight"))


def allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate ``budget`` across (source_size, weight) rows by capped water-filling, adding a ``target`` column.

    Sources reach their caps in order of size / weight. Capping the first j and splitting the remainder by weight
    gives a water level for each j. Capping raises the level as long as a source exceeds its cap, so the highest level
    is the feasible one. If the caps sum to less than the budget, every source with a positive weight gets its cap.
    """
    size = col("source_size")
    weight = col("weight")
    sort_cols = [size / weight, col("key")]
    running_totals = with_running_total(
        sources.filter(weight > 0), [], sort_cols, size, "sizes_so_far"
    )
    running_totals = with_running_total(
        running_totals,
        [],
        [column.desc() for column in sort_cols],
        weight,
        "weights_left",
    )
    candidate_levels = (budget - max_epochs * (col("sizes_so_far") - size)) / col(
        "weights_left"
    )
    water_level = running_totals.agg(F.max(candidate_levels)).first()[0] or 0.0
    return sources.withColumn(
        "target", least(size * float(max_epochs), weight * water_level)
    )


@dataclass(frozen=True)
class SourceMix:
    """A sampling plan that sets how many times each document appears in the mixed corpus.

    Each source is repeated for as many full epochs as fit its target. The remainder is filled with its documents in
    a seeded random order, which misses the target by at most half a document. Null is treated as a regular source.
    Sources with no words or zero weight are excluded. Rows with the same source and id, including nulls, get the
    same number of copies.
    """

    sizes: DataFrame
    sources: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Weights,
        volume: float = 1.0,
        max_epochs: float = 2,
        seed: int = DEFAULT_SEED,
    ) -> SourceMix:
        """Plan a mix of ``volume`` times the corpus word count from (doc_id, source, text) rows."""
        word_counts = docs.select("doc_id", "source", word_count("text").alias("size"))
        sizes, metrics = materialize_with_metrics(word_counts, words=F.sum("size"))
        sources = _with_weights(
            sizes.groupBy(_sampling_key()).agg(F.sum("size").alias("source_size")),
            weights,
        )
        sources = allocate_budget(sources, volume * (metrics["words"] or 0), max_epochs)
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        sources = materialize(sources.withColumn("epochs", epochs))

        remainders = sources.select(
            "key", (col("target") - col("epochs") * col("source_size")).alias("rest")
        )
        cutoffs = _last_draws(
            sizes.select(_sampling_key(), _find_sampling_cutoffs(seed), "size"),
            remainders,
        )
        sources, source_count = materialize_with_count(
            sources.join(cutoffs, "key", "left")
        )
        return cls(
            sizes,
            broadcast(sources) if source_count <= BROADCAST_KEYS else sources,
            seed,
        )

    def _with_copies(self, docs: DataFrame) -> DataFrame:
        keyed_docs = docs.select(
            _sampling_key(), _find_sampling_cutoffs(self.seed), struct("*").alias("row")
        )
        extra_copy = when(col("draw") <= col("last"), 1).otherwise(0)
        return skew_join(keyed_docs, self.sources, ["key"]).withColumn(
            "copies", col("epochs") + extra_copy
        )

    def report(self) -> DataFrame:
        """Return (doc_id, source, size, source_size, target, copies) for every row in the plan."""
        plan_cols = {name: col(name) for name in ("source_size", "target", "copies")}
        return from_keyed_corpus(self._with_copies(self.sizes), **plan_cols)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to the corpus it was built from, emitting each row once per planned copy."""
        sampled_docs = self._with_copies(docs).filter(col("copies") > 0)
        return from_keyed_corpus(
            sampled_docs.withColumn("copy", explode(sequence(lit(1), "copies")))
        )
