"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are word counts. Each source gets a target size proportional to its weight, which determines
its sampling rate. A document is emitted ``floor(rate)`` times, plus once more with probability equal
to the rate's fractional part. Sampling uses a seeded hash, so reruns and task retries are
deterministic.

A few very long documents can push a sample far from its target, so several seeds are evaluated on
document sizes alone and each source uses the closest one. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    create_map,
    floor,
    get,
    inline,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.llm.expressions import hash_fraction, words
from tillwatch.llm.prefix_sums import with_prefix_sums
from tillwatch.operators.joins import lookup_join
from tillwatch.runtime.scratch import materialise

# Adds a non-negative ``weight`` to a table with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted and null sources default to ``others``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = create_map(*map(lit, chain(*weights.items()))).cast(
            "map<string, double>"
        )
        return sources.withColumn(
            "weight", coalesce(weight_map[col("source")], lit(others))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources, in code-point order with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", isnull("source"))
        ranked = with_prefix_sums(flagged, ["is_null", "source"], {"sources": lit(1)})
        weight_index = (col("sources_before") % len(weights)).cast("int")
        weight = get(array(*[lit(float(weight)) for weight in weights]), weight_index)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a weighted mix of sources.

    A null text has size 0, and a null ``source`` is treated as a separate source. A source with no
    words or zero weight has target 0 and is excluded. Sampling depends on the seed, ``doc_id`` and
    text, so only rows with the same ``doc_id`` and text share a random draw. Ties between seeds go
    to the lowest. Empty input produces an empty mix.

    Attributes:
        budget: the size of the mix, as a fraction of the total corpus size.
        most_repeats: caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources by weight, up to their own caps.
        attempts: the number of seeds tried per source; the deviation from the target is roughly
            inversely proportional to it. Seed selection biases the sampling probability of
            documents that make up much of their source. With 1, all draws are independent.
    """

    weighting: Weighting
    budget: float = 1.0
    most_repeats: int = 3
    seed: int = 42
    attempts: int = 32

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("A mix needs at least one attempt")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row as many times as it is sampled, with all columns unchanged."""
        rows = docs.select("source", _row_hash(), struct("*").alias("row"))
        with_rates = _join_targets(rows, self._targets(_compute_document_sizes(docs)))
        return with_rates.select(
            inline(array_repeat(col("row"), _copy_count(col("seed"))))
        )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan that ``apply`` follows, without shuffling any text.

        Returns:
            For each row: ``doc_id``, ``source``, ``size``, its source's ``source_size``,
            ``target``, ``rate`` and ``seed``, and its number of ``copies``, which may be 0.
        """
        doc_sizes = _compute_document_sizes(docs)
        with_rates = _join_targets(doc_sizes, self._targets(doc_sizes))
        return with_rates.withColumn("copies", _copy_count(col("seed"))).drop(
            "identity"
        )

    def _targets(self, doc_sizes: DataFrame) -> DataFrame:
        """Return the source rates with each source's best ``seed``, evaluating all in one pass."""

        def evaluate_seed(seed: Column) -> Column:
            abs_error = F.abs(F.sum(col("size") * _copy_count(seed)) - col("target"))
            return struct(abs_error.alias("miss"), seed.alias("seed"))

        seeds = range(self.seed * self.attempts, (self.seed + 1) * self.attempts)
        best = array_min(
            array(*[evaluate_seed(lit(seed).cast("long")) for seed in seeds])
        )
        rates = self._rates(doc_sizes)
        by_source = _join_targets(doc_sizes, rates).groupBy(*rates.columns)
        return materialise(by_source.agg(best["seed"].alias("seed")), "targets")

    def _rates(self, doc_sizes: DataFrame) -> DataFrame:
        """Return ``source``, ``source_size``, ``target`` and ``rate`` from per-document sizes."""
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        sources = materialise(
            self.weighting(materialise(source_sizes, "sources")), "weights"
        )
        cap = col("source_size").cast("double") * self.most_repeats
        uncapped_target = col("weight") * self._words_per_weight(sources, cap)
        target = when(col("weight") > 0, least(cap, uncapped_target)).otherwise(0.0)
        rate = coalesce(try_divide(target, "source_size"), lit(0.0))
        return sources.select(
            "source", "source_size", target.alias("target"), rate.alias("rate")
        )

    def _words_per_weight(self, sources: DataFrame, cap: Column) -> float:
        """Compute the water-filling level, in words per unit weight, without iterating.

        Sources reach their caps in order of cap / weight. Capping a prefix of them and distributing
        the remaining budget gives a candidate level. The level rises while the prefix holds only
        sources that need capping and falls afterwards, so the maximum is the solution.
        """
        total_size, total_weight = sources.agg(
            F.sum("source_size"), F.sum("weight")
        ).first()
        if not total_weight:
            return 0.0
        weighted = sources.filter(col("weight") > 0).withColumn(
            "full_at", cap / col("weight")
        )
        amounts = {"cap": cap, "weight": col("weight")}
        cumulative = with_prefix_sums(weighted, ["full_at", "source"], amounts)
        remaining = self.budget * total_size - col("cap_before")
        return cumulative.agg(
            F.max(try_divide(remaining, total_weight - col("weight_before")))
        ).first()[0]


def _copy_count(seed: Column) -> Column:
    base_copies = floor("rate")
    has_extra_copy = hash_fraction("identity", seed) < col("rate") - base_copies
    return (base_copies + has_extra_copy.cast("int")).cast("int")


def _row_hash() -> Column:
    return xxhash64("doc_id", "text").alias("identity")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    size = F.size(words(col("text"))).cast("long").alias("size")
    return materialise(docs.select("doc_id", "source", size, _row_hash()), "sizes")


def _join_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("source")
    lookup = targets.withColumn("_source", join_key).drop("source")
    return lookup_join(df.withColumn("_source", join_key), lookup, "_source").drop(
        "_source"
    )
