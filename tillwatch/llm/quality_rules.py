"""Quality rules with adaptive thresholds per language and source.

Typical word length and repetition differ between German and English, and between a forum and a
manual, so no rule has a fixed cutoff. Each metric gets a quantile sketch per language and source,
and a document fails if it is an outlier within its group. Groups that are too small fall back to
the merged sketch of their language, then to that of the corpus. Only built-in Spark functions are
used, and texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    map_from_entries,
    max_by,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.llm.expressions import (
    WORD,
    let,
    null_to_empty,
    unique_column_name,
    words,
)
from tillwatch.llm.sketches import build_sketches, merge_sketches, sketch_quantiles
from tillwatch.operators.joins import lookup_join
from tillwatch.runtime.scratch import materialise

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_KEY_COLUMNS = ("doc_id", "lang", "source")
_NON_SYMBOL_PATTERN = "[^#*$%&|<>]+"
_WINDOW_SIZE = 3
_QUANTILE_LEVELS = {"low": 0.2, "median": 0.5, "high": 0.8}


@dataclass(frozen=True)
class Rule:
    """An outlier check on a ratio of two counts: an upper bound, plus a lower one if two-sided.

    Attributes:
        least_spread: minimum spread, applied to groups with very little variation. Without it, a
            single symbol would fail a document in a group where most have none.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.part, self.whole)


RULES = (
    Rule("word_length", "word_chars", "n_words", least_spread=0.4, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", least_spread=0.025),
    Rule("repeated_lines", "n_dup_lines", "n_lines", least_spread=0.1),
    Rule("repeated_words", "n_repeat_words", "n_words", least_spread=0.09),
)


def filter_documents(docs: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Return the rows that passed ``evaluate_documents``, with all their columns.

    Each row is matched to its own result, even if its ``doc_id`` is null or shared by other texts.
    """
    key_col = unique_column_name(docs, "_row")
    passed_keys = (
        evaluations.filter("kept")
        .select(struct(*_KEY_COLUMNS, "text_hash").alias(key_col))
        .distinct()
    )
    keyed_docs = docs.withColumn(key_col, struct(*_KEY_COLUMNS, _text_hash()))
    return lookup_join(keyed_docs, passed_keys, key_col, "left_semi").drop(key_col)


def evaluate_documents(
    docs: DataFrame,
    min_words: int = 50,
    spread_multiplier: float = 4.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Compute text counts, fit thresholds, and evaluate each row against its group's thresholds.

    A document fails the base check if it has fewer than ``min_words`` words (including null and
    blank texts) or if over half of its words are repeated. These documents are excluded from
    threshold fitting. A null ``lang`` or ``source`` forms a regular group. Thresholds are
    inclusive. Duplicate rows and null ids are preserved. Empty input returns no rows. Other columns
    are ignored.

    Args:
        spread_multiplier: number of spreads between the 20th or 80th percentile and its threshold.
            The spread is that percentile's distance from the median.
        min_group_size: minimum number of documents for a group to get its own thresholds.

    Returns:
        The columns of ``compute_text_counts``, plus ``base_failed``, ``broken_rules`` (names of the
        violated rules) and ``kept``.
    """
    is_short = col("n_words") < min_words
    base_failed = is_short | (2 * col("n_repeat_words") > col("n_words"))
    text_counts = materialise(compute_text_counts(docs), "counts").withColumn(
        "base_failed", base_failed
    )
    thresholds = fit_thresholds(
        text_counts.filter(~col("base_failed")), spread_multiplier, min_group_size
    )

    # A struct join key makes the join null-safe on language and source.
    join_key = struct("lang", "source").alias("group")
    joined = lookup_join(
        text_counts.select("*", join_key),
        thresholds.select(join_key, "limits"),
        "group",
    )
    violations = array_compact(
        array(*[when(_violates_rule(rule), rule.name) for rule in RULES])
    )
    evaluations = joined.select(*text_counts.columns, violations.alias("broken_rules"))
    return evaluations.withColumn(
        "kept", ~col("base_failed") & (size("broken_rules") == 0)
    )


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``text_hash`` and these counts over each full text.

    ``n_words``: words delimited by ASCII whitespace. ``word_chars``: code points in those words.
    ``n_symbols``: characters in ``#*$%&|<>``. ``n_lines``: non-blank lines. ``n_dup_lines``:
    non-blank lines that duplicate an earlier one. ``n_repeat_words``: words in a repeated trigram.
    """
    text = null_to_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    parsed = docs.select(
        *_KEY_COLUMNS,
        _text_hash(),
        words(text).alias("words"),
        lines.alias("lines"),
        length(regexp_replace(text, _NON_SYMBOL_PATTERN, "")).alias("n_symbols"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    return parsed.select(*_KEY_COLUMNS, "text_hash", *count_cols)


def fit_thresholds(
    text_counts: DataFrame, spread_multiplier: float, min_group_size: int
) -> DataFrame:
    """Return ``lang``, ``source`` and ``limits`` (rule name to ``least`` and ``most`` bounds)."""
    metrics = [
        struct(lit(rule.name).alias("rule"), rule.value.alias("value"))
        for rule in RULES
    ]
    values = text_counts.select("lang", "source", inline(array(*metrics)))
    sketches = materialise(
        build_sketches(values, ["lang", "source", "rule"], "value"), "sketches"
    )

    scopes = [_group_key(depth) for depth in (2, 1, 0)]
    keys = ["scope", "rule"]
    merged = merge_sketches(sketches.withColumn("scope", explode(array(*scopes))), keys)
    fences = (
        sketch_quantiles(merged, keys, _QUANTILE_LEVELS)
        .filter((col("count") >= min_group_size) | (size("scope") == 0))
        .groupBy("scope")
        .agg(collect_list(struct("rule", _fences(spread_multiplier))).alias("fences"))
    )
    fences = materialise(fences, "fences")
    groups = sketches.select("lang", "source").distinct()
    candidates = lookup_join(
        groups.withColumn("scope", explode(array(*scopes))), fences, "scope"
    )
    most_specific_fences = max_by("fences", when(isnotnull("fences"), size("scope")))
    return candidates.groupBy("lang", "source").agg(
        map_from_entries(most_specific_fences).alias("limits")
    )


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _group_key(depth: int) -> Column:
    """Return the grouping key for the corpus (depth 0), language (1) or language and source (2)."""
    return F.slice(
        array(col("lang").cast("string"), col("source").cast("string")), 1, depth
    )


def _fences(multiplier: float) -> Column:
    min_spreads = create_map(
        *[lit(x) for rule in RULES for x in (rule.name, rule.least_spread)]
    )
    low, median, high = map(col, _QUANTILE_LEVELS)
    low_spread, high_spread = (
        greatest(x, min_spreads[col("rule")]) for x in (median - low, high - median)
    )
    return struct(
        (low - multiplier * low_spread).alias("least"),
        (high + multiplier * high_spread).alias("most"),
    )


def _violates_rule(rule: Rule) -> Column:
    limits = col("limits")[rule.name]
    return (rule.value > limits["most"]) | (
        (rule.value < limits["least"]) & rule.two_sided
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams, found by sorting so that duplicates are adjacent.

    Sorting hashes first is much cheaper and eliminates most n-grams. The remaining candidates are
    compared as strings.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_WINDOW_SIZE)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), 32).bitwiseOR(start)

    def resolve_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND((1 << 32) - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(_WINDOW_SIZE))
        )

    packed_keys = transform(
        sequence(lit(0), size(words) - _WINDOW_SIZE), pack_hash_and_start
    )
    candidates = _keep_duplicates(
        packed_keys, lambda packed_key: shiftright(packed_key, 32)
    )
    duplicates = _keep_duplicates(
        transform(candidates, resolve_ngram), lambda ngram: ngram["text"]
    )
    count = let(sort_array(duplicates["start"]), count_covered_words)
    return when(size(words) > _WINDOW_SIZE, count).otherwise(0)


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose key occurs more than once. The key must be their leading sort key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, i + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_duplicates)
