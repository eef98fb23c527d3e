"""Detect and redact PII using weak supervision.

Patterns generate candidate spans, and regex, gazetteer and context labeling functions vote on each.
Expectation-maximisation estimates their accuracies from their agreement across the corpus, which
yields soft labels for training a span classifier. Valid e-mail addresses, IP addresses, card numbers
and phone numbers are always accepted; the classifier decides on all other kinds.

All text processing uses row-level built-in Spark functions, so texts and spans are never shuffled.
Only the counts of distinct feature patterns are collected to the driver.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exp,
    flatten,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tillwatch.llm.expressions import let, null_to_empty, prefix_scan
from tillwatch.llm.pii_kinds import (
    BASE_KINDS,
    KINDS,
    LABELING_FUNCTIONS,
    Candidate,
    PiiKind,
)
from tillwatch.llm.weak_supervision import (
    estimate_labeler_accuracies,
    fit_logistic,
    log_odds,
    compute_posteriors,
)

_CONTEXT_CHARS = 40
# Soft label for candidates with no positive votes.
_BACKGROUND = 0.02
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")

# Classifier features in addition to the votes and the kind.
_TRAITS: tuple[Callable[[Candidate], Column], ...] = (
    lambda c: length(c.text) < 12,
    lambda c: length(c.text) >= 24,
    lambda c: c.text.rlike("[ .-]"),
    lambda c: c.before.rlike(r"""[:=]\s*["']?$"""),
)


@dataclass(frozen=True)
class PiiModel:
    """A fitted span classifier.

    Attributes:
        reliabilities: the estimated accuracy of each labeling function, keyed by name.
        weights: coefficients for each labeling function's vote, each feature in ``_TRAITS``, the
            no-positive-vote indicator, and each kind.
    """

    reliabilities: dict[str, float]
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, docs: DataFrame) -> PiiModel:
        """Fit on the candidates in all texts. If there are none, all labelers get equal weight.

        Collects at most one row per combination of kind and boolean features.
        """
        candidates = docs.select(inline(_extract_candidates(null_to_empty("text"))))
        patterns = sorted(candidates.groupBy("kind_no", "features").count().collect())
        counts = np.array([row["count"] for row in patterns], float)
        num_features = len(LABELING_FUNCTIONS) + len(_TRAITS) + 1
        features = np.array([row.features for row in patterns], float).reshape(
            -1, num_features
        )
        one_hot_kinds = np.eye(len(KINDS))[[row.kind_no for row in patterns]]

        polarities = np.array([labeler.vote for labeler in LABELING_FUNCTIONS])
        votes = features[:, : len(LABELING_FUNCTIONS)] * polarities
        accuracies = estimate_labeler_accuracies(votes, counts)
        targets = np.where(
            features[:, -1] > 0, _BACKGROUND, compute_posteriors(votes, accuracies)
        )
        # The prior keeps the classifier close to the weighted vote when there are few examples.
        prior = np.zeros(num_features + len(KINDS))
        prior[: len(LABELING_FUNCTIONS)] = polarities * log_odds(accuracies)
        prior[num_features - 1] = log_odds(_BACKGROUND)
        weights = fit_logistic(
            np.hstack([features, one_hot_kinds]), targets, counts, prior
        )
        names = [labeler.name for labeler in LABELING_FUNCTIONS]
        return cls(dict(zip(names, accuracies.tolist())), tuple(weights.tolist()))

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the PII ``spans`` detected in its full text.

        A span has ``kind``, ``start`` and ``end`` (code points, end exclusive), ``is_base`` and the
        classifier's ``probability``. Spans are sorted in ``KINDS`` order, then by start. Base spans
        may overlap each other. An extended span needs a probability above 0.5 and must end after
        the other spans that start at or before it.

        A null or empty text has no spans. Duplicate rows and null ids are preserved, empty input
        produces no rows, and other columns are ignored.
        """
        kind_names = array(*[lit(kind.name) for kind in KINDS])

        def format_span(span: Column) -> Column:
            fields = [
                span[name].alias(name)
                for name in ("start", "end", "is_base", "probability")
            ]
            return struct(get(kind_names, span["kind_no"]).alias("kind"), *fields)

        spans = transform(sort_array(self._spans(null_to_empty("text"))), format_span)
        return docs.select("doc_id", spans.alias("spans"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged and use the first span's kind. Texts without spans, null texts
        and all other columns are unchanged.
        """
        text = col("text")

        def redact_text(spans: Column) -> Column:
            return when(size(spans) > 0, _replace_spans(text, spans)).otherwise(text)

        return docs.withColumn(
            "text", let(self._spans(null_to_empty(text)), redact_text)
        )

    def _spans(self, text: Column) -> Column:
        """Return the accepted candidates, sorted by start and then by descending length."""
        feature_weights = array(*map(lit, self.weights[: -len(KINDS)]))
        kind_weights = array(*map(lit, self.weights[-len(KINDS) :]))

        def score_candidate(candidate: Column) -> Column:
            terms = zip_with(
                candidate["features"], feature_weights, lambda x, w: x.cast("int") * w
            )
            logit = aggregate(
                terms, get(kind_weights, candidate["kind_no"]), lambda acc, x: acc + x
            )
            span = struct(
                *[candidate[name].alias(name) for name in ("kind_no", "start", "end")],
                (candidate["kind_no"] < len(BASE_KINDS)).alias("is_base"),
                (1 / (1 + exp(-logit))).alias("probability"),
            )
            sort_key = struct(
                candidate["start"].alias("start"),
                (-candidate["end"]).alias("shortness"),
            )
            return struct(sort_key.alias("order"), span.alias("span"))

        def drop_contained_spans(spans: Column) -> Column:
            def filter_spans(max_ends: Column) -> Column:
                return F.filter(
                    spans,
                    lambda x, i: x["is_base"]
                    | (x["end"] > _max_end_before(max_ends, i)),
                )

            return let(_running_max_end(spans), filter_spans)

        sorted_spans = sort_array(
            transform(_extract_candidates(text), score_candidate)
        )["span"]
        accepted = F.filter(
            sorted_spans, lambda span: span["is_base"] | (span["probability"] > 0.5)
        )
        return let(accepted, drop_contained_spans)


def _extract_candidates(text: Column) -> Column:
    """Return ``kind_no``, ``start``, ``end`` and ``features`` for candidates of every kind."""
    get_prefilter = operator.attrgetter("needs")
    candidate_arrays = [
        when(
            text.rlike(prefilter),
            concat(*[_find_match_spans(kind, text) for kind in kinds]),
        )
        for prefilter, kinds in groupby(sorted(KINDS, key=get_prefilter), get_prefilter)
    ]
    return flatten(array_compact(array(*candidate_arrays)))


def _find_match_spans(kind: PiiKind, text: Column) -> Column:
    """Locate matches by summing match and gap lengths, as Spark does not return their offsets."""

    def build_candidates(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_candidate(match: Column, index: Column) -> Column:
            before = right(get(gaps, index), lit(_CONTEXT_CHARS))
            after = left(get(gaps, index + 1), lit(_CONTEXT_CHARS))
            candidate = struct(
                lit(KINDS.index(kind)).alias("kind_no"),
                (get(ends, index) - length(match)).alias("start"),
                get(ends, index).alias("end"),
                _extract_features(Candidate(kind, match, before, after)).alias(
                    "features"
                ),
            )
            return when(kind.is_valid(match), candidate) if kind.is_valid else candidate

        return array_compact(transform(matches, build_candidate))

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = transform(
            matches, lambda match, i: length(get(gaps, i)) + length(match)
        )
        ends = let(lengths, lambda bound: prefix_scan(bound, operator.add))
        return let(ends, lambda bound: build_candidates(matches, gaps, bound))

    def split_and_locate(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, kind.pattern))
        return let(gaps, lambda bound: locate_matches(matches, bound))

    return let(regexp_extract_all(text, lit(kind.pattern), 0), split_and_locate)


def _extract_features(candidate: Candidate) -> Column:
    def build_feature_vector(votes: Column) -> Column:
        positive_votes = [
            votes[i] for i, labeler in enumerate(LABELING_FUNCTIONS) if labeler.vote > 0
        ]
        traits = [trait(candidate) for trait in _TRAITS]
        return concat(votes, array(*traits, ~greatest(*positive_votes)))

    return let(
        array(*[labeler.applies(candidate) for labeler in LABELING_FUNCTIONS]),
        build_feature_vector,
    )


def _running_max_end(spans: Column) -> Column:
    """Return the inclusive running maximum of the spans' end offsets."""
    return let(spans["end"], lambda ends: prefix_scan(ends, greatest))


def _max_end_before(max_ends: Column, index: Column) -> Column:
    return coalesce(get(max_ends, index - 1), lit(0))


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing the text as UTF-32 for constant-time indexing."""
    placeholders = array(*[lit(f"[{kind.name.upper()}]") for kind in KINDS])

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32, 4 * start + 1, 4 * (end - start))
            # The decoder strips a leading BOM, so prepend one to preserve any BOM in the text.
            return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = _max_end_before(max_ends, index)
            replaced = concat(
                slice_text(prev_end, span["start"]), get(placeholders, span["kind_no"])
            )
            return when(span["start"] >= prev_end, replaced)

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    utf32 = encode(text, "UTF-32")
    return let(
        utf32,
        lambda bound: let(
            _running_max_end(spans), lambda max_ends: rebuild_text(bound, max_ends)
        ),
    )
