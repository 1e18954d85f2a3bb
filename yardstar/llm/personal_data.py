"""Detect personally identifiable information (PII) using weak supervision (Ratner et al., 2017).

High-recall patterns generate candidate spans. Regex, gazetteer and context labelers vote on each one, and
expectation-maximization estimates each labeler's accuracy from their agreement across the corpus.
The resulting soft labels train a span classifier, which runs as a column expression like the labelers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    flatten,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from yardstar.llm.corpus import drop_null_doc_ids, materialize, select_texts
from yardstar.llm.expressions import excerpts, let, prefix_scan, prefix_sums
from yardstar.llm.personal_data_kinds import (
    BASE_PII_KINDS,
    NEGATIVE_CUES_PATTERN,
    NON_PII_PATTERN,
    PII_KINDS,
    PiiKind,
)
from yardstar.llm.weak_supervision import fit_classifier, fit_label_model

CONTEXT_CHARS = 40


def _matches(text: Column, pattern: str | None) -> Column:
    return text.rlike(pattern).cast("int") if pattern else lit(0)


def _has_preceding_cue(match: Column, cue_pattern: str) -> Column:
    """Return 1 if a cue word precedes the match with at most two words in between, otherwise 0."""
    return _matches(
        match["before"],
        rf"(?iu)(?<!\p{{L}}){cue_pattern}(?:\P{{L}}{{1,3}}\p{{L}}+){{0,2}}\P{{L}}{{1,5}}\z",
    )


# Labeling functions take a PII kind and a match (value, before, after), and vote +1 (PII), -1 (not PII) or 0 (abstain).
LABELERS: dict[str, Callable[[PiiKind, Column], Column]] = {
    "regex_check": lambda kind, match: (
        2 * kind.check(match["value"]).cast("int") - 1 if kind.check else lit(0)
    ),
    "regex_layout": lambda kind, match: _matches(match["value"], kind.layout),
    "gazetteer_listed": lambda kind, match: _matches(match["value"], kind.listed),
    "gazetteer_impersonal": lambda _, match: -_matches(match["value"], NON_PII_PATTERN),
    "context_cue": lambda kind, match: _has_preceding_cue(match, kind.cues),
    "context_counter_cue": lambda _, match: -_has_preceding_cue(
        match, NEGATIVE_CUES_PATTERN
    ),
    "context_embedded": lambda _, match: -_matches(
        match["after"], r"^(?:[\p{L}_]|[./][0-9])"
    ),
}
# Classifier features used in addition to the PII kind and the labeler votes.
FEATURES: dict[str, Callable[[Column], Column]] = {
    "assigned": lambda match: _matches(match["before"], r"""[:=]\x20?["']?\z"""),
    "starts_sentence": lambda match: _matches(match["before"], r"(?:^|\n|[.!?]\x20)\z"),
    "grouped": lambda match: _matches(match["value"], r"[\x20-]"),
    "monotonous": lambda match: _matches(match["value"], r"(.)\1{5}"),
}


class SpanModel(NamedTuple):
    """Fitted parameters: labeler accuracies and the classifier's weights for PII kinds and evidence."""

    accuracies: dict[str, float]
    kind_weights: list[float]
    evidence_weights: list[float]

    def probability(self, candidate: Column) -> Column:
        terms = zip_with(
            candidate["evidence"],
            lit(self.evidence_weights),
            lambda value, weight: value * weight,
        )
        logit = aggregate(
            terms,
            lit(self.kind_weights)[candidate["kind"]],
            lambda acc, term: acc + term,
        )
        return 1 / (1 + exp(-logit))


def find_personal_data(
    docs: DataFrame, threshold: float = 0.5, model: SpanModel | None = None
) -> DataFrame:
    """Return `doc_id` and the detected PII `spans` (start, end, kind, base, probability) for each row of `docs`.

    Offsets are in code points, end exclusive. Spans are sorted by start, then in `PII_KINDS` order, and
    spans of different kinds may overlap. Base spans (valid emails, IP addresses, cards and phones) are always
    kept; others need a probability above `threshold`. Empty texts have no spans. If `model` is omitted,
    one is fitted on `docs`.
    """
    candidates = materialize(find_candidate_spans(docs))
    spans = _score_and_filter_spans(
        col("candidates"), model or fit_span_model(candidates), threshold
    )
    return candidates.select("doc_id", spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame, threshold: float = 0.5, model: SpanModel | None = None
) -> DataFrame:
    """Replace each span that `find_personal_data` detects with a placeholder such as [EMAIL], keeping all columns.

    Overlapping spans are merged and use the first span's placeholder. Null texts and texts without spans
    are unchanged. Candidates are re-extracted within each partition to avoid shuffling the text.
    """
    model = model or fit_span_model(materialize(find_candidate_spans(docs)))
    text = col("text")
    spans = _score_and_filter_spans(_extract_candidates(text), model, threshold)
    redacted = let(
        spans,
        lambda detected: when(
            size(detected) > 0, _redact_spans(text, detected)
        ).otherwise(text),
    )
    return drop_null_doc_ids(docs).withColumn("text", redacted)


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return each document's `candidates`, with labeler votes and features as `evidence`. No text is included."""
    return select_texts(docs).select(
        "doc_id", _extract_candidates(col("text")).alias("candidates")
    )


def fit_span_model(candidates: DataFrame, class_prior: float = 0.35) -> SpanModel:
    """Fit a span model on all candidates. `class_prior` is the probability of PII when every labeler abstains."""
    groups = sorted(
        candidates.selectExpr("inline(candidates)")
        .groupBy("kind", "evidence")
        .count()
        .collect()
    )
    counts = np.array([row["count"] for row in groups], float)
    evidence = np.array([row.evidence for row in groups], float).reshape(
        -1, len(LABELERS) + len(FEATURES)
    )
    one_hot_kinds = np.eye(len(PII_KINDS))[[row.kind for row in groups]]

    accuracies, soft_labels = fit_label_model(
        evidence[:, : len(LABELERS)], counts, class_prior
    )
    weights = fit_classifier(
        np.hstack([one_hot_kinds, evidence, np.ones((len(counts), 1))]),
        soft_labels,
        counts,
    )
    kind_weights, evidence_weights, intercept = np.split(
        weights, [len(PII_KINDS), len(weights) - 1]
    )
    return SpanModel(
        dict(zip(LABELERS, accuracies.tolist())),
        (kind_weights + intercept).tolist(),
        evidence_weights.tolist(),
    )


def build_redaction_edits(text: Column) -> Column:
    """Build edits (start, end, replacement) that replace each base span with a placeholder such as [EMAIL]."""

    def build_edit(kind: PiiKind, match: Column) -> Column:
        placeholder = lit(f"[{kind.name.upper()}]").alias("replacement")
        edit = struct(
            match["start"].alias("start"), match["end"].alias("end"), placeholder
        )
        return when(kind.check(match["value"]), edit)

    return array_compact(_map_matches(text, BASE_PII_KINDS, build_edit))


def _extract_candidates(text: Column) -> Column:
    def build_candidate(kind: PiiKind, match: Column) -> Column:
        evidence = [
            *(labeler(kind, match) for labeler in LABELERS.values()),
            *(feature(match) for feature in FEATURES.values()),
        ]
        return struct(
            match["start"].alias("start"),
            lit(PII_KINDS.index(kind)).alias("kind"),
            match["end"].alias("end"),
            (kind.check(match["value"]) if kind.base else lit(False)).alias("base"),
            array(*evidence).alias("evidence"),
        )

    return sort_array(_map_matches(text, PII_KINDS, build_candidate))


def _score_and_filter_spans(
    candidates: Column, model: SpanModel, threshold: float
) -> Column:
    def score_candidate(candidate: Column) -> Column:
        kind_name = lit([kind.name for kind in PII_KINDS])[candidate["kind"]]
        start, end, base = (
            candidate[name].alias(name) for name in ("start", "end", "base")
        )
        return struct(
            start,
            end,
            kind_name.alias("kind"),
            base,
            model.probability(candidate).alias("probability"),
        )

    return F.filter(
        transform(candidates, score_candidate),
        lambda span: span["base"] | (span["probability"] > threshold),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(max_ends: Column) -> Column:
        """Redact the text using `max_ends`: the maximum end offset before each span, then the overall maximum."""

        def build_gap(start: Column, next_span: Column) -> Column:
            end = greatest(start, coalesce(next_span["start"], length(text)))
            return struct(start.alias("start"), end.alias("end"))

        def build_placeholder(start: Column, next_span: Column) -> Column:
            return when(
                next_span["start"] >= start,
                concat(lit("["), upper(next_span["kind"]), lit("]")),
            )

        gaps = excerpts(text, zip_with(max_ends, spans, build_gap))
        placeholders = zip_with(max_ends, spans, build_placeholder)
        return array_join(
            zip_with(
                gaps,
                placeholders,
                lambda gap, placeholder: concat_ws("", gap, placeholder),
            ),
            "",
        )

    return let(
        prefix_scan(array_prepend(spans["end"], 0), greatest), build_redacted_text
    )


def _map_matches(
    text: Column, kinds: Sequence[PiiKind], map_fn: Callable[[PiiKind, Column], Column]
) -> Column:
    """Apply `map_fn` to every match of each PII kind and return the results as a flat array."""

    def search(kind: PiiKind, flags: Column) -> Column:
        results = transform(
            _locate_matches(text, kind.pattern), lambda match: map_fn(kind, match)
        )
        return when(flags[kind.needs], results) if kind.needs else results

    char_flags = struct(
        text.rlike("[0-9]").alias("digit"), text.contains("@").alias("at")
    )
    return let(
        char_flags,
        lambda flags: flatten(
            array_compact(array(*(search(kind, flags) for kind in kinds)))
        ),
    )


def _locate_matches(text: Column, pattern: str) -> Column:
    """Return the pattern's matches with their offsets and context, or null if there are none.

    Spark does not return match offsets, so they are computed as prefix sums of the match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = prefix_sums(
            transform(values, lambda value, index: length(gaps[index]) + length(value))
        )
        return transform(
            ends,
            lambda end, index: struct(
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_if_nonempty(values: Column) -> Column:
        return when(
            size(values) > 0,
            let(split(text, pattern), lambda gaps: build_matches(values, gaps)),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_if_nonempty)
