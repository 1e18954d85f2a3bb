"""Quality rules with adaptive thresholds per language and source.

Text statistics are computed once per document. Each signal's quartiles come from mergeable sketches
(Greenwald-Khanna, via `percentile_approx`) that are aggregated map-side, so large sources do not skew the
shuffle. A document fails a rule if its signal is outside Tukey's outer fences for its language and source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    greatest,
    grouping_id,
    least,
    lit,
    percentile_approx,
    regexp_count,
    regexp_extract_all,
    split,
    when,
    zip_with,
)

from yardstar.llm.corpus import (
    WORD_PATTERN,
    drop_null_doc_ids,
    materialize,
    select_texts,
)
from yardstar.operators.lookup import Lookup, join_lookups

SYMBOL_PATTERN = "[#*$%&|<>]"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualitySignal(NamedTuple):
    """A ratio of text statistics that is checked for high outliers, and for low outliers if `two_sided`.

    Attributes:
        resolution: minimum interquartile range (IQR). When nearly all texts have the same value, such as
            zero symbols, the IQR is zero and any deviation would otherwise be an outlier.
    """

    name: str
    ratio: str
    resolution: float
    two_sided: bool = False


SIGNALS = (
    QualitySignal(
        "word_length", "try_divide(word_chars, n_words)", 0.4, two_sided=True
    ),
    QualitySignal("symbols", "try_divide(n_symbols, n_words)", 0.04),
    QualitySignal("capitals", "try_divide(n_capitals, word_chars)", 0.06),
    QualitySignal("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.14),
    QualitySignal("repeated_words", "try_divide(n_repeat_words, n_words)", 0.13),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the base check every text must pass, and for fitting signal thresholds on the texts that do.

    Attributes:
        fence: maximum allowed distance beyond the quartiles, as a multiple of the IQR.
        credible_documents: group size at which a group uses only its own quartiles. Below it, quartiles shrink
            linearly toward the parent's (source to language to corpus), so a few bad texts cannot set the thresholds.
        accuracy: sketch accuracy. The relative rank error is at most 1 / `accuracy`.
    """

    fewest_words: int = 50
    most_repeated_percent: int = 50
    signals: Sequence[QualitySignal] = SIGNALS
    fence: float = 3.0
    credible_documents: int = 50
    accuracy: int = 2_000


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, the `COUNT_COLUMNS`, `base_failed`, `kept` and `failed_rules` for each row of `docs`.

    `docs` must also have `lang` and `source`; nulls in these form their own group. Empty texts fail the
    base check. Thresholds are inclusive. Duplicate rows all count toward the quartiles.
    """
    stats = materialize(
        compute_text_stats(select_texts(docs, "lang", "source"))
    ).selectExpr(
        "*",
        "struct(lang) AS language",
        "struct(lang, source) AS origin",
        f"n_words < {rules.fewest_words} OR 100 * n_repeat_words > {rules.most_repeated_percent} * n_words base_failed",
        *(f"{signal.ratio} AS {signal.name}" for signal in rules.signals),
    )
    thresholds = materialize(
        _compute_outlier_thresholds(stats.where("NOT base_failed"), rules)
    )
    failures = (
        when(~col(name).between(col(f"{name}_low"), col(f"{name}_high")), name)
        for name, *_ in rules.signals
    )
    with_thresholds = join_lookups(
        stats, Lookup(thresholds, ["origin"]), spread_by=["doc_id"]
    )
    return with_thresholds.withColumn(
        "failed_rules", array_compact(array(*failures))
    ).selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "NOT base_failed AND size(failed_rules) = 0 AS kept",
        "failed_rules",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, with all their columns."""
    rejected = materialize(
        evaluate_quality(docs, rules).where("NOT kept").select("doc_id")
    )
    return drop_null_doc_ids(docs).join(
        rejected, docs["doc_id"] == rejected["doc_id"], "left_anti"
    )


def compute_text_stats(texts: DataFrame) -> DataFrame:
    """Replace `text` with its statistics. Words are split on ASCII whitespace, and lines on line feeds.

    `n_lines` counts lines containing a word, and `n_dup_lines` those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by any repeated word trigram, including its first occurrence.
    """
    other_columns = [name for name in texts.columns if name != "text"]
    tokenized = texts.select(
        *other_columns,
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count("text", lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_count("text", lit(r"\p{Lu}")).alias("n_capitals"),
    )
    # Each array is used more than once by the next step, which keeps Spark from inlining it into a lambda.
    trigrams = """transform(slice(words, 1, greatest(size(words) - 2, 0)),
        (word, at) -> concat_ws(' ', word, words[at + 1], words[at + 2]))"""
    sorted_trigrams = """if(size(array_distinct(windows)) = size(windows), array(),
        sort_array(transform(windows, (content, at) -> named_struct('content', content, 'at', at))))"""
    repeat_starts = """filter(ordered,
        (this, rank) -> this.content IN (get(ordered, rank - 1).content, get(ordered, rank + 1).content)).at"""
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "n_symbols",
        "n_capitals": "n_capitals",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"size(array_distinct(flatten(transform({repeat_starts}, at -> array(at, at + 1, at + 2)))))",
    }
    return (
        tokenized.withColumn("windows", F.expr(trigrams))
        .withColumn("ordered", F.expr(sorted_trigrams))
        .selectExpr(
            *other_columns,
            *(f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()),
        )
    )


def _compute_outlier_thresholds(
    valid_stats: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute the lower and upper threshold of each signal per `origin` (language and source)."""
    signal_names = [signal.name for signal in rules.signals]
    sketches = (
        percentile_approx(name, [0.25, 0.75], rules.accuracy) for name in signal_names
    )
    groups = materialize(
        valid_stats.rollup("language", "origin").agg(
            grouping_id().alias("rolled_up"),
            count("*").alias("size"),
            concat(*sketches).alias("quartiles"),
        )
    )
    weight = least(col("size") / rules.credible_documents, lit(1.0))

    def shrink_toward(parent_quartiles: Column) -> Column:
        return zip_with(
            "quartiles",
            parent_quartiles,
            lambda observed, prior: prior + weight * (observed - prior),
        )

    corpus = groups.where("rolled_up = 3").first()
    languages = groups.where("rolled_up = 1").select(
        "language",
        shrink_toward(
            lit(corpus.quartiles if corpus else None).cast("array<double>")
        ).alias("wider"),
    )
    sources = join_lookups(
        groups.where("rolled_up = 0"),
        Lookup(languages, ["language"]),
        spread_by=["origin"],
    )
    smoothed = sources.withColumn("quartiles", shrink_toward(col("wider")))
    bounds = (
        bound
        for index, signal in enumerate(rules.signals)
        for bound in _compute_signal_bounds(signal, index, rules.fence)
    )
    return smoothed.select("origin", *bounds)


def _compute_signal_bounds(
    signal: QualitySignal, index: int, iqr_multiplier: float
) -> tuple[Column, Column]:
    q1 = col("quartiles")[2 * index]
    q3 = col("quartiles")[2 * index + 1]
    margin = iqr_multiplier * greatest(q3 - q1, lit(signal.resolution))
    lower_bound = q1 - margin if signal.two_sided else lit(float("-inf"))
    return lower_bound.alias(f"{signal.name}_low"), (q3 + margin).alias(
        f"{signal.name}_high"
    )
