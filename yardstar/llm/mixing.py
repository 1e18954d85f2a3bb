"""Mix sources to target weights by allocating token budgets over a domain, language and source hierarchy.

Each node splits its budget among its children by weight. A child with too few tokens is capped at its
capacity, and the shortfall is redistributed to its siblings. Only the shortfall of the whole subtree goes
to the parent's siblings. Each leaf then samples its documents in seeded epochs until its budget is met.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    least,
    lit,
    regexp_count,
    struct,
)

from yardstar.llm.corpus import WORD_PATTERN, drop_null_doc_ids, materialize
from yardstar.llm.expressions import map_lookup
from yardstar.operators.lookup import Lookup, join_lookups
from yardstar.operators.ordered import with_window_aggregates, sum_before
from yardstar.operators.versions import first_per_key

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class Mixture:
    """Target data mixture. Weights are relative among siblings and default to 1; a weight of 0 excludes the node.

    Attributes:
        domains: mapping from source to domain. Unmapped sources fall back to `other_domain`.
        tokens: total token budget. Defaults to `share` times the corpus token count.
        max_epochs: maximum number of times a document can be sampled.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    other_domain: str = "web"
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def weight(self, level: str) -> Column:
        weights = dict(
            zip(LEVELS, (self.domain_weights, self.lang_weights, self.source_weights))
        )[level]
        return map_lookup(
            col(level), {name: float(weight) for name, weight in weights.items()}, 1.0
        )


def select_mixture(
    docs: DataFrame, mixture: Mixture, n_tokens: Column | None = None
) -> DataFrame:
    """Return one row per sample: `doc_id`, zero-based `epoch`, the `LEVELS`, `n_tokens` and the leaf's `budget`.

    `n_tokens` is the token count per document and defaults to the word count. Each leaf takes full
    epochs, then the shortest prefix of the next epoch that meets its budget, so it overshoots by
    less than one document. If the corpus is too small, all of it is sampled `max_epochs` times.

    A null language or source is treated as an empty string. Documents without tokens are excluded, and
    rows are deduplicated by `doc_id`. Sampling is deterministic for a given seed, regardless of partitioning.
    """
    doc_sizes = materialize(
        _get_document_sizes(
            docs,
            mixture,
            regexp_count("text", lit(WORD_PATTERN)) if n_tokens is None else n_tokens,
        )
    )
    leaves = materialize(
        doc_sizes.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("supply"))
    )
    budgets = Lookup(materialize(allocate_leaf_budgets(leaves, mixture)), LEVELS)
    with_sort_key = join_lookups(doc_sizes, budgets, spread_by=["doc_id"]).selectExpr(
        "*",
        "budget DIV supply AS whole_epochs",
        f"xxhash64({mixture.seed}, budget DIV supply, doc_id) AS lot",
    )
    with_offsets = with_window_aggregates(
        with_sort_key, LEVELS, ["lot", "doc_id"], ahead=sum_before("n_tokens")
    )
    sample_counts = with_offsets.selectExpr(
        "*", "int(whole_epochs) + int(coalesce(ahead, 0) < budget % supply) AS uses"
    )
    return sample_counts.where("uses > 0").selectExpr(
        "doc_id",
        "explode(sequence(0, uses - 1)) AS epoch",
        *LEVELS,
        "n_tokens",
        "budget",
    )


def mix_documents(
    docs: DataFrame, mixture: Mixture, n_tokens: Column | None = None
) -> DataFrame:
    """Return the sampled documents with all their columns, one row for each time a document is sampled."""
    sampled_ids = materialize(select_mixture(docs, mixture, n_tokens).select("doc_id"))
    unique_docs = first_per_key(
        docs.select("doc_id", struct("*").alias("record")),
        ["doc_id"],
        ["xxhash64(record.text)"],
    )
    return unique_docs.join(sampled_ids, "doc_id").select("record.*")


def allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each leaf's `budget` from its `LEVELS` and available tokens (`supply`), dropping zero-weight leaves."""
    total_budget = mixture.tokens
    if total_budget is None:
        total_budget = mixture.share * (leaves.agg(F.sum("supply")).first()[0] or 0)
    leaves = leaves.where(least(*map(mixture.weight, LEVELS)) > 0)

    parent_budgets = None
    for depth, level in enumerate(LEVELS):
        nodes = leaves.groupBy(*LEVELS[: depth + 1]).agg(
            F.sum("supply").alias("supply")
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice(array(*LEVELS[: depth + 1]), 1, depth),
                "weight": mixture.weight(level),
                "capacity": col("supply") * mixture.max_epochs,
            }
        )
        if parent_budgets is None:
            nodes = nodes.withColumn("to_share", lit(float(total_budget)))
        else:
            nodes = join_lookups(
                nodes, Lookup(parent_budgets, ["parent"]), spread_by=[level]
            )
        nodes = _allocate_by_water_filling(nodes, level)
        parent_budgets = nodes.select(
            array(*LEVELS[: depth + 1]).alias("parent"), col("budget").alias("to_share")
        )
    return nodes.select(
        *LEVELS, "supply", F.round("budget").cast("long").alias("budget")
    )


def _allocate_by_water_filling(nodes: DataFrame, level: str) -> DataFrame:
    """Set each node's `budget` to min(capacity, rate * weight), at the rate that allocates its parent's `to_share`.

    Siblings saturate in order of capacity / weight. Assuming that all of a node's preceding siblings are
    saturated gives a lower bound on the rate, which is exact for the first unsaturated node.
    """
    aggregates = {
        "dry_capacity": sum_before("capacity"),
        "later_weight": sum_before("weight")._replace(looks_ahead=True),
    }
    ranked = with_window_aggregates(
        nodes.selectExpr("*", "capacity / weight AS depth"),
        ["parent"],
        ["depth", level],
        **aggregates,
    )
    ranked = materialize(ranked.fillna(0, list(aggregates)))
    rates = ranked.groupBy("parent").agg(
        expr("max((to_share - dry_capacity) / (weight + later_weight)) AS rate")
    )
    with_rates = join_lookups(ranked, Lookup(rates, ["parent"]), spread_by=[level])
    return with_rates.selectExpr("*", "least(capacity, rate * weight) AS budget")


def _get_document_sizes(
    docs: DataFrame, mixture: Mixture, n_tokens: Column
) -> DataFrame:
    lang, source = (coalesce(name, lit("")) for name in ("lang", "source"))
    doc_sizes = drop_null_doc_ids(docs).select(
        "doc_id",
        map_lookup(source, mixture.domains, mixture.other_domain).alias("domain"),
        lang.alias("lang"),
        source.alias("source"),
        n_tokens.cast("long").alias("n_tokens"),
    )
    return first_per_key(doc_sizes, ["doc_id"], [*LEVELS, "n_tokens"]).where(
        "n_tokens > 0"
    )
