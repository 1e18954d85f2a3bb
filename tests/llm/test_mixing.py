from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import expr

from tests.llm.support import (
    make_documents_df,
    assert_intact_and_get_ids,
    generate_text,
)
from tests.support import collect_sorted_tuples
from yardstar.llm.mixing import (
    Mixture,
    allocate_leaf_budgets,
    mix_documents,
    select_mixture,
)

LEAVES = [
    ("web", "en", "a", 1_000),
    ("web", "en", "b", 50),
    ("web", "fr", "c", 1_000),
    ("books", "en", "d", 9_000),
]


@pytest.mark.parametrize(
    ("mixture", "expected"),
    [
        # The shortfall of source b is reallocated entirely to its sibling a.
        (Mixture(tokens=1_600), {"a": 350, "b": 50, "c": 400, "d": 800}),
        # English web text is exhausted, so its shortfall is reallocated to French web text before books.
        (
            Mixture(tokens=3_200, lang_weights={"en": 3}),
            {"a": 1_000, "b": 50, "c": 550, "d": 1_600},
        ),
        # A zero-weight source is excluded, so the web domain is exhausted after two epochs.
        (
            Mixture(share=1.0, source_weights={"c": 0}, max_epochs=2),
            {"a": 2_000, "b": 100, "d": 8_950},
        ),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, mixture, expected):
    leaves_df = spark.createDataFrame(
        LEAVES, "domain string, lang string, source string, supply long"
    )
    assert (
        dict(
            collect_sorted_tuples(
                allocate_leaf_budgets(leaves_df, mixture), "source", "budget"
            )
        )
        == expected
    )


def test_each_leaf_selects_full_epochs_then_seeded_partial_epoch(at_scale):
    token_counts = {doc_id: 1 + doc_id % 7 for doc_id in range(330)}
    sources = {doc_id: "big" if doc_id < 300 else "small" for doc_id in token_counts}
    docs = make_documents_df(
        at_scale,
        [
            (doc_id, generate_text(doc_id, num_tokens), "en", sources[doc_id])
            for doc_id, num_tokens in token_counts.items()
        ],
    )
    mixture = Mixture(tokens=600, max_epochs=4, seed=5)

    expected = []
    sort_keys_by_epoch = {
        epoch: dict(
            collect_sorted_tuples(
                docs.select("doc_id", expr(f"xxhash64(5, {epoch}L, doc_id)"))
            )
        )
        for epoch in range(3)
    }
    for source in ("big", "small"):
        source_doc_ids, selected_tokens = [
            doc_id for doc_id in token_counts if sources[doc_id] == source
        ], 0
        for epoch, doc_id in (
            (epoch, doc_id)
            for epoch in sort_keys_by_epoch
            for doc_id in sorted(source_doc_ids, key=sort_keys_by_epoch[epoch].get)
        ):
            if selected_tokens < 300:
                expected.append((doc_id, epoch))
                selected_tokens += token_counts[doc_id]
    assert Counter(epoch for _, epoch in expected)[1] == 30
    assert collect_sorted_tuples(
        select_mixture(docs.repartition(4), mixture), "doc_id", "epoch"
    ) == sorted(expected)


def test_handles_edge_case_rows_and_budget_exceeding_corpus(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (2, None),
        (3, " "),
        (4, generate_text(4, 200_000)),
        (None, "x"),
    ]
    mixed_df = mix_documents(
        make_documents_df(spark, rows), Mixture(share=9.0, max_epochs=2)
    )
    assert assert_intact_and_get_ids(mixed_df) == [1, 1, 4, 4]
