from __future__ import annotations

from importlib.resources import files

import duckdb

from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    assert_intact_and_get_ids,
    generate_text,
    generate_words,
)
from tests.support import collect_sorted_tuples
from yardstar.llm.corpus import read_table
from yardstar.llm.quality import COUNT_COLUMNS, drop_low_quality, evaluate_quality

TEXT_COUNTS_SQL = (files("yardstar.llm") / "sql" / "text_counts.sql").read_text(
    encoding="utf-8"
)


def assert_counts_match_sql(docs, quality_df):
    connection = duckdb.connect()
    connection.register("documents", docs.select("doc_id", "text").toArrow())
    assert collect_sorted_tuples(
        quality_df, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == sorted(connection.execute(TEXT_COUNTS_SQL).fetchall())


def table(seed: object) -> str:
    return " ".join(f"{word}|" for word in generate_words(seed, 80))


def test_counts_match_sql_for_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \n\t\n \n\t\n",
        "a",
        "a b",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\r\nx\r\nx\n\n\nx",
    ]
    texts += ["😀\xa0é\vb\f<#>", generate_text(4, 200_000), "ha " * 50_000]
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        f"{generate_text(2, 25)} {generate_text(3, 50)} {generate_text(2, 25)}",
    ]
    docs = make_documents_df(spark, enumerate(texts))
    assert_counts_match_sql(docs, evaluate_quality(docs))


def test_sample_corpus_results_match_sql_and_labels(spark, sample):
    docs = read_table(spark, sample, "documents")
    quality_df = evaluate_quality(docs)
    assert_counts_match_sql(docs, quality_df)
    labels_df = read_table(spark, sample, "labels")
    label_prediction_pairs = collect_sorted_tuples(
        quality_df.where("NOT base_failed").join(labels_df, "doc_id"), "quality", "kept"
    )
    assert label_prediction_pairs.count((1, True)) >= 0.99 * sum(
        label for label, _ in label_prediction_pairs
    )
    assert (
        label_prediction_pairs.count((0, False)) > 10
        and label_prediction_pairs.count((0, True)) == 0
    )


def test_thresholds_are_computed_per_language_and_source(at_scale):
    rows = [(n, generate_text(n, 80), "en", "web") for n in range(900)]
    rows += [(1_000 + n, table(n), "en", "tables") for n in range(100)]
    rows += [
        (2_000 + n, " ".join(word * 3 for word in generate_words(n, 80)), None, None)
        for n in range(100)
    ]
    rows += [
        (-1, table("stray"), "en", "web"),
        (-2, rows[-1][1], "en", "web"),
        (-3, table("alone"), "en", "tiny"),
    ]
    results_by_doc_id = collect_by_doc_id(
        evaluate_quality(make_documents_df(at_scale, rows))
    )
    rejected = {
        doc_id: row.failed_rules
        for doc_id, row in results_by_doc_id.items()
        if not row.kept
    }
    assert rejected.keys() == {-1, -2, -3}
    assert "symbols" in rejected[-1] and rejected[-2] == ["word_length"]


def test_drop_low_quality_preserves_passing_rows(spark):
    rows = [
        (1, generate_text(1, 60)),
        (1, generate_text(1, 60)),
        (2, None),
        (3, generate_text(3, 60), None, None),
        (None, generate_text(4, 60)),
    ]
    assert assert_intact_and_get_ids(
        drop_low_quality(make_documents_df(spark, rows))
    ) == [1, 1, 3]
