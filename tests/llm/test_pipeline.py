from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    make_documents_df,
    assert_intact_and_get_ids,
    generate_text,
    replace_words,
)
from yardstar.llm import queries
from yardstar.llm.corpus import materialize, read_table

BENCHMARK_ITEM = generate_text("benchmark item", 30)


def write_corpus(spark, corpus_dir, rows) -> str:
    pq.write_table(
        make_documents_df(spark, rows).toArrow(), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (
            n,
            generate_text(n, 80),
            ("en", "de", None)[n % 3],
            ("src0", "src1", "src3", None)[n % 4],
        )
        for n in range(240)
    ]
    rows += [
        (1_000, None),
        (1_001, "too short"),
        (1_002, generate_text("junk", 80).replace(" ", "### ")),
    ]
    rows += [rows[0], (2_000, rows[1][1]), (2_001, replace_words(rows[2][1], [40]))]
    rows += [
        (3_000, f"{generate_text('leak', 60)} {BENCHMARK_ITEM}"),
        (None, generate_text("no id", 80)),
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows)

    docs = read_table(spark, corpus_dir, "documents")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        ids_by_stage[name] = assert_intact_and_get_ids(docs)
    assert ids_by_stage["quality_rules"] == [0, *range(240), 2_000, 2_001, 3_000]
    assert ids_by_stage["near_dedup"] == [*range(240), 3_000]
    assert ids_by_stage["decontamination"] == list(range(240))
    assert (
        192
        <= len(ids_by_stage["mixing"])
        == len(set(ids_by_stage["mixing"]))
        <= 192 + 12
    )
    assert (
        ids_by_stage["sharding"] == ids_by_stage["mixing"]
        and docs.select("shard").distinct().count() == 8
    )


def test_drops_near_duplicate_with_every_fifth_word_changed(spark, tmp_path):
    original = generate_text("original", 100)
    rows = [
        (1, original),
        (2, replace_words(original, range(2, 100, 5))),
        (3, generate_text("another", 100)),
    ]
    assert assert_intact_and_get_ids(
        corpus_pipeline.deduplicate(
            spark, make_documents_df(spark, rows), str(tmp_path)
        )
    ) == [1, 3]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    corpus_dir = write_corpus(
        spark, tmp_path, [(n, generate_text(n, 5)) for n in range(30)]
    )
    calls = []
    workspace = str(tmp_path / "workspace")
    sharding_stage = corpus_pipeline.STAGES[-1]

    def keep_even_ids(spark, docs, sf_dir):
        calls.append("even")
        return docs.where("doc_id % 2 = 0")

    def fail_after_partial_write(spark, docs, sf_dir, output):
        docs.limit(1).write.parquet(output)
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", keep_even_ids), (sharding_stage[0], fail_after_partial_write)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus_dir, workspace)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", keep_even_ids), sharding_stage]
    )
    shards_df, rerun_df = (
        corpus_pipeline.run(spark, corpus_dir, workspace) for _ in range(2)
    )
    assert calls == ["even"] and assert_intact_and_get_ids(shards_df) == list(
        range(0, 30, 2)
    )
    assert sorted(rerun_df.inputFiles()) == sorted(shards_df.inputFiles())
    assert all(
        workspace in file and "/shard=" in file for file in shards_df.inputFiles()
    )

    (tmp_path / "other").mkdir()
    with pytest.raises(ValueError, match="holds results for"):
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path / "other", []), workspace
        )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.repeated_passages,
        queries.redacted_token_counts,
        queries.token_file_manifest,
        queries.personal_data_spans,
    ],
)
def test_empty_corpus_returns_empty_result(spark, tmp_path, query):
    result_df = query(spark, write_corpus(spark, tmp_path, []))
    assert result_df.columns[0] == "doc_id" and result_df.collect() == []
