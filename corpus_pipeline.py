"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Every stage
preserves its input columns, regardless of their names; the last also adds `slot` and `shard`. The
first stage drops rows with a null id or null or empty text, and the second drops duplicate rows.
A null language or source is treated as a separate group. Empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from yardstar.llm.corpus import read_table, write_parquet, write_if_absent
from yardstar.llm.decontamination import drop_contaminated
from yardstar.llm.mixing import mix_documents
from yardstar.llm.near_duplicates import drop_near_duplicates
from yardstar.llm.quality import drop_low_quality
from yardstar.llm.queries import TRAINING_MIXTURE, make_scratch_path
from yardstar.llm.sharding import write_shards

# Upsampling would reintroduce duplicates, so approximate the target weights by downsampling only.
SINGLE_EPOCH_MIXTURE = replace(TRAINING_MIXTURE, max_epochs=1, share=0.8)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens, matching the target weights as closely as the sources allow."""
    return mix_documents(docs, SINGLE_EPOCH_MIXTURE)


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Shuffle the documents and write eight equal-length shards to `output` (default: a scratch path)."""
    return write_shards(docs, output or make_scratch_path(spark))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, workspace: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`. Each stage reads the previous stage's Parquet output.

    With a `workspace`, each stage's output, including the shards, is persisted to `workspace`/<stage>,
    and an interrupted run resumes after the last completed stage. Use a new workspace when the input
    documents change. Without one, outputs are kept only until the Spark application ends.
    """
    output_root = (workspace or make_scratch_path(spark)).rstrip("/")
    source_dir = sf_dir.rstrip("/")
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    for name, stage in filter_stages:
        docs = write_if_absent(
            spark,
            f"{output_root}/{name}",
            source_dir,
            lambda path: write_parquet(stage(spark, docs, sf_dir), path),
        )
    return write_if_absent(
        spark,
        f"{output_root}/{last_name}",
        source_dir,
        lambda path: last_stage(spark, docs, sf_dir, path),
    )
