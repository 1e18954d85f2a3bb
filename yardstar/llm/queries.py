"""Queries that run each operator on a corpus folder and return results that can be audited without the raw text.

The folder contains `documents.parquet` (doc_id, text, lang, source) and `benchmark.parquet` (item_id,
text). Jobs that write files use shared scratch space unless `output` is set. Tokenizer
files are loaded from `tokenizer_dir`, which defaults to $TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, expr, sha2, transform

from yardstar.llm import chat
from yardstar.llm.corpus import materialize, read_table
from yardstar.llm.decontamination import contamination_report
from yardstar.llm.mixing import Mixture, select_mixture
from yardstar.llm.personal_data import find_personal_data, build_redaction_edits
from yardstar.llm.personal_data_kinds import BASE_PII_KINDS
from yardstar.llm.quality import evaluate_quality
from yardstar.llm.repeats import remove_repeats
from yardstar.llm.sharding import write_shards
from yardstar.llm.token_counts import apply_edits, index_tokens
from yardstar.llm.token_files import read_token_files, write_token_files
from yardstar.session import create_temp_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# Upsamples curated sources and lower-resource languages relative to their share of the corpus.
TRAINING_MIXTURE = Mixture(
    domains={
        "src1": "reference",
        "src2": "reference",
        "src3": "books",
        "src4": "books",
        "src5": "books",
    },
    domain_weights={"web": 6, "books": 2, "reference": 2},
    lang_weights={"en": 5, "de": 2, "fr": 2, "es": 2},
    source_weights={"src0": 4},
    max_epochs=3,
)


def shard_manifest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Shuffle the corpus into eight shards and return a manifest with each stored text's size and checksum."""
    sharded_docs = write_shards(
        read_table(spark, folder, "documents"), output or make_scratch_path(spark)
    )
    return sharded_docs.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates 50 or more bytes of an earlier one, and hash the remaining text."""
    return remove_repeats(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def redacted_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count before and after PII redaction."""
    tokenizer_path = _get_tokenizer_path(tokenizer_dir, COUNTING_TOKENIZER)
    token_index = index_tokens(read_table(spark, folder, "documents"), tokenizer_path)
    token_index = materialize(
        token_index.withColumn("edits", build_redaction_edits(col("text")))
    )
    return apply_edits(token_index, col("edits"), tokenizer_path).selectExpr(
        "doc_id",
        "n_tokens_before AS n_tokens",
        "n_edits",
        "n_tokens AS n_tokens_redacted",
        "reencoded_chars",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, even with a quarter of its words changed."""
    return contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def token_file_manifest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset and checksum."""
    output = output or make_scratch_path(spark)
    tokenizer_path = _get_tokenizer_path(tokenizer_dir, TRAINING_TOKENIZER)
    write_token_files(
        read_table(spark, folder, "documents"), output, tokenizer_path, EOS_TOKEN_ID
    )
    return read_token_files(spark, output).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse the output and hash the turns and the text covered by the loss spans."""
    parsed = chat.format_conversations(turns).withColumns(
        {
            "turns": chat.parse_turns(col("text")),
            "learnt": chat.extract_loss_text(col("text"), col("loss_spans")),
        }
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, it -> concat(it.role, '\n', it.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(learnt)) AS loss_chars",
        "sha2(learnt, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
        "valid",
        "complete",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base check and its language and source thresholds."""
    return evaluate_quality(read_table(spark, folder, "documents"))


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the corpus using `TRAINING_MIXTURE`, returning one row per sampled document and epoch."""
    return select_mixture(read_table(spark, folder, "documents"), TRAINING_MIXTURE)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-kind counts and a hash of each document's base PII spans, plus all its spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    detections = find_personal_data(read_table(spark, folder, "documents"))
    base_spans = F.filter("spans", lambda span: span["base"])
    count_exprs = (
        f"bigint(size(filter(spans, it -> it.base AND it.kind = '{name}'))) n_{name}"
        for name, *_ in BASE_PII_KINDS
    )
    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(expr, count_exprs),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def make_scratch_path(spark: SparkSession) -> str:
    """Return a temporary path for files that are needed only until the application ends."""
    return f"{create_temp_folder(spark, 'output')}/files"


def _get_tokenizer_path(folder: str | None, filename: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
