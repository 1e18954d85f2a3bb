"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va".split()
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = "block bucket budget epoch index kept key label n_tokens n_words record size words a.b".split()
SCHEMA = pa.schema(
    {"doc_id": pa.int64()}
    | dict.fromkeys(["text", "lang", "source", *CONFLICTING_COLUMNS], pa.string())
)


def generate_words(seed: object, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def replace_words(text: str, positions: Iterable[int], seed: object = "other") -> str:
    words = text.split()
    for position in positions:
        words[position] = f"{generate_words((seed, position), 1)[0]}x"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) tuples. Each of `CONFLICTING_COLUMNS` holds its own name."""
    records = [
        dict(zip(SCHEMA.names, [*(*row, "en", "web")[:4], *CONFLICTING_COLUMNS]))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def assert_intact_and_get_ids(filtered_df: DataFrame) -> list[int]:
    """Assert that a filter preserved the pass-through columns and return the remaining document ids, sorted."""
    assert filtered_df.columns[: len(SCHEMA)] == SCHEMA.names
    rows = filtered_df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return sorted(row["doc_id"] for row in rows)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
