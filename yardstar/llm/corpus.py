"""Utilities for reading the corpus, materializing intermediate results and shipping code to executors."""

from __future__ import annotations

import io
import json
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from yardstar.session import session_options, create_temp_folder
from yardstar.sources.files import FileStore

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Rows can be megabytes wide, so the writer must check its buffer sizes early and keep row groups small.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
CODE_ARCHIVE = "yardstar-code.zip"
COMMIT_MARKER = "finished.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def drop_null_doc_ids(docs_df: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`."""
    return docs_df.where(col("doc_id").isNotNull())


def select_texts(docs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, dropping null IDs and replacing null text with an empty string."""
    text = coalesce("text", lit("")).alias("text")
    return drop_null_doc_ids(docs_df).select(
        col("doc_id").cast("long"), text, *extra_cols
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet to a new folder, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    with session_options(spark, SHUFFLE_CLEANUP_CONF):
        df.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Persist `df` in shared temporary storage until the application ends, so it survives executor loss."""
    return write_parquet(df, f"{create_temp_folder(df.sparkSession, 'corpus')}/rows")


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize`-like function backed by a new temporary folder that is deleted on exit."""
    folder = create_temp_folder(spark, "corpus")
    try:
        yield lambda df: write_parquet(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def write_if_absent(
    spark: SparkSession, folder: str, source: str, write_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Return the committed output in `folder`, calling `write_fn(path)` to create it if there is none.

    Each attempt writes to a new subfolder, and a commit marker records the successful one, so partial
    output from failed attempts is never read. Raises ValueError if the committed output was built from
    a different `source`.
    """
    store = FileStore(spark, folder)
    if not store.exists(COMMIT_MARKER):
        attempt_id = uuid.uuid4().hex
        schema = write_fn(f"{folder}/{attempt_id}").schema
        store.create_text(
            COMMIT_MARKER,
            json.dumps(
                {"source": source, "path": attempt_id, "schema": schema.jsonValue()}
            ),
        )
    commit = json.loads(store.read_text(COMMIT_MARKER))
    if commit["source"] != source:
        raise ValueError(
            f"{folder} holds results for {commit['source']}, not for {source}"
        )
    return spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
        f"{folder}/{commit['path']}"
    )


def distribute_package(spark: SparkSession) -> None:
    """Make the library importable in Python tasks, whether or not the executors have it installed."""
    sc = spark.sparkContext
    if any(name.endswith(CODE_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return  # The package was imported from an archive, which spark-submit already distributes.
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = create_temp_folder(spark, "code")
    FileStore(spark, folder).create(CODE_ARCHIVE, buffer.getvalue())
    sc.addPyFile(f"{folder}/{CODE_ARCHIVE}")
