"""Store the corpus as a single Huffman-coded stream of token ids, ordered by doc_id.

The output directory holds two Parquet tables, so it works on any file system Spark supports:

- `code`: each `token` id that occurs, its `count` across the corpus and its code `length`.
  The lengths define the canonical Huffman code.
- `frames`: one row per batch of consecutive documents, with their `doc_ids` and `sizes` in tokens,
  the frame's `start` offset in the stream, the encoded `bits`, and `checkpoints`, the bit offset of
  every `block` tokens. Each block can be decoded independently.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from yardstar.llm.arrays import sizes_to_offsets, to_binary_array, rebatch_by_text_size
from yardstar.llm.corpus import (
    materialize,
    distribute_package,
    select_texts,
    write_parquet,
)
from yardstar.llm.huffman import CanonicalCode, compute_code_lengths
from yardstar.llm.tokenizer import ID_TYPE, SharedTokenizer
from yardstar.operators.lookup import Lookup, join_lookups
from yardstar.operators.ordered import with_window_aggregates, sum_before

CODEBOOK_SCHEMA = "token long, count long, length int"
FRAME_HEADER_SCHEMA = (
    "start long, n_tokens long, doc_ids array<long>, sizes array<long>"
)
FRAME_SCHEMA = (
    f"{FRAME_HEADER_SCHEMA}, block long, checkpoints array<long>, bits binary"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    longest_code: int = 18,
    block_size: int = 256,
) -> None:
    """Tokenize each text, append `end_id` and write the compressed ids to the new directory `path`.

    An empty text produces only `end_id`. Duplicate rows are written consecutively. Texts are
    tokenized once, and only the per-token counts are collected to the driver.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    vocab_size = max(tokenizer.vocabulary_size, end_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1)
    raw_frames = materialize(
        _build_uncompressed_frames(select_texts(docs), tokenizer, end_id, id_type)
    )

    counts = _count_token_ids(raw_frames, vocab_size, id_type)
    code_lengths = compute_code_lengths(counts, longest_code)
    used_ids = np.flatnonzero(counts)
    codebook = pa.table(
        {
            "token": used_ids,
            "count": counts[used_ids],
            "length": code_lengths[used_ids].astype(np.int32),
        }
    )
    write_parquet(
        spark.createDataFrame(codebook, CODEBOOK_SCHEMA).coalesce(1), f"{path}/code"
    )

    def compress_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(code_lengths)
        for frame in _iter_single_row_batches(batches):
            bits, checkpoints = code.encode(
                np.frombuffer(frame["ids"][0].as_buffer(), id_type), block_size
            )
            header = {
                name: frame[name] for name in ("start", "n_tokens", "doc_ids", "sizes")
            }
            yield pa.record_batch(
                header
                | {"block": [block_size], "checkpoints": [checkpoints], "bits": [bits]}
            )

    running_totals = with_window_aggregates(
        materialize(raw_frames.select("frame", "n_tokens")),
        [],
        ["frame"],
        before=sum_before("n_tokens"),
    )
    frame_starts = Lookup(
        running_totals.selectExpr("frame", "coalesce(before, 0) AS start"), ["frame"]
    )
    write_parquet(
        join_lookups(raw_frames, frame_starts, spread_by=["frame"]).mapInArrow(
            compress_frames, FRAME_SCHEMA
        ),
        f"{path}/frames",
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: `doc_id`, stream offset `start`, `n_tokens` and `ids` as little-endian uint32."""
    code = _read_codebook(spark, path)

    def decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _iter_single_row_batches(batches):
            sizes = frame["sizes"].flatten()
            doc_offsets = sizes_to_offsets(sizes.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": frame["doc_ids"].flatten(),
                    "start": frame["start"][0].as_py() + doc_offsets[:-1],
                    "n_tokens": sizes,
                    "ids": to_binary_array(
                        _decode_frame(frame, code, 0, doc_offsets[-1]).astype(
                            ID_TYPE, copy=False
                        ),
                        doc_offsets,
                    ),
                }
            )

    return _read_frames(spark, path).mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return `position` and `token` for the stream range [`start`, `stop`), decoding only overlapping blocks."""
    code = _read_codebook(spark, path)

    def decode_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _iter_single_row_batches(batches):
            frame_start = frame["start"][0].as_py()
            low = max(start, frame_start)
            high = min(stop, frame_start + frame["n_tokens"][0].as_py())
            tokens = _decode_frame(
                frame, code, low - frame_start, high - frame_start
            ).astype(np.int64)
            yield pa.record_batch({"position": np.arange(low, high), "token": tokens})

    frames = _read_frames(spark, path).where(
        f"start < {stop} AND start + n_tokens > {start}"
    )
    return frames.mapInArrow(decode_range, "position long, token long")


def _build_uncompressed_frames(
    texts: DataFrame, tokenizer: SharedTokenizer, end_id: int, id_type: np.dtype
) -> DataFrame:
    """Tokenize texts into frames of uncompressed `ids`, with a `frame` id that increases in document order."""

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            encoded = tokenizer.encoder().encode(batch["text"])
            doc_offsets = encoded.id_bounds[encoded.first_pieces]
            ids = np.insert(encoded.ids.astype(id_type), doc_offsets[1:], end_id)
            doc_metadata = {
                "doc_ids": [batch["doc_id"].to_numpy()],
                "sizes": [np.diff(doc_offsets) + 1],
            }
            yield pa.record_batch(
                doc_metadata | {"n_tokens": [len(ids)], "ids": [ids.tobytes()]}
            )

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    frames = sorted_texts.mapInArrow(
        tokenize, "doc_ids array<long>, sizes array<long>, n_tokens long, ids binary"
    )
    return frames.withColumn("frame", monotonically_increasing_id())


def _count_token_ids(
    raw_frames: DataFrame, vocab_size: int, id_type: np.dtype
) -> np.ndarray:
    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for frame in _iter_single_row_batches(batches):
            counts += np.bincount(
                np.frombuffer(frame["ids"][0].as_buffer(), id_type),
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = raw_frames.select("ids").mapInArrow(
        count_partition_tokens, "token long, count long"
    )
    return _collect_by_token(partial_counts.groupBy("token").sum("count"), vocab_size)


def _collect_by_token(token_values: DataFrame, min_size: int = 0) -> np.ndarray:
    """Collect (token, value) rows, at most one per token, into a dense array indexed by token id."""
    tokens, values = np.array(token_values.collect(), np.int64).reshape(-1, 2).T
    dense = np.zeros(max(min_size, tokens.max(initial=0) + 1), np.int64)
    dense[tokens] = values
    return dense


def _read_codebook(spark: SparkSession, path: str) -> CanonicalCode:
    distribute_package(spark)
    return CanonicalCode(
        _collect_by_token(
            spark.read.schema(CODEBOOK_SCHEMA)
            .parquet(f"{path}/code")
            .select("token", "length")
        )
    )


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FRAME_SCHEMA).parquet(f"{path}/frames")


def _decode_frame(
    frame: pa.RecordBatch, code: CanonicalCode, start: int, stop: int
) -> np.ndarray:
    """Decode the token ids in the frame-relative range [`start`, `stop`)."""
    block_size = frame["block"][0].as_py()
    checkpoints = (
        frame["checkpoints"]
        .flatten()
        .to_numpy()[start // block_size : -(-stop // block_size)]
    )
    return code.decode(frame["bits"][0].as_py(), checkpoints, block_size)[
        start % block_size :
    ][: max(0, stop - start)]


def _iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(row_index, 1)
        for batch in batches
        for row_index in range(len(batch))
    )
