"""Benchmark contamination detection in training text using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes only the words that a mask selects from a short span, so it tolerates substitutions at
the skipped positions. Benchmark and corpus seeds are joined on their hashes, and each candidate match
is verified against the surrounding words. A size-capped Bloom filter prunes non-matching corpus seeds
before the join, so the benchmark can be of any size. Hot seeds from widely quoted passages are salted
to spread their verification across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from yardstar.llm.arrays import (
    GOLDEN_RATIO,
    PUNCTUATION,
    to_list_array,
    hash_words,
    rebatch_by_text_size,
)
from yardstar.llm.corpus import (
    drop_null_doc_ids,
    materialize,
    distribute_package,
    select_texts,
)
from yardstar.operators.frames import can_broadcast
from yardstar.operators.lookup import Lookup, join_lookups

# Each shift derives one Bloom filter bit index from a seed hash. The filter is capped at 32 MB.
BLOOM_SHIFTS = (36, 18, 0)
BLOOM_BITS_PER_SEED = 128
MAX_ADDRESS_BITS = 28

SEEDS_SCHEMA = "id long, seed long, place long, n_words long, context array<int>"


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria: `window` consecutive words of a benchmark item, with at most `substitutions` mismatches.

    Words are lowercased and stripped of leading and trailing punctuation before comparison. The masks
    must be lossless: for any set of substituted positions, some mask placement avoids them all. This
    guarantees no false negatives.

    Attributes:
        shortest_item: minimum item length in words. Shorter items could match by chance and are ignored.
            Items shorter than the window must match in full, with fewer substitutions (see `tolerance`).
    """

    masks: tuple[str, ...] = ("101111", "1110101", "11001101")
    window: int = 16
    substitutions: int = 4
    shortest_item: int = 8

    def __post_init__(self) -> None:
        if not (
            self._lossless(self.window, self.substitutions)
            and self._lossless(self.shortest_item, 0)
        ):
            raise ValueError("These masks would miss some overlaps")

    def tolerance(self, num_words: int) -> int:
        """Return the substitution limit, prorated to `num_words` words and capped to keep the masks lossless."""
        prorated_limit = self.substitutions * num_words // self.window
        return next(
            (
                count
                for count in range(prorated_limit, 0, -1)
                if self._lossless(num_words, count)
            ),
            0,
        )

    def _lossless(self, num_words: int, substitutions: int) -> bool:
        placements = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(num_words - len(mask) + 1)
        ]
        mismatch_patterns = (
            sum(bits)
            for bits in combinations(
                [1 << position for position in range(num_words)], substitutions
            )
        )
        return all(
            any(not placement & pattern for placement in placements)
            for pattern in mismatch_patterns
        )


def find_benchmark_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """A row for each document and benchmark item that overlap: `doc_id`, `item_id` and `first_word`.

    `benchmark` has `item_id` and `text`; items without either are ignored. `first_word` is the place
    of the first verified seed among the document's words. Words that a window would need beyond the
    document's ends count as substituted. Repeated rows on either side count once.
    """
    hits_df = find_verified_hits(docs_df, benchmark_df, seeds)
    return hits_df.groupBy("doc_id", "item_id").agg(F.min("place").alias("first_word"))


def find_verified_hits(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return `doc_id`, `item_id` and `place` (word offset in the document) for each verified seed match."""
    distribute_package(docs_df.sparkSession)
    item_seeds_df = materialize(
        _extract_seeds(
            select_texts(benchmark_df.selectExpr("item_id AS doc_id", "text")),
            seeds,
            None,
        )
    )
    item_seeds_df = item_seeds_df.where(f"n_words >= {seeds.shortest_item}")
    doc_seeds_df = _extract_seeds(
        select_texts(docs_df),
        seeds,
        docs_df.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_seeds_df)),
    )

    # A context begins `window` - 1 words before its seed. `starts` indexes its windows that fit within the item.
    window = seeds.window
    min_matches = lit(
        [
            num_words - seeds.tolerance(num_words)
            for num_words in range(seeds.window + 1)
        ]
    )
    lookup_df = item_seeds_df.withColumn(
        "width", least("n_words", lit(window)).cast("int")
    ).select(
        "seed",
        "width",
        col("id").alias("item_id"),
        col("context").alias("item_context"),
        min_matches[col("width")].alias("needed"),
        expr(
            f"sequence(greatest({window} - place, 1), {window} + least(n_words - width - place, 0)) AS starts"
        ),
    )
    overlap_condition = """exists(
        array(zip_with(context, item_context, (ours, theirs) -> ours = theirs)),
        equal -> exists(starts, start -> size(array_remove(slice(equal, int(start), width), false)) >= needed))"""
    # A shuffle join counts hot seeds first, so materialize to avoid scanning the corpus twice.
    doc_seeds_df = (
        doc_seeds_df if can_broadcast(lookup_df) else materialize(doc_seeds_df)
    )
    candidates_df = join_lookups(
        doc_seeds_df, Lookup(lookup_df, ["seed"]), spread_by=["id", "place"]
    )
    return candidates_df.where(
        f"item_id IS NOT NULL AND {overlap_condition}"
    ).selectExpr("id AS doc_id", "item_id", "place")


def contamination_report(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` (items matched) and `first_item` (lowest ID) per document row."""
    overlaps_df = find_benchmark_overlaps(docs_df, benchmark_df, seeds)
    contaminated_df = overlaps_df.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.min("item_id").alias("first_item")
    )
    report_df = (
        select_texts(docs_df)
        .join(contaminated_df, "doc_id", "left")
        .fillna({"n_items": 0})
    )
    return report_df.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "first_item"
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """The documents that overlap no benchmark item, with all their columns."""
    contaminated_df = materialize(
        find_benchmark_overlaps(docs_df, benchmark_df, seeds)
        .select("doc_id")
        .distinct()
    )
    return drop_null_doc_ids(docs_df).join(
        contaminated_df, docs_df["doc_id"] == contaminated_df["doc_id"], "left_anti"
    )


def _extract_seeds(
    texts_df: DataFrame, seeds: SpacedSeeds, bloom_filter: Broadcast | None
) -> DataFrame:
    """Extract each seed that passes the optional Bloom filter, with its word offset and context."""
    context_offsets = np.arange(1 - seeds.window, seeds.window)

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            word_hashes, doc_offsets = hash_words(batch["text"], trim=PUNCTUATION)
            for mask in seeds.masks:
                seed_hashes = _compute_masked_hashes(word_hashes, mask)
                positions = (
                    np.arange(len(seed_hashes))
                    if bloom_filter is None
                    else _probe_bloom_filter(seed_hashes, bloom_filter.value)
                )
                positions = positions[
                    positions + len(mask)
                    <= doc_offsets[np.searchsorted(doc_offsets, positions, "right")]
                ]
                for chunk in np.array_split(
                    positions, 1 + len(positions) * len(context_offsets) // (1 << 20)
                ):
                    doc_indices = np.searchsorted(doc_offsets, chunk, "right") - 1
                    starts = doc_offsets[doc_indices]
                    ends = doc_offsets[doc_indices + 1]
                    context_indices = chunk[:, None] + context_offsets
                    in_bounds = (context_indices >= starts[:, None]) & (
                        context_indices < ends[:, None]
                    )
                    contexts = (
                        word_hashes.take(context_indices, mode="clip").astype(np.int32)
                        | 1
                    ) * in_bounds
                    yield pa.record_batch(
                        {
                            "id": batch["doc_id"].take(doc_indices),
                            "seed": seed_hashes[chunk].view(np.int64),
                            "place": chunk - starts,
                            "n_words": ends - starts,
                            "context": to_list_array(
                                contexts.ravel(),
                                len(context_offsets) * np.arange(len(chunk) + 1),
                            ),
                        }
                    )

    return texts_df.mapInArrow(scan_batches, SEEDS_SCHEMA)


def _compute_masked_hashes(word_hashes: np.ndarray, mask: str) -> np.ndarray:
    seed_hashes = np.full(
        max(0, len(word_hashes) - len(mask) + 1), int(mask, 2), np.uint64
    )
    for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
        seed_hashes += word_hashes[offset : offset + len(seed_hashes)]
        seed_hashes *= GOLDEN_RATIO
    return seed_hashes


def _build_bloom_filter(item_seeds_df: DataFrame) -> np.ndarray:
    num_bits = 1 << min(
        MAX_ADDRESS_BITS,
        (BLOOM_BITS_PER_SEED * (item_seeds_df.count() + 1)).bit_length(),
    )
    bit_indices_sql = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {num_bits - 1}" for shift in BLOOM_SHIFTS
    )
    nonzero_cells = (
        item_seeds_df.selectExpr(f"explode(array({bit_indices_sql})) AS address")
        .groupBy(expr("address DIV 64 AS cell"))
        .agg(expr("bit_or(shiftleft(1L, int(address % 64))) AS content"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["content"].to_numpy()
    return bitset


def _probe_bloom_filter(seed_hashes: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    positions = np.arange(len(seed_hashes))
    for shift in BLOOM_SHIFTS:
        bit_indices = (seed_hashes >> shift).view(np.int64) & (64 * len(bitset) - 1)
        matches = np.flatnonzero(
            (bitset.take(bit_indices >> 6) >> (bit_indices & 63) & 1).astype(bool)
        )
        positions = positions[matches]
        seed_hashes = seed_hashes[matches]
    return positions
