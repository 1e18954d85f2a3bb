"""Exact substring deduplication using suffix arrays and longest previous factors.

A window is a substring of the minimum length that counts as a duplicate. The full suffix array does
not fit in one task, so it is built in buckets, with identical windows assigned to the same bucket:

1. Hash-partition documents into blocks. Each window has an anchor, a substring selected by content
   alone (a minimizer). Adjacent windows usually share an anchor and form a run.
2. Count the anchors. A window whose anchor occurs in only one document cannot be a duplicate.
3. Shuffle the remaining runs into buckets by anchor and sort their suffixes. A window is a duplicate
   if its longest previous factor, from a document with a smaller id, covers it.
4. Shuffle the match results back to their blocks and remove the duplicate spans.

Hashes only assign buckets; equality is checked on the bytes. To limit skew, windows with a hot anchor
are first deduplicated within their block, and each distinct window is bucketed by its full hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from yardstar.llm import arrays
from yardstar.llm.corpus import distribute_package, select_texts
from yardstar.llm.packets import PACKET_SCHEMA, pack, unpack
from yardstar.llm.suffixes import (
    build_uint64_windows,
    longest_previous_factors,
    get_prefixes,
    build_suffix_array,
)
from yardstar.session import get_shuffle_partitions

# Target corpus bytes per block, anchor-count partition and suffix array bucket. These bound task memory.
BLOCK_BYTES = 4 << 20
COUNTER_BYTES = 8 << 20
BUCKET_BYTES = 3 << 19
DOCUMENT_BYTES = 32
# Windows per chunk when computing minimizers, small enough for an offset within a chunk to fit in 16 bits.
STRETCH = 60_000
MAX_WINDOW_LENGTH = 500

ANCHOR_COUNT_LAYOUT = (
    "u8",
    "u4",
    "u1",
)  # anchor, run count, document count capped at two
SHARED_ANCHOR_LAYOUT = ("u8", "?")  # anchor, hot flag
MATCH_RESULT_LAYOUT = (
    "i4",
    "u1",
    "i4",
)  # first window, window count, REPEAT_MARKER or window to copy the result from
REPEAT_MARKER = -1

RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, min_length: int = 50, hot_runs: int = 2_000
) -> DataFrame:
    """Remove every substring of `min_length` bytes that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_bytes`, the maximal `removed` spans (UTF-8 offsets, end exclusive) and the
    `kept` bytes, which may begin or end mid-character. Matches are computed on the original input
    and never span documents. Repetition within a document is ignored. Texts shorter than `min_length`
    are unchanged, and duplicate input rows produce duplicate output rows. An anchor with more than
    `hot_runs` runs is treated as a hot key.
    """
    if not 2 <= min_length <= MAX_WINDOW_LENGTH:
        raise ValueError(f"min_length must be from 2 to {MAX_WINDOW_LENGTH}")
    distribute_package(docs.sparkSession)
    texts = select_texts(docs)
    total_bytes = (
        texts.agg(F.sum(octet_length("text") + DOCUMENT_BYTES)).first()[0] or 0
    )
    n_blocks, n_count_partitions, n_buckets = (
        max(
            get_shuffle_partitions(docs.sparkSession),
            math.ceil(total_bytes / target_bytes),
        )
        for target_bytes in (BLOCK_BYTES, COUNTER_BYTES, BUCKET_BYTES)
    )
    search = _RepeatSearch(min_length, hot_runs, n_count_partitions, n_buckets)

    # All three uses of the blocks read the same shuffle files.
    blocks = texts.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks))).groupBy(
        "block"
    )
    anchor_counts = blocks.applyInArrow(
        lambda documents: search.count_anchors(documents), PACKET_SCHEMA
    ).groupBy("receiver")
    shared_anchors = anchor_counts.applyInArrow(
        lambda packets: search.choose_shared_anchors(packets), PACKET_SCHEMA
    ).groupBy("receiver")
    runs = blocks.cogroup(shared_anchors).applyInArrow(
        lambda documents, packets: search.send_runs(documents, packets), PACKET_SCHEMA
    )
    matches = runs.groupBy("receiver").applyInArrow(
        lambda packets: search.judge_runs(packets), PACKET_SCHEMA
    )
    return blocks.cogroup(matches.groupBy("receiver")).applyInArrow(
        lambda documents, packets: search.cut(documents, packets), RESULT_SCHEMA
    )


class _DocumentBlock:
    """A block's documents, concatenated in a deterministic order so that offsets match across tasks."""

    def __init__(self, documents: pa.Table) -> None:
        documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = documents["block"][0].as_py()
        self.ids = documents["doc_id"].to_numpy()
        self.data, self.bounds = arrays.flatten_bytes(
            documents["text"].combine_chunks()
        )
        self.eights = build_uint64_windows(self.data)

    def owners(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, offsets, "right") - 1

    def hashes(self, offsets: np.ndarray, length: int) -> np.ndarray:
        hashes = np.zeros(len(offsets), np.uint64)
        for bytes_read in range(0, length, 8):
            hashes = arrays.splitmix64_mix(
                hashes
                + get_prefixes(self.eights[bytes_read:], offsets, length - bytes_read)
            )
        return hashes

    def excerpts(
        self, offsets: np.ndarray, lengths: np.ndarray, width: int
    ) -> np.ndarray:
        """Return one row per offset, containing `lengths` bytes zero-padded to `width`."""
        padded = np.concatenate([self.data, np.zeros(width, np.uint8)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, width)[offsets]
        rows *= np.tri(width + 1, width, -1, np.uint8)[lengths]
        return rows

    def runs(self, window_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and anchor hash of each run."""
        anchor_length = (window_length + 1) // 2
        anchor_offsets = self._minimizers(window_length, anchor_length)
        is_run_start = arrays.changes(anchor_offsets)
        boundaries = np.concatenate([self.bounds, self.bounds - window_length + 1])
        is_run_start[
            boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]
        ] = True
        starts = np.flatnonzero(is_run_start)
        sizes = np.diff(starts, append=len(is_run_start))
        in_document = starts + window_length <= self.bounds[self.owners(starts) + 1]
        return (
            starts[in_document],
            sizes[in_document],
            self.hashes(anchor_offsets[starts[in_document]], anchor_length),
        )

    def _minimizers(self, window_length: int, anchor_length: int) -> np.ndarray:
        """Return each window's anchor offset: the candidate with the lowest hash, leftmost on ties."""
        n_candidates = window_length - anchor_length + 1
        anchor_offsets = np.empty(max(0, len(self.data) - window_length + 1), np.int32)
        for start in range(0, len(anchor_offsets), STRETCH):
            stop = min(start + STRETCH, len(anchor_offsets))
            hashes = (
                get_prefixes(
                    self.eights, slice(start, stop + n_candidates - 1), anchor_length
                )
                * arrays.GOLDEN_RATIO
            )
            ranks = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
                len(hashes), dtype=np.uint32
            )
            covered = 1
            while step := min(covered, n_candidates - covered):
                ranks = np.minimum(ranks[:-step], ranks[step:])
                covered = covered + step
            anchor_offsets[start:stop] = (ranks & 0xFFFF) + start
        return anchor_offsets


@dataclass(frozen=True)
class _RepeatSearch:
    """Task logic for each stage. Receiver -1 - n routes block n's local match results back to that block."""

    length: int
    hot_runs: int
    counters: int
    buckets: int

    @property
    def _width(self) -> int:
        """Maximum length of a run in bytes."""
        return self.length + self.length // 2

    @property
    def _runs_layout(self) -> tuple:
        """Record layout of a run: document id, start offset, window count and bytes."""
        return "i8", "i4", "u1", ("u1", self._width)

    def _anchors(self, hashes: np.ndarray) -> np.ndarray:
        """Build anchor keys from the count partition and 32 hash bits. Collisions only add work."""
        return (hashes >> 32) % self.counters << 32 | hashes & 0xFFFFFFFF

    def count_anchors(self, documents: pa.Table) -> pa.Table:
        block = _DocumentBlock(documents)
        starts, _, hashes = block.runs(self.length)
        anchors = self._anchors(hashes)
        order = np.argsort(anchors)
        group_starts = np.flatnonzero(arrays.changes(anchors[order]))
        doc_indices = block.owners(starts)[order]
        in_multiple_docs = np.minimum.reduceat(
            doc_indices, group_starts
        ) < np.maximum.reduceat(doc_indices, group_starts)
        distinct_anchors = anchors[order[group_starts]]
        run_counts = np.diff(group_starts, append=len(order))
        return pack(
            block.number,
            distinct_anchors >> 32,
            ANCHOR_COUNT_LAYOUT,
            distinct_anchors,
            run_counts,
            1 + in_multiple_docs,
        )

    def choose_shared_anchors(self, packets: pa.Table) -> pa.Table:
        block_ids, anchors, run_counts, doc_counts = unpack(
            packets, ANCHOR_COUNT_LAYOUT
        )
        _, group_ids = np.unique(anchors, return_inverse=True)
        is_shared = (np.bincount(group_ids, doc_counts) > 1)[group_ids]
        is_hot = (np.bincount(group_ids, run_counts) > self.hot_runs)[group_ids]
        return pack(
            packets["receiver"][0].as_py(),
            block_ids[is_shared],
            SHARED_ANCHOR_LAYOUT,
            anchors[is_shared],
            is_hot[is_shared],
        )

    def send_runs(self, documents: pa.Table, packets: pa.Table) -> pa.Table:
        block = _DocumentBlock(documents)
        _, shared_anchors, is_hot = unpack(packets, SHARED_ANCHOR_LAYOUT)
        starts, sizes, hashes = block.runs(self.length)
        anchors = self._anchors(hashes)
        cold_mask = _is_in(anchors, shared_anchors[~is_hot])
        hot_indices = np.flatnonzero(_is_in(anchors, shared_anchors[is_hot]))
        outgoing = [
            self._addressed(
                block, starts[cold_mask], sizes[cold_mask], hashes[cold_mask]
            )
        ]
        hot_indices = hot_indices[np.argsort(hashes[hot_indices])]
        for chunk in arrays.chunk_by_size(sizes[hot_indices], BUCKET_BYTES // 4):
            outgoing += self._settled_in_block(
                block,
                arrays.concat_ranges(
                    starts[hot_indices[chunk]], sizes[hot_indices[chunk]]
                ),
            )
        return pa.concat_tables(outgoing)

    def _addressed(
        self,
        block: _DocumentBlock,
        starts: np.ndarray,
        sizes: np.ndarray,
        hashes: np.ndarray,
    ) -> pa.Table:
        doc_ids = block.ids[block.owners(starts)]
        run_bytes = block.excerpts(starts, sizes + self.length - 1, self._width)
        return pack(
            block.number,
            hashes % self.buckets,
            self._runs_layout,
            doc_ids,
            starts,
            sizes,
            run_bytes,
        )

    def _settled_in_block(
        self, block: _DocumentBlock, windows: np.ndarray
    ) -> Iterator[pa.Table]:
        """Deduplicate windows locally, sending only the first occurrence of each to a bucket.

        Later occurrences in the same document inherit its result. All others are marked as duplicates.
        """
        order, lcp = build_suffix_array(block.eights, windows, self.length)
        windows = windows[order]
        group_starts = np.flatnonzero(lcp < self.length)
        first_windows = np.minimum.reduceat(windows, group_starts)
        yield self._addressed(
            block,
            first_windows,
            np.ones_like(first_windows),
            block.hashes(first_windows, self.length),
        )

        is_duplicate = (
            longest_previous_factors(block.ids[block.owners(windows)], lcp, self.length)
            > 0
        )
        results = np.where(
            is_duplicate,
            REPEAT_MARKER,
            np.repeat(first_windows, np.diff(group_starts, append=len(windows))),
        )
        remaining = np.flatnonzero(results != windows)
        remaining = remaining[np.argsort(windows[remaining])]
        loopback_receivers = np.full(len(remaining), -1 - block.number)
        yield pack(
            block.number,
            loopback_receivers,
            MATCH_RESULT_LAYOUT,
            windows[remaining],
            np.ones_like(remaining),
            results[remaining],
        )

    def judge_runs(self, packets: pa.Table) -> pa.Table:
        bucket = packets["receiver"][0].as_py()
        if bucket < 0:
            return packets.set_column(0, "receiver", packets["sender"])
        block_ids, doc_ids, starts, sizes, run_bytes = unpack(
            packets, self._runs_layout
        )
        windows = arrays.concat_ranges(self._width * np.arange(len(sizes)), sizes)
        order, lcp = build_suffix_array(
            build_uint64_windows(run_bytes.ravel()), windows, self.length
        )
        is_duplicate = np.zeros(len(windows), bool)
        is_duplicate[order] = (
            longest_previous_factors(np.repeat(doc_ids, sizes)[order], lcp, self.length)
            > 0
        )

        windows = windows[is_duplicate]
        group_starts = np.flatnonzero(arrays.changes(windows - np.arange(len(windows))))
        run_indices, offsets = np.divmod(windows[group_starts], self._width)
        counts = np.diff(group_starts, append=len(windows))
        results = np.full(len(run_indices), REPEAT_MARKER)
        return pack(
            bucket,
            block_ids[run_indices],
            MATCH_RESULT_LAYOUT,
            starts[run_indices] + offsets,
            counts,
            results,
        )

    def cut(self, documents: pa.Table, packets: pa.Table) -> pa.Table:
        block = _DocumentBlock(documents)
        starts, ends = self._removed_spans(block, packets)
        doc_indices = block.owners(starts)
        span_offsets = np.searchsorted(doc_indices, np.arange(len(block.bounds)))
        doc_starts = block.bounds[doc_indices]
        removed_spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
        )
        retained_bytes = block.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        return pa.table(
            {
                "doc_id": block.ids,
                "n_bytes": np.diff(block.bounds),
                "removed": arrays.to_list_array(removed_spans, span_offsets),
                "kept": arrays.to_binary_array(
                    retained_bytes,
                    block.bounds - arrays.sizes_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )

    def _removed_spans(
        self, block: _DocumentBlock, packets: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        _, first_windows, sizes, results = unpack(packets, MATCH_RESULT_LAYOUT)
        is_direct = results == REPEAT_MARKER
        is_duplicate = np.zeros(len(block.data), bool)
        is_duplicate[
            arrays.concat_ranges(first_windows[is_direct], sizes[is_direct])
        ] = True
        is_duplicate[first_windows[~is_direct]] = is_duplicate[results[~is_direct]]

        boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = boundaries[::2]
        ends = boundaries[1::2] + self.length - 1
        is_span_start = arrays.changes(block.owners(starts))
        is_span_start[1:] |= starts[1:] > ends[:-1]
        return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)
