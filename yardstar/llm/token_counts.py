"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree over its pre-tokens. A leaf covers a short range of pre-tokens, and
each node stores the character and token counts of its subtree. An edit locates the affected leaves by
character offset, re-encodes only those, and updates their ancestors. The root holds the total count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, size

from yardstar.llm.arrays import rebatch_by_text_size
from yardstar.llm.corpus import select_texts
from yardstar.llm.tokenizer import EncodedBatch, PieceEncoder, SharedTokenizer

# Target number of pieces in a new leaf. Edits can grow a leaf to twice this size before it is split.
PIECES_PER_LEAF = 16

INDEX_SCHEMA = "doc_id long, text string, n_tokens long, tree binary"
EDITED_INDEX_SCHEMA = (
    f"{INDEX_SCHEMA}, n_tokens_before long, n_edits long, reencoded_chars long"
)

Edit = tuple[int, int, str]


def index_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Build an index of `doc_id`, `text`, `n_tokens` and `tree` to store and pass to `apply_edits`.

    Empty texts have zero tokens, and duplicate input rows produce duplicate output rows.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            encoded = tokenizer.encoder().encode(batch["text"])
            trees = [
                SegmentTree.over(_build_leaves(totals))
                for totals in _compute_running_totals(encoded)
            ]
            with_counts = batch.append_column(
                "n_tokens", pa.array([tree.tokens for tree in trees])
            )
            yield with_counts.append_column(
                "tree", pa.array([bytes(tree) for tree in trees])
            )

    return select_texts(docs).mapInArrow(index_batches, INDEX_SCHEMA)


def apply_edits(index: DataFrame, edits: Column, tokenizer_path: str) -> DataFrame:
    """Apply text edits to an index and return a new index with updated token counts and trees.

    `edits` is an array of (`start`, `end`, `replacement`), with code point offsets into the original
    text, end exclusive. Out-of-range offsets are clamped to the text, and an edit that overlaps the
    next one is truncated at that edit's start. A null replacement deletes the range. Edits with a
    null offset are ignored. Rows without edits never leave the JVM.

    Adds `n_tokens_before`, `n_edits` and `reencoded_chars`, the number of characters re-encoded.
    """
    tokenizer = SharedTokenizer(index.sparkSession, tokenizer_path)

    def update_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield pa.RecordBatch.from_pylist(
                [
                    _apply_row_edits(row, tokenizer.encoder())
                    for row in batch.to_pylist()
                ]
            )

    valid_edits = F.filter(
        edits, lambda edit: edit["start"].isNotNull() & edit["end"].isNotNull()
    )
    with_edits = index.select(
        "doc_id", "text", "n_tokens", "tree", valid_edits.alias("edits")
    )
    has_edits = coalesce(size("edits") > 0, lit(False))
    unchanged = with_edits.where(~has_edits).selectExpr(
        "doc_id", "text", "n_tokens", "tree", "n_tokens", "0L", "0L"
    )
    return (
        with_edits.where(has_edits)
        .mapInArrow(update_batches, EDITED_INDEX_SCHEMA)
        .union(unchanged)
    )


class SegmentTree:
    """Segment tree of (character, token) counts in heap order: node 1 is the root, node n has children 2n and 2n + 1."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes = nodes
        self._first_leaf = len(nodes) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> SegmentTree:
        """Build a tree from `leaves`, padded with empty leaves to a power of two."""
        tree = cls(np.zeros((2 << (len(leaves) - 1).bit_length(), 2), "<i4"))
        tree.assign(0, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> SegmentTree:
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def __bytes__(self) -> bytes:
        return self._nodes.tobytes()

    @property
    def tokens(self) -> int:
        return int(self._nodes[1, 1])

    @property
    def leaves(self) -> np.ndarray:
        return self._nodes[self._first_leaf :]

    def locate(self, char_offset: int) -> tuple[int, int, int]:
        """Return (index, start, end) of the leaf containing `char_offset`, or the nearest leaf if out of range."""
        char_offset = min(max(char_offset, 0), int(self._nodes[1, 0]) - 1)
        node, start = 1, 0
        while node < self._first_leaf:
            node, left_chars = 2 * node, int(self._nodes[2 * node, 0])
            if char_offset >= start + left_chars:
                node, start = node + 1, start + left_chars
        return node - self._first_leaf, start, start + int(self._nodes[node, 0])

    def assign(self, start_leaf: int, leaves: np.ndarray) -> None:
        """Overwrite consecutive leaves from `start_leaf` and recompute their ancestors' sums."""
        nodes = self._nodes
        low = self._first_leaf + start_leaf
        high = low + len(leaves)
        nodes[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            nodes[low:high] = (
                nodes[2 * low : 2 * high : 2] + nodes[2 * low + 1 : 2 * high : 2]
            )


@dataclass
class _EditRegion:
    """Edits within leaves `first` through `last`, which cover the character range [`low`, `high`)."""

    first: int
    last: int
    low: int
    high: int
    edits: list[Edit]


def edit_text(
    text: str, tree: SegmentTree, edits: Sequence[Edit], encoder: PieceEncoder
) -> tuple[str, SegmentTree, int]:
    """Apply edits and return the new text, its tree and the number of re-encoded characters.

    Regardless of the number of edits, the text is copied once and no character is encoded twice.
    """
    edits = _normalize_edits(edits, len(text))
    regions = _find_edit_regions(tree, edits)
    overflows = []
    region_texts = [
        "".join(_splice(text, region.edits, region.low, region.high))
        for region in regions
    ]
    for region, totals in zip(
        regions,
        _compute_running_totals(encoder.encode(pa.array(region_texts, pa.string()))),
    ):
        n_leaves = region.last - region.first + 1
        if len(totals) <= 2 * PIECES_PER_LEAF * n_leaves:
            tree.assign(region.first, _build_leaves(totals, n_leaves))
        else:
            overflows.append((region.first, region.last + 1, _build_leaves(totals)))
    if overflows:
        leaves = np.concatenate(_splice(tree.leaves, overflows))
        tree = SegmentTree.over(leaves[leaves[:, 0] > 0])
    return "".join(_splice(text, edits)), tree, sum(map(len, region_texts))


def _normalize_edits(edits: Sequence[Edit], text_length: int) -> list[Edit]:
    """Sort edits by offset, clamp them to the text and truncate any that overlap the next edit."""
    clamped, limit = [], text_length
    for start, end, replacement in reversed(sorted(edits, key=lambda edit: edit[:2])):
        start = min(max(start, 0), limit)
        clamped.append((start, min(max(end, start), limit), replacement))
        limit = start
    return clamped[::-1]


def _find_edit_regions(tree: SegmentTree, edits: Sequence[Edit]) -> list[_EditRegion]:
    """Return the leaf ranges to re-encode, merging edits that share a leaf into one region.

    A leaf boundary depends on the characters on both sides of it. Each edit is therefore extended by
    one character in each direction, so both ends of its region remain valid boundaries in the new text.
    """
    regions = []
    for edit in edits:
        (first_leaf, low, _), (last_leaf, _, high) = tree.locate(
            edit[0] - 1
        ), tree.locate(edit[1])
        if not regions or first_leaf > regions[-1].last:
            regions.append(_EditRegion(first_leaf, last_leaf, low, high, []))
        regions[-1].last, regions[-1].high = last_leaf, high
        regions[-1].edits.append(edit)
    return regions


def _splice(
    items: str | np.ndarray,
    edits: Iterable[tuple],
    low: int = 0,
    high: int | None = None,
) -> list:
    """Apply (start, end, replacement) edits to `items[low:high]` and return the parts to concatenate."""
    parts = []
    for start, end, replacement in edits:
        parts += [items[low:start], replacement]
        low = end
    return [*parts, items[low:high]]


def _apply_row_edits(row: Mapping, encoder: PieceEncoder) -> dict[str, object]:
    edits = [
        (edit["start"], edit["end"], edit["replacement"] or "") for edit in row["edits"]
    ]
    text, tree, reencoded_chars = edit_text(
        row["text"], SegmentTree.from_bytes(row["tree"]), edits, encoder
    )
    index_row = {
        "doc_id": row["doc_id"],
        "text": text,
        "n_tokens": tree.tokens,
        "tree": bytes(tree),
    }
    return index_row | {
        "n_tokens_before": row["n_tokens"],
        "n_edits": len(edits),
        "reencoded_chars": reencoded_chars,
    }


def _compute_running_totals(encoded: EncodedBatch) -> list[np.ndarray]:
    """Return cumulative (character, token) counts at each text's piece boundaries, including both ends."""
    continuations = np.searchsorted(
        encoded.byte_bounds, np.flatnonzero(encoded.data & 0xC0 == 0x80)
    )
    continuation_counts = np.cumsum(
        np.bincount(continuations, minlength=len(encoded.byte_bounds))
    )
    totals = np.column_stack(
        [encoded.byte_bounds - continuation_counts, encoded.id_bounds]
    )
    piece_offsets = encoded.first_pieces.tolist()
    return [
        totals[start : end + 1] for start, end in zip(piece_offsets, piece_offsets[1:])
    ]


def _build_leaves(totals: np.ndarray, n_leaves: int | None = None) -> np.ndarray:
    """Split pieces evenly across `n_leaves` leaves, by default with at most `PIECES_PER_LEAF` each."""
    n_pieces = len(totals) - 1
    n_leaves = n_leaves or max(1, math.ceil(n_pieces / PIECES_PER_LEAF))
    boundary_totals = totals[np.arange(n_leaves + 1) * n_pieces // n_leaves]
    return boundary_totals[1:] - boundary_totals[:-1]
