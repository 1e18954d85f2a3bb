"""Fast, exact tokenization on executors, with token ids cached per distinct piece of text.

A tokenizer splits text into pre-tokens and encodes each independently. Text can therefore be split at
any guaranteed pre-token boundary and the pieces encoded separately. Most pieces are cache hits.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from yardstar.llm.arrays import to_binary_array, flatten_bytes
from yardstar.llm.corpus import distribute_package

ID_TYPE = np.dtype("<u4")
# Per-worker cache limits: the number of entries and the length of a cached piece in bytes.
MAX_CACHED_PIECES = 1_000_000
MAX_CACHED_PIECE_LENGTH = 64

LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PLAIN_WORD_PATTERN = re.compile(f" [{LATIN_LETTERS}]+")

# A tokenizer is supported if encoding this text whole and in pieces produces the same ids.
PROBE_TEXT = "It's 12.50, isn't it?\n\nYes:  \"a  b\"\t(c)!!\n Été ΟΔΟΣ   naïve. 東京 x#$%&* \n1 2\n"


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that always have a pre-token boundary between them.

    Boundaries occur at a space or newline after non-whitespace, and at punctuation after a letter.
    """
    table = np.zeros((256, 256), bool)
    table[:, list(b" \n")] = True
    table[
        [
            chr(code_point).encode()[-1]
            for code_point in range(0x3001)
            if chr(code_point).isspace()
        ]
    ] = False
    table[np.ix_(list(string.ascii_letters.encode()), list(b'!"#$%&()*,.:;?'))] = True
    return table.ravel()


PRETOKEN_BOUNDARY_TABLE = _build_boundary_table()


class EncodedBatch(NamedTuple):
    """A batch of concatenated texts, split into pieces and tokenized.

    Attributes:
        first_pieces: offsets of each text in the sequence of pieces.
        byte_bounds: offsets of each piece in `data`, the UTF-8 bytes.
        id_bounds: offsets of each piece in `ids`.
    """

    data: np.ndarray
    ids: np.ndarray
    first_pieces: np.ndarray
    byte_bounds: np.ndarray
    id_bounds: np.ndarray


class _PieceIdCache(dict):
    """Cache of packed token ids per piece, computed on first access.

    Most cache misses are a space followed by Latin letters. For these, normalization and pre-tokenization
    reduce to a character translation, so a fast path skips both and calls the tokenizer's model directly.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenize_word = tokenizer.model.tokenize
        self._spelling = _build_char_translation(tokenizer)

    def __missing__(self, piece: bytes) -> bytes:
        text = piece.decode()
        if self._spelling and PLAIN_WORD_PATTERN.fullmatch(text):
            ids = [
                token.id
                for token in self._tokenize_word(text.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        packed_ids = array("I", ids).tobytes()
        if len(self) >= MAX_CACHED_PIECES:
            # Evict the newest entries: frequent pieces are cached early, so later ones are less likely to be reused.
            for _ in range(MAX_CACHED_PIECES // 4):
                self.popitem()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed_ids
        return packed_ids


def _build_char_translation(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map the space and Latin letters to their pre-tokenized form, or return None if the fast path is unsafe."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    if tokenizer.pre_tokenizer is None:
        return None
    prefix = "".join(pre_tokenize(" a"))
    translation = {
        ord(letter): "".join(pre_tokenize(f" a{letter}")).removeprefix(prefix)
        for letter in LATIN_LETTERS
    }
    translation[ord(" ")] = prefix.removesuffix("a")
    probe_words = [f" {letter * 2}{LATIN_LETTERS}" for letter in LATIN_LETTERS]
    added_tokens = (
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    )
    is_translatable = all(
        pre_tokenize(word) == [word.translate(translation)] for word in probe_words
    )
    return (
        translation
        if is_translatable and not any(map(str.isalpha, added_tokens))
        else None
    )


class PieceEncoder:
    """Encodes texts piece by piece, producing the same ids as whole-text encoding without added special tokens."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._known = _PieceIdCache(self.tokenizer)
        added_token_text = "".join(
            f"a {token.content} b"
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        expected_ids = self.tokenizer.encode(
            PROBE_TEXT + added_token_text, add_special_tokens=False
        ).ids
        if (
            self.encode(pa.array([PROBE_TEXT + added_token_text])).ids.tolist()
            != expected_ids
        ):
            raise ValueError(
                "The tokenizer must end its pre-tokens at blanks and at punctuation after letters"
            )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        data, text_bounds = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = PRETOKEN_BOUNDARY_TABLE.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_bounds] = True
        byte_bounds = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, byte_bounds).dictionary_encode()
        packed_ids = list(
            map(
                self._known.__getitem__,
                pieces.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        ids, id_bounds = flatten_bytes(
            pa.array(packed_ids, pa.binary()).take(pieces.indices)
        )
        return EncodedBatch(
            data,
            ids.view(np.uint32),
            np.searchsorted(byte_bounds, text_bounds),
            byte_bounds,
            id_bounds // ID_TYPE.itemsize,
        )


class SharedTokenizer:
    """A tokenizer definition, read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        distribute_package(spark)
        definition = Path(path).read_text(encoding="utf-8")
        self.vocabulary_size = PieceEncoder(definition).tokenizer.get_vocab_size()
        self._definition = spark.sparkContext.broadcast(definition)

    def encoder(self) -> PieceEncoder:
        """Return this worker process's encoder, whose cache is reused across tasks."""
        return _get_worker_encoder(self._definition.value)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> PieceEncoder:
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs a task on every core.
    return PieceEncoder(definition)
