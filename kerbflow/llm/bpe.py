"""Byte-level BPE encoding and decoding, using a hierarchical-bitmap priority queue of merge ranks."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
import sys
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from kerbflow.llm.ragged import RaggedArray
from kerbflow.llm.runtime import map_arrays
from kerbflow.llm.text import text_or_empty

# Pre-tokenization pattern of the published byte-level vocabularies. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# Letters and numbers added after Unicode 16, which tiktoken does not yet classify as either.
_AFTER_UNICODE_16 = (
    "\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003ffff"
)

# True for UTF-8 lead bytes that can never start a whitespace character.
_IS_NON_WHITESPACE_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)

# Limit the pre-token cache to about 100 MB per Python worker.
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_TOKEN_CHARS = 40


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file, with one ``<token in base64> <rank>`` per line, and its split pattern.

    Workers look up their codec by vocabulary for every row, so equality uses the digest instead of the contents.
    """

    rank_file: bytes = field(repr=False, compare=False)
    digest: str
    pattern: str

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file, by default from ``$TOKENIZER_DIR``. Its contents ship to executors with each task."""
        contents = Path(
            path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANKS
        ).read_bytes()
        return cls(contents, hashlib.sha256(contents).hexdigest(), pattern)

    def ranks(self) -> dict[bytes, int]:
        entries = (line.split() for line in self.rank_file.splitlines() if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in entries}


class RankQueue:
    """Priority queue of candidate merge positions, with one bucket per rank.

    A three-level bitmap of 64-bit words tracks non-empty buckets: ``ranks`` has one bit per bucket,
    ``groups`` one bit per word of ``ranks``, and ``top`` one bit per word of ``groups``. Finding the
    lowest rank takes three find-first-set operations, regardless of queue size.
    """

    __slots__ = ("buckets", "ranks", "groups", "top")

    def __init__(self, size: int):
        self.buckets: dict[int, list[int]] = {}
        self.ranks = [0] * (size // 64 + 1)
        self.groups = [0] * (size // 4096 + 1)
        self.top = 0

    def push(self, rank: int, position: int) -> None:
        if rank in self.buckets:
            heappush(self.buckets[rank], position)
        else:
            self.buckets[rank] = [position]
            self.ranks[rank >> 6] |= 1 << (rank & 63)
            self.groups[rank >> 12] |= 1 << (rank >> 6 & 63)
            self.top |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, int]:
        """Remove and return the lowest rank and its leftmost position."""
        top_bits = self.top
        group_index = (top_bits & -top_bits).bit_length() - 1
        group_bits = self.groups[group_index]
        word_index = group_index << 6 | (group_bits & -group_bits).bit_length() - 1
        rank_bits = self.ranks[word_index]
        rank = word_index << 6 | (rank_bits & -rank_bits).bit_length() - 1
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            del self.buckets[rank]
            self.ranks[word_index] = rank_bits = rank_bits & rank_bits - 1
            if not rank_bits:
                self.groups[group_index] = group_bits = group_bits & group_bits - 1
                if not group_bits:
                    self.top = top_bits & top_bits - 1
        return rank, position


class Codec(dict):
    """Batch BPE encoder and decoder. The dict itself caches the packed token ids of short pre-tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.ranks = vocabulary.ranks()
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        token_by_rank = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.large_binary()
        )
        self.pattern = vocabulary.pattern
        self.split = (
            _build_default_splitter()
            if self.pattern == SPLIT_PATTERN
            else regex.compile(self.pattern).findall
        )
        self.queue = RankQueue(len(self.tokens))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))

    def encode_all(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Words already cached as pre-tokens skip pre-tokenization."""

        def encode_words(words: pa.Array) -> pa.Array:
            packed_ids = [
                self.get(word) or self.encode(word)
                for word in words.to_numpy(zero_copy_only=False)
            ]
            return pa.array(packed_ids, pa.large_binary())

        return encode_by_words(texts, self.pattern, encode_words)

    def decode_all(self, ids: RaggedArray) -> pa.Array:
        tokens = self.tokens.take(ids.values)
        if tokens.null_count:
            raise IndexError("a token id is not in the vocabulary")
        return RaggedArray.of(tokens).joined(ids.bounds).to_arrow()

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        ids = [self.ranks[data]] if data in self.ranks else self.merge(data)
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= _MAX_CACHED_TOKEN_CHARS:
            if len(self) >= _MAX_CACHE_ENTRIES:
                # Frequent pre-tokens tend to be cached early, so evict the newest entries.
                for _ in range(_MAX_CACHE_ENTRIES // 8):
                    self.popitem()
            self[piece] = packed_ids
        return packed_ids

    def merge(self, data: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

        Parts form a doubly linked list indexed by start offset. The queue uses lazy deletion: an
        entry whose rank no longer matches its position's current rank is stale and skipped when popped.
        """
        size = len(data)
        get_rank = self.ranks.get
        queue = self.queue
        next_offsets = list(range(1, size + 2))
        prev_offsets = list(range(-1, size))
        pair_ranks = [
            get_rank(data[start : start + 2]) for start in range(size - 1)
        ] + [None]
        for start, rank in enumerate(pair_ranks):
            if rank is not None:
                queue.push(rank, start)
        while queue.top:
            rank, start = queue.pop()
            if pair_ranks[start] != rank:
                continue
            right_start = next_offsets[start]
            next_offsets[start] = end = next_offsets[right_start]
            prev_offsets[end] = start
            pair_ranks[right_start] = None
            pair_ranks[start] = rank = (
                get_rank(data[start : next_offsets[end]]) if end < size else None
            )
            if rank is not None:
                queue.push(rank, start)
            if start:
                prev_start = prev_offsets[start]
                pair_ranks[prev_start] = rank = get_rank(data[prev_start:end])
                if rank is not None:
                    queue.push(rank, prev_start)
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(data[start : next_offsets[start]]))
            start = next_offsets[start]
        return ids


def find_word_boundaries(texts: RaggedArray, pattern: str) -> np.ndarray:
    """Return a mask of the byte offsets, end included, where a text can be split without changing its encoding.

    ``SPLIT_PATTERN`` always starts a pre-token at a space followed by non-whitespace, and splits each
    side independently. Other patterns have no such guarantee, so no boundaries are marked for them.
    """
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    if pattern == SPLIT_PATTERN:
        space_offsets = np.flatnonzero(texts.values[:-1] == ord(" "))
        is_boundary[space_offsets] = _IS_NON_WHITESPACE_BYTE[
            texts.values[space_offsets + 1]
        ]
        # Exclude each text's last byte, because the byte after it belongs to the next text.
        is_boundary[texts.bounds - 1] = False
    return is_boundary


def encode_by_words(
    texts: pa.Array, pattern: str, encode_words: Callable[[pa.Array], pa.Array]
) -> RaggedArray:
    """Return the token ids of each text, using ``encode_words`` to pack each distinct word's ids once per batch."""
    text_bytes = RaggedArray.of(texts)
    is_boundary = find_word_boundaries(text_bytes, pattern)
    is_boundary[text_bytes.bounds] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = RaggedArray(text_bytes.values, word_offsets).to_arrow().dictionary_encode()
    packed_ids = encode_words(words.dictionary.view(pa.large_string())).take(
        words.indices
    )
    return RaggedArray.of(packed_ids, "<u4").joined(
        np.searchsorted(word_offsets, text_bytes.bounds)
    )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id, token_ids`` for every row, including duplicates, with ids packed as little-endian uint32.

    Null text produces no tokens, and special tokens are treated as ordinary text. A pre-token of any length
    is encoded in O(n log n). With ``round_trip``, the same pass adds ``decoded``, the bytes the ids decode to.
    Other columns are ignored regardless of name. Empty input yields empty output.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        codec = _get_codec(vocabulary)
        ids = codec.encode_all(texts)
        return (
            [ids.to_arrow(), codec.decode_all(ids)] if round_trip else [ids.to_arrow()]
        )

    output_fields = (
        "token_ids binary, decoded binary" if round_trip else "token_ids binary"
    )
    return map_arrays(
        docs.select("doc_id", text_or_empty().alias("text")),
        "text",
        encode_batch,
        output_fields,
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``doc_id, token_ids`` rows to ``doc_id, decoded``. Null ids are treated as empty; unknown ids raise."""

    def decode_batch(packed_ids: pa.Array) -> list[pa.Array]:
        return [_get_codec(vocabulary).decode_all(RaggedArray.of(packed_ids, "<u4"))]

    return map_arrays(
        encoded_df.select("doc_id", "token_ids"),
        "token_ids",
        decode_batch,
        "decoded binary",
    )


@lru_cache(maxsize=1)
def _get_codec(vocabulary: Vocabulary) -> Codec:
    """Return the per-worker codec, so its pre-token cache is reused across tasks."""
    return Codec(vocabulary)


def _build_default_splitter() -> Callable[[str], list[str]]:
    """Build a ``SPLIT_PATTERN`` splitter with expanded Unicode classes, so the faster ``re`` module can run it.

    ``re`` only has a lookup table for the first 65,536 code points (the BMP), so most texts use a BMP-only pattern.
    """

    def compile_pattern(num_code_points: int) -> re.Pattern:
        characters = (
            np.arange(num_code_points, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )

        def expand_class(char_class: str) -> str:
            runs = regex.findall(
                f"(?V1)[{char_class}--[{_AFTER_UNICODE_16}]]+", characters
            )
            return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)

        letter, number, space = map(expand_class, (r"\p{L}", r"\p{N}", r"\s"))
        return re.compile(
            f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
            f"|[{space}]+(?![^{space}])|[{space}]+"
        )

    bmp_pattern = compile_pattern(1 << 16)
    full_pattern = compile_pattern(sys.maxunicode + 1)
    non_bmp_char = re.compile("[\U00010000-\U0010ffff]")
    return lambda text: (
        full_pattern if non_bmp_char.search(text) else bmp_pattern
    ).findall(text)
