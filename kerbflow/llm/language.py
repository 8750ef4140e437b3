"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector. An n-gram vector is the element-wise product of its
letter vectors, each rotated by its position. Document vectors are sums of n-gram vectors, and
language prototypes are sums of document vectors. Each document is assigned the language whose
prototype has the highest cosine similarity.
"""

from __future__ import annotations

import hashlib
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.runtime import map_batches, map_values
from kerbflow.llm.text import text_or_empty

UNDETERMINED = "und"

# Prototypes are serialized with every task, so their number is capped.
MAX_LANGUAGES = 2000

_NGRAM_SIZE = 3
_LETTER_BITS = 21
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguagePrototypes:
    """Sorted language labels and their unit-length prototype vectors."""

    languages: list[str]
    vectors: np.ndarray

    def nearest(self, text: str) -> tuple[str, float]:
        vector = profile(text, self.vectors.shape[1]).astype(np.float64)
        if not self.languages or not vector.any():
            return UNDETERMINED, 0.0
        similarities = self.vectors @ vector / np.linalg.norm(vector)
        return self.languages[similarities.argmax()], float(
            np.clip(similarities.max(), 0, 1)
        )


def profile(text: str, dimensions: int) -> np.ndarray:
    """Return the sum of the text's distinct trigram vectors, or zeros if it has no letters.

    The text is lowercased and runs of non-letters are collapsed to a single space. Trigrams are
    deduplicated so that long or repetitive documents do not dominate their language's prototype.
    """
    letters = _build_letter_table()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    ]
    letters = letters[
        np.append(True, (letters[1:] != _SPACE) | (letters[:-1] != _SPACE))
    ].astype(np.int64)
    if len(letters) < _NGRAM_SIZE:
        return np.zeros(dimensions, np.int64)
    num_ngrams = len(letters) - _NGRAM_SIZE + 1
    ngrams = np.sort(
        sum(
            letters[pos : num_ngrams + pos] << _LETTER_BITS * pos
            for pos in range(_NGRAM_SIZE)
        )
    )
    ngrams = ngrams[np.append(True, ngrams[1:] != ngrams[:-1])]
    letters_by_pos = [
        ngrams >> _LETTER_BITS * pos & (1 << _LETTER_BITS) - 1
        for pos in range(_NGRAM_SIZE)
    ]
    alphabet = np.union1d(letters_by_pos[0], letters_by_pos[1])
    rotated = np.stack(
        [_rotated_letter_vectors(letter, dimensions) for letter in alphabet.tolist()],
        axis=1,
    )
    letter_indices = [
        np.searchsorted(alphabet, code_points) for code_points in letters_by_pos
    ]

    # Signs are stored as bits, so multiplication is XOR. Eight one-byte counters are summed as one uint64.
    negative_counts = np.zeros(dimensions, np.int64)
    for start in range(0, len(ngrams), 255):
        ngram_vectors = np.bitwise_xor.reduce(
            [
                rotated[pos][letter_indices[pos][start : start + 255]]
                for pos in range(_NGRAM_SIZE)
            ]
        )
        negative_counts += (
            np.unpackbits(ngram_vectors)
            .view(np.uint64)
            .reshape(len(ngram_vectors), -1)
            .sum(axis=0)
            .view(np.uint8)
        )
    return len(ngrams) - 2 * negative_counts


def train_prototypes(
    labelled_df: DataFrame, dimensions: int = 2048
) -> LanguagePrototypes:
    """Train one prototype per language from ``labelled_df (text, lang)``.

    Rows with a null language or no letters are ignored. Each task pre-aggregates its own rows, so a
    language that dominates the corpus does not cause skew.
    """
    if dimensions <= 0 or dimensions % 8:
        raise ValueError("dimensions must be a positive multiple of 8")

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for language, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist()
            ):
                sums[language] += profile(text, dimensions)
            if len(sums) > MAX_LANGUAGES:
                raise ValueError(f"more than {MAX_LANGUAGES} languages")
        for language, vector in sums.items():
            columns = {
                "lang": [language] * dimensions,
                "dimension": np.arange(dimensions),
                "value": vector,
            }
            yield pa.record_batch(columns)

    text = F.make_valid_utf8(text_or_empty()).alias("text")
    training_df = labelled_df.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text
    )
    language_sums = (
        map_batches(
            training_df, sum_profiles, "lang string, dimension long, value long"
        )
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"].alias(
                "vector"
            )
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_sums) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    vectors_by_language = {
        language: vector for language, vector in language_sums if any(vector)
    }
    vectors = np.array(list(vectors_by_language.values()), np.float64).reshape(
        -1, dimensions
    )
    return LanguagePrototypes(
        list(vectors_by_language),
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
    )


def identify_languages(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Predict each row's language from its full text and return ``doc_id, lang_pred, score``.

    The score is the cosine similarity, clipped at 0. Null texts and texts without letters get ``und``
    with score 0, as do all texts if there are no prototypes. Ties go to the first language in sorted
    order. Duplicate rows each get the same result, other columns are ignored regardless of name, and
    empty input returns no rows.
    """
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    return map_values(
        texts_df, "text", prototypes.nearest, "lang_pred string, score double"
    )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else _SPACE for char in characters),
        np.uint32,
    )


@lru_cache(maxsize=1 << 15)
def _rotated_letter_vectors(letter: int, dimensions: int) -> np.ndarray:
    """Return a letter's bit-packed vector for each n-gram position, derived from a hash to support any script."""
    vector = np.frombuffer(
        hashlib.shake_128(letter.to_bytes(4, "big")).digest(dimensions // 8), np.uint8
    )
    return np.stack([np.roll(vector, pos) for pos in range(_NGRAM_SIZE)])
