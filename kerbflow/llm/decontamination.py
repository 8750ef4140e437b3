"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum of every ``w`` consecutive ``k``-gram hashes is kept as a fingerprint. Two texts that
share a span of ``w + k - 1`` words select the same fingerprint at the same offset in it, so a join on
fingerprints finds every such span with less than a third of the rows needed to join all windows.
Each candidate match is then expanded to the surrounding windows and verified by exact comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.text import (
    ALPHANUMERIC_WORD,
    array_literal,
    document_key,
    extract_normalized_words,
    let,
    extract_matches,
    index_range,
    text_or_empty,
)
from kerbflow.session import materialize

# Tables derived from the benchmark are broadcast only if their measured size is within this limit.
MAX_BROADCAST_BYTES = 32 << 20

_POSITION_BITS = 32

# The bitmap prefilter allocates one 64-bit word per benchmark anchor, up to this many words.
_MAX_BITMAP_WORDS = 1 << 18


@dataclass(frozen=True)
class WinnowingScheme:
    """Winnowing parameters for matching benchmark windows of ``shortest`` to ``longest`` words."""

    shortest: int
    longest: int

    @property
    def gram(self) -> int:
        return min(self.shortest, max(3, self.shortest // 2))

    @property
    def reach(self) -> int:
        """Maximum offset, in words, from the start of a window to its fingerprint."""
        return self.shortest - self.gram

    def fingerprints(self, words: Column) -> Column:
        """Return fingerprints in text order, packed as a 32-bit hash then a 32-bit position so ties go to the leftmost."""

        def pack_ngram_hash(start: Column) -> Column:
            ngram_hash = F.xxhash64(
                *[words[start + offset] for offset in range(self.gram)]
            )
            return F.shiftleft(ngram_hash, _POSITION_BITS) + start

        def sliding_min(hashes: Column) -> Column:
            starts = index_range(F.size(hashes) - self.reach)
            offsets = range(self.reach + 1)
            return F.transform(
                starts,
                lambda start: F.array_min(
                    F.array(*[hashes[start + offset] for offset in offsets])
                ),
            )

        return F.array_distinct(
            let(
                F.transform(
                    index_range(F.size(words) - self.gram + 1), pack_ngram_hash
                ),
                sliding_min,
            )
        )


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Return ``key, hit_words, item_ids`` for each document containing a window of ``benchmark (item_id, text)``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Words are
    alphanumeric, with ASCII letters lowercased. ``hit_words`` holds the zero-based positions of the document's
    words that fall in a matching window. Null texts have no words, and null item IDs are omitted.
    Texts are never truncated, and rows with the same ID and text count as one document. Extra columns
    are ignored regardless of name, and the result is empty if either input is empty.
    """
    windows_df = materialize(_build_benchmark_windows(benchmark, window))
    # Verify each distinct passage once, then join back to the items that share it.
    matches_df = _find_exact_matches(docs, windows_df, window)
    hits_df = materialize(
        matches_df.groupBy("key", "passage", "length").agg(
            F.collect_set("start").alias("starts")
        )
    )
    positions_df = hits_df.select(
        "key", "length", F.explode("starts").alias("start")
    ).select(
        "key",
        F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias(
            "place"
        ),
    )
    items_df = hits_df.join(
        _broadcast_if_small(windows_df.select("passage", "item_id")), "passage"
    ).select("key", "item_id")
    hit_words, item_ids = (
        F.sort_array(F.collect_set(name)) for name in ("place", "item_id")
    )
    by_document = positions_df.unionByName(items_df, allowMissingColumns=True).groupBy(
        "key"
    )
    return materialize(
        by_document.agg(hit_words.alias("hit_words"), item_ids.alias("item_ids"))
    )


def measure_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return ``doc_id, n_words, hit_words, item_ids`` for every row, including duplicates. See :func:`find_overlaps`."""
    n_words = F.size(extract_matches(text_or_empty(), ALPHANUMERIC_WORD)).cast("long")
    word_counts_df = docs.select(document_key().alias("key"), n_words.alias("n_words"))
    return word_counts_df.join(
        find_overlaps(docs, benchmark, window), "key", "left"
    ).select(
        "key.doc_id",
        "n_words",
        *[
            F.coalesce(name, F.array()).alias(name)
            for name in ("hit_words", "item_ids")
        ],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows that contain a benchmark window, preserving all columns."""
    windows_df = materialize(_build_benchmark_windows(benchmark, window))
    contaminated_keys_df = materialize(
        _find_exact_matches(docs, windows_df, window).select("key").distinct()
    )
    keyed_df = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return keyed_df.join(contaminated_keys_df, "key", "left_anti").select("row.*")


def _find_exact_matches(
    docs: DataFrame, windows_df: DataFrame, window: int
) -> DataFrame:
    """Return ``key, start, length, passage`` for document spans that exactly match a benchmark window."""
    lengths = [row.length for row in windows_df.select("length").distinct().collect()]
    tokenized_df = docs.select(
        document_key().alias("key"),
        extract_normalized_words(text_or_empty()).alias("words"),
    )
    candidates = [
        _find_candidate_matches(tokenized_df, windows_df, scheme)
        for scheme in _build_winnowing_schemes(lengths, window)
    ]
    passages_df = _broadcast_if_small(
        materialize(windows_df.select("passage", "length").distinct())
    )
    return reduce(DataFrame.union, candidates).join(passages_df, ["passage", "length"])


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``item_id, passage, length`` for each item's distinct windows, with words joined by spaces."""

    def build_passages(words: Column) -> Column:
        starts = index_range(
            F.greatest(F.size(words) - window + 1, F.least(F.size(words), F.lit(1)))
        )
        return F.transform(
            starts,
            lambda start: F.concat_ws(
                " ", *[F.get(words, start + offset) for offset in range(window)]
            ),
        )

    df = benchmark.select(
        "item_id",
        F.explode(let(extract_normalized_words(text_or_empty()), build_passages)).alias(
            "passage"
        ),
    )
    return df.distinct().withColumn("length", F.size(F.split("passage", " ")))


def _build_winnowing_schemes(lengths: list[int], window: int) -> list[WinnowingScheme]:
    """Build one scheme for full windows, plus one per power-of-two length bucket of shorter items."""
    lower_bounds = sorted(
        {1 << (length.bit_length() - 1) for length in lengths if length < window}
    )
    return [
        WinnowingScheme(window, window),
        *(WinnowingScheme(low, min(2 * low, window) - 1) for low in lower_bounds),
    ]


def _find_candidate_matches(
    tokenized_df: DataFrame, windows_df: DataFrame, scheme: WinnowingScheme
) -> DataFrame:
    """Return ``key, start, length, passage`` for document spans that share a fingerprint with a window.

    The benchmark side is deduplicated on hash, offset and length, so join fan-out is bounded by the
    number of possible window alignments, even for a phrase that appears in every item.
    """
    words = F.col("words")
    anchor = let(F.split("passage", " "), scheme.fingerprints)[0]
    anchors_df = materialize(
        windows_df.where(F.col("length").between(scheme.shortest, scheme.longest))
        .select(
            _unpack_hash(anchor).alias("hash"),
            _unpack_position(anchor).alias("lead"),
            "length",
        )
        .distinct()
    )

    def attach_context(fingerprint: Column) -> Column:
        def build_struct(position: Column) -> Column:
            context = F.array(
                *[
                    F.get(words, position + offset)
                    for offset in range(-scheme.reach, scheme.longest)
                ]
            )
            return F.struct(
                _unpack_hash(fingerprint).alias("hash"),
                position.alias("place"),
                context.alias("context"),
            )

        return let(_unpack_position(fingerprint), build_struct)

    anchor_offset = F.col("lead")
    prefiltered = F.filter(scheme.fingerprints(words), _build_bitmap_filter(anchors_df))
    return (
        tokenized_df.select("key", F.inline(F.transform(prefiltered, attach_context)))
        .join(_broadcast_if_small(anchors_df), "hash")
        .select(
            "key",
            (F.col("place") - anchor_offset).alias("start"),
            "length",
            F.array_join(
                F.slice("context", scheme.reach - anchor_offset + 1, F.col("length")),
                " ",
            ).alias("passage"),
        )
    )


def _build_bitmap_filter(anchors_df: DataFrame) -> Callable[[Column], Column]:
    """Build a bitmap membership test for the hashes in ``anchors_df``, with no false negatives and few false positives.

    Most fingerprints are discarded before context extraction and the join. A very large benchmark only
    raises the false positive rate.
    """
    num_words = min(max(anchors_df.count(), 1), _MAX_BITMAP_WORDS)

    def word_index(hash_col: Column) -> Column:
        return F.pmod(F.shiftright(hash_col, 6), num_words).cast("int")

    def bit_mask(hash_col: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), hash_col.bitwiseAND(63).cast("int")
        )

    bits_by_word = dict(
        anchors_df.groupBy(word_index(F.col("hash")))
        .agg(F.bit_or(bit_mask(F.col("hash"))))
        .collect()
    )
    bitmap = array_literal([bits_by_word.get(i, 0) for i in range(num_words)], "long")
    return (
        lambda fingerprint: bitmap[word_index(_unpack_hash(fingerprint))].bitwiseAND(
            bit_mask(_unpack_hash(fingerprint))
        )
        != 0
    )


def _unpack_hash(fingerprint: Column) -> Column:
    return F.shiftright(fingerprint, _POSITION_BITS)


def _unpack_position(fingerprint: Column) -> Column:
    return fingerprint.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized DataFrame if it is small. Otherwise the join shuffles and Spark splits skewed partitions."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df
