"""Bucketing for a partition-based edit distance join (Pass-Join: Li, Deng, Wang and Feng, 2011).

Each text is split into ``max_edits + 1`` segments, so any near-duplicate contains at least one of
them unchanged and near its original position. Segments are indexed by text length, and each text
probes the lengths and positions at which a matching segment can occur.

Buckets become skewed when many unrelated texts share a segment, such as URLs from one site. The shared
part does not affect their edit distances, so the remainders are re-segmented until no bucket is oversized.
"""

from __future__ import annotations

from functools import lru_cache, partial, reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kerbflow.llm.buckets import shared_buckets
from kerbflow.llm.edit_distance import common_prefix_length
from kerbflow.llm.runtime import map_values
from kerbflow.session import materialize

# Texts at least this long share an index and segment boundaries with texts of similar length.
_MIN_SHARED_INDEX_LENGTH = 32
_LENGTHS_PER_INDEX = 8
# Segments of remainders up to this length are not selective enough, so their deletion neighborhood is indexed instead.
_SHORT_REMAINDER_LENGTH = 12
# With more edits, a longer remainder could have an empty segment, and removing it would not shrink the remainder.
MAX_EDITS = _SHORT_REMAINDER_LENGTH // 2


def segment_buckets(text: str, max_edits: int, namespace: int = 0) -> list[int]:
    """Return the buckets of a text's own ``max_edits + 1`` segments, followed by the buckets it probes."""
    return [
        _hash_to_bucket(text[span], namespace + segment_id)
        for span, segment_id in _cuts(len(text), max_edits)
    ]


def explode_buckets(signatures_df: DataFrame, max_edits: int) -> DataFrame:
    """Explode ``buckets`` into one row per ``bucket``, with ``indexed`` true for index entries and false for probes."""
    exploded_df = signatures_df.select(
        "*", F.posexplode("buckets").alias("number", "bucket")
    )
    return exploded_df.withColumn("indexed", F.col("number") <= max_edits).drop(
        "buckets", "number"
    )


def split_oversized_buckets(
    members: DataFrame, contents: DataFrame, max_edits: int, block_size: int
) -> DataFrame:
    """Split the oversized buckets of ``members (bucket, item, indexed, size)`` without losing any matching pair.

    ``contents`` holds each item's ``line``. Splitting never separates near-duplicates: each level puts them
    in more oversized buckets than the last. From the second level on, the size threshold therefore scales
    with that replication factor, leaving them to blockwise comparison once that is cheaper.
    """
    columns = ["bucket", "item", "indexed", "size"]
    finalized_dfs = []
    size = F.col("size")
    members = members.withColumn("is_short", F.lit(False))
    while True:
        is_splittable = (size > 2 * block_size) & ~F.col("is_short")
        n_entries, n_items, max_size = (
            members.where(is_splittable)
            .agg(F.count("*"), F.count_distinct("item"), F.max(size))
            .first()
        )
        if not n_entries or max_size <= (
            threshold := 2 * block_size * (n_entries // n_items if finalized_dfs else 1)
        ):
            return reduce(DataFrame.union, finalized_dfs, members.select(columns))
        oversized_df = members.where(is_splittable & (size > threshold)).drop(
            "is_short"
        )
        if not finalized_dfs:
            oversized_df = oversized_df.join(
                contents.withColumnRenamed("line", "rest"), "item"
            ).withColumn("space", F.lit(0))
        finalized_dfs.append(
            members.where(~is_splittable | (size <= threshold)).select(columns)
        )
        members = materialize(
            shared_buckets(_rebucket(materialize(oversized_df), max_edits))
        )


def _rebucket(oversized_df: DataFrame, max_edits: int) -> DataFrame:
    """Compute the next level's entries. Buckets with the same common prefix and suffix share a namespace (``space``)."""
    remainder = F.col("rest")
    extremes = [
        agg_func(value)
        for value in (remainder, F.reverse(remainder), F.length(remainder))
        for agg_func in (F.min, F.max)
    ]
    bucket_stats_df = oversized_df.groupBy("bucket").agg(
        F.struct(*extremes).alias("extremes")
    )
    affixes_df = map_values(
        bucket_stats_df,
        "extremes",
        _common_affix_lengths,
        "head int, tail int, is_short boolean",
    )
    member = F.struct("bucket", "space", "rest", "head", "tail", "is_short").alias(
        "member"
    )
    members_df = oversized_df.join(materialize(affixes_df), "bucket").select(
        "item", "is_short", member
    )
    remainders_df = map_values(
        members_df,
        "member",
        partial(_extract_remainders, max_edits),
        "rests array<struct<space long, rest string>>",
    )
    distinct_df = remainders_df.select("item", "is_short", F.inline("rests")).distinct()
    signature_input_df = distinct_df.withColumn(
        "member", F.struct("space", "rest", "is_short")
    )
    signatures_df = materialize(
        map_values(
            signature_input_df,
            "member",
            partial(_compute_sub_buckets, max_edits),
            "buckets array<long>",
        )
    )
    return explode_buckets(signatures_df, max_edits).withColumn(
        "indexed", F.col("indexed") | F.col("is_short")
    )


def _common_affix_lengths(extremes: dict) -> tuple[int, int, bool]:
    """Return a bucket's common prefix and suffix lengths, and whether all its remainders are short.

    The common prefix of all texts equals that of their lexicographic minimum and maximum.
    """
    min_text, max_text, min_reversed, max_reversed, min_length, max_length = (
        extremes.values()
    )
    prefix_length = common_prefix_length(min_text, max_text)
    suffix_length = min(
        common_prefix_length(min_reversed, max_reversed), min_length - prefix_length
    )
    return (
        prefix_length,
        suffix_length,
        max_length - prefix_length - suffix_length <= _SHORT_REMAINDER_LENGTH,
    )


def _extract_remainders(max_edits: int, member: dict) -> tuple[list[tuple[int, str]]]:
    """Strip the bucket's common prefix and suffix from a member, or the bucket's segment if that is longer."""
    bucket, namespace, text, prefix_length, suffix_length, is_short = member.values()
    spans = [
        span
        for span, segment_id in _cuts(len(text), max_edits)
        if _hash_to_bucket(text[span], namespace + segment_id) == bucket
    ]
    if not is_short and prefix_length + suffix_length < spans[0].stop - spans[0].start:
        return ([(bucket, text[: span.start] + text[span.stop :]) for span in spans],)
    suffix_start = len(text) - suffix_length
    return (
        [
            (
                _hash_to_bucket(
                    f"{text[:prefix_length]}\n{text[suffix_start:]}", namespace
                ),
                text[prefix_length:suffix_start],
            )
        ],
    )


def _compute_sub_buckets(max_edits: int, member: dict) -> tuple[list[int]]:
    namespace, remainder, is_short = member.values()
    if not is_short:
        return (segment_buckets(remainder, max_edits, namespace),)
    lengths = range(max(0, len(remainder) - max_edits), len(remainder) + 1)
    return (
        sorted(
            {
                _hash_to_bucket("".join(subsequence), namespace)
                for length in lengths
                for subsequence in combinations(remainder, length)
            }
        ),
    )


def _hash_to_bucket(piece: str, seed: int) -> int:
    return xxh3_64_intdigest(piece.encode(), seed) >> 1


@lru_cache(maxsize=1 << 14)
def _cuts(length: int, max_edits: int) -> list[tuple[slice, int]]:
    """Return the substring slices to look up, each with an ID that encodes its index and segment number.

    Some unchanged segment ``i`` has at most ``i`` edits before it and ``max_edits - i`` after it, which
    bounds the shift to probe on either side of its position, measured from the nearer end of the text.
    A text probes its own index and those of texts up to ``max_edits`` characters shorter. A text with
    fewer characters than segments has empty segments, which match every text in that length range.
    """
    n_segments = max_edits + 1
    segments = []
    probes = []
    for base_length in {
        _index_base_length(candidate_length)
        for candidate_length in range(max(0, length - max_edits), length + 1)
    }:
        for i in range(n_segments):
            max_shift = min(i, max_edits - i)
            anchor = 0 if i == max_shift else length - base_length
            for shift in range(-max_shift, max_shift + 1):
                start, end = (
                    base_length * boundary // n_segments + anchor + shift
                    for boundary in (i, i + 1)
                )
                if 0 <= start and end <= length:
                    is_own_segment = (
                        base_length == _index_base_length(length) and shift == 0
                    )
                    (segments if is_own_segment else probes).append(
                        (slice(start, end), base_length * n_segments + i)
                    )
    return segments + probes


def _index_base_length(length: int) -> int:
    """Return the shortest text length that shares an index with ``length``."""
    return (
        length
        if length < _MIN_SHARED_INDEX_LENGTH
        else length - length % _LENGTHS_PER_INDEX
    )
