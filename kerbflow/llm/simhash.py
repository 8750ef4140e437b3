"""SimHash near-deduplication using deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least one
segment differs in at most one bit, and matches once that bit is masked out. Each fingerprint is
therefore bucketed by every segment with one bit masked, and only compared within those buckets.

A bucket key has about 20 bits, so buckets become oversized from around a billion fingerprints. These
are sub-bucketed by ``d + 1`` parts of the bits outside the segment; near duplicates match on at least one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kerbflow.llm.buckets import bucket_links, find_oversized_buckets
from kerbflow.llm.runtime import map_values
from kerbflow.llm.text import array_literal, document_key, index_range, text_or_empty
from kerbflow.operators.graphs import connected_components
from kerbflow.session import materialize, get_shuffle_partitions

HASH_SEED = 42
_FINGERPRINT_BITS = 64
_HASH_BATCH_SIZE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """Return the signed 64-bit SimHash of ``text``: the bits set in more than half of its shingle hashes.

    The text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*[words[start:] for start in range(min(shingle, len(words)))])
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 4, block_size: int = 1024
) -> DataFrame:
    """Return ``src, dst`` edges connecting all distinct ``fingerprints (item)`` within ``max_distance`` bits."""
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    item, masked_bit = F.col("item"), F.col("blanked")
    variant_masks, part_masks = (
        array_literal(masks.view(np.int64).tolist(), "long")
        for masks in _build_bit_masks(max_distance)
    )

    def bucket_id(*keys: Column) -> Column:
        """Hash ``keys`` into a bucket id whose low six bits hold the index of the masked bit."""
        return F.shiftleft(F.xxhash64(*keys), 6) + masked_bit

    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "item"
    )
    entries = repartitioned.select(
        item, F.posexplode(variant_masks).alias("blanked", "mask")
    )
    entries = entries.select(
        item, masked_bit, bucket_id(item.bitwiseAND(F.col("mask"))).alias("bucket")
    )
    oversized = find_oversized_buckets(entries, block_size)
    part = F.col("part")
    sub_bucketed = (
        entries.join(oversized, "bucket", "left_semi")
        .withColumn("part", F.explode(index_range(F.lit(max_distance + 1))))
        .select(
            bucket_id(
                F.col("bucket"),
                part,
                item.bitwiseAND(part_masks[part * _FINGERPRINT_BITS + masked_bit]),
            ).alias("bucket"),
            item,
        )
    )
    members = sub_bucketed.join(
        find_oversized_buckets(sub_bucketed, block_size), "bucket", "left"
    ).unionByName(
        entries.join(oversized, "bucket", "left_anti").drop("blanked"),
        allowMissingColumns=True,
    )
    return bucket_links(members, partial(_make_verifier, max_distance), block_size)


def group_near_duplicates(
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    block_size: int = 1024,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return ``key, fingerprint, leader`` for every row; ``leader`` is the minimum key in its connected component.

    Exact duplicates share a fingerprint and count as a single item in the search. Null texts and
    texts with no words have fingerprint 0 and are matched like any other. Null ids sort last in a
    group. Texts are never truncated, other columns are ignored, and empty input returns no rows.

    Line deduplication removes the very content that near duplicates share. If ``originals`` is given, a
    document whose lines all appear in the original with the same id is also matched on that original's fingerprint.
    """
    fingerprints = materialize(
        _with_fingerprint(docs, shingle, document_key().alias("key"))
    )
    distinct = materialize(
        fingerprints.groupBy(F.col("fingerprint").alias("item")).agg(
            F.min("key").alias("first")
        )
    )
    if originals is None:
        edges = find_near_duplicate_edges(
            distinct.select("item"), max_distance, block_size
        )
    else:
        with_original = _compute_original_fingerprints(docs, originals, shingle).join(
            fingerprints, "key"
        )
        original_edges = materialize(
            with_original.select(
                F.col("fingerprint").alias("src"), F.col("uncut").alias("dst")
            ).distinct()
        )
        items = distinct.select("item").union(original_edges.select("dst")).distinct()
        edges = find_near_duplicate_edges(
            materialize(items), max_distance, block_size
        ).union(original_edges)
    components = connected_components(edges)
    members = materialize(
        components.join(distinct.withColumnRenamed("item", "node"), "node")
    )
    leaders = materialize(members.groupBy("label").agg(F.min("first").alias("leader")))
    member_leaders = members.join(leaders, "label").select(
        F.col("node").alias("item"), "leader"
    )
    leader_lookup = distinct.join(member_leaders, "item", "left").select(
        F.col("item").alias("fingerprint"),
        F.coalesce("leader", "first").alias("leader"),
    )
    return fingerprints.join(materialize(leader_lookup), "fingerprint").select(
        "key", "fingerprint", "leader"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep each group's leader with all its columns. Ties on id and text go to the smallest row cast to string."""
    groups = group_near_duplicates(docs, shingle, max_distance, originals=originals)
    leaders = materialize(
        groups.where(F.col("key") == F.col("leader")).groupBy("key").count()
    )
    keyed = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    unique_rows = keyed.join(leaders.where(F.col("count") == 1), "key", "left_semi")
    duplicate_keys = leaders.where(F.col("count") > 1)
    if duplicate_keys.isEmpty():
        return unique_rows.select("row.*")
    first_row = F.min_by("row", F.col("row").cast("string"))
    return unique_rows.union(
        keyed.join(duplicate_keys, "key", "left_semi").groupBy("key").agg(first_row)
    ).select("row.*")


def _with_fingerprint(
    docs: DataFrame, shingle: int, *columns: Column | str
) -> DataFrame:
    texts = docs.select(*columns, text_or_empty().cast("binary").alias("text"))
    return map_values(
        texts, "text", lambda text: (fingerprint(text, shingle),), "fingerprint long"
    )


def _compute_original_fingerprints(
    docs: DataFrame, originals: DataFrame, shingle: int
) -> DataFrame:
    """Return ``key, uncut`` (the original's fingerprint). Joins line hashes rather than text, one original per id."""
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.hash(line)).alias(
        "lines"
    )
    hashed = _with_fingerprint(originals, shingle, "doc_id", line_hashes)
    originals_by_id = materialize(
        hashed.groupBy("doc_id").agg(
            F.min(F.struct("fingerprint", "lines")).alias("original")
        )
    )
    joined = docs.select("doc_id", document_key().alias("key"), line_hashes).join(
        originals_by_id, "doc_id"
    )
    is_subset_of_original = F.size(F.array_except("lines", "original.lines")) == 0
    return joined.where(is_subset_of_original).select(
        "key", F.col("original.fingerprint").alias("uncut")
    )


def _segment_bit_ranges(max_distance: int) -> list[range]:
    num_segments = max_distance // 2 + 1
    return [
        range(low, high)
        for low, high in pairwise(
            _FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
        )
    ]


def _build_bit_masks(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Return masks per bit for the rest of its segment, and per (part, bit) for that part of the bits outside it."""
    bit_segments = [
        (bit, segment)
        for segment in _segment_bit_ranges(max_distance)
        for bit in segment
    ]
    variant_masks = [
        sum(1 << other for other in segment if other != bit)
        for bit, segment in bit_segments
    ]
    outside_bits = [
        [1 << other for other in range(_FINGERPRINT_BITS) if other not in segment]
        for _, segment in bit_segments
    ]
    part_masks = [
        sum(bits[part :: max_distance + 1])
        for part in range(max_distance + 1)
        for bits in outside_bits
    ]
    return np.array(variant_masks, np.uint64), np.array(part_masks, np.uint64)


def _make_verifier(
    max_distance: int, rows: pa.Table
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build the candidate pair check. Equal segments collide in every variant, so only the first variant counts."""
    fingerprints = rows["item"].to_numpy().view(np.uint64)
    masked_bits = (rows["bucket"].to_numpy() & (_FINGERPRINT_BITS - 1)).astype(
        np.uint64
    )
    is_first_variant = np.isin(
        masked_bits, [segment[0] for segment in _segment_bit_ranges(max_distance)]
    )

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        differing_bits = fingerprints[left] ^ fingerprints[right]
        is_canonical_bucket = is_first_variant[left] | (
            (differing_bits >> masked_bits[left]) & 1
        ).astype(bool)
        return (np.bitwise_count(differing_bits) <= max_distance) & is_canonical_bucket

    return verify_pairs
