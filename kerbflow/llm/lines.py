"""Line deduplication using a segment-partitioned edit distance join.

Candidate pairs come from :mod:`kerbflow.llm.segments` buckets and are verified with a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kerbflow.llm.buckets import bucket_links, shared_buckets
from kerbflow.llm.edit_distance import levenshtein_distance, is_within_edit_distance
from kerbflow.llm.runtime import map_values
from kerbflow.llm.segments import (
    MAX_EDITS,
    explode_buckets,
    segment_buckets,
    split_oversized_buckets,
)
from kerbflow.llm.text import document_key, let, index_range
from kerbflow.operators.graphs import connected_components
from kerbflow.session import materialize

_HISTOGRAM_BINS = 32


def repeated_lines(
    docs: DataFrame, max_edits: int = 2, block_size: int = 512
) -> DataFrame:
    """Return ``key, line_no, first, edits`` for every line that duplicates an earlier one.

    ``first`` is the position of the first occurrence (lowest ``doc_id``) in the line's cluster, and
    ``edits`` is the edit distance to it. Lines are split on ``\\n`` and numbered from 0. Two lines of
    any length are linked if they are within ``max_edits``. Clusters are the connected components of
    these links, so ``edits`` can exceed ``max_edits``. Blank lines are ignored. Rows with the same id
    and text are treated as one document.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")
    lines_df = docs.select(
        document_key().alias("key"),
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    non_blank_df = lines_df.where(F.col("line").rlike(r"\S")).select(
        F.struct("key", "line_no").alias("place"), "line"
    )
    signatures_df = map_values(
        non_blank_df,
        "line",
        partial(_compute_line_signature, max_edits),
        "item binary, buckets array<long>",
    )
    occurrences_df = materialize(signatures_df)

    # Collapse exact duplicates so that each distinct line is a single item from here on.
    aggregations = (
        F.min("place").alias("first"),
        F.count("*").alias("count"),
        F.first("buckets").alias("buckets"),
    )
    distinct_df = materialize(occurrences_df.groupBy("item").agg(*aggregations))
    members_df = materialize(
        shared_buckets(
            explode_buckets(distinct_df.select("item", "buckets"), max_edits)
        )
    )
    positions_df = materialize(
        distinct_df.join(members_df, "item", "left_semi").select(
            "item", "first.key", "first.line_no"
        )
    )
    contents = materialize(_fetch_lines(docs, positions_df))
    candidates_df = split_oversized_buckets(
        members_df, contents, max_edits, block_size
    ).join(contents, "item")
    labels_df = connected_components(
        bucket_links(candidates_df, partial(_make_verifier, max_edits), block_size)
    )

    label = F.col("label")
    clustered_df = materialize(
        distinct_df.join(labels_df.withColumnRenamed("node", "item"), "item", "left")
        .where(label.isNotNull() | (F.col("count") > 1))
        .select("item", "first", F.coalesce(label, "item").alias("label"))
    )
    canonical_df = clustered_df.groupBy("label").agg(
        F.min("first").alias("first"), F.min_by("item", "first").alias("kept")
    )
    mapping_df = materialize(
        clustered_df.drop("first")
        .join(materialize(canonical_df), "label")
        .select("item", "first", "kept")
    )
    duplicates_df = occurrences_df.join(
        materialize(_with_edit_distance(mapping_df, contents)), "item"
    ).where(F.col("place") != F.col("first"))
    return materialize(
        duplicates_df.select("place.key", "place.line_no", "first", "edits")
    )


def deduplicate_lines(docs: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return ``row, text, removed`` for every row: the input row, its deduplicated text, and the removed lines.

    ``removed`` lists ``line_no, first_doc_id, first_line_no, edits``; see :func:`repeated_lines`. Null
    texts and texts without duplicate lines are returned unchanged. Texts and lines may have any length,
    other columns pass through in ``row`` regardless of name, and empty input returns no rows.
    """
    first_cols = F.col("first.key.doc_id").alias("first_doc_id"), F.col(
        "first.line_no"
    ).alias("first_line_no")
    removed_agg = F.sort_array(
        F.collect_set(F.struct("line_no", *first_cols, "edits"))
    ).alias("removed")
    removals_df = repeated_lines(docs, max_edits).groupBy("key").agg(removed_agg)
    removed = F.col("removed")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            index_range(F.size(lines)), removed["line_no"]
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = F.when(removed.isNull(), F.col("row.text")).otherwise(
        let(F.split("row.text", "\n"), join_remaining_lines)
    )
    keyed_df = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    joined_df = keyed_df.join(materialize(removals_df), "key", "left")
    return joined_df.select(
        "row", text.alias("text"), F.coalesce(removed, F.array()).alias("removed")
    )


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    still_good: Callable[[Column], Column] = lambda text: text.rlike(r"\S"),
) -> DataFrame:
    """Remove duplicate lines from ``docs`` and update ``n_chars`` if present.

    A modified row is kept only if its remaining text passes ``still_good``, which defaults to a non-blank check.
    """
    deduplicated_df = deduplicate_lines(docs, max_edits)
    is_unchanged = F.size("removed") == 0
    text = F.col("text")
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return (
        deduplicated_df.where(is_unchanged | let(text, still_good))
        .select(row.alias("row"))
        .select("row.*")
    )


def _compute_line_signature(max_edits: int, line: str) -> tuple[bytes, list[int]]:
    """Return the 128-bit digest that identifies the line, and its segment buckets."""
    return xxh3_128_digest(line.encode()), segment_buckets(line, max_edits)


def _with_edit_distance(mapping_df: DataFrame, contents: DataFrame) -> DataFrame:
    """Return ``item, first, edits`` for ``mapping_df (item, first, kept)``: each line's distance to its canonical line."""
    is_canonical = F.col("item") == F.col("kept")
    joined_df = (
        mapping_df.where(~is_canonical)
        .join(contents, "item")
        .join(contents.toDF("kept", "kept_line"), "kept")
    )
    pairs_df = joined_df.select(
        "item", "first", F.array("line", "kept_line").alias("pair")
    )
    distances_df = map_values(
        pairs_df, "pair", lambda pair: (levenshtein_distance(*pair),), "edits int"
    )
    return distances_df.union(
        mapping_df.where(is_canonical).select("item", "first", F.lit(0))
    )


def _fetch_lines(docs: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Look up ``item, line`` for ``positions_df (item, key, line_no)``, so that only candidate lines carry their text."""
    per_doc_df = materialize(
        positions_df.groupBy("key").agg(
            F.collect_list(F.struct("item", "line_no")).alias("wanted")
        )
    )

    def extract_lines(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda entry: F.struct(
                entry["item"], F.make_valid_utf8(lines[entry["line_no"]])
            ),
        )

    matched_df = docs.select(document_key().alias("key"), "text").join(
        per_doc_df, "key"
    )
    return matched_df.select(
        F.inline(let(F.split("text", "\n"), extract_lines)).alias("item", "line")
    ).distinct()


def _make_verifier(
    max_edits: int, rows: pa.Table
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a function that checks whether candidate pairs are within ``max_edits``.

    One edit changes a line's length by at most 1 and its character histogram by at most 2, which
    prunes most pairs before the edit distance is computed.
    """
    encoded = rows["line"].combine_chunks().dictionary_encode()
    lines = encoded.dictionary.to_pylist()
    line_indices = encoded.indices.to_numpy()
    is_indexed = rows["indexed"].to_numpy()
    lengths = np.array([len(line) for line in lines])[line_indices]
    char_bins = (
        np.frombuffer(line.encode("utf-32-le"), "<u4") % _HISTOGRAM_BINS
        for line in lines
    )
    histograms = np.array(
        [np.bincount(bins, minlength=_HISTOGRAM_BINS) for bins in char_bins], np.int32
    )

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = (is_indexed[left] | is_indexed[right]) & (
            np.abs(lengths[left] - lengths[right]) <= max_edits
        )
        left_ids = line_indices[left[is_match]]
        right_ids = line_indices[right[is_match]]
        is_similar = (
            np.abs(histograms[left_ids] - histograms[right_ids]).sum(axis=1)
            <= 2 * max_edits
        )
        is_similar[is_similar] = [
            is_within_edit_distance(lines[a], lines[b], max_edits)
            for a, b in zip(left_ids[is_similar], right_ids[is_similar])
        ]
        is_match[is_match] = is_similar
        return is_match

    return verify_pairs
