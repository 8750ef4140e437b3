"""Product quantization: each subvector is replaced by the index of its nearest codebook centroid.

The codebooks are trained on all rows with Lloyd's algorithm. In each iteration, every task runs the
dual-tree search over blocks of its rows and emits one partial sum per centroid. Spark aggregates those,
so no vectors are shuffled, and the driver holds only the codebooks, whose size is independent of the input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.functions.json import collection_literal
from kerbflow.llm import dual_tree
from kerbflow.llm.runtime import map_batches

# Larger blocks give deeper trees, which prune more. A task uses tens of times this much memory.
_BLOCK_BYTES = 4 << 20

_CODEBOOK_SCHEMA = "part long, entry long, components array<long>, scale long"


@dataclass(frozen=True)
class Codebooks:
    """Fixed-point centroids, indexed as ``entries[part, entry, position]``, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    @property
    def length(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def cut(self, vectors: np.ndarray) -> np.ndarray:
        """Scale and floor ``vectors``, then split them into subvectors indexed as ``[part, vector, position]``."""
        parts, size, subvector_dim = self.entries.shape
        scaled = np.floor(vectors.astype(np.float64) * self.scale)
        max_magnitude = math.isqrt(
            (2**63 - 1) // (4 * max(self.length, subvector_dim * (size + 1)))
        )
        if np.abs(scaled).max(initial=0) > max_magnitude:
            raise OverflowError(
                f"distances leave 64 bits for components beyond {max_magnitude / self.scale:g}; lower scale"
            )
        return (
            scaled.astype(np.int64).reshape(-1, parts, subvector_dim).transpose(1, 0, 2)
        )

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the approximate vector from its code."""
        return self.entries[np.arange(len(code)), list(code)].ravel() / self.scale

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per centroid to a new Parquet table. Codes cannot be decoded without their codebooks."""
        indices = np.ndindex(self.entries.shape[:2])
        rows = [(*index, self.entries[index].tolist(), self.scale) for index in indices]
        spark.createDataFrame(rows, _CODEBOOK_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load codebooks written by :meth:`save`, to encode new vectors consistently or decode existing codes."""
        rows = sorted(spark.read.schema(_CODEBOOK_SCHEMA).parquet(path).collect())
        entries = np.array([row.components for row in rows], np.int64)
        last_row = rows[-1]
        return cls(
            entries.reshape(
                last_row.part + 1, last_row.entry + 1, len(last_row.components)
            ),
            last_row.scale,
        )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows whose ``embedding`` is non-null and has only finite components."""
    return vectors.where(
        F.forall("embedding", lambda component: F.abs(component) < math.inf)
    )


def train_codebooks(
    vectors: DataFrame,
    parts: int = 16,
    size: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks | None:
    """Train ``size`` centroids for each of the ``parts`` subspaces of ``vectors (vec_id, embedding)``.

    Centroids are initialized from the valid vectors with the smallest ids; null ids sort last, and ties are
    broken by embedding. Fewer than ``size`` vectors give fewer centroids. Each round moves a centroid to the
    floored mean of its subvectors, and leaves it unchanged if it has none. Duplicate rows each count.

    Only vectors of the most common length divisible by ``parts`` are used, preferring the shorter on a tie.
    Returns None if there is no such length, for example on empty input. Other columns are ignored.
    Raises an error if a component is large enough to overflow 64-bit distances, about 700,000 by default.
    """
    if not 1 <= size <= 256:
        raise ValueError("a code has one byte per part, so size must be from 1 to 256")
    valid_vectors = filter_valid_vectors(vectors.select("vec_id", "embedding"))
    length = F.size("embedding")
    divisible_vectors = valid_vectors.where((length > 0) & (length % parts == 0))
    most_common = (
        divisible_vectors.groupBy(length.alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if most_common is None:
        return None
    training_vectors = valid_vectors.where(length == most_common.length)
    # A step after the limit makes a task merge each partition's top rows, so only the final rows reach the driver.
    seed_vectors = (
        training_vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(size)
        .coalesce(1)
    )
    seeds = [row.embedding for row in seed_vectors.collect()]
    codebooks = Codebooks(
        np.zeros((parts, len(seeds), len(seeds[0]) // parts), np.int64), scale
    )
    codebooks = replace(codebooks, entries=codebooks.cut(np.array(seeds)))
    for _ in range(rounds):
        codebooks = _run_lloyd_iteration(
            codebooks, training_vectors.select("embedding")
        )
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks | None) -> DataFrame:
    """Return ``row, code, error`` per valid vector: its other columns, one byte per part, and the squared error.

    Ties go to the lowest centroid index. Null vectors and vectors with a null or non-finite component
    are dropped. Vectors whose length does not match the codebooks get a null code and error.
    """
    other_columns = F.struct(
        *[
            F.col(f"`{name.replace('`', '``')}`")
            for name in vectors.columns
            if name != "embedding"
        ]
    )
    valid_vectors = filter_valid_vectors(vectors).select(
        other_columns.alias("row"), "embedding"
    )
    if codebooks is None:
        return valid_vectors.select(
            "row",
            F.lit(None).cast("binary").alias("code"),
            F.lit(None).cast("long").alias("error"),
        )
    parts = len(codebooks.entries)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _coalesce_batches(batches):
            length_matches = (
                block["embedding"].value_lengths().to_numpy() == codebooks.length
            )
            points = codebooks.cut(
                block["embedding"].filter(length_matches).flatten().to_numpy()
            )
            codes = (
                dual_tree.assign(points, codebooks.entries).codes
                if length_matches.any()
                else np.zeros((parts, 0), np.int64)
            )
            errors = (
                (points - codebooks.entries[np.arange(parts)[:, None], codes]) ** 2
            ).sum(axis=(0, 2))
            buffers = [None, pa.py_buffer(codes.T.astype(np.uint8).tobytes())]
            binary_codes = pa.Array.from_buffers(
                pa.binary(parts), len(errors), buffers
            ).cast(pa.binary())
            indices = pa.array(np.cumsum(length_matches) - 1, mask=~length_matches)
            yield pa.record_batch(
                [
                    block["row"],
                    binary_codes.take(indices),
                    pa.array(errors).take(indices),
                ],
                schema.names,
            )

    schema = (
        StructType([valid_vectors.schema["row"]])
        .add("code", "binary")
        .add("error", "long")
    )
    return map_batches(valid_vectors, encode_batches, schema)


def decode_vector(code: Column, codebooks: Codebooks) -> Column:
    """Column version of :meth:`Codebooks.decode`. Returns null for a null, wrong-length or out-of-range code."""

    def lookup_centroid(codebook: Column, part: Column) -> Column:
        return F.get(
            codebook,
            F.conv(F.hex(F.substr(code, part + 1, F.lit(1))), 16, 10).cast("int"),
        )

    lookup_table = collection_literal(
        (codebooks.entries / codebooks.scale).tolist(), "array<array<array<double>>>"
    )
    return F.when(
        F.length(code) == len(codebooks.entries),
        F.flatten(F.transform(lookup_table, lookup_centroid)),
    )


def _run_lloyd_iteration(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    """Run one iteration of Lloyd's algorithm and return the updated codebooks."""
    parts, size, subvector_dim = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, size, subvector_dim + 1), np.int64)
        for block in _coalesce_batches(batches):
            assignment = dual_tree.assign(
                codebooks.cut(block["embedding"].flatten().to_numpy()),
                codebooks.entries,
            )
            totals += np.dstack([assignment.sums, assignment.counts])
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "total": totals.ravel()[cells]})

    totals = np.zeros((parts, size, subvector_dim + 1), np.int64)
    for cell, total in (
        map_batches(vectors, compute_partial_sums, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .collect()
    ):
        totals.flat[cell] = total
    sums = totals[:, :, :subvector_dim]
    counts = totals[:, :, subvector_dim:]
    return replace(
        codebooks,
        entries=np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries),
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(b.nbytes for b in buffered) >= _BLOCK_BYTES:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)
