from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbflow.llm import dual_tree, queries, vector_codes
from tests.llm.corpus import sort_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_assign(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return codes, cluster sums, cluster counts and minimum squared distances by exhaustive search."""
    distances = ((points[:, :, None] - centroids[:, None]) ** 2).sum(axis=3)
    one_hot = (
        distances.argmin(axis=2)[:, :, None] == np.arange(centroids.shape[1])
    ).astype(np.int64)
    return (
        distances.argmin(axis=2),
        one_hot.transpose(0, 2, 1) @ points,
        one_hot.sum(axis=1),
        distances.min(axis=2),
    )


def reference_lloyd(rows: list[tuple]) -> list[tuple]:
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    points = (
        np.array([[math.floor(256 * x) for x in row[1]] for row in valid_rows])
        .reshape(len(valid_rows), 16, -1)
        .swapaxes(0, 1)
    )
    centroids = points[:, :64]
    for _ in range(2):
        _, sums, counts, _ = brute_force_assign(points, centroids)
        centroids = np.where(
            counts[:, :, None] > 0, sums // np.maximum(counts, 1)[:, :, None], centroids
        )
    codes, _, _, distances = brute_force_assign(points, centroids)
    errors = distances.sum(axis=0).tolist()
    error_by_label = Counter()
    for row, error in zip(valid_rows, errors):
        error_by_label[row[2]] += error
    digest = hashlib.sha256(
        ",".join(map(str, centroids.ravel().tolist())).encode()
    ).hexdigest()
    encoded = zip(valid_rows, codes.T.tolist(), errors)
    return [
        (row[0], bytes(code).hex(), error, error_by_label[row[2]], digest)
        for row, code, error in encoded
    ]


def run_job(session, data_dir, rows: list[tuple]) -> list[tuple]:
    df = session.createDataFrame(rows, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "1 code", "2 error", "3 row", "4 label_error"
    )
    df.write.parquet(str(data_dir / "embeddings.parquet"))
    return sort_rows(queries.embedding_codes(session, str(data_dir)).collect())


def vectors(count: int, dim: int = 32, seed: int = 0) -> list[list[float]]:
    return (
        np.random.default_rng(seed)
        .normal(0, 0.01, (count, dim))
        .astype(np.float32)
        .tolist()
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    *[st.integers(1, max_value) for max_value in (3, 700, 70, 5)],
    st.sampled_from([1, 3, 100, 10**6]),
    st.integers(0, 99),
)
def test_dual_tree_matches_brute_force_including_ties(
    num_subspaces, num_points, num_centroids, dim, spread, seed
):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-spread, spread, (num_subspaces, n, dim))
        for n in (num_points, num_centroids)
    )
    for actual, expected in zip(
        dual_tree.assign(points, centroids)[:3], brute_force_assign(points, centroids)
    ):
        assert np.array_equal(actual, expected)


def test_dual_tree_prunes_most_distances_and_assigns_clusters_in_bulk():
    rng = np.random.default_rng(1)
    points = rng.normal(0, 32, (16, 16_000, 4)).astype(np.int64)
    assignment = dual_tree.assign(points, points[:, :64])
    assert assignment.distances < 0.1 * 16 * 16_000 * 64
    assert np.array_equal(
        assignment.codes[-1:], brute_force_assign(points[-1:], points[-1:, :64])[0]
    )

    centroids = rng.integers(-10_000, 10_000, (1, 8, 4))
    clusters = np.repeat(centroids, 2000, axis=1) + rng.integers(-5, 5, (1, 16_000, 4))
    assert dual_tree.assign(clusters, centroids).distances < 16_000 / 5


def test_embedding_codes_match_reference_lloyd_on_sample_data(session, sample_dir):
    embeddings_df = queries.read_table(session, str(sample_dir), "embeddings").select(
        "vec_id", "embedding", "label"
    )
    result_df = queries.embedding_codes(session, str(sample_dir))
    assert result_df.columns == [
        "vec_id",
        "code",
        "error",
        "label_error",
        "codebooks_sha256",
    ]
    assert sort_rows(result_df.collect()) == sort_rows(
        reference_lloyd(embeddings_df.collect())
    )


@pytest.mark.parametrize("count", [1, 20, 300])
def test_handles_nulls_ties_and_duplicate_rows(session, tmp_path, count):
    rows = [
        (id - 5, vector, [None, 1, 2][id % 3])
        for id, vector in enumerate(vectors(count))
    ]
    valid_vector = rows[0][1]
    rows += [rows[0]] * count + [
        (None, valid_vector, None),
        (-5, valid_vector[::-1], 7),
        (-9, None, 1),
    ]
    rows += [
        (-9, [invalid_value, *valid_vector[1:]], 1)
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    assert run_job(session, tmp_path, rows) == sort_rows(reference_lloyd(rows))


def test_dimension_mismatches_get_null_codes_and_do_not_affect_other_rows(
    session, tmp_path
):
    rows = [(2 * id, vector, 1) for id, vector in enumerate(vectors(80, 4096))]
    mismatched_rows = [
        (-3, [0.5] * 32, 2),
        (-2, [], 2),
        (-1, [0.5] * 7, 2),
        (1, [0.5] * 16, 2),
    ]
    expected = reference_lloyd(rows)
    null_code_rows = [
        (id, None, None, None, expected[0][-1]) for id, *_ in mismatched_rows
    ]
    assert run_job(session, tmp_path, mismatched_rows + rows) == sort_rows(
        expected + null_code_rows
    )


def test_empty_input_produces_no_codes(session, tmp_path):
    assert run_job(session, tmp_path, []) == []


def test_reconstruction_error_matches_reported_error_and_overflow_raises(session):
    df = session.createDataFrame(
        [(id, vector, 0) for id, vector in enumerate(vectors(50))], EMBEDDINGS_SCHEMA
    )
    codebooks = vector_codes.train_codebooks(df, parts=4, size=5, scale=4096)
    for row, code, error in vector_codes.encode_vectors(df, codebooks).collect():
        assert (
            (
                np.floor(np.array(vectors(50)[row.vec_id]) * 4096)
                - codebooks.decode(code) * 4096
            )
            ** 2
        ).sum() == error
    with pytest.raises(OverflowError, match="lower scale"):
        codebooks.cut(np.full(32, 1e30))


def test_saved_codebooks_encode_and_decode_new_vectors_in_spark(session, tmp_path):
    train_df, new_df = (
        session.createDataFrame(
            [(id, vector, 0) for id, vector in enumerate(vectors(300, seed=seed))],
            EMBEDDINGS_SCHEMA,
        )
        for seed in (1, 2)
    )
    trained = vector_codes.train_codebooks(
        train_df, parts=4, size=256, rounds=1, scale=1000
    )
    trained.save(session, str(tmp_path / "books"))
    loaded = vector_codes.Codebooks.load(session, str(tmp_path / "books"))
    assert np.array_equal(loaded.entries, trained.entries) and loaded.scale == 1000

    decoded_col = vector_codes.decode_vector(F.col("code"), loaded)
    actual = (
        vector_codes.encode_vectors(new_df, loaded)
        .select("code", decoded_col)
        .collect()
    )
    assert len(actual) == 300 and max(max(code) for code, _ in actual) > 127
    assert all(vector == trained.decode(code).tolist() for code, vector in actual)


def test_code_incompatible_with_codebooks_decodes_to_null(session):
    codebooks = vector_codes.Codebooks(np.arange(12).reshape(2, 3, 2), 2)
    codes = [b"\2\0", None, b"", b"\0", b"\0\0\0", b"\0\3"]
    df = session.createDataFrame(list(enumerate(codes)), "n long, code binary")
    actual = sorted(
        df.select("n", vector_codes.decode_vector(F.col("code"), codebooks)).collect()
    )
    assert [vector for _, vector in actual] == [[2.0, 2.5, 3.0, 3.5]] + [None] * 5
