from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbflow.llm import bpe, queries, token_shards
from kerbflow.llm.ragged import RaggedArray
from kerbflow.llm.text import document_key
from tests.llm.corpus import (
    frame,
    edge_case_rows,
    prose,
    make_document_rows,
    write_corpus,
)

ROWS = (
    make_document_rows(prose(seed, 1 + seed * 3) for seed in range(40))
    + edge_case_rows()
)


def collect_permutation(session, count: int, seed: str, start: int = 0) -> np.ndarray:
    slots_df = session.range(start, count).select(
        token_shards.feistel_permutation(F.col("id"), count, seed)
    )
    return np.array(slots_df.collect())[:, 0]


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 63, 64, 65, 16_385])
def test_permutation_is_bijective(session, count):
    assert sorted(collect_permutation(session, count, "seed")) == list(range(count))


def test_permutation_shuffles_and_depends_on_seed(session):
    first, second = (collect_permutation(session, 10_000, seed) for seed in "ab")
    assert abs(np.corrcoef(np.arange(10_000), first)[0, 1]) < 0.05
    assert (first == second).sum() < 10
    assert collect_permutation(session, 10**13, "a", start=10**13 - 5).max() < 10**13


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text("ab é's.   \n\t\x85\xa0\u2003…0"), max_size=6))
def test_batched_word_encoding_matches_reference_tokenizer(vocabulary, library, texts):
    encode = partial(token_shards._encode_words, vocabulary)
    encoded = (
        bpe.encode_by_words(pa.array(texts, pa.string()), vocabulary.pattern, encode)
        .to_arrow()
        .to_pylist()
    )
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
        map(library.encode_ordinary, texts)
    )


def test_shards_contain_each_document_once_and_are_readable_from_any_slot(
    session, tmp_path
):
    vocabulary = bpe.Vocabulary.load()
    path = str(tmp_path / "with space")
    layout = {"sequence_length": 64, "sequences_per_shard": 100}
    index = (
        token_shards.write_training_shards(
            frame(session, ROWS), vocabulary, path, **layout
        )
        .orderBy("slot")
        .collect()
    )
    sequences = list(token_shards.read_sequences(path))
    assert [row.slot for row in index] == list(range(len(sequences)))
    assert all(
        zlib.crc32(sequences[row.slot]) == row.crc32 and len(sequences[row.slot]) == 64
        for row in index
    )
    assert all(
        (row.shard, row.byte_offset) == (row.slot // 100, row.slot % 100 * 128)
        for row in index
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        row[0] for row in ROWS
    }

    stream = np.concatenate(
        [
            sequences[row.slot][: row.n_tokens]
            for row in sorted(index, key=lambda row: row.sequence)
        ]
    )
    codec = bpe.Codec(vocabulary)
    documents = np.split(stream, np.flatnonzero(stream == 50256) + 1)[:-1]
    written = [ids[:-1].astype("<u4").tobytes() for ids in documents]
    texts = [row[1] or "" for row in ROWS]
    assert sorted(written) == sorted(map(codec.encode, texts))
    assert sorted(
        codec.decode_all(RaggedArray.of(pa.array(written), "<u4")).to_pylist()
    ) == sorted(map(str.encode, texts))

    for start in (1, 100, 257, len(sequences), len(sequences) + 1):
        assert [
            sequence.tobytes() for sequence in token_shards.read_sequences(path, start)
        ] == [sequence.tobytes() for sequence in sequences[start:]]

    rerun_path = str(tmp_path / "again")
    token_shards.write_training_shards(
        frame(session, ROWS[::-1]).repartition(3),
        vocabulary,
        rerun_path,
        waves=1,
        **layout,
    )
    assert np.array_equal(list(token_shards.read_sequences(rerun_path)), sequences)
    with pytest.raises(FileExistsError):
        token_shards.write_training_shards(frame(session, ROWS), vocabulary, rerun_path)


def test_empty_input_writes_manifest_and_no_shards(session, tmp_path):
    output_path = str(tmp_path / "out")
    assert (
        queries.training_order(
            session, write_corpus(session, tmp_path, []), output_path
        ).collect()
        == []
    )
    assert list(token_shards.read_sequences(output_path)) == []


def reference_feistel(index: int, count: int, seed: str) -> int:
    half_bits = next(bits for bits in range(1, 32) if 4**bits >= count)
    while True:
        left, right = divmod(index, 2**half_bits)
        for round_number in range(6):
            hashed = 42
            for part in (
                seed.encode(),
                round_number.to_bytes(4, "little"),
                right.to_bytes(8, "little"),
            ):
                hashed = xxhash.xxh64_intdigest(part, hashed)
            left, right = right, left ^ hashed % 2**half_bits
        index = left * 2**half_bits + right
        if index < count:
            return index


@pytest.mark.parametrize("count", [1, 5, 64, 1000])
def test_permutation_matches_reference_feistel_with_cycle_walking(session, count):
    assert collect_permutation(session, count, "key").tolist() == [
        reference_feistel(i, count, "key") for i in range(count)
    ]


def test_training_order_matches_reference_packing_and_shuffling(
    session, tmp_path, library
):
    data_dir = write_corpus(session, tmp_path, ROWS)
    output_path = str(tmp_path / "out")
    ordered_rows = (
        frame(session, ROWS)
        .orderBy(F.shiftrightunsigned(F.xxhash64(document_key()), 1))
        .collect()
    )
    stream = [
        token
        for row in ordered_rows
        for token in [*library.encode_ordinary(row.text or ""), 50256]
    ]
    packed = np.array(stream + [50256] * (-len(stream) % 2048)).reshape(-1, 2048)
    slots = [reference_feistel(i, len(packed), "0") for i in range(len(packed))]
    index_df = queries.training_order(session, data_dir, output_path)
    assert sorted(index_df.select("sequence", "slot").collect()) == list(
        enumerate(slots)
    )
    assert np.array_equal(
        list(token_shards.read_sequences(output_path)), packed[np.argsort(slots)]
    )


def test_run_interrupted_between_waves_resumes_with_identical_output(
    session, tmp_path, vocabulary, monkeypatch
):
    write = partial(
        token_shards.write_training_shards,
        sequence_length=64,
        sequences_per_shard=8,
        waves=2,
    )
    docs_df = frame(session, ROWS[:40])
    path = tmp_path / "stopped"
    write_wave = token_shards._written_wave
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            token_shards,
            "_written_wave",
            lambda *args: 1 / 0 if args[2].start else write_wave(*args),
        )
        write(docs_df, vocabulary, str(path))
    shard_mtimes = {shard: shard.stat().st_mtime_ns for shard in path.glob("*.bin")}
    with pytest.raises(FileExistsError, match="other documents"):
        write(docs_df.withColumn("doc_id", -F.col("doc_id")), vocabulary, str(path))

    resumed, fresh = (
        sorted(write(docs_df, vocabulary, str(folder)).collect())
        for folder in (path, tmp_path / "fresh")
    )
    assert resumed == fresh
    assert np.array_equal(
        *[
            list(token_shards.read_sequences(str(folder)))
            for folder in (path, tmp_path / "fresh")
        ]
    )
    assert shard_mtimes and shard_mtimes == {
        shard: shard.stat().st_mtime_ns for shard in shard_mtimes
    }


def test_path_unsupported_by_arrow_fails_before_tokenization(
    session, tmp_path, vocabulary, monkeypatch
):
    assert token_shards.to_arrow_uri("s3a://bucket/s3a:x") == "s3://bucket/s3a:x"
    monkeypatch.setitem(token_shards._ARROW_SCHEMES, "file", "unknown")
    unreadable_df = frame(session, ROWS).withColumn(
        "text", F.raise_error("was read").cast("string")
    )
    with pytest.raises(OSError, match="through Arrow"):
        token_shards.write_training_shards(
            unreadable_df, vocabulary, str(tmp_path / "out")
        )
