"""Token shards in training order, which a data loader can read sequentially and resume at any step.

Documents are tokenized, concatenated with an end token and split into fixed-length sequences. A seeded
permutation assigns each sequence its slot in the training order, with no sort or lookup table.
Shard ``n`` holds the ``n``-th range of slots, so a slot's file and byte offset can be computed directly.
"""

from __future__ import annotations

import json
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark.errors import PythonException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.times import floor_div
from kerbflow.llm.bpe import Vocabulary, encode_by_words, find_word_boundaries
from kerbflow.llm.buckets import rebatch_by_key
from kerbflow.llm.offsets import with_cumulative_offsets
from kerbflow.llm.ragged import RaggedArray
from kerbflow.llm.runtime import map_arrays, map_batches
from kerbflow.llm.text import document_key, let, index_range, text_or_empty
from kerbflow.session import get_shuffle_partitions
from kerbflow.storage import StoragePath

_FEISTEL_ROUNDS = 6
_TOKENIZE_BATCH_BYTES = 8 << 20
_SHARDS_PER_TASK = 32
_MANIFEST_FILE = "manifest.json"
_PLAN_FILE = "_plan.json"
_INDEX_SCHEMA = "slot long, shard int, byte_offset long, sequence long, n_tokens int, doc_ids array<long>, crc32 long"

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


@dataclass(frozen=True)
class ShardManifest:
    """The metadata needed to read the shards, stored alongside them."""

    sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_token: int
    seed: str
    vocabulary: str

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        return math.ceil(self.sequences / self.sequences_per_shard)


def feistel_permutation(number: Column, count: int, seed: str) -> Column:
    """Map ``number`` through the permutation of ``range(count)`` determined by ``seed``.

    A Feistel network permutes the range up to the next power of four. Cycle walking reapplies it to
    out-of-range values until they are below ``count``, which takes fewer than four steps on average.
    Expressions cannot loop indefinitely, so the walk fails after 512 steps, with probability 1 in 10^64.
    """
    half_bits = max(1, ((count - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1

    def feistel_round(value: Column, round_number: Column) -> Column:
        left = F.shiftright(value, half_bits)
        right = value.bitwiseAND(mask)
        return F.shiftleft(right, half_bits) + left.bitwiseXOR(
            F.xxhash64(F.lit(seed), round_number, right).bitwiseAND(mask)
        )

    def cycle_walk(value: Column, depth: int) -> Column:
        """Take up to ``8 ** depth`` steps, nested so that an in-range value short-circuits the remaining ones."""
        if depth == 0:
            return F.aggregate(
                index_range(F.lit(_FEISTEL_ROUNDS)), value, feistel_round
            )
        steps = index_range(F.lit(8))
        return F.aggregate(
            steps,
            value,
            lambda acc, _: F.when(acc < count, acc).otherwise(
                cycle_walk(acc, depth - 1)
            ),
        )

    permuted = cycle_walk(cycle_walk(number.cast("long"), 0), 3)
    return let(
        permuted,
        lambda slot: F.when(slot < count, slot).otherwise(
            F.raise_error("cycle walk did not end")
        ),
    )


def write_training_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    seed: str = "0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    waves: int = 4,
) -> DataFrame:
    """Write ``shard-N.bin`` files, their index and a manifest to the directory ``path``, and return the index.

    The index has one row per sequence: ``slot, shard, byte_offset, sequence, n_tokens, doc_ids, crc32``.
    Every row of ``docs`` is written once, including duplicates; null or empty text yields only an end
    token. The last sequence is padded with end tokens, which ``n_tokens`` excludes. Empty input writes
    no shards. The output depends on the documents and the seed, but not on partitioning. Long texts
    span multiple sequences and are never truncated. Other columns are ignored.

    Shards are written in ``waves`` to limit how many tokens are shuffled at once. Shard writes are
    atomic, task retries are idempotent, and the manifest is written last. Rerunning on a directory with
    no manifest writes only the missing waves. Raises an error if the directory is already complete, was
    started with different documents or settings, or is not writable from the executors.
    """
    spark = docs.sparkSession
    folder = StoragePath(spark, path)
    if (folder / _MANIFEST_FILE).exists() or (
        folder.names() and not (folder / _PLAN_FILE).exists()
    ):
        raise FileExistsError(path)
    _check_shared_storage(folder)
    end_token = max(vocabulary.ranks().values()) + 1
    dtype = "<u2" if end_token < 1 << 16 else "<u4"

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        token_ids, bounds = encode_by_words(
            texts, vocabulary.pattern, partial(_encode_words, vocabulary)
        )
        terminated_ids = np.insert(token_ids.astype(dtype), bounds[1:], end_token)
        return [RaggedArray(terminated_ids, bounds + np.arange(len(bounds))).to_arrow()]

    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    n_tokens = F.octet_length("tokens") / np.dtype(dtype).itemsize
    tokenized = map_arrays(
        texts, "text", tokenize, "tokens binary", _TOKENIZE_BATCH_BYTES
    )
    stream = with_cumulative_offsets(
        tokenized, [], "key", n_tokens, pieces=16 * get_shuffle_partitions(spark)
    )
    total_tokens, corpus_checksum = stream.agg(
        F.sum("weight"), F.sum(F.xxhash64("key").cast("decimal(28)")).cast("string")
    ).first()
    num_sequences = math.ceil((total_tokens or 0) / sequence_length)
    layout = ShardManifest(
        num_sequences,
        sequence_length,
        sequences_per_shard,
        dtype,
        end_token,
        seed,
        vocabulary.digest,
    )
    plan = {**asdict(layout), "waves": waves, "corpus": corpus_checksum}
    folder.write_json(_PLAN_FILE, plan)
    if (folder / _PLAN_FILE).read_json() != plan:
        raise FileExistsError(f"{path} was begun with other documents or settings")

    shards_per_wave = max(1, math.ceil(layout.shards / waves))
    index_dir = folder / "index"
    for wave, first_shard in enumerate(
        range(0, max(1, layout.shards), shards_per_wave)
    ):
        if not (index_dir / f"wave={wave}").exists():
            staging_dir = index_dir.draft()
            _written_wave(
                stream,
                layout,
                range(first_shard, first_shard + shards_per_wave),
                folder.uri(),
            ).write.parquet(staging_dir.path)
            index_dir.commit(staging_dir, f"wave={wave}")
    folder.write_json(_MANIFEST_FILE, asdict(layout))
    return spark.read.schema(_INDEX_SCHEMA).parquet(index_dir.path).drop("wave")


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark (Hadoop) URI to its Arrow equivalent."""
    scheme, colon, rest = uri.partition(":")
    return _ARROW_SCHEMES.get(scheme, scheme) + colon + rest


def read_sequences(path: str, start: int = 0) -> Iterator[np.ndarray]:
    """Yield a completed directory's sequences in training order, from slot ``start``. Does not require Spark."""
    filesystem, folder = fs.FileSystem.from_uri(to_arrow_uri(path))
    with filesystem.open_input_stream(f"{folder}/{_MANIFEST_FILE}") as manifest_file:
        layout = ShardManifest(**json.loads(manifest_file.read()))
    first_shard, sequences_to_skip = divmod(start, layout.sequences_per_shard)
    for shard in range(first_shard, layout.shards):
        with filesystem.open_input_file(f"{folder}/{_shard_name(shard)}") as file:
            file.seek(
                min(file.size(), sequences_to_skip * layout.stride)
                if shard == first_shard
                else 0
            )
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, layout.dtype)


def _check_shared_storage(folder: StoragePath) -> None:
    """Fail now, and not after tokenising, unless Spark sees a file that a task writes to the folder through Arrow."""
    uri = to_arrow_uri(folder.uri())
    probe_name = f"_probe-{uuid.uuid4().hex}"

    def write_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        filesystem.open_output_stream(f"{root}/{probe_name}").close()
        yield from batches

    try:
        folder.make_folder()
        map_batches(folder.spark.range(0, 1, 1, 1), write_probe, "id long").collect()
    except PythonException as error:
        raise OSError(f"executors cannot write to {uri} through Arrow") from error
    if not (folder / probe_name).exists():
        raise OSError(
            f"{uri} is not the same folder for Spark and for Arrow on the executors"
        )
    (folder / probe_name).remove()


def _written_wave(
    stream: DataFrame, layout: ShardManifest, shards: range, uri: str
) -> DataFrame:
    """Return the index of ``shards``. Evaluating it writes the shard files, one contiguous range per task."""
    num_tasks = min(
        len(shards),
        max(
            get_shuffle_partitions(stream.sparkSession),
            math.ceil(len(shards) / _SHARDS_PER_TASK),
        ),
    )
    slots = range(
        shards.start * layout.sequences_per_shard,
        shards.stop * layout.sequences_per_shard,
    )
    fragments = stream.select(
        F.col("key.doc_id").cast("long").alias("doc_id"),
        F.inline(_split_at_sequence_boundaries(layout, slots)),
    )
    shard = floor_div(F.col("slot"), layout.sequences_per_shard)
    partition_id = floor_div((shard - shards.start) * num_tasks, len(shards)).cast(
        "int"
    )
    partitioned = fragments.withColumn("shard", shard.cast("int")).repartitionById(
        num_tasks, partition_id
    )
    return map_batches(
        partitioned.sortWithinPartitions("slot", "start"),
        partial(_write, layout, uri),
        _INDEX_SCHEMA,
    )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for table in rebatch_by_key(batches, "shard"):
        _, starts, sizes = np.unique(
            table["shard"].to_numpy(), return_index=True, return_counts=True
        )
        yield from map(table.slice, starts, sizes)


def _split_at_sequence_boundaries(layout: ShardManifest, slots: range) -> Column:
    """Split a row's ``tokens``, starting at ``offset``, at sequence boundaries and keep the fragments in ``slots``."""
    length = layout.sequence_length
    itemsize = np.dtype(layout.dtype).itemsize
    offset = F.col("offset")

    def assign_slot(sequence: Column) -> Column:
        slot = feistel_permutation(sequence, layout.sequences, layout.seed)
        return F.struct(slot.alias("slot"), sequence.alias("sequence"))

    def build_fragment(tokens: Column, assignment: Column) -> Column:
        relative_offset = (assignment["sequence"] * length - offset).cast("int")
        tokens_to_skip = F.greatest(relative_offset, F.lit(0))
        start = F.greatest(-relative_offset, F.lit(0))
        token_slice = F.substring(
            tokens, tokens_to_skip * itemsize + 1, (length - start) * itemsize
        )
        return assignment.withField("start", start).withField("tokens", token_slice)

    sequences = F.sequence(
        floor_div(offset, length), floor_div(offset + F.col("weight") - 1, length)
    )
    assignments = F.filter(
        F.transform(sequences, assign_slot),
        lambda x: x["slot"].between(slots.start, slots.stop - 1),
    )
    return let(
        F.col("tokens"),
        lambda tokens: F.transform(assignments, lambda x: build_fragment(tokens, x)),
    )


def _write(
    layout: ShardManifest, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each shard in a partition and yield its index rows. The fragments must already be sorted."""
    filesystem, folder = fs.FileSystem.from_uri(to_arrow_uri(uri))
    padding = np.array([layout.end_token], layout.dtype).tobytes()
    for fragments in _iter_shards(batches):
        shard = fragments["shard"][0].as_py()
        slots, first_indices = np.unique(
            fragments["slot"].to_numpy(), return_index=True
        )
        bounds = np.append(first_indices, fragments.num_rows).astype(np.int32)
        token_chunks = fragments["tokens"].to_pylist()
        n_tokens = []
        checksums = []
        staging_path = f"{folder}/_{uuid.uuid4().hex}"
        with filesystem.open_output_stream(staging_path, buffer_size=1 << 20) as file:
            for low, high in zip(bounds, bounds[1:]):
                sequence = b"".join(token_chunks[low:high])
                n_tokens.append(len(sequence) // len(padding))
                sequence += padding * (layout.sequence_length - n_tokens[-1])
                checksums.append(zlib.crc32(sequence))
                file.write(sequence)
        filesystem.move(staging_path, f"{folder}/{_shard_name(shard)}")
        yield pa.record_batch(
            {
                "slot": slots,
                "shard": np.full(len(slots), shard, np.int32),
                "byte_offset": slots % layout.sequences_per_shard * layout.stride,
                "sequence": fragments["sequence"].to_numpy()[first_indices],
                "n_tokens": np.array(n_tokens, np.int32),
                "doc_ids": pa.ListArray.from_arrays(
                    bounds, fragments["doc_id"].combine_chunks()
                ),
                "crc32": np.array(checksums, np.int64),
            }
        )


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    """Encode ``words``, batching adjacent ones that cannot merge and splitting the result by token byte lengths."""
    encoding, token_lengths = _load_encoding(vocabulary)
    word_bytes = RaggedArray.of(words)
    is_word_boundary = find_word_boundaries(word_bytes, vocabulary.pattern)[
        word_bytes.bounds
    ]
    runs = (
        word_bytes.joined(np.union1d([0], np.flatnonzero(~is_word_boundary)))
        .to_arrow()
        .to_pylist()
    )
    token_ids = np.concatenate(
        [
            encoding.encode_to_numpy(run.decode(), disallowed_special=())
            for run in runs or [b""]
        ]
    )
    end_offsets = np.cumsum(token_lengths[token_ids])
    return RaggedArray(
        token_ids.astype("<u4"),
        np.searchsorted(end_offsets, word_bytes.bounds, side="right"),
    ).to_arrow()


@lru_cache(maxsize=1)
def _load_encoding(vocabulary: Vocabulary) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Return the tokenizer and the byte length of each of its tokens."""
    ranks = vocabulary.ranks()
    token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    token_lengths[list(ranks.values())] = list(map(len, ranks))
    encoding = tiktoken.Encoding(
        "corpus", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding, token_lengths
