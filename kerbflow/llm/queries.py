"""Job entry points ``(spark, data_dir)`` that run each corpus operator on a full table with production settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm import (
    bpe,
    chat_layouts,
    chat_templates,
    decontamination,
    fill_in_middle,
    language,
    licenses,
    lines,
    quality,
    secrets,
    sharding,
    simhash,
    token_shards,
    vector_codes,
)
from kerbflow.llm.runtime import configure_session
from kerbflow.llm.text import let
from kerbflow.session import materialize, new_scratch_path


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return configure_session(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def shard_placements(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document to one of ``shards`` byte-balanced shards by language, source and length."""
    sharded_df = sharding.assign_shards(
        read_table(spark, data_dir), ["lang", "source", "n_chars"], shards=shards
    )
    # Shards are balanced by bytes, so a document's assignment after adding a shard is undefined.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the known-pattern matches."""
    docs = read_table(spark, data_dir)
    scanned_df = secrets.scan_secrets(
        docs, secrets.train_models(secrets.generate_training_samples(docs))
    )
    known_kinds = [pattern.kind for pattern in secrets.KNOWN_PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return scanned_df.select(
        "doc_id",
        *[_size_as_long(filter_spans(kind)).alias(f"n_{kind}") for kind in known_kinds],
        F.sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document. The ``base`` columns cover pinned phrases only."""
    scanned_df = licenses.scan_licenses(read_table(spark, data_dir))
    detections = F.col("detections")
    pinned = F.filter(detections, lambda detection: detection["pinned"])

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        _size_as_long(pinned).alias("n_base"),
        F.array_min(pinned["first_word"]).alias("first_word"),
        F.array_max(pinned["first_word"]).alias("last_word"),
        format_labels(pinned).alias("base_labels"),
        format_labels(detections).alias("labels"),
        F.coalesce(F.array_max(detections["confidence"]), F.lit(0.0)).alias("score"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and round-trip decoded text."""
    return with_token_digests(read_table(spark, data_dir)).drop("token_ids")


def with_token_digests(docs: DataFrame) -> DataFrame:
    """Tokenize with the default vocabulary and return ``doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids``."""
    return bpe.encode_documents(docs, bpe.Vocabulary.load(), round_trip=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that stand in ten-word passages of ``benchmark.parquet``, and the items met."""
    overlaps_df = decontamination.measure_overlaps(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return overlaps_df.select(
        "doc_id",
        "n_words",
        _size_as_long("hit_words").alias("n_hit"),
        _size_as_long("item_ids").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its connected component of near-duplicates."""
    components_df = simhash.group_near_duplicates(
        read_table(spark, data_dir), shingle=4, max_distance=4
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return components_df.select(
        "key.doc_id",
        fingerprint_hex.alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, and where each removed line first occurs."""
    deduplicated_df = lines.deduplicate_lines(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated_df.select(
        "row.doc_id", "text", _size_as_long("removed").alias("n_removed"), "removed"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and failed quality rules; ``base_failed`` covers length and repetition."""
    results_df = quality.apply_rules(read_table(spark, data_dir))
    base_failed = F.arrays_overlap(
        "failed", F.lit([rule.name for rule in quality.BASE_RULES])
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results_df.select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed", ",").alias("failed"),
    )


def training_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as shuffled token shards, by default to a new shared directory, and return their index."""
    docs = read_table(spark, data_dir)
    return token_shards.write_training_shards(
        docs, bpe.Vocabulary.load(), output_dir or new_scratch_path(spark, "tokens")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes a 20% holdout of IDs and rows with a null ID."""
    docs = read_table(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    predictions_df = language.identify_languages(
        docs, language.train_prototypes(docs.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each vector of ``embeddings.parquet`` to 16 bytes; gives its error, its label's, and a model digest."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    codebooks = vector_codes.train_codebooks(vectors_df)
    # Wrap the join key in a struct to make the join null-safe.
    label = F.struct("row.label").alias("label")
    encoded_df = materialize(
        vector_codes.encode_vectors(vectors_df, codebooks).select(
            "row.vec_id", label, "code", "error"
        )
    )
    label_errors_df = materialize(
        encoded_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    serialized_codebooks = (
        ",".join(map(str, codebooks.entries.ravel())) if codebooks else ""
    )
    digest = F.lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
        "codebooks_sha256"
    )
    code_hex = F.lower(F.hex("code")).alias("code")
    return encoded_df.join(label_errors_df, "label").select(
        "vec_id", code_hex, "error", "label_error", digest
    )


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to each document; return split points and digests of the output and restored text."""
    fim_df = fill_in_middle.apply_fim(read_table(spark, data_dir))
    restored = fill_in_middle.invert_fim(F.col("output"), F.col("form"))
    digests = {
        "output_sha256": F.sha2("output", 256),
        "restored_sha256": F.sha2(restored, 256),
    }
    return fim_df.withColumns(digests).drop("output")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each conversation of ``conversations.parquet`` as a training text with its loss mask."""
    return chat_templates.format_conversations(
        _normalize_turn_records(read_table(spark, data_dir, "conversations"))
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns (conv_id, turn, role, text)``, then hash the turns and masked text parsed from the output.

    SHA-256 digests of separate parts cannot be merged, so each conversation is formatted as a single part.
    """
    template = chat_templates.ChatTemplate()
    formatted = F.col("formatted")

    def summarize_turns(parsed_turns: Column) -> Column:
        turn_texts = F.transform(
            parsed_turns,
            lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
        )
        return F.struct(
            _size_as_long(parsed_turns).alias("n_turns"),
            F.sha2(F.array_join(turn_texts, ""), 256).alias("turns_sha256"),
        )

    def summarize_loss_text(text: Column) -> Column:
        return F.struct(
            F.length(text).cast("long").alias("loss_chars"),
            F.sha2(text, 256).alias("loss_sha256"),
        )

    digests_df = chat_templates.format_conversations(
        _normalize_turn_records(turns), template, positions_per_part=None
    ).select(
        "conv_id",
        let(template.read_turns(formatted), summarize_turns).alias("turns"),
        let(
            F.array_join(template.masked_texts(formatted, F.col("loss_spans")), ""),
            summarize_loss_text,
        ).alias("loss"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    return digests_df.select("conv_id", "turns.*", "loss.*", "formatted_chars")


def _normalize_turn_records(turns: DataFrame) -> DataFrame:
    record = F.struct("role", "text").alias("record")
    return chat_layouts.normalize_turns(
        turns.select("conv_id", F.col("turn").alias("position"), record)
    )


def _size_as_long(values: Column | str) -> Column:
    return F.size(values).cast("long")
