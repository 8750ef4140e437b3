"""From raw documents to token ids: quality rules, line and document deduplication, decontamination, encoding.

Each stage is written to Parquet before the next one reads it, so losing an executor only reruns
its in-flight tasks. Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbflow.llm import decontamination, lines, quality, simhash
from kerbflow.llm.queries import read_table, with_token_digests
from kerbflow.llm.runtime import configure_session
from kerbflow.session import run_in_stages, new_session


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Each row is evaluated only on its full text, regardless of length, so duplicate rows get the same result.
    Other columns pass through unchanged, regardless of name or nulls. Empty input yields empty output.
    """
    configure_session(spark)
    return quality.filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence.

    A document is dropped if its remaining text fails a quality rule. Null and empty texts are kept
    unchanged. Rows with the same id and text count as one document and are all kept, and lines may
    have any length. ``n_chars`` is updated to match the text, and other columns pass through
    regardless of name. Empty input yields empty output.
    """
    configure_session(spark)
    return lines.drop_repeated_lines(docs, still_good=quality.is_good)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster, comparing both current and original text.

    Null, empty and wordless texts form one cluster, duplicate rows collapse to one, and long texts are
    hashed in full. Other columns pass through regardless of name. Empty input yields empty output.
    """
    return simhash.drop_near_duplicates(
        docs, shingle=4, max_distance=4, originals=read_table(spark, data_dir)
    )


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, anywhere in a text of any length.

    Null and empty texts never match, and duplicate rows get the same result. Other columns pass
    through regardless of name. Empty input yields empty output.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the full text of every row, including duplicates, and add digests of the ids and decoded text.

    Null and empty texts produce no tokens. Other columns are dropped. Empty input yields empty output.
    """
    configure_session(spark)
    return with_token_digests(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_overlaps),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet``. An empty table passes through all of them and stays empty."""
    return run_in_stages(
        read_table(spark, data_dir),
        [partial(stage, spark, data_dir=data_dir) for _, stage in STAGES],
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new Parquet folder for the token ids")
    options = parser.parse_args()
    run(new_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output_dir
    )
