"""Fixtures for the corpus tests, which use a separate Spark session because corpus jobs change its configuration."""

from __future__ import annotations

import pytest
import tiktoken
from pyspark.sql import SparkSession

from kerbflow.llm import bpe
from kerbflow.llm.runtime import configure_session


@pytest.fixture(scope="package")
def session(spark) -> SparkSession:
    return configure_session(spark.newSession())


@pytest.fixture(scope="session")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load()


@pytest.fixture(scope="session")
def library(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )
