"""Small test corpora. All text, ids and credentials in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row line item words size point node hash place weight offset label first count removed result".split()

_SYLLABLES = "ka lo mi ren tus vel dor ish an pe qua zor bil ent ay".split()


def prose(seed: int, words: int = 80) -> str:
    """Generate one line of synthetic text that looks clean. Different seeds share no long substrings."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(words)
    )
    with_stop_words = (
        word if index % 4 else rng.choice(["the", "of", "and"])
        for index, word in enumerate(random_words)
    )
    return " ".join(with_stop_words) + "."


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and ids, and non-ASCII text."""
    return [
        (900, None, None, None, None),
        (901, "", "en", "a", 0),
        (902, " \t\n\r\x0b\x0c\n", "en", None, 7),
        (None, prose(903), None, "a", None),
        (None, None, None, None, None),
        (904, prose(904), "en", "a", 1),
        (904, prose(904), "en", "a", 1),
        (904, prose(905), "en", "b", -1),
        (-906, "ÉCOLE École 😀 日本語 no break \x1c \x00 İ ſ K", "fr", "b", 2**62),
        (907, "\n".join(prose(1000 + line, 20) for line in range(1500)), "en", "b", 10),
    ]


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [
        (doc_id, text, "en", "a", None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    ]


def frame(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    return spark.createDataFrame(list(rows), DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def write_corpus(
    spark: SparkSession,
    folder: Path,
    rows: Sequence[tuple],
    benchmark: Sequence[tuple] = (),
) -> str:
    frame(spark, rows).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by their values."""
    return sorted(map(tuple, rows), key=repr)


def components(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component, using brute-force pairwise comparison."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in combinations(list(component_by_node), 2):
        if component_by_node[left] is not component_by_node[right] and has_edge(
            left, right
        ):
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    ), plan
