"""Shared word patterns, document keys and column expressions for text processing."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace always means ASCII whitespace: the space character and code points 9 to 13.
WHITESPACE_DELIMITED_WORD = r"[^\x20\x09-\x0D]+"

# Matches digits, ASCII letters and all non-ASCII characters. Excluded characters are listed individually,
# because Java uses a lookup table for single characters but tests ranges sequentially, several times slower.
ALPHANUMERIC_WORD = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Return a key that identifies and orders documents, even with duplicate or null ids. Null ids sort last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def extract_normalized_words(text: Column) -> Column:
    """Extract the alphanumeric words of ``text``, lowercasing only A-Z."""
    return extract_matches(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        ALPHANUMERIC_WORD,
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer would inline a plain column into every filter and lambda that references it,
    and a lambda would then re-evaluate it for each array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build a lookup array that is a single literal in the query plan, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
