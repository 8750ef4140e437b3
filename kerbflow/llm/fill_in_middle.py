"""Fill-in-the-middle (FIM): move a span of each text to the end so a model learns infilling (Bavarian, 2022).

Texts are never decoded. Each batch stays in a single UTF-8 buffer, and a sparse index of multibyte
characters converts split points between code point offsets (for reporting) and byte offsets (for slicing).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.ragged import RaggedArray
from kerbflow.llm.runtime import map_arrays
from kerbflow.llm.text import let, text_or_empty

PLAIN_FORMAT = "plain"
# Output order of the prefix (0), middle (1) and suffix (2) segments in each format.
FIM_FORMATS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}

_RESULT_SCHEMA = (
    "n long, form string, prefix_chars long, middle_chars long, output string"
)


class MultibyteIndex:
    """Positions of the multibyte characters in valid UTF-8, with a cumulative count of continuation bytes.

    Byte and code point offsets differ by a constant between multibyte characters, so ASCII text needs no entries.
    """

    def __init__(self, utf8: np.ndarray):
        self.byte_starts = np.flatnonzero(utf8 >= 0xC0)
        lead_bytes = utf8[self.byte_starts]
        self.excess_before = np.concatenate(
            [[0], np.cumsum(1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0))]
        )
        self.char_starts = self.byte_starts - self.excess_before[:-1]

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        return (
            char_offsets
            + self.excess_before[np.searchsorted(self.char_starts, char_offsets)]
        )

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets, rounding an offset inside a character down to its start."""
        num_preceding = np.searchsorted(self.byte_starts, byte_offsets)
        char_offsets = byte_offsets - self.excess_before[num_preceding]
        has_preceding = num_preceding > 0
        char_offsets[has_preceding] = np.maximum(
            char_offsets[has_preceding],
            self.char_starts[num_preceding[has_preceding] - 1],
        )
        return char_offsets


@dataclass(frozen=True)
class FimConfig:
    """FIM settings. ``rate`` percent of texts are transformed, and ``spm_rate`` percent of those put the suffix first.

    Texts are split at ``unit`` boundaries. A ``token`` is a run of ASCII letters or any other single character.
    With ``byte``, a split inside a character moves to its start. ``markers`` are the sentinel tokens that
    precede the prefix, middle and suffix.
    """

    seed: str = "1"
    rate: int = 90
    spm_rate: int = 20
    unit: Literal["token", "character", "byte"] = "token"
    markers: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if self.unit not in ("token", "character", "byte"):
            raise ValueError(f"unknown unit {self.unit!r}")
        pairs = list(product(self.markers, repeat=2))
        has_overlap = any(
            second.startswith(first[i:])
            for first, second in pairs
            for i in range(1, len(first))
        )
        if has_overlap or sum(first in second for first, second in pairs) > len(
            self.markers
        ):
            raise ValueError(
                "markers must neither contain nor overlap each other, or a text could not be restored"
            )


def apply_fim(docs: DataFrame, recipe: FimConfig = FimConfig()) -> DataFrame:
    """Apply FIM to each row without a shuffle, returning ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` is the number of units. Four integers from the SHA-256 of ``<seed>:<doc_id>`` select the two split
    points and the format, so results are deterministic across duplicate rows and task retries. A null ID is
    treated as an empty string, and equal split points give an empty middle. A text stays ``plain``, with null
    lengths, if it is not sampled, is null or empty, or contains a marker. Texts are never truncated, invalid
    UTF-8 is replaced with U+FFFD, extra columns are ignored regardless of name, and empty input returns no rows.
    """

    def digest_to_ints(digest: Column) -> Column:
        return F.array(
            *[
                F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
                for i in range(4)
            ]
        )

    hash_key = F.concat_ws("", F.lit(f"{recipe.seed}:"), F.col("doc_id").cast("string"))
    drawn = F.struct(
        F.make_valid_utf8(text_or_empty()).alias("text"),
        let(F.sha2(hash_key, 256), digest_to_ints).alias("draws"),
    )
    return map_arrays(
        docs.select("doc_id", drawn.alias("drawn")),
        "drawn",
        partial(_apply_fim_batch, recipe),
        _RESULT_SCHEMA,
    )


def invert_fim(output: Column, form: Column, recipe: FimConfig = FimConfig()) -> Column:
    """Reconstruct the original text from a FIM ``output`` in the format given by ``form``."""
    restored = F.when(form == PLAIN_FORMAT, output)
    for name, order in FIM_FORMATS.items():
        segments = {}
        for segment, next_segment in zip(order, [*order[1:], None]):
            head = (
                output
                if next_segment is None
                else F.substring_index(output, recipe.markers[next_segment], 1)
            )
            segments[segment] = F.substring_index(head, recipe.markers[segment], -1)
        restored = restored.when(
            form == name, F.concat(*[segments[segment] for segment in range(3)])
        )
    return restored


def _apply_fim_batch(recipe: FimConfig, drawn: pa.StructArray) -> list[pa.Array]:
    texts = drawn.field("text")
    draws = drawn.field("draws").flatten().to_numpy().reshape(-1, 4)
    utf8, byte_bounds = RaggedArray.of(texts)
    index = MultibyteIndex(utf8)
    char_bounds = index.to_chars(byte_bounds)

    # Unit indices are relative to the whole batch, not to each text.
    if recipe.unit == "token":
        token_offsets = _token_offsets(utf8, byte_bounds)
        unit_bounds = np.searchsorted(token_offsets, byte_bounds)
        to_chars = lambda units: index.to_chars(token_offsets[units])
    else:
        unit_bounds, to_chars = (
            (byte_bounds, index.to_chars)
            if recipe.unit == "byte"
            else (char_bounds, lambda units: units)
        )
    unit_counts = np.diff(unit_bounds)
    splits = to_chars(
        unit_bounds[:-1, None]
        + np.sort(draws[:, :2] % (unit_counts[:, None] + 1), axis=1)
    )

    is_plain = (unit_counts == 0) | (draws[:, 2] % 100 >= recipe.rate)
    for marker in recipe.markers:
        is_plain |= pc.match_substring(texts, marker).to_numpy(zero_copy_only=False)
    formats = np.where(
        is_plain,
        PLAIN_FORMAT,
        np.where(draws[:, 3] % 100 < recipe.spm_rate, "spm", "psm"),
    )

    # Each output concatenates three (marker, segment) pairs, gathered from an array of the markers, "" and all segments.
    segment_bounds = np.append(
        np.column_stack([byte_bounds[:-1], index.to_bytes(splits)]), byte_bounds[-1]
    )
    markers = pa.array([*recipe.markers, ""]).cast(pa.large_binary())
    order = np.tile(np.arange(3), (len(texts), 1))
    for name, segment_order in FIM_FORMATS.items():
        order[formats == name] = segment_order
    take_indices = np.dstack(
        [
            np.where(is_plain[:, None], 3, order),
            len(markers) + 3 * np.arange(len(texts))[:, None] + order,
        ]
    )
    gathered = pa.concat_arrays(
        [markers, RaggedArray(utf8, segment_bounds).to_arrow()]
    ).take(take_indices.ravel())
    outputs = (
        RaggedArray.of(gathered).joined(np.arange(0, len(gathered) + 1, 6)).to_arrow()
    )

    lengths = [
        pa.array(chars, mask=is_plain)
        for chars in (splits[:, 0] - char_bounds[:-1], splits[:, 1] - splits[:, 0])
    ]
    return [pa.array(unit_counts), pa.array(formats), *lengths, outputs]


def _token_offsets(utf8: np.ndarray, byte_bounds: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each token, followed by the end offset of the last token."""
    is_letter = (utf8 | 0x20) - np.uint8(ord("a")) < 26
    is_start = np.append(utf8 & 0xC0 != 0x80, True)
    is_start[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_start[byte_bounds] = True
    return np.flatnonzero(is_start)
