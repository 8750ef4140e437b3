"""Render conversations as training text with a loss mask, and parse rendered text back into turns.

A control string in a message is escaped by inserting a backslash after its first character, even if backslashes
are already there. This prevents turn injection, leaves all other text unchanged, and is reversible.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.times import floor_div
from kerbflow.llm.chat_layouts import ASSISTANT
from kerbflow.llm.text import let

# Special tokens of common chat models. These should never appear unescaped in a message, whichever template is used.
SPECIAL_TOKENS = (
    *("<s>", "</s>", "[INST]", "[/INST]"),
    *("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    *("<|begin_of_text|>", "<|start_header_id|>", "<|end_header_id|>", "<|eot_id|>"),
)

# Part number assigned to records with a null position, so they sort last.
_LAST_PART = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, percent-encoded role, ``after_role``, escaped text and ``closing``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    reserved: tuple[str, ...] = SPECIAL_TOKENS

    def __post_init__(self) -> None:
        if not self.after_role[:1].isspace() and self.after_role[:1] not in tuple(
            "<[|:"
        ):
            raise ValueError(
                "after_role must start with white space or one of <[|: so that no role can hold it"
            )
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for first, second in product(self.controls, repeat=2):
            if any(
                first[i:].startswith(second) or second.startswith(first[i:])
                for i in range(1, len(first))
            ):
                raise ValueError(
                    f"{second!r} can begin inside {first!r}, so the two cannot be escaped"
                )

    @property
    def controls(self) -> list[str]:
        return sorted({self.opening.strip(), self.closing.strip(), *self.reserved})

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_start(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.when(
            text.contains("\\"),
            F.regexp_replace(text, self._control_start() + r"\\", "$1"),
        ).otherwise(text)

    def header(self, role: Column) -> Column:
        return F.concat(
            F.lit(self.opening), self.escape(F.url_encode(role)), F.lit(self.after_role)
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``role, text`` structs."""

        def parse_turn(rendered: Column) -> Column:
            def build_turn(encoded_role: Column) -> Column:
                text = F.substr(
                    rendered,
                    F.length(encoded_role)
                    + len(self.opening)
                    + len(self.after_role)
                    + 1,
                )
                role = F.url_decode(self.unescape(encoded_role))
                return F.struct(
                    role.alias("role"), let(text, self.unescape).alias("text")
                )

            return let(
                F.substring_index(
                    F.substr(rendered, F.lit(len(self.opening) + 1)), self.after_role, 1
                ),
                build_turn,
            )

        return F.transform(
            F.array_remove(F.split(formatted, _quote_regex(self.closing)), ""),
            parse_turn,
        )

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each loss span. Slicing by byte offset avoids scanning from the start."""

        def extract_span(utf8: Column, span: Column) -> Column:
            span_bytes = F.substr(
                utf8, span["byte_start"] + 1, span["byte_end"] - span["byte_start"]
            )
            return let(span_bytes.cast("string"), self.unescape)

        return let(
            formatted.cast("binary"),
            lambda utf8: F.transform(loss_spans, lambda span: extract_span(utf8, span)),
        )

    def _control_start(self) -> str:
        """Build a regex that captures the first character of a control string, whether escaped or not."""
        first_chars = "".join(
            sorted({rf"\x{{{ord(control[0]):X}}}" for control in self.controls})
        )
        suffix_patterns = [
            rf"(?<={_quote_regex(control[0])})\\*+{_quote_regex(control[1:])}"
            for control in self.controls
        ]
        return f"([{first_chars}])(?={'|'.join(suffix_patterns)})"


HEADER_TEMPLATE = ChatTemplate(
    "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
)


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = (ASSISTANT,),
    positions_per_part: int | None = 1024,
) -> DataFrame:
    """Render ``records (conv_id, position, turns)`` as ``conv_id, part, formatted, loss_spans`` in one shuffle.

    For each turn with a role in ``trained_roles``, ``loss_spans`` locates the text, excluding delimiters, as
    ``start, end`` in code points and ``byte_start, byte_end`` in bytes. Each part covers ``positions_per_part``
    positions, so very long conversations are spread across tasks; concatenating the parts in order gives
    the full text. Pass None for a single part.

    Records are ordered by position (nulls last), with ties broken by ``turns``. Duplicate records are preserved.
    Null roles become empty, null IDs form a single conversation, and conversations without turns produce no
    row. Texts can be any length, extra columns are ignored, and empty input returns no rows.
    """
    position = F.col("position")
    role = F.col("turn.role")
    text = F.col("turn.text")
    part_number = (
        floor_div(position.cast("long"), positions_per_part)
        if positions_per_part
        else F.lit(0)
    )
    bucketed_df = records.select(
        "conv_id",
        F.coalesce(part_number, F.lit(_LAST_PART)).alias("part"),
        position,
        "turns",
    )
    part_window = Window.partitionBy("conv_id", "part")
    ranked_df = bucketed_df.withColumn(
        "rank",
        F.row_number().over(part_window.orderBy(position.asc_nulls_last(), "turns")),
    )
    turns_df = ranked_df.select(
        "*", F.posexplode("turns").alias("number", "turn")
    ).select(
        "conv_id",
        "part",
        "rank",
        "number",
        role.isin(*trained_roles).alias("is_trained"),
        template.header(F.coalesce(role, F.lit(""))).alias("header"),
        template.escape(F.coalesce(text, F.lit(""))).alias("body"),
    )

    running_window = part_window.orderBy("rank", "number")
    closing = F.lit(template.closing)
    span_fields = []
    for prefix, length in (("", F.length), ("byte_", F.octet_length)):
        end = (
            F.sum(length("header") + length("body") + length(closing)).over(
                running_window
            )
            - length(closing)
        ).cast("int")
        span_fields += [
            (end - length("body")).alias(f"{prefix}start"),
            end.alias(f"{prefix}end"),
        ]
    turn = F.struct("span", F.concat("header", "body", closing).alias("written"))
    return (
        turns_df.withColumn("span", F.struct(*span_fields))
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(F.sort_array(F.collect_list(turn))["written"], "").alias(
                "formatted"
            ),
            F.sort_array(
                F.collect_list(F.when(F.col("is_trained"), F.col("span")))
            ).alias("loss_spans"),
        )
    )


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
