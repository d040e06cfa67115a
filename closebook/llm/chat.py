"""Format conversations for training and parse them back, using only DataFrame functions.

    <|user|>
    Is &#60;/s> special?</s>
    <|assistant|>
    Yes.</s>

Control strings in a message have their first character escaped as a numeric character reference, as above.
This prevents a message from ending its turn or injecting another, and the escaping is always reversible.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.frames import sanitize_text
from closebook.llm.reply_trees import best_branches


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``role_start``, the role, ``role_end``, the text and ``turn_end``.

    The control strings are these markers, stripped of whitespace, and the ``reserved`` strings.
    """

    role_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[^&#;0-9][^&#;]*", control) for control in self.controls
        ):
            raise ValueError(
                "a control string must not be blank, start with a digit, or contain &, # or ;"
            )

    @property
    def controls(self) -> list[str]:
        """The control strings that must be escaped in message text."""
        return [
            marker.strip()
            for marker in (
                self.role_start,
                self.role_end,
                self.turn_end,
                *self.reserved,
            )
        ]

    @property
    def _initials(self) -> list[str]:
        return sorted({control[0] for control in self.controls})

    def escape(self, text: Column, *, every_initial: bool = False) -> Column:
        """Defuse the control strings, or with ``every_initial`` anything that could start one."""
        text = F.replace(text, F.lit("&#"), F.lit("&#38;#"))
        for first_char in self._initials:
            suffix_pattern = "|".join(
                re.escape(control[1:])
                for control in self.controls
                if control[0] == first_char
            )
            lookahead = "" if every_initial else f"(?={suffix_pattern})"
            text = F.regexp_replace(
                text, re.escape(first_char) + lookahead, f"&#{ord(first_char)};"
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        for character in (*self._initials, "&"):
            text = F.replace(text, F.lit(f"&#{ord(character)};"), F.lit(character))
        return text

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

        def parse_turn(formatted_turn: Column) -> Column:
            parts = F.split(
                F.substr(formatted_turn, F.lit(len(self.role_start) + 1)),
                re.escape(self.role_end),
                2,
            )
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_masked(self, formatted: Column, loss_mask: Column) -> Column:
        """Return an array with the unescaped text of each loss mask span."""

        def extract_span(utf32_bytes: Column, span: Column) -> Column:
            # Also decode the marker's last character so a leading U+FEFF is not treated as a byte order mark.
            with_marker = F.substring(
                utf32_bytes,
                4 * span["start"] - 3,
                4 * (span["end"] - span["start"] + 1),
            )
            return self.unescape(F.substr(F.decode(with_marker, "UTF-32"), F.lit(2)))

        # Encode once at four bytes per code point so spans can be located without scanning the preceding text.
        encoded = F.array(F.encode(formatted, "UTF-32"))
        return F.transform(
            encoded,
            lambda utf32_bytes: F.transform(
                loss_mask, lambda span: extract_span(utf32_bytes, span)
            ),
        )[0]


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    per_tree: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each tree's top-ranked paths as conversations (see ``best_branches`` for ranking and edge cases).

    The output columns are ``tree_id``, ``branch``, ``branch_score``, ``formatted`` and ``loss_mask``. The mask
    has a span (``start`` and ``end`` in code points, end exclusive) for each message text from ``trained_roles``.
    A null role or text becomes an empty string and its turn is kept. Text is never truncated, and empty input
    produces no rows. Each task holds one conversation (one output row) in memory at a time.
    """
    role = template.escape(sanitize_text("role"), every_initial=True)
    branch_keys = ["tree_id", "branch"]
    turns = best_branches(messages, per_tree=per_tree).select(
        *branch_keys,
        "branch_score",
        "turn",
        sanitize_text("role").isin(list(trained_roles)).alias("trained"),
        F.concat(F.lit(template.role_start), role, F.lit(template.role_end)).alias(
            "header"
        ),
        template.escape(sanitize_text("text")).alias("body"),
    )

    formatted_turn = F.concat("header", "body", F.lit(template.turn_end))
    end_offset = F.sum(F.length(formatted_turn)).over(
        Window.partitionBy(*branch_keys).orderBy("turn")
    ) - len(template.turn_end)
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", formatted_turn.alias("written")))
    )
    return (
        turns.withColumn("end", end_offset.cast("int"))
        .groupBy(*branch_keys, "branch_score")
        .agg(
            F.array_join(sorted_turns["written"], "").alias("formatted"),
            F.sort_array(F.collect_list(F.when(F.col("trained"), span))).alias(
                "loss_mask"
            ),
        )
    )
