r"""Format conversations as training text using only native Spark expressions.

Consecutive turns with the same role are merged into one message, joined by a separator token::

    <|im_start|>user
    first turn<|im_sep|>second turn<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Roles and texts are escaped by inserting a backslash after each ``<`` that precedes ``|`` or a backslash. This
prevents special token injection and lets :func:`parse_turns` recover the original turns exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.frames import with_column_evaluated_once

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

# A newline terminates the role, so newlines within a role use this sequence, which escaping never produces.
_ESCAPED_ROLE_NEWLINE = r"<\n"


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int | None = None,
) -> DataFrame:
    """Format rows with ``turn``, ``role`` and ``text`` into one row per ``conv_id``.

    Returns ``conv_id``, ``n_messages``, the formatted ``text`` and its ``loss_mask``, which has one character per
    code point of the text: ``1`` within the texts of ``trained_roles`` and ``0`` elsewhere.

    Rows are ordered by ``turn`` (nulls last), with ties broken by role and text; duplicates are kept. A null role or
    text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored, and
    empty input gives empty output. Nothing is truncated: each conversation becomes a single value, in linear time.

    Set ``part_turns`` if a conversation may be too large for a single value. Each range of that many turn numbers is
    then formatted as a separate row, identified by ``part``, which bounds how much of a conversation a task holds.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", role, text))
    )
    part_cols = (
        [F.floor(F.col("turn") / part_turns).alias("part")] if part_turns else []
    )
    conversations = turns.groupBy("conv_id", *part_cols).agg(
        sorted_turns.alias("turns")
    )
    key_cols = conversations.columns[:-1]
    conversations = with_column_evaluated_once(
        conversations, "bounds", _message_bounds(F.col("turns"))
    )
    conversations = with_column_evaluated_once(
        conversations, "messages", _group_turns(F.col("turns"), F.col("bounds"))
    )
    return conversations.select(
        *key_cols,
        F.size("messages").cast("long").alias("n_messages"),
        F.array_join(F.transform("messages", _render_message), "").alias("text"),
        F.array_join(
            F.transform(
                "messages", lambda message: _build_loss_mask(message, trained_roles)
            ),
            "",
        ).alias("loss_mask"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of turns, each with a ``role`` and ``text``."""

    def parse_message(message: Column) -> Column:
        role = _unescape(
            F.replace(message[0], F.lit(_ESCAPED_ROLE_NEWLINE), F.lit("\n"))
        ).alias("role")
        texts = _split(F.substring_index(message[1], END, 1), SEPARATOR)
        return F.transform(
            texts, lambda escaped: F.struct(role, _unescape(escaped).alias("text"))
        )

    messages = F.filter(_split(text, START), lambda _, i: i > 0)
    return F.flatten(
        F.transform(
            F.transform(messages, lambda message: F.split(message, "\n", 2)),
            parse_message,
        )
    )


def extract_trained_text(text: Column, loss_mask: Column) -> Column:
    """Return the unescaped text where ``loss_mask`` is ``1``, with no separator between turns."""

    def apply_mask(text_chunk: Column, mask_chunk: Column) -> Column:
        selected_chars = F.zip_with(
            F.split(text_chunk, ""),
            F.split(mask_chunk, ""),
            lambda character, flag: F.when(flag == "1", character).when(
                flag == "$", SEPARATOR
            ),
        )
        return F.array_join(selected_chars, "")

    # Split the text into characters one chunk at a time, and unescape each selected span separately.
    delimited_mask = F.replace(loss_mask, F.lit("10"), F.lit("1$"))
    chunks = (
        F.regexp_extract_all(column, F.lit("(?s).{1,1024}"), 0)
        for column in (text, delimited_mask)
    )
    spans = _split(F.array_join(F.zip_with(*chunks, apply_mask), ""), SEPARATOR)
    return F.array_join(F.transform(spans, _unescape), "")


def _message_bounds(turns: Column) -> Column:
    """Return the indices where the role changes, including 0 and the number of turns."""
    indices = F.sequence(F.lit(0), F.size(turns))
    return F.filter(
        indices,
        lambda i: ~F.get(turns, i)["role"].eqNullSafe(F.get(turns, i - 1)["role"]),
    )


def _group_turns(turns: Column, bounds: Column) -> Column:
    """Group consecutive same-role turns into messages, each with an escaped role and an array of escaped texts."""

    def build_message(index: Column) -> Column:
        start = F.get(bounds, index)
        group = F.slice(turns, start + 1, F.get(bounds, index + 1) - start)
        role = F.replace(
            _escape(F.get(turns, start)["role"]),
            F.lit("\n"),
            F.lit(_ESCAPED_ROLE_NEWLINE),
        )
        return F.struct(
            role.alias("role"),
            F.transform(group, lambda turn: _escape(turn["text"])).alias("texts"),
        )

    return F.transform(F.sequence(F.lit(0), F.size(bounds) - 2), build_message)


def _render_message(message: Column) -> Column:
    return F.concat(
        F.lit(START),
        message["role"],
        F.lit("\n"),
        F.array_join(message["texts"], SEPARATOR),
        F.lit(END),
    )


def _build_loss_mask(message: Column, trained_roles: Sequence[str]) -> Column:
    flag = F.when(message["role"].isin(*trained_roles), "1").otherwise("0")
    return F.concat(
        F.repeat(F.lit("0"), len(START) + F.length(message["role"]) + 1),
        F.array_join(
            F.transform(message["texts"], lambda text: F.repeat(flag, F.length(text))),
            "0" * len(SEPARATOR),
        ),
        F.lit("0" * len(END)),
    )


def _escape(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def _unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _split(text: Column, delimiter: str) -> Column:
    return F.split(text, rf"\Q{delimiter}\E")
