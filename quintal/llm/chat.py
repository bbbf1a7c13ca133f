"""Render conversations as training text with a loss mask, using only Spark expressions.

    <|start|>user<|text|>Hello<|more|>Anyone there?<|end|>
    <|start|>assistant<|text|>Yes.<|end|>

Consecutive turns with the same role are merged into one block, separated by ``<|more|>``. Control
strings in a role or text are escaped with a backslash after their first character, even if they
already have backslashes there. No input can inject a marker, and ``parse_conversations`` restores
the original.

Edge cases: rows with a null conv_id are dropped, and a null role or text is treated as empty. Rows
are ordered by turn (nulls last), with ties broken by role and text; duplicate rows are kept. Texts
are never truncated. Other columns are ignored, and an empty table gives an empty result.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lag,
    lead,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from quintal.operators.sieve import filter_possible_matches

START = "<|start|>"
TEXT = "<|text|>"
MORE = "<|more|>"
END = "<|end|>\n"
# The prefix of this template's markers, plus the markers of other common templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
TURNS_PER_PART = 512
_LAST_PART = 2**63 - 1


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of conv_id, turn, role and text as training text.

    Returns conv_id, part, formatted, loss_spans, n_blocks and open_role.

    Conversations are split into parts of ``turns_per_part`` turn numbers so that no task collects
    an unbounded conversation. Concatenating the parts gives the same text wherever they are split:
    a block can continue into the next part, whose ``open_role`` then holds the block's role.
    ``loss_spans`` holds the ``[start, end)`` code point offsets of each text whose role is in
    ``loss_roles``.
    """
    turn_number = col("turn").cast("long")
    part = turn_part_index(turns_per_part)
    message_cols = [
        coalesce(col(c).cast("string"), lit("")).alias(c) for c in ("role", "text")
    ]
    valid_turns = turns.filter(col("conv_id").isNotNull())
    normalized_turns = valid_turns.select(
        "conv_id", part.alias("part"), turn_number.alias("turn"), *message_cols
    )
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))
    parts = (
        normalized_turns.groupBy("conv_id", "part")
        .agg(_group_turns_by_role(sorted_turns).alias("blocks"))
        .join(_get_part_boundaries(normalized_turns), ["conv_id", "part"], "left")
    )

    def format_block(block: Column, index: Column) -> Column:
        add_header = (index > 0) | col("open_role").isNull()
        add_end_marker = (index < size("blocks") - 1) | ~col("runs_on").eqNullSafe(True)
        return _format_block_segments(block, add_header, add_end_marker, loss_roles)

    segments = flatten(transform("blocks", format_block))
    rendered = transform(
        "pieces", lambda segment: concat(segment.before, segment.text, segment.after)
    )
    return parts.withColumn("pieces", segments).select(
        "conv_id",
        "part",
        array_join(rendered, "").alias("formatted"),
        _compute_loss_spans(col("pieces")).alias("loss_spans"),
        (size("blocks") - col("open_role").isNotNull().cast("int")).alias("n_blocks"),
        "open_role",
    )


def turn_part_index(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the part index of a row, which is 0 throughout a typical conversation."""
    turn_number = col("turn").cast("long")
    return coalesce(
        call_function("div", turn_number, lit(turns_per_part)), lit(_LAST_PART)
    )


def parse_conversations(parts: DataFrame) -> DataFrame:
    """Parse the formatted text, adding its ``turns`` and the ``loss_text`` in its loss spans."""

    def parse_turns(fields: Column) -> Column:
        return transform(
            split(fields[1], re.escape(MORE)),
            lambda text: struct(
                unescape(substr(fields[0], lit(len(START) + 1))).alias("role"),
                unescape(text).alias("text"),
            ),
        )

    with_header = concat(
        _format_role_header(col("open_role")), substr("formatted", lit(len(MORE) + 1))
    )
    blocks = split(coalesce(with_header, "formatted"), re.escape(END))
    blocks = F.filter(blocks, lambda block: block != "")
    fields = transform(blocks, lambda block: split(block, re.escape(TEXT)))
    loss_texts = transform(
        "loss_spans",
        lambda span: unescape(
            substr("formatted", span.start + 1, span.end - span.start)
        ),
    )
    return parts.withColumns(
        {
            "turns": flatten(transform(fields, parse_turns)),
            "loss_text": array_join(loss_texts, ""),
        }
    )


def escape(text: Column) -> Column:
    """Escape every control string in the text."""
    return regexp_replace(text, _control_prefix_pattern(), r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, _control_prefix_pattern() + r"\\", "$1")


def _control_prefix_pattern() -> str:
    """Return a regex that captures the first character of a control string, escaped or not."""
    prefix_patterns = (
        rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS
    )
    return f"({'|'.join(prefix_patterns)})"


def _get_part_boundaries(turns: DataFrame) -> DataFrame:
    """Return each part's ``open_role`` and whether its last block continues into the next part.

    Only needed for multi-part conversations. No text is read, and the window processes one row per
    part.
    """
    turn_role = struct("turn", "role")
    part_window = Window.partitionBy("conv_id").orderBy("part")
    first_role = col("first_role")
    last_role = col("last_role")
    return (
        filter_possible_matches(turns, turns.filter(col("part") != 0), "conv_id")
        .groupBy("conv_id", "part")
        .agg(
            F.min(turn_role).role.alias("first_role"),
            F.max(turn_role).role.alias("last_role"),
        )
        .select(
            "conv_id",
            "part",
            when(lag(last_role).over(part_window) == first_role, first_role).alias(
                "open_role"
            ),
            (lead(first_role).over(part_window) == last_role).alias("runs_on"),
        )
    )


def _group_turns_by_role(turns: Column) -> Column:
    """Group sorted turns into blocks, each holding a role and its consecutive texts."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        extended_block = last_block.withField(
            "texts", array_append(last_block.texts, turn.text)
        )
        new_block = struct(turn.role.alias("role"), array(turn.text).alias("texts"))
        merged_blocks = array_append(
            F.slice(blocks, 1, size(blocks) - 1), extended_block
        )
        return when(last_block.role == turn.role, merged_blocks).otherwise(
            array_append(blocks, new_block)
        )

    return aggregate(
        turns,
        array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _format_role_header(role: Column) -> Column:
    return concat(lit(START), escape(role), lit(TEXT))


def _format_block_segments(
    block: Column, add_header: Column, add_end_marker: Column, loss_roles: Sequence[str]
) -> Column:
    """Return each escaped text of a block with its surrounding markers and loss flag."""
    return transform(
        block.texts,
        lambda text, index: struct(
            when(add_header & (index == 0), _format_role_header(block.role))
            .otherwise(MORE)
            .alias("before"),
            escape(text).alias("text"),
            when(add_end_marker & (index == size(block.texts) - 1), END)
            .otherwise("")
            .alias("after"),
            block.role.isin(list(loss_roles)).alias("trained"),
        ),
    )


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc.written + length(segment.before)
        end = start + length(segment.text)
        with_span = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        return struct(
            (end + length(segment.after)).alias("written"),
            when(segment.trained, with_span).otherwise(acc.spans).alias("spans"),
        )

    empty_spans = array().cast("array<struct<start:int,end:int>>")
    initial_state = struct(lit(0).alias("written"), empty_spans.alias("spans"))
    return aggregate(segments, initial_state, accumulate_spans, lambda acc: acc.spans)
