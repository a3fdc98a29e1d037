"""Format conversations as training windows that fit a token budget.

Conversations are split at turn boundaries using prefix sums of token counts. Every window starts
with the system turn and may repeat a few preceding turns. Repeated turns are context only, so each
assistant message contributes to the loss exactly once.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from basketcast.operators.columns import add_columns_without_pushdown
from basketcast.operators.lookup import join_lookup
from basketcast.operators.ranking import add_row_numbers
from basketcast.workspace import materialize

# Longer conversations are split into segments of this many turns, which are windowed in parallel.
SEGMENT_TURNS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Serialization format for a turn: `begin`, role, `separator`, text, `end`.

    Within roles and texts, backslashes are doubled, and a backslash is inserted after the first
    character of every marker and `reserved` string. This escaping is lossless and prevents text
    from injecting a turn.
    """

    begin: str = "<s>"
    separator: str = "<sep>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} is too short, or could overlap an escape or a marker"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that must be escaped in text."""
        return self.begin, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in `text`."""
        control_pattern = "|".join(map(re.escape, self.controls))
        return regexp_replace(text, rf"(?s)(?=\\|{control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (`role`, `text`) structs."""

        def parse_turn(formatted_turn: Column) -> Column:
            body = substr(formatted_turn, lit(len(self.begin) + 1))
            role, text = (
                substring_index(body, self.separator, side) for side in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )


def rough_token_count(text: Column) -> Column:
    """Count each alphanumeric run and each remaining non-whitespace character as one token."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]+|\S"))


def format_windows(
    conversations: DataFrame,
    budget: int = 512,
    history_turns: int = 2,
    template: ChatTemplate = ChatTemplate(),
    count_tokens: Callable[[Column], Column] = rough_token_count,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format conversations as windows of whole turns.

    A null role or text is treated as empty. Turns are ordered by `turn`, nulls last, with ties
    broken by role and text. Duplicate rows are kept as separate turns, and rows with a null
    `conv_id` form one conversation. Other columns are ignored, and empty input yields no windows.

    Args:
        conversations: DataFrame with `conv_id`, `turn`, `role` and `text` columns.
        budget: Maximum tokens per window. Turns are never split, so one that does not fit with the
            system turn gets its own window, with `n_tokens` above the budget.
        history_turns: Maximum preceding turns to repeat as context, as long as they fit with the
            window's first new turn.
        template: Template used to format each turn.
        count_tokens: Function that counts the tokens in a formatted turn.
        segment_turns: Maximum new turns collected per segment. A window starts at each multiple.

    Returns:
        One row per window: `conv_id`; `segment`, null unless the conversation has several;
        `first_turn`, the zero-based position of the first new turn; `n_repeated`, the number of
        context turns before it; `n_tokens`; `text`; and `loss_spans`, the code point ranges of the
        new assistant messages.
    """
    if budget < 1 or not 0 <= history_turns < segment_turns:
        raise ValueError(
            "the budget must be positive, and the history shorter than a segment"
        )
    turns = conversations.selectExpr(
        "conv_id", "turn", "ifnull(role, '') as role", "ifnull(text, '') as text"
    )
    segments = _aggregate_segments(
        _assign_segments(turns, segment_turns, history_turns), template, count_tokens
    )
    segments = add_columns_without_pushdown(
        segments, {"starts": _compute_window_starts(budget, history_turns)}
    )

    def to_window(start: Column, i: Column) -> Column:
        stop = coalesce(get("starts", i + 1)["new"], size("turns"))
        return _build_window(start["repeated"], start["new"], stop, len(template.end))

    return segments.select("conv_id", "segment", inline(transform("starts", to_window)))


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), col("role"), col("text")]


def _assign_segments(
    turns: DataFrame, segment_turns: int, history_turns: int
) -> DataFrame:
    """Add a `segment` column and replicate context turns into later segments that may need them."""
    # Wrap the id in a struct to get a null-safe join key.
    turns = turns.withColumn("conv", struct("conv_id"))
    long_conv_counts = materialize(
        turns.groupBy("conv").count().filter(col("count") > segment_turns)
    )
    unsegmented_cols = {
        "segment": lit(None).cast("bigint"),
        "position": lit(0),
        "is_new": lit(True),
    }
    if long_conv_counts.isEmpty():
        return turns.withColumns(unsegmented_cols)
    turns = join_lookup(
        turns, long_conv_counts, ["conv"], spread_by=struct("turn", "text")
    )

    numbered = add_row_numbers(
        turns.filter("count is not null"), ["conv", *_turn_order()], "number"
    )
    offsets = numbered.groupBy("conv").agg(F.min("number").alias("offset"))
    indexed = join_lookup(numbered, offsets, ["conv"], spread_by="number")
    indexed = indexed.withColumn("position", expr("number - offset"))
    context_end = (
        f"if(position = 0 and role = 'system', count, position + {history_turns})"
    )
    segments = expr(
        f"sequence(position div {segment_turns}, least({context_end}, count - 1) div {segment_turns})"
    )
    segmented = indexed.withColumn("segment", explode(segments))
    segmented = segmented.withColumn(
        "is_new", expr(f"segment = position div {segment_turns}")
    )
    unsegmented = turns.filter("count is null").withColumns(unsegmented_cols)
    return unsegmented.unionByName(segmented.select(unsegmented.columns))


def _aggregate_segments(
    turns: DataFrame, template: ChatTemplate, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per segment, with cumulative token and character counts in `turns`."""
    role = template.escape(col("role"))
    text = template.escape(col("text"))
    header = concat(lit(template.begin), role, lit(template.separator))
    formatted_turn = concat(header, text, lit(template.end))
    turns = turns.withColumns({"head": length(header), "piece": formatted_turn})
    cumulative_spec = Window.partitionBy("conv_id", "segment").orderBy(
        "position", *_turn_order()
    )
    cumulative_spec = cumulative_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn = struct(
        F.sum(length("piece")).over(cumulative_spec).alias("chars"),
        F.sum(count_tokens(col("piece"))).over(cumulative_spec).alias("tokens"),
        "role",
        "head",
        "piece",
    )
    return (
        turns.withColumn("summed", turn)
        .groupBy("conv_id", "segment")
        .agg(
            sort_array(collect_list("summed")).alias("turns"),
            count_if(~col("is_new")).cast("int").alias("n_context"),
            F.min(when(col("is_new"), col("position"))).alias("first_position"),
        )
    )


def _prefix_sum(index: Column, unit: str) -> Column:
    """Return the total tokens or characters in a segment's turns before `index`."""
    return coalesce(get("turns", index - 1)[unit], lit(0))


def _n_system_turns(first: Column) -> Column:
    """Return 1 if a window starting at turn `first` needs the system turn prepended, else 0."""
    return ((first > 0) & (col("turns")[0]["role"] == "system")).cast("int")


def _window_size(first: Column, stop: Column, unit: str = "tokens") -> Column:
    return (
        _prefix_sum(_n_system_turns(first), unit)
        + _prefix_sum(stop, unit)
        - _prefix_sum(first, unit)
    )


def _compute_window_starts(budget: int, history_turns: int) -> Column:
    """Return each window's first `repeated` and first `new` turn. Windows are filled greedily."""

    def add_turn(starts: Column, turn: Column) -> Column:
        def fits_budget(first: Column) -> Column:
            return _window_size(first, turn + 1) <= budget

        candidates = F.filter(
            sequence(greatest(turn - history_turns, lit(0)), turn), fits_budget
        )
        start = struct(
            coalesce(get(candidates, 0), turn).alias("repeated"), turn.alias("new")
        )
        fits_current = (size(starts) > 0) & fits_budget(
            try_element_at(starts, lit(-1))["repeated"]
        )
        return when(fits_current, starts).otherwise(concat(starts, array(start)))

    empty_starts = array().cast("array<struct<repeated: int, new: int>>")
    return aggregate(sequence("n_context", size("turns") - 1), empty_starts, add_turn)


def _build_window(
    first: Column, first_new: Column, stop: Column, end_marker_len: int
) -> Column:
    turns = col("turns")
    n_system = _n_system_turns(first)
    window_turns = concat(
        F.slice(turns, 1, n_system), F.slice(turns, first + 1, stop - first)
    )
    assistant_indices = F.filter(
        sequence(first_new, stop - 1), lambda i: turns[i]["role"] == "assistant"
    )

    def get_loss_span(i: Column) -> Column:
        start = _window_size(first, i, "chars") + turns[i]["head"]
        end = _window_size(first, i + 1, "chars") - end_marker_len
        return struct(start.alias("start"), end.alias("end"))

    return struct(
        (col("first_position") + first_new - col("n_context"))
        .cast("bigint")
        .alias("first_turn"),
        (n_system + first_new - first).alias("n_repeated"),
        _window_size(first, stop).alias("n_tokens"),
        array_join(window_turns["piece"], "").alias("text"),
        transform(assistant_indices, get_loss_span).alias("loss_spans"),
    )
