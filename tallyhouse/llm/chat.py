"""Formatting conversations as training examples, one for each reply of the assistant.

An example has all turns up to and including one reply, and only that reply is trainable. A turn
is written as ``<|im_start|>role``, a line break, its text and ``<|im_end|>`` with a line break.
A backslash escapes ``<|`` and itself, so no text can pose as a marker and all can be read back.

It is all done with built-in functions. A conversation is handled in parts of a bounded number of
turns, so a very long one is spread over many tasks and never has to fit into one row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    get,
    last,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ranking import add_running_totals
from tallyhouse.workspace import materialize, materialize_with_metrics

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"

_MAX_TURN = 2**63 - 1
_PART_KEY = ("conv_id", "part")

# A role ends at the first line break that is not escaped.
_ROLE_PATTERN = r"(?s)^(?:[^\\\n]|\\.)*+"


def build_training_examples(
    turns: DataFrame,
    turns_per_part: int = 256,
    keep_unanswered: bool = False,
    train_turn_end: bool = False,
) -> DataFrame:
    """Examples from ``(conv_id, turn, role, text)`` rows.

    The result has ``conv_id``, the ``example`` number from 0 among ``n_examples``, the ``part``
    among the conversation's ``n_parts``, its ``text``, and the code points from ``loss_start`` up
    to ``loss_end`` that are trainable.
    Part p has the turns numbered from ``p * turns_per_part`` on, so an example is usually one row.
    A longer one is the texts of its parts in order; those before the reply have an empty range.
    No part has over twice ``turns_per_part`` turns: a conversation whose repeated or null numbers
    would crowd more into one is first numbered anew, in the same order.

    Turns after the last reply are in no example. With ``keep_unanswered`` such a conversation
    gets a final example that has all its turns and nothing trainable. With ``train_turn_end`` the
    marker after a reply is trainable too, which teaches a model to stop.

    A null text or role is empty. Null turn numbers come last, equal ones go by role and text, and
    repeated rows are repeated turns. Rows with a null ``conv_id`` are one conversation. Other
    columns are ignored, and an empty table gives no examples.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    number = coalesce(col("turn").cast("long"), lit(_MAX_TURN))
    turns = turns.select(
        "conv_id",
        number.alias("turn"),
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turns, tallies = _split_into_parts(turns, turns_per_part)
    parts = _render_parts(turns, _build_part_metadata(tallies, keep_unanswered))
    examples = parts.filter("first_example < n_examples").withColumn(
        "example", explode(sequence("first_example", col("n_examples") - 1))
    )

    reply = get("replies", (col("example") - col("first_example")).cast("int"))
    examples = examples.withColumn("reply", reply).withColumn(
        "text", array_join(F.slice("turns", 1, coalesce("reply", size("turns"))), "")
    )
    reply_turn_start = length("text") - length(element_at("turns", col("reply")))
    loss_start = reply_turn_start + len(f"{TURN_START}{ASSISTANT}\n")
    loss_end = length("text") - (len("\n") if train_turn_end else len(TURN_END))
    has_reply = col("reply").isNotNull()
    return examples.select(
        "conv_id",
        "example",
        "n_examples",
        "part",
        "n_parts",
        "text",
        when(has_reply, loss_start).otherwise(0).alias("loss_start"),
        when(has_reply, loss_end).otherwise(0).alias("loss_end"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """The array of ``(role, text)`` that a formatted text was made from."""

    def parse(turn: Column) -> Column:
        body = substr(turn, lit(len(TURN_START) + 1))
        role = regexp_extract(body, _ROLE_PATTERN, 0)
        text = substr(body, length(role) + 2)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, re.escape(TURN_END)), ""), parse)


def extract_trainable_text() -> Column:
    """The original text under the loss range of a row of `expand_replies`."""
    start = col("loss_start")
    end = col("loss_end")
    return unescape(substr("text", start + 1, end - start))


def escape(text: Column) -> Column:
    """The text with every backslash doubled, and one put inside every ``<|``."""
    return _replace(_replace(text, "\\", "\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _split_into_parts(
    turns: DataFrame, turns_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """The turns with their ``part``, and the `_tallies` of those parts."""
    part = call_function("div", "turn", lit(turns_per_part))
    most_turns = 2 * turns_per_part
    parted = turns.withColumn("part", part)
    tallies, measured = materialize_with_metrics(
        _compute_part_stats(parted), largest=F.max("size")
    )
    if (measured["largest"] or 0) <= most_turns:
        return parted, tallies
    parted = _renumber_turns(
        turns, tallies.filter(col("size") > most_turns)
    ).withColumn("part", part)
    return parted, _compute_part_stats(parted)


def _compute_part_stats(turns: DataFrame) -> DataFrame:
    """Each part's ``size``, its number of ``replies``, and whether it ``ends_unanswered``."""
    is_reply = col("role") == ASSISTANT
    return turns.groupBy(*_PART_KEY).agg(
        count("*").alias("size"),
        count_if(is_reply).alias("replies"),
        max_by(~is_reply, struct("turn", "role")).alias("ends_unanswered"),
    )


def _renumber_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All turns, with those of some conversations numbered 0, 1, 2 ... by a distributed sort."""
    # Unlike the id itself, its hash also finds the null conversation.
    key = xxhash64("conv_id").alias("key")
    chosen = Lookup(conversations.select(key).distinct(), ["key"])
    keyed = turns.select("*", key)
    # A stored serial number lets the sort split even identical rows, alike on every retry.
    extras = {"serial": monotonically_increasing_id(), "one": lit(1)}
    crowded = materialize(chosen.attach(keyed, "left_semi").withColumns(extras))
    ranked = add_running_totals(
        crowded, ["conv_id", "turn", "role", "text", "serial"], "one"
    )
    firsts = Lookup(ranked.groupBy("key").agg(F.min("rank").alias("first")), ["key"])
    renumbered = firsts.attach(ranked).withColumn("turn", col("rank") - col("first"))
    others = chosen.attach(keyed, "left_anti")
    return materialize(renumbered.select(*turns.columns)).union(
        others.select(*turns.columns)
    )


def _render_parts(turns: DataFrame, outline: DataFrame) -> DataFrame:
    """Each part's outline, its formatted ``turns``, and the positions from 1 of the ``replies``."""

    def render(turn: Column) -> Column:
        role = _replace(escape(turn["role"]), "\n", "\\\n")
        return concat(
            lit(TURN_START), role, lit("\n"), escape(turn["text"]), lit(TURN_END)
        )

    def reply_position(turn: Column, index: Column) -> Column:
        return when(turn["role"] == ASSISTANT, index + 1)

    rows = turns.select(*_PART_KEY, struct("turn", "role", "text").alias("row"))
    figures = [F.max(name).alias(name) for name in outline.drop(*_PART_KEY).columns]
    return (
        # Unlike a join, grouping also brings together the rows of a null conversation.
        rows.unionByName(outline, allowMissingColumns=True)
        .repartition(*_PART_KEY)
        .groupBy(*_PART_KEY)
        .agg(sort_array(collect_list("row")).alias("rows"), *figures)
        .withColumn("turns", transform("rows", render))
        .withColumn("replies", array_compact(transform("rows", reply_position)))
    )


def _build_part_metadata(tallies: DataFrame, keep_unanswered: bool) -> DataFrame:
    """For each part, the first example that it is in, and the size of its conversation."""
    in_order = Window.partitionBy("conv_id").orderBy("part")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    extra = (last("ends_unanswered").over(whole) & lit(keep_unanswered)).cast("int")
    return tallies.select(
        *_PART_KEY,
        count("*").over(whole).alias("n_parts"),
        (F.sum("replies").over(in_order) - col("replies")).alias("first_example"),
        (F.sum("replies").over(whole) + extra).alias("n_examples"),
    )
