"""Format chat transcripts as training text using only built-in Spark SQL functions.

A template defines a finite-state machine over roles and a segment layout for each role. Each turn is a state
transition function, and these functions compose, so a conversation is validated within bounded blocks of turns
and then across blocks. Validation and formatting never need to collect a long conversation into a single task.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    floor,
    get,
    isnull,
    lit,
    regexp_replace,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from flowsift.errors import require_choice
from flowsift.llm.frames import join_lookup, unwrap_rows, wrap_rows

BLOCK_BITS = 12
_REJECTED = -1


@dataclass(frozen=True)
class Segment:
    """Part of a turn: a fixed ``marker``, its ``role`` or its ``content``. ``loss`` includes it in the training loss."""

    kind: str
    text: str = ""
    loss: bool = False

    def __post_init__(self) -> None:
        require_choice("kind", self.kind, ("marker", "role", "content"))


@dataclass(frozen=True)
class ChatTemplate:
    """The allowed role order and the formatting rules for a conversation.

    ``transitions`` maps a state and a role to the next state; its first key is the initial state. A conversation is
    complete if it ends in one of ``final_states``. ``layouts`` maps roles to segments, with ``default_layout`` as the
    fallback. ``control_strings`` are escaped wherever they appear in a role or content.
    """

    transitions: Mapping[str, Mapping[str, str]]
    final_states: Sequence[str]
    layouts: Mapping[str, Sequence[Segment]]
    default_layout: Sequence[Segment]
    control_strings: Sequence[str]

    def __post_init__(self) -> None:
        for state in [
            *self.final_states,
            *(dst for edges in self.transitions.values() for dst in edges.values()),
        ]:
            require_choice("state", state, self.transitions)
        if not self.control_strings or any(
            len(token) < 2 or "\\" in token for token in self.control_strings
        ):
            raise ValueError(
                "A template needs control strings, each of two or more characters and without backslash"
            )


TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"
_HEADER = (Segment("marker", TURN_START), Segment("role"), Segment("marker", ROLE_END))
CHAT_MARKUP = ChatTemplate(
    transitions={
        "opened": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    final_states=("answered",),
    layouts={
        "assistant": (
            *_HEADER,
            Segment("content", loss=True),
            Segment("marker", TURN_END),
        )
    },
    default_layout=(*_HEADER, Segment("content"), Segment("marker", TURN_END)),
    control_strings=(
        TURN_START,
        ROLE_END,
        TURN_END,
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
    ),
)


def escape(text: Column, template: ChatTemplate = CHAT_MARKUP) -> Column:
    """Double every backslash, and escape control strings by inserting a backslash after their first character."""
    pattern = "|".join(re.escape(token) for token in ("\\", *template.control_strings))
    return regexp_replace(text, f"(?s)(?={pattern})(.)", r"$1\\")


def unescape(text: Column) -> Column:
    """Exactly reverse :func:`escape`, for any template."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _outcome(state: Column, turn: Column) -> Column:
    return struct(state.alias("state"), turn.cast("long").alias("turn"))


def _role_transitions(template: ChatTemplate) -> Column:
    """Return the transition outcomes for a row's ``role``, indexed by source state."""
    states = list(template.transitions)
    next_states = lit([_REJECTED] * len(states))
    for role in sorted(
        {role for edges in template.transitions.values() for role in edges}
    ):
        row = [
            states.index(edges[role]) if role in edges else _REJECTED
            for edges in template.transitions.values()
        ]
        next_states = when(col("role") == role, lit(row)).otherwise(next_states)
    return transform(next_states, lambda state: _outcome(state, col("turn")))


def _compose_transitions(steps: DataFrame, block: Column, n_states: int) -> DataFrame:
    """Apply each block's transitions in order from every start state. A rejected run records the turn that failed."""

    def apply_transition(acc: Column, step: Column) -> Column:
        return when(acc["state"] == _REJECTED, acc).otherwise(
            get(step["outcomes"], acc["state"])
        )

    def run_from_state(state: Column) -> Column:
        return aggregate("steps", _outcome(state, lit(None)), apply_transition)

    sorted_steps = sort_array(collect_list(struct("place", "outcomes")))
    blocks = steps.groupBy("conv_id", block.alias("block")).agg(
        sorted_steps.alias("steps")
    )
    outcomes = transform(lit(list(range(n_states))), run_from_state)
    return blocks.select(
        "conv_id", col("block").alias("place"), outcomes.alias("outcomes")
    )


def validate(
    turns: DataFrame, template: ChatTemplate = CHAT_MARKUP, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Return one row per ``conv_id`` with ``valid``, ``complete`` and ``error_turn`` (the first invalid turn).

    Out-of-order, null or unknown roles are invalid, as are duplicate or null turn numbers. Numbering gaps are allowed.
    """
    low, high = (
        bound or 0 for bound in turns.select(F.min("turn"), F.max("turn")).first()
    )
    is_unique_turn = (count("*") == 1) & (count("turn") == 1)
    indexed_df = turns.select(
        "conv_id",
        "turn",
        "role",
        coalesce("turn", lit(high)).cast("long").alias("place"),
    )
    steps = indexed_df.groupBy("conv_id", "place").agg(
        F.min("turn").alias("turn"), when(is_unique_turn, F.min("role")).alias("role")
    )
    steps = steps.withColumn("outcomes", _role_transitions(template))
    states = list(template.transitions)
    while (high - low) >> block_bits:
        steps = _compose_transitions(
            steps, shiftright("place", block_bits), len(states)
        )
        low, high = low >> block_bits, high >> block_bits
    outcome = col("outcomes")[0]
    return _compose_transitions(steps, lit(True), len(states)).select(
        "conv_id",
        (outcome["state"] != _REJECTED).alias("valid"),
        outcome["state"]
        .isin([states.index(state) for state in template.final_states])
        .alias("complete"),
        when(outcome["state"] == _REJECTED, outcome["turn"]).alias("error_turn"),
    )


def _build_segments(role: Column, content: Column, template: ChatTemplate) -> Column:
    texts = {"role": role, "content": content}

    def to_struct(spec: Segment) -> Column:
        text = (
            lit(spec.text)
            if spec.kind == "marker"
            else escape(coalesce(texts[spec.kind], lit("")), template)
        )
        return struct(
            lit(spec.kind).alias("kind"),
            text.alias("text"),
            lit(spec.loss).alias("loss"),
        )

    segments = array(*map(to_struct, template.default_layout))
    for role_name, layout in template.layouts.items():
        segments = when(role == role_name, array(*map(to_struct, layout))).otherwise(
            segments
        )
    return segments


def format_turns(
    turns: DataFrame, template: ChatTemplate = CHAT_MARKUP, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Add ``segments`` and the result of :func:`validate` to each ``conv_id, turn, role, text`` row.

    Each segment has a kind, escaped text and a loss flag. All rows are fully formatted, including duplicates and
    invalid conversations, so the caller decides what to drop. A null role or text is treated as empty. Rows with a
    null ``conv_id`` are invalid. Empty input produces empty output.
    """
    wrapped_df = wrap_rows(turns, conv_id=col("conv_id"))
    return unwrap_rows(
        join_lookup(
            wrapped_df,
            validate(turns, template, block_bits),
            "conv_id",
            salt_by="row.turn, row.text",
        ),
        segments=_build_segments(col("row.role"), col("row.text"), template),
        valid=coalesce("valid", lit(False)),
        complete=coalesce("complete", lit(False)),
        error_turn=col("error_turn"),
    )


def build_transcripts(
    formatted_df: DataFrame, turns_per_row: int | None = None
) -> DataFrame:
    """Concatenate formatted turns into ``conv_id, part, text, segments`` rows, keeping the validation columns.

    Turns are sorted by number (nulls last), then by role and text. Each row holds a whole conversation, which must
    fit in memory, unless ``turns_per_row`` splits it into parts spanning that many turn numbers.
    """
    part = floor(col("turn") / turns_per_row) if turns_per_row else lit(0).cast("long")
    turn = struct(
        isnull("turn").alias("unnumbered"), "turn", "role", "text", "segments"
    )
    status_cols = ("valid", "complete", "error_turn")
    grouped_df = formatted_df.groupBy("conv_id", part.alias("part"), *status_cols).agg(
        flatten(sort_array(collect_list(turn))["segments"]).alias("segments")
    )
    return grouped_df.select(
        "conv_id",
        "part",
        array_join("segments.text", "").alias("text"),
        "segments",
        *status_cols,
    )
