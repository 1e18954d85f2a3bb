"""Chat formatting for training: a declarative template, a state machine for role order, and a loss mask.

`format_conversations` aggregates each conversation into one row. `segment_turns` and `check_turn_order`
produce the same segments and validation results without collecting a whole conversation, so they
support conversations of any length.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    isnotnull,
    length,
    lit,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from yardstar.llm.expressions import excerpts, let, prefix_sums
from yardstar.operators.ordered import with_window_aggregates, sum_before

TURNS_PER_BLOCK = 100_000
# Sink state entered on an out-of-order turn. It has no outgoing transitions.
REJECTED_STATE = ""
ALTERNATING_TURNS = {
    "start": {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "asked"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `turn_start`, role, `role_end`, text, `turn_end`, `separator`.

    Attributes:
        transitions: maps each state to its allowed roles and the next state for each role.
        final_states: the states in which a conversation is complete.
        loss_roles: the roles whose text is included in the training loss.
        loss_on_turn_end: whether the `turn_end` after that text is also included in the loss.
        escape: a rarely used escape character. Within text, it and each control string are encoded as
            this character plus a digit. The encoding is reversible and prevents turn injection.
        reserved: additional strings to escape, such as the tokenizer's end-of-text token.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: ALTERNATING_TURNS
    )
    initial_state: str = "start"
    final_states: Sequence[str] = ("answered",)
    loss_roles: Sequence[str] = ("assistant",)
    loss_on_turn_end: bool = False
    escape: str = "␛"
    reserved: Sequence[str] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        _, *controls = self._escaped(in_role=True)
        is_ambiguous = any(
            not control or self.escape in control or control[0].isdigit()
            for control in controls
        )
        if (
            is_ambiguous
            or len(controls) > 9
            or len(self.escape) != 1
            or self.escape.isdigit()
        ):
            raise ValueError(
                "Up to 9 control strings are needed that neither hold the escape nor start with a digit"
            )

    def _escaped(self, in_role: bool) -> list[str]:
        return [
            self.escape,
            self.turn_start,
            self.turn_end,
            *self.reserved,
            *([self.role_end] if in_role else []),
        ]

    def escaped(self, text: Column, in_role: bool = False) -> Column:
        for index, control in enumerate(self._escaped(in_role)):
            text = replace(text, lit(control), lit(f"{self.escape}{index}"))
        return text

    def unescaped(self, text: Column) -> Column:
        for index, control in reversed(list(enumerate(self._escaped(in_role=True)))):
            text = replace(text, lit(f"{self.escape}{index}"), lit(control))
        return text


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one training example per conversation from (`conv_id`, `turn`, `role`, `text`) rows.

    Returns `conv_id`, the `segments` (text, loss), their concatenated `text`, and the `loss_spans`
    (start, end) as code point offsets. `valid` is true if the state machine accepts every turn,
    `first_violation` is the zero-based index of the first rejected turn, and `complete` is true if the
    conversation ends in a final state. Invalid conversations are still formatted, so the caller can
    drop or repair them.

    Turns are ordered by `turn` (nulls last), with ties broken by role and text. Duplicate rows count as
    separate turns. Null roles and texts become empty strings, and rows with a null `conv_id` are
    dropped. Each conversation becomes a single row, so, like a document, it must fit in memory.
    """
    sorted_turns = sort_array(
        collect_list(struct("unnumbered", "turn", "role", "text"))
    )
    conversations_df = (
        _normalize_turns(turns_df).groupBy("conv_id").agg(sorted_turns.alias("turns"))
    )
    segments = flatten(transform("turns", lambda turn: _build_segments(turn, template)))
    fsm_result = _run_state_machine(
        col("turns.role"), lit(template.initial_state), template
    )
    return conversations_df.withColumns(
        {"walk": fsm_result, "segments": segments}
    ).select(
        "conv_id",
        "segments",
        array_join("segments.text", "").alias("text"),
        _compute_loss_spans(col("segments")).alias("loss_spans"),
        *_build_validation_columns(col("walk"), template),
    )


def segment_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return each turn's `conv_id`, `turn`, `role` and `segments` (see `format_conversations`) without a shuffle."""
    segments = _build_segments(struct("role", "text"), template)
    return _normalize_turns(turns_df).select(
        "conv_id", "turn", "role", segments.alias("segments")
    )


def check_turn_order(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Validate the turn order of each conversation without reading its text.

    Returns `conv_id`, `valid`, `first_violation` and `complete`, as in `format_conversations`.
    Each conversation is split into blocks of `block_turns` turns, and the state machine runs on each
    block from every possible state. Only the per-block results are collected, then composed in order
    from the initial state.
    """
    target_states = (
        target_state
        for role_transitions in template.transitions.values()
        for target_state in role_transitions.values()
    )
    states = lit(sorted({REJECTED_STATE, template.initial_state, *target_states}))

    def merge_block(acc: Column, outcomes: Column) -> Column:
        block_result = element_at(
            outcomes, array_position(states, acc["state"]).cast("int")
        )
        return _make_state_struct(
            block_result["state"], acc["accepted"] + block_result["accepted"]
        )

    roles_df = _normalize_turns(turns_df).drop("text").withColumn("one", lit(1))
    numbered_df = with_window_aggregates(
        roles_df, ["conv_id"], ["unnumbered", "turn", "role"], place=sum_before("one")
    ).fillna({"place": 0})
    blocks_df = numbered_df.groupBy(
        "conv_id", expr(f"place DIV {block_turns} AS block")
    ).agg(sort_array(collect_list(struct("place", "role")))["role"].alias("roles"))
    outcomes_df = blocks_df.withColumn(
        "outcomes",
        transform(
            states, lambda state: _run_state_machine(col("roles"), state, template)
        ),
    )
    sorted_outcomes = sort_array(collect_list(struct("block", "outcomes")))["outcomes"]
    fsm_result = aggregate(
        sorted_outcomes,
        _make_state_struct(lit(template.initial_state), lit(0)),
        merge_block,
    )
    return (
        outcomes_df.groupBy("conv_id")
        .agg(fsm_result.alias("walk"))
        .select("conv_id", *_build_validation_columns(col("walk"), template))
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into an array of (role, text) turns."""

    def parse_turn(turn: Column) -> Column:
        parts = split(
            substring_index(turn, template.turn_end, 1), re.escape(template.role_end), 2
        )
        unescaped_parts = transform(parts, template.unescaped)
        return let(
            unescaped_parts,
            lambda pair: struct(pair[0].alias("role"), pair[1].alias("text")),
        )

    formatted_turns = F.filter(
        split(text, re.escape(template.turn_start)), lambda _, index: index > 0
    )
    return transform(formatted_turns, parse_turn)


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by the loss mask, concatenated without separators and unescaped."""
    return template.unescaped(array_join(excerpts(text, loss_spans), ""))


def _normalize_turns(turns_df: DataFrame) -> DataFrame:
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    return turns_df.where(isnotnull("conv_id")).select(
        "conv_id", expr("turn IS NULL unnumbered"), "turn", role, text
    )


def _make_state_struct(state: Column, num_accepted: Column) -> Column:
    return struct(state.alias("state"), num_accepted.cast("long").alias("accepted"))


def _run_state_machine(
    roles: Column, start_state: Column, template: ChatTemplate
) -> Column:
    """Run the state machine from `start_state` and return the resulting `state` and `accepted` turn count."""

    def apply_transition(acc: Column, role: Column) -> Column:
        next_state = lit(REJECTED_STATE)
        for source_state, role_transitions in template.transitions.items():
            for allowed_role, target_state in role_transitions.items():
                next_state = when(
                    (acc["state"] == source_state) & (role == allowed_role),
                    target_state,
                ).otherwise(next_state)
        return _make_state_struct(
            next_state, acc["accepted"] + (next_state != REJECTED_STATE).cast("int")
        )

    return aggregate(roles, _make_state_struct(start_state, lit(0)), apply_transition)


def _build_validation_columns(
    fsm_result: Column, template: ChatTemplate
) -> list[Column]:
    return [
        (fsm_result["state"] != REJECTED_STATE).alias("valid"),
        when(fsm_result["state"] == REJECTED_STATE, fsm_result["accepted"]).alias(
            "first_violation"
        ),
        fsm_result["state"].isin(*template.final_states).alias("complete"),
    ]


def _build_segments(turn: Column, template: ChatTemplate) -> Column:
    is_loss_role = turn["role"].isin(*template.loss_roles)
    no_loss = lit(False)
    role = template.escaped(turn["role"], in_role=True)
    parts = (
        (concat(lit(template.turn_start), role, lit(template.role_end)), no_loss),
        (template.escaped(turn["text"]), is_loss_role),
        (
            lit(template.turn_end),
            is_loss_role if template.loss_on_turn_end else no_loss,
        ),
        (lit(template.separator), no_loss),
    )
    return array(
        *(struct(text.alias("text"), loss.alias("loss")) for text, loss in parts)
    )


def _compute_loss_spans(segments: Column) -> Column:
    def make_span(segment: Column, end: Column) -> Column:
        return when(
            segment["loss"],
            struct((end - length(segment["text"])).alias("start"), end.alias("end")),
        )

    end_offsets = prefix_sums(
        transform(segments, lambda segment: length(segment["text"]))
    )
    return array_compact(zip_with(segments, end_offsets, make_span))
