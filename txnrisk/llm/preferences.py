"""Format chat preference pairs as a prompt and two completions with loss masks, using only DataFrame operations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from txnrisk.runtime import materialize

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `role_start`, role, `role_end`, text, `turn_end`, `separator`. Defaults to ChatML."""

    role_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def render(self, turn: Column) -> Column:
        """Render a (role, text) struct as a string."""
        return concat(
            self._header(turn), turn.text, lit(self.turn_end + self.separator)
        )

    def trained_spans(self, turns: Column) -> Column:
        """Return the span of each `trained_role` turn's text and end marker in the rendered, concatenated `turns`."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            end = acc.length + length(self.render(turn))
            start = acc.length + length(self._header(turn))
            span = struct(
                start.alias("start"), (end - len(self.separator)).alias("end")
            )
            spans = when(
                turn.role == self.trained_role, array_append(acc.spans, span)
            ).otherwise(acc.spans)
            return struct(end.alias("length"), spans.alias("spans"))

        empty_spans = array().cast("array<struct<start: int, end: int>>")
        return aggregate(
            turns,
            struct(lit(0).alias("length"), empty_spans.alias("spans")),
            accumulate_spans,
        )["spans"]

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.role_start), turn.role, lit(self.role_end))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    *,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Pair two tables of turns (conv_id, turn, role, text) by `conv_id`, and render each pair.

    Returns conv_id, part, fork_turn, n_prompt_turns, prompt, chosen, chosen_mask, rejected and rejected_mask.
    `fork_turn` is the first turn number at which the sides differ in role or text, or one side has no turn. Earlier
    turns form the `prompt`, and each side's remaining turns form its completion. Each mask lists the (start, end)
    spans that contribute to the loss, as code point offsets into the completion.

    A pair normally produces one row, with `part` 0. If its turn numbers reach `turns_per_part`, it is split into
    multiple rows whose texts concatenate in `part` order, so no conversation has to fit in a single task.

    Identical sides have a null `fork_turn` and empty completions; a missing side has an empty completion.
    Null text is treated as empty, and null roles default to the template's `missing_role`. Rows with a null
    `conv_id` or `turn` are dropped. Each side's turns are deduplicated by keeping the maximum (role, text). Extra
    columns are ignored, and empty inputs produce no rows.
    """
    side_dfs = [
        _prepare_turns(df, side, template)
        for df, side in zip((chosen, rejected), SIDES)
    ]
    aligned_df = (
        side_dfs[0]
        .unionByName(side_dfs[1], allowMissingColumns=True)
        .groupBy("conv_id", "turn")
        .agg(*(F.max(side).alias(side) for side in SIDES))
    )
    parts_df = aligned_df.groupBy(
        "conv_id", floor(col("turn") / turns_per_part).alias("part")
    ).agg(sort_array(collect_list(struct("turn", *SIDES))).alias("turns"))
    mismatched_df = aligned_df.filter("not (chosen <=> rejected)")
    # Materialize so that adaptive query execution can split a join skewed by a conversation with many parts.
    fork_turns_df = materialize(
        mismatched_df.groupBy("conv_id").agg(F.min("turn").alias("fork_turn"))
    )

    def render_turns(turns: Column) -> Column:
        return array_join(transform(turns, template.render), "")

    prompt_turns = expr("filter(turns, t -> fork_turn is null or t.turn < fork_turn)")[
        "chosen"
    ]
    output_cols = [
        size(prompt_turns).alias("n_prompt_turns"),
        render_turns(prompt_turns).alias("prompt"),
    ]
    for side in SIDES:
        completion = expr(
            f"filter(turns, t -> t.turn >= fork_turn and t.{side} is not null)"
        )[side]
        output_cols += [
            render_turns(completion).alias(side),
            template.trained_spans(completion).alias(f"{side}_mask"),
        ]
    return parts_df.join(fork_turns_df, "conv_id", "left").select(
        "conv_id", "part", "fork_turn", *output_cols
    )


def _prepare_turns(df: DataFrame, side: str, template: ChatTemplate) -> DataFrame:
    content = struct(
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return df.select("conv_id", "turn", content.alias(side)).filter(
        "conv_id is not null and turn is not null"
    )
