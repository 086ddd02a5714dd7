"""Format conversations of any length for training."""

from collections.abc import Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelsync.functions.arithmetic import floor_div
from keelsync.llm.chat.automaton import TurnRules, min_cost_path, min_plus_product
from keelsync.llm.chat.rendering import (
    RENDERED_SCHEMA,
    ChatTemplate,
    RenderedTurns,
    repair_and_render,
)
from keelsync.llm.common.frames import (
    Columns,
    map_batches,
    clean_text,
    with_computed_columns,
)
from keelsync.operators.joins import adaptive_lookup_join
from keelsync.operators.ordering import group_size, with_window_measures, row_number
from keelsync.session import materialize

PART_TURNS = 1_024

_PART_KEY = ["conversation", "part"]
_TURN_ORDER = ["unnumbered", "turn", "label", "text_hash"]
_COSTS_SCHEMA = "costs array<array<double>>"
_PARTS_PER_CHUNK = 64


def format_chats(
    conversations: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Apply the minimum-cost repair to each conversation and render it.

    The input has `conv_id`, `turn`, `role` and `text`; other columns are ignored. A repair merges a
    turn into the previous one, relabels its role, or inserts an empty turn. No text is dropped. The
    result has `conv_id`, `part` and the fields of `RenderedTurns`; `trained_spans` holds the code
    point offsets of the trained role's text. Each conversation yields one row with `part` 0, unless
    it exceeds `part_turns` turns. It is then split into parts that concatenate to the minimum-cost
    repair of the full conversation.

    Identical rows are deduplicated. Turns with the same number are ordered by role, then by text
    hash, and turns with a null number sort last. Null or unknown roles are relabelled, null text is
    treated as empty, and rows with a null `conv_id` form a single conversation.
    """
    if part_turns < 2:
        raise ValueError("a part must hold at least two turns")
    turns = _label_turns(conversations, rules)
    long_conversations = materialize(
        turns.groupBy("conversation").count().filter(F.col("count") > part_turns)
    )
    turns = adaptive_lookup_join(turns, long_conversations, ["conversation"], "turn")
    single_part_turns = turns.filter(F.isnull("count")).withColumn(
        "part", F.lit(0).cast("bigint")
    )
    parts = _with_start_end_states(
        single_part_turns.groupBy(*_PART_KEY).agg(_sorted_turns()), rules
    )
    if not long_conversations.isEmpty():
        parts = parts.unionByName(
            _split_conversations(turns.filter(F.isnotnull("count")), rules, part_turns)
        )
    return _render(parts, rules, template)


def _label_turns(conversations: DataFrame, rules: TurnRules) -> DataFrame:
    roles_by_name = {role: role for role in rules.states[1:-1]} | dict(rules.aliases)
    label = F.when(F.isnull("role"), 0)
    for name, role in roles_by_name.items():
        if role in rules.states:
            matches_name = F.col("role").rlike(rf"(?i)^\s*\Q{name}\E\s*$")
            label = label.when(matches_name, rules.states.index(role))
    return conversations.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        label.otherwise(0).alias("label"),
        F.xxhash64("role", clean_text()).alias("text_hash"),
        clean_text(),
    )


def _sorted_turns() -> Column:
    return F.sort_array(F.collect_set(F.struct(*_TURN_ORDER, "text"))).alias("turns")


def _with_start_end_states(df: DataFrame, rules: TurnRules) -> DataFrame:
    return df.withColumns({"first": F.lit(0), "last": F.lit(len(rules.states) - 1)})


def _split_conversations(
    turns: DataFrame, rules: TurnRules, part_turns: int
) -> DataFrame:
    """Split long conversations into parts, each with its boundary states in the optimal repair."""
    position = F.col("place")
    measures = {"place": row_number(), "size": group_size()}
    parts = materialize(
        with_window_measures(
            materialize(turns.distinct()), _TURN_ORDER, ["conversation"], **measures
        )
        .groupBy("conversation", floor_div(position - 1, part_turns).alias("part"))
        .agg(_sorted_turns(), F.bool_or(position == F.col("size")).alias("is_last"))
    )
    labels = F.col("turns.label")
    labels_with_end = F.array_append(labels, len(rules.states) - 1)
    labels = F.when(F.col("is_last"), labels_with_end).otherwise(labels)

    def compute_part_costs(label_lists: pa.Array) -> Columns:
        return {
            "costs": [
                min_plus_product(rules.costs[part_labels]).tolist()
                for part_labels in label_lists.to_pylist()
            ]
        }

    part_costs = with_computed_columns(
        parts, compute_part_costs, _COSTS_SCHEMA, labels
    ).select(*_PART_KEY, "costs")
    return parts.drop("is_last").join(
        _boundary_states(part_costs, rules, part_turns), _PART_KEY
    )


def _boundary_states(part_costs: DataFrame, rules: TurnRules, fan_in: int) -> DataFrame:
    """Compute the `first` and `last` state of each part from the parts' `costs` matrices.

    Parts are grouped by `fan_in`, and each group becomes one part at the next level of recursion.
    """
    group_id = floor_div("part", fan_in).alias("part")
    cost_matrices = F.sort_array(F.collect_list(F.struct("part", "costs")))[
        "costs"
    ].alias("steps")
    groups = materialize(
        part_costs.groupBy("conversation", group_id).agg(cost_matrices)
    )

    def compute_group_costs(matrix_lists: pa.Array) -> Columns:
        return {
            "costs": [
                min_plus_product(np.array(matrices)).tolist()
                for matrices in matrix_lists.to_pylist()
            ]
        }

    def find_paths(*columns: pa.Array) -> Columns:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return {
            "path": [
                min_cost_path(np.array(matrices), *endpoints)
                for matrices, *endpoints in rows
            ]
        }

    if groups.filter(F.col("part") > 0).isEmpty():
        with_states = _with_start_end_states(groups, rules)
    else:
        group_costs = with_computed_columns(
            groups, compute_group_costs, _COSTS_SCHEMA, F.col("steps")
        )
        with_states = groups.join(
            _boundary_states(group_costs.drop("steps"), rules, fan_in), _PART_KEY
        )
    input_columns = map(F.col, ["steps", "first", "last"])
    paths = with_computed_columns(
        with_states, find_paths, "path array<int>", *input_columns
    )
    index = F.col("index")
    return paths.withColumn(
        "index", F.explode(F.sequence(F.lit(0), F.size("steps") - 1))
    ).select(
        "conversation",
        (F.col("part") * fan_in + index).alias("part"),
        F.get("path", index).alias("first"),
        F.get("path", index + 1).alias("last"),
    )


def _render(parts: DataFrame, rules: TurnRules, template: ChatTemplate) -> DataFrame:
    def render_part(part: dict) -> RenderedTurns:
        turns = [(turn["label"], turn["text"]) for turn in part["turns"]]
        return repair_and_render(turns, part["first"], part["last"], rules, template)

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _PARTS_PER_CHUNK):
                chunk = batch.slice(start, _PARTS_PER_CHUNK)
                rendered_parts = list(map(render_part, chunk.to_pylist()))
                yield {"conv_id": chunk["conv_id"], "part": chunk["part"]} | {
                    field.name: [getattr(part, field.name) for part in rendered_parts]
                    for field in fields(RenderedTurns)
                }

    df = parts.select("conversation.conv_id", "part", "turns", "first", "last")
    schema = f"conv_id {dict(df.dtypes)['conv_id']}, part bigint, {RENDERED_SCHEMA}"
    return map_batches(df, render_batches, schema)
