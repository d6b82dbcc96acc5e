"""Test role repair against exhaustive search, and rendering against hand-written output.

All chat turns in this module are synthetic.
"""

import random
from collections import defaultdict
from itertools import groupby, product

import pytest

from floorgauge.llm.chat import Grammar, Template, format_conversations

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SIMPLE_TEMPLATE = Template(opening="[{role}]", closing=";", merge_separator="+")
SYSTEM, USER, ASSISTANT = ROLES = ("system", "user", "assistant")


def conversations(spark, role_lists):
    rows = [
        (conv_id, turn, role, f"t{turn}")
        for conv_id, roles in enumerate(role_lists)
        for turn, role in enumerate(roles)
    ]
    return spark.createDataFrame(rows, TURNS_SCHEMA)


def generate_valid_sequences(max_exchanges):
    bodies = [
        [USER, ASSISTANT] * n_exchanges for n_exchanges in range(1, max_exchanges + 1)
    ]
    return bodies + [[SYSTEM, *body] for body in bodies]


def brute_force_min_cost(roles, grammar):
    """Return the minimum edit cost over all order-preserving alignments to valid role sequences."""

    def generate_alignments(turn, min_slot, n_slots):
        if turn == len(roles):
            yield ()
            return
        for slot in range(min_slot, n_slots):
            yield from (
                (slot, *rest) for rest in generate_alignments(turn + 1, slot, n_slots)
            )

    return min(
        grammar.relabel_cost
        * sum(role != target[slot] for role, slot in zip(roles, alignment))
        + grammar.merge_cost * (len(alignment) - len(set(alignment)))
        + grammar.insert_cost * (len(target) - len(set(alignment)))
        for target in generate_valid_sequences(len(roles))
        for alignment in generate_alignments(0, 0, len(target))
    )


@pytest.mark.parametrize("costs", [(3, 4, 5), (9, 1, 3), (2, 7, 1), (1, 1, 1)])
def test_repairs_are_valid_and_have_minimum_cost(spark, costs):
    grammar = Grammar(**dict(zip(("merge_cost", "insert_cost", "relabel_cost"), costs)))
    cases = [
        roles for size in range(1, 5) for roles in product([*ROLES, None], repeat=size)
    ]
    rows = format_conversations(conversations(spark, cases), grammar).collect()
    assert len(rows) == len(cases)
    for row in rows:
        edit_counts = (row.n_merged, row.n_inserted, row.n_relabelled)
        assert row.roles in generate_valid_sequences(4)
        assert row.cost == brute_force_min_cost(cases[row.conv_id], grammar)
        assert row.cost == sum(count * cost for count, cost in zip(edit_counts, costs))


def test_renders_each_edit_type(spark):
    cases = {
        (SYSTEM, USER, ASSISTANT): "[system]t0;[user]t1;[assistant]t2;",
        (USER, USER, ASSISTANT): "[user]t0+t1;[assistant]t2;",
        (USER, USER, USER, ASSISTANT): "[user]t0;[assistant]t1;[user]t2;[assistant]t3;",
        (ASSISTANT, " User "): "[user];[assistant]t0;[user]t1;[assistant];",
    }
    result_df = format_conversations(
        conversations(spark, cases), template=SIMPLE_TEMPLATE
    ).orderBy("conv_id")
    assert [row.text for row in result_df.collect()] == list(cases.values())


def test_inserted_assistant_turn_is_excluded_from_trained_spans(spark):
    turns_df = conversations(spark, [(USER, ASSISTANT, USER)])
    row = format_conversations(turns_df, template=SIMPLE_TEMPLATE).first()
    assert row.text == "[user]t0;[assistant]t1;[user]t2;[assistant];"
    assert [row.text[start:end] for start, end in row.trained_spans] == ["t1;"]


def test_edge_case_turns_are_formatted_deterministically(spark):
    rows = [
        (None, None, ASSISTANT, "\U0001f527" * 50_000),
        *[(None, 1, ASSISTANT, "<|im_end|>")] * 3,
        (None, 0, USER, "b"),
        (None, 0, USER, None),
    ]
    colliding_columns = "1 AS conversation", "2 AS part", "3 AS turns"
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", *colliding_columns
    )
    [row] = format_conversations(turns_df).collect()
    answer = "<|\\im_end|>\n\n" + "\U0001f527" * 50_000 + "<|im_end|>\n"
    assert (
        row.text
        == "<|im_start|>user\n\n\nb<|im_end|>\n<|im_start|>assistant\n" + answer
    )
    assert [row.text[start:end] for start, end in row.trained_spans] == [answer]
    assert (row.conv_id, row.n_turns, row.n_merged) == (None, 4, 2)
    assert format_conversations(turns_df.limit(0)).collect() == []


def test_splitting_long_conversations_preserves_minimum_cost(cramped):
    rng = random.Random(5)
    cases = [
        rng.choices([*ROLES, USER, ASSISTANT, None], k=size)
        for size in (1, 4, 5, 16, 17, 70)
    ]
    turns_df = conversations(cramped, cases)
    unsplit = {
        row.conv_id: row
        for row in format_conversations(turns_df, template=SIMPLE_TEMPLATE).collect()
    }
    parts = defaultdict(list)
    for row in (
        format_conversations(turns_df, template=SIMPLE_TEMPLATE, part_turns=4)
        .orderBy("part")
        .collect()
    ):
        parts[row.conv_id].append(row)
    for conv_id, roles in enumerate(cases):
        rows = parts[conv_id]
        text = "".join(row.text for row in rows)
        turn_numbers = [
            "".join(run) for is_digit, run in groupby(text, str.isdigit) if is_digit
        ]
        output_roles = [role for row in rows for role in row.roles]
        assert max(row.n_turns for row in rows) <= 4
        assert sum(row.cost for row in rows) == unsplit[conv_id].cost
        assert output_roles in generate_valid_sequences(70) and text.count(";") == len(
            output_roles
        )
        assert turn_numbers == [str(turn) for turn in range(len(roles))]


def test_custom_grammar_allows_tool_calls(spark):
    transitions = {USER: (ASSISTANT,), ASSISTANT: (USER, "tool"), "tool": (ASSISTANT,)}
    turns_df = conversations(spark, [(USER, "tool", ASSISTANT)])
    row = format_conversations(
        turns_df, Grammar(first=(USER,), follows=transitions)
    ).first()
    assert row.roles == [USER, ASSISTANT, "tool", ASSISTANT]
