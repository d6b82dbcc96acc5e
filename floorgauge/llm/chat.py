"""Chat formatting with minimum-cost role repair.

Logged conversations can violate the turn order that a chat template requires: consecutive user
turns, missing responses, and wrong or missing roles. A ``Grammar`` defines the allowed role
transitions. Dynamic programming over that automaton finds the minimum-cost merges, relabellings and
empty-turn insertions that make a conversation valid, and a ``Template`` renders the result.

The repair is optimal for conversations of any length. A long conversation is split into parts, each
part is reduced to a small state-to-state cost matrix, and the same search over those matrices
determines the state at every part boundary. The parts are then rendered independently.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from floorgauge.llm.corpus import text_or_empty
from floorgauge.operators.ordered import with_running_aggregates, running_sum
from floorgauge.sources.scratch import materialize

PART_TURNS = 256

# The states before the first turn and after the last. Role states are numbered from 2.
_START, _END = 0, 1
_FORMATTED_SCHEMA = (
    "conv_id long, part long, text string, roles array<string>, "
    "trained_spans array<struct<start long, end long>>, "
    "n_turns long, n_merged long, n_relabelled long, n_inserted long, cost double"
)


@dataclass(frozen=True)
class Grammar:
    """Allowed first roles, role transitions and last roles, and the cost of each edit."""

    first: tuple[str, ...] = ("user", "system")
    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "user": ("assistant",),
            "assistant": ("user",),
            "system": ("user",),
        }
    )
    last: tuple[str, ...] = ("assistant",)
    merge_cost: float = 3.0
    insert_cost: float = 4.0
    relabel_cost: float = 5.0


@dataclass(frozen=True)
class Template:
    """Chat template. The messages and closing markers of ``trained_role`` are training targets.

    Inserted turns are never training targets, as they would teach the model to give empty answers.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    merge_separator: str = "\n\n"
    trained_role: str = "assistant"
    # Replacements that prevent message text from injecting turn markers.
    escapes: tuple[tuple[str, str], ...] = (("<|im_", "<|\\im_"),)


@dataclass(frozen=True)
class _Transition:
    """A minimum-cost transition: merge into the current turn, or start one after any insertions."""

    cost: float
    merged: bool = False
    inserted: tuple[str, ...] = ()


class _Automaton:
    def __init__(self, grammar: Grammar):
        self.roles = [None, None, *grammar.follows]
        states = range(len(self.roles))
        self.moves = [
            [self._move(grammar, src, dst) for dst in states] for src in states
        ]
        costs = np.array(
            [[transition.cost for transition in row] for row in self.moves]
        )
        is_end = np.array(states) == _END
        self._ending = np.where(is_end, costs, np.inf)
        self._turns = {
            role: np.where(is_end, np.inf, costs)
            + grammar.relabel_cost
            * np.array([role != target_role for target_role in self.roles])
            for role in self.roles
        }

    def steps(self, roles: Sequence[str | None], is_last: bool) -> list[np.ndarray]:
        """Return a transition cost matrix per turn, plus one for the end state if ``is_last``."""
        default_costs = self._turns[None]
        return [self._turns.get(role, default_costs) for role in roles] + [
            self._ending
        ] * is_last

    def _move(self, grammar: Grammar, src: int, dst: int) -> _Transition:
        if src == _END or dst == _START:
            return _Transition(np.inf)
        best = (
            _Transition(grammar.merge_cost, merged=True)
            if src == dst
            else _Transition(np.inf)
        )
        insertions = {self.roles[src]: ()}
        queue = [self.roles[src]]
        for role in queue:
            allowed = grammar.follows.get(role, grammar.first)
            cost = grammar.insert_cost * len(insertions[role])
            reaches_dst = (
                role in grammar.last if dst == _END else self.roles[dst] in allowed
            )
            if reaches_dst and cost < best.cost:
                return _Transition(cost, inserted=insertions[role])
            for next_role in allowed:
                if next_role not in insertions:
                    insertions[next_role] = (*insertions[role], next_role)
                    queue.append(next_role)
        return best


def format_conversations(
    turns: DataFrame,
    grammar: Grammar = Grammar(),
    template: Template = Template(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Repair and render ``turns`` (conv_id, turn, role, text); other columns are ignored.

    Returns one row per part of up to ``part_turns`` turns, so most conversations produce a single
    row. Concatenating ``text`` in ``part`` order gives the rendered conversation. ``roles`` lists
    the roles of the turns that start in a part, ``trained_spans`` are code point ranges in its
    text, and the other columns count its turns and edits.

    Turns are sorted by number (nulls last), then by role and text. Exact duplicates are removed.
    Roles are trimmed and lowercased; null or unknown roles are always relabelled. Null text is
    treated as empty, and all turns with a null ``conv_id`` form one conversation.
    """
    if part_turns < 2:
        raise ValueError("a part must hold at least two turns")
    automaton = _Automaton(grammar)
    turn_struct = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.lower(F.trim("role")).alias("role"),
        text_or_empty().alias("text"),
    )
    # Wrap the id in a struct to get a null-safe join and grouping key.
    conversation_key = F.struct(F.col("conv_id").cast("long").alias("conv_id"))
    turns = turns.select(
        conversation_key.alias("conversation"), turn_struct.alias("turn")
    )
    long_conversations = materialize(
        turns.groupBy("conversation").count().where(F.col("count") > part_turns)
    )
    parts = (
        turns.join(long_conversations, "conversation", "left_anti")
        .groupBy("conversation")
        .agg(F.sort_array(F.collect_set("turn")).alias("turns"))
        .withColumns(
            {"part": F.lit(0).cast("long"), "entry": F.lit(_START), "exit": F.lit(_END)}
        )
    )
    if max_turns := long_conversations.agg(F.max("count")).first()[0]:
        turns_to_split = turns.join(
            long_conversations, "conversation", "left_semi"
        ).distinct()
        parts = parts.unionByName(
            _split_conversations(
                materialize(turns_to_split), max_turns, automaton, part_turns
            )
        )
    schema = to_arrow_schema(StructType.fromDDL(_FORMATTED_SCHEMA))

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_render(part, automaton, template) for part in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return parts.mapInArrow(render_batches, _FORMATTED_SCHEMA)


def min_cost_path(
    steps: Sequence[np.ndarray], entry_state: int, exit_state: int
) -> list[int]:
    """Return the states on a minimum-cost path from entry to exit, including both endpoints."""
    costs_to_go = [np.where(np.arange(len(steps[0])) == exit_state, 0.0, np.inf)]
    for step in reversed(steps):
        costs_to_go.append((step + costs_to_go[-1]).min(axis=1))
    if np.isinf(costs_to_go.pop()[entry_state]):
        raise ValueError("the grammar allows no complete conversation")
    path = [entry_state]
    for step in steps:
        path.append(int((step[path[-1]] + costs_to_go.pop()).argmin()))
    return path


def _split_conversations(
    turns: DataFrame, max_turns: int, automaton: _Automaton, part_size: int
) -> DataFrame:
    """Split long conversations into parts, each with its entry and exit states."""

    @F.udf("array<array<double>>", useArrow=True)
    def compute_costs(roles: list[str | None], is_last: bool) -> list[list[float]]:
        return _min_plus_product(automaton.steps(roles, is_last))

    numbered = with_running_aggregates(
        turns, ["conversation"], ["turn"], {"number": running_sum(F.lit(1))}
    )
    parts = materialize(
        numbered.groupBy(
            "conversation", F.expr(f"(number - 1) div {part_size}").alias("part")
        ).agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    last_parts = parts.groupBy("conversation").agg(
        F.max("part").alias("part"), F.lit(True).alias("last")
    )
    part_costs = parts.join(last_parts, ["conversation", "part"], "left").select(
        "conversation",
        "part",
        compute_costs("turns.role", F.isnotnull("last")).alias("costs"),
    )
    states = _boundary_states(
        materialize(part_costs), -(-max_turns // part_size), part_size
    )
    return parts.join(states, ["conversation", "part"])


def _boundary_states(part_costs: DataFrame, max_parts: int, fanout: int) -> DataFrame:
    """Compute each part's ``entry`` and ``exit`` states with a ``fanout``-way tree reduction."""

    @F.udf("array<int>", useArrow=True)
    def find_path(steps: list, entry_state: int, exit_state: int) -> list[int]:
        return min_cost_path(np.array(steps), entry_state, exit_state)

    nodes = part_costs.groupBy(
        "conversation", F.expr(f"part div {fanout}").alias("node")
    ).agg(
        F.sort_array(F.collect_list(F.struct("part", "costs")))["costs"].alias("steps")
    )
    nodes = nodes.withColumnRenamed("node", "part")
    if max_parts <= fanout:
        nodes = nodes.withColumns({"entry": F.lit(_START), "exit": F.lit(_END)})
    else:
        combine_costs = F.udf(_min_plus_product, "array<array<double>>", useArrow=True)
        node_costs = materialize(
            nodes.select("conversation", "part", combine_costs("steps").alias("costs"))
        )
        node_states = _boundary_states(node_costs, -(-max_parts // fanout), fanout)
        nodes = nodes.join(node_states, ["conversation", "part"])

    def build_child_struct(_: Column, index: Column) -> Column:
        return F.struct(
            (F.col("part") * fanout + index).alias("part"),
            F.col("states")[index].alias("entry"),
            F.col("states")[index + 1].alias("exit"),
        )

    node_paths = nodes.withColumn("states", find_path("steps", "entry", "exit"))
    return node_paths.select(
        "conversation", F.inline(F.transform("steps", build_child_struct))
    )


def _min_plus_product(steps: Sequence) -> list[list[float]]:
    """Combine consecutive cost matrices into one using min-plus matrix multiplication."""
    product = reduce(
        lambda acc, step: (acc[:, :, None] + step).min(axis=1), np.array(steps)
    )
    return product.tolist()


def _render(part: dict, automaton: _Automaton, template: Template) -> dict:
    turns = part["turns"]
    steps = automaton.steps([turn["role"] for turn in turns], part["exit"] == _END)
    path = min_cost_path(steps, part["entry"], part["exit"])
    buffer = _RenderBuffer(template, automaton.roles[path[0]])
    edits = Counter(n_merged=0, n_relabelled=0, n_inserted=0, cost=0.0)
    for turn, step, src, dst in zip([*turns, None], steps, path, path[1:]):
        transition = automaton.moves[src][dst]
        role = automaton.roles[dst]
        edits.update(
            n_merged=int(transition.merged),
            n_inserted=len(transition.inserted),
            cost=step[src, dst],
        )
        if transition.merged:
            buffer.write(template.merge_separator)
        else:
            buffer.hand_over(role, transition.inserted)
        if turn is not None:
            edits["n_relabelled"] += turn["role"] != role
            buffer.write_message(turn["text"])
    part_key = {"conv_id": part["conversation"]["conv_id"], "part": part["part"]}
    rendered = {
        "text": "".join(buffer.pieces),
        "roles": buffer.roles,
        "trained_spans": buffer.spans,
    }
    return {**part_key, **rendered, "n_turns": len(turns), **edits}


class _RenderBuffer:
    """Buffer for rendered text. If ``speaker`` is set, it starts inside that role's open turn."""

    def __init__(self, template: Template, speaker: str | None):
        self._template = template
        self._speaker = speaker
        self._length = 0
        self.pieces: list[str] = []
        self.roles: list[str] = []
        self.spans: list[dict[str, int]] = []

    def write(self, text: str) -> None:
        if text and self._speaker == self._template.trained_role:
            if not self.spans or self.spans[-1]["end"] < self._length:
                self.spans.append({"start": self._length})
            self.spans[-1]["end"] = self._length + len(text)
        self.pieces.append(text)
        self._length += len(text)

    def write_message(self, text: str) -> None:
        for marker, escaped in self._template.escapes:
            text = text.replace(marker, escaped)
        self.write(text)

    def hand_over(self, role: str | None, inserted_roles: Sequence[str]) -> None:
        """Close the current turn, write any inserted empty turns, and open ``role``'s if given."""
        if self._speaker is not None:
            self.write(self._template.closing)
        self._speaker = None
        for inserted_role in inserted_roles:
            self._open(inserted_role)
            self.write(self._template.closing)
        if role is not None:
            self._open(role)
        self._speaker = role

    def _open(self, role: str) -> None:
        self.write(self._template.opening.format(role=role))
        self.roles.append(role)
