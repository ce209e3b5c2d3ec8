"""Tests for conversation repair, checked against an exhaustive edit search. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st

from sojourn.llm.conversation_repair import (
    plan_repairs,
    build_repair_report,
    apply_repairs,
)
from sojourn.llm.edit_lattice import AFTER_USER, EditCosts, find_min_cost_path
from tests.builders import table
from tests.support import assert_rows

CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONFLICTING_COLUMNS = [
    f"1 AS {name}"
    for name in ("fault", "content", "shard", "row_id", "origin", "step", "cost")
]
ROLES = {"u": "user", "a": "assistant"}


def find_optimal_edits(rows, costs=EditCosts()):
    """Return the cost, audit string and new role initials of the optimal edit sequence.

    Searches all edits of the ``(initial, fault)`` rows, validating the role order with a regex.
    """

    @cache
    def search(index, initials, insertions):
        initials = re.sub("(ua)+", "ua", initials)
        candidates = []
        if not re.fullmatch("s?(ua)?u?", initials):
            return None
        if index == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return 0, "", ""
        edits = [(costs.insert, "I", role) for role in "ua" if insertions < 2]
        if index < len(rows):
            initial, fault = rows[index]
            edits.append((costs.delete, "D", ""))
            if fault in "t-":
                penalty = costs.truncated * (fault == "t")
                edits += [
                    (penalty, "K", initial or "?"),
                    *((penalty + costs.rerole, "R", role) for role in "ua"),
                ]
        for cost, edit, role in edits:
            if suffix := search(
                index + (edit != "I"), initials + role, (insertions + 1) * (edit == "I")
            ):
                candidates.append(
                    (cost + suffix[0], edit + suffix[1], role + suffix[2])
                )
        return min(candidates, default=None)

    return search(0, "", 0)


def compute_expected_repair(rows):
    """Return the expected report and repaired rows for one conversation's ``(turn, role, text)`` rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults = ""
    for index, (_, role, text) in enumerate(rows):
        is_duplicate = any(earlier[1:] == (role, text) for earlier in rows[:index])
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        faults += (
            "b"
            if not last_char
            else "d" if is_duplicate else "-" if last_char in ".!?" else "t"
        )
    initials = [role[:1] for _, role, _ in rows]
    turns = {turn for turn, _, _ in rows} - {None}
    cost, audit, new_initials = find_optimal_edits(tuple(zip(initials, faults)))

    repaired, source_rows = [], iter(rows)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(source_rows)
        if edit != "D":
            repaired.append(
                (role if edit == "K" else ROLES[new_initials[len(repaired)]], text)
            )
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    invalid_transitions = sum(
        prev + curr not in ("su", "ua", "au") for prev, curr in pairwise(initials)
    )
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired).encode()
    ).hexdigest()
    return (
        gaps,
        *map(faults.count, "bdt"),
        invalid_transitions,
        cost,
        audit,
        digest,
    ), repaired


def generate_malformed_conversations(seed):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "", None]
    texts = [
        None,
        "",
        " \r\n",
        "Again.",
        "Again.",
        "cut {}",
        "Why {}? ",
        "Done {}.",
        "Go {}!\n",
        "So {}. \u00a0",
    ]
    sizes = {-1: 150, None: 4} | {conv_id: rng.randrange(1, 9) for conv_id in range(80)}
    rows = [
        (
            conv_id,
            rng.choice([None, *[turn, turn + 2] * 9]),
            rng.choice(roles),
            text and text.format(turn),
        )
        for conv_id, size in sizes.items()
        for turn in range(size)
        for text in [rng.choice(texts)]
    ]
    rows += [
        *rng.sample(rows, 30),
        *[(90, 1, "user", "Same.")] * 60,
        (91, 0, "user", "very long " * 200_000),
    ]
    return rng.sample(rows, len(rows))


_ROWS = st.lists(
    st.tuples(st.sampled_from("suauax"), st.sampled_from("---tbd")), max_size=12
).map(tuple)
_COSTS = st.just(EditCosts()) | st.builds(
    EditCosts, *[st.integers(1, 5)] * 3, st.integers(0, 4)
)


@given(_ROWS, _COSTS)
def test_bidirectional_search_finds_min_cost_edits_and_breaks_ties_by_audit(
    rows, costs
):
    path = find_min_cost_path(
        [*(costs.row_layer(*row) for row in rows), costs.end_layer()]
    )
    assert (
        sum(edge.cost for edge in path),
        "".join(edge.label for edge in path),
    ) == find_optimal_edits(rows, costs)[:2]


def test_empty_conversation_state_is_unreachable_after_user_turn():
    assert (
        find_min_cost_path([EditCosts().row_layer("u", "-")], first=AFTER_USER) is None
    )


def test_repairs_are_independent_of_shard_size(spark):
    rows = generate_malformed_conversations(0)
    rows_by_conv = defaultdict(list)
    for conv_id, *row in rows:
        rows_by_conv[conv_id].append(row)
    expected = {
        conv_id: compute_expected_repair(conv_rows)
        for conv_id, conv_rows in rows_by_conv.items()
    }

    conversations = table(spark, CONVERSATION_SCHEMA, rows).selectExpr(
        "*", *CONFLICTING_COLUMNS
    )
    for shard_bytes in (3_000, 8_000_000):
        edits = plan_repairs(conversations, shard_bytes=shard_bytes)
        assert_rows(
            build_repair_report(edits),
            [(conv_id, *report) for conv_id, (report, _) in expected.items()],
        )
        assert_rows(
            apply_repairs(edits),
            [
                (conv_id, turn, *row)
                for conv_id, (_, repaired) in expected.items()
                for turn, row in enumerate(repaired)
            ],
        )


def test_repair_plan_matches_hand_computed_edits(spark):
    rows = [
        ("a", 0, "system", "Be brief."),
        ("a", 1, "user", "Hi!"),
        ("a", 1, "user", "Hi!"),
        ("a", 5, "user", "So"),
    ]
    edits = plan_repairs(
        table(spark, CONVERSATION_SCHEMA.replace("bigint", "string", 1), rows),
        EditCosts(rerole=5),
    )
    assert_rows(
        edits.select("step", "edit", "cost", "turn", "fault", "new_turn", "new_role"),
        [
            (0, "K", 0, 0, None, 0, "system"),
            (1, "K", 0, 1, None, 1, "user"),
            (2, "D", 4, 1, "duplicate", None, None),
            (3, "D", 4, 5, "truncated", None, None),
            (4, "I", 3, None, None, 2, "assistant"),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        build_repair_report(plan_repairs(table(spark, CONVERSATION_SCHEMA, []))), []
    )
