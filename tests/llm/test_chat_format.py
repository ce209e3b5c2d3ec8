"""Tests for chat and reply tree formatting, checked by enumerating all paths. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import contains, lit

from sojourn.llm import queries
from sojourn.llm.chat_format import format_conversations, format_reply_trees
from sojourn.llm.chat_template import ChatTemplate
from tests.builders import table
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_rows, collect_rows

CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGE_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, score double, role string, text string"
CONFLICTING_COLUMNS = [
    f"1 AS {name}"
    for name in ("content", "node", "depth", "branch", "said", "formatted", "message")
]
FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<s>",
    "<",
    "/turn>",
    "\\",
    "\\\\",
    "\n",
    "$1",
    "😀",
    "a",
    "[/",
    "[A]",
    "##",
]


def generate_adversarial_text(rng):
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))


def compute_expected_digests(rows):
    """Yield the expected output of ``compute_chat_digests`` for ``rows``."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in turns_by_conv.items():
        turns = [turn[2:] for turn in sorted(turns)]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        trained_text = "".join(text for role, text in turns if role == "assistant")
        num_escapes = len(
            re.findall(r"\\|</?turn>|<text>|</?s>|<\|endoftext\|>", full_text)
        )
        formatted_length = (
            len(full_text)
            + num_escapes
            + len(turns) * (len("<turn><text></turn>\n") - 2)
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, trained_text)
        ]
        yield conv_id, len(turns), digests[0], len(trained_text), digests[
            1
        ], formatted_length


def rank_paths(messages):
    """Return ``(score, path)`` for every root-to-leaf path in a conversation, highest score first."""
    messages_by_id = {message[1]: message for message in messages}
    paths = []
    stack = [[message] for message in messages if message[2] not in messages_by_id]
    while stack:
        path = stack.pop()
        replies = [message for message in messages if message[2] == path[-1][1]]
        stack += [[*path, reply] for reply in replies]
        paths += [] if replies else [(sum(message[3] or 0.0 for message in path), path)]
    return sorted(
        paths,
        key=lambda scored_path: (
            -scored_path[0],
            -len(scored_path[1]),
            scored_path[1][-1][1],
        ),
    )


def test_formats_conversation_with_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "é\\ </turn>"),
        (1, 1, "user", "<s>Hi"),
        (1, 3, "assistant", None),
    ]
    text = "<turn>user<text><\\s>Hi</turn>\n<turn>assistant<text>é\\\\ <\\/turn></turn>\n<turn>assistant<text></turn>\n"
    result_df = format_conversations(table(spark, CONVERSATION_SCHEMA, rows))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        not re.search("EvalPython|InArrow|InPandas", plan)
        and plan.count("Exchange") == 1
    )
    assert_rows(
        result_df,
        [(1, 1, 0.0, text, [{"start": 51, "length": 12}, {"start": 92, "length": 0}])],
    )


def test_edge_case_rows_round_trip(spark):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", None, "a<text>b\\"]
    sizes = {None: 3, 0: 1, 1: 16, 2: 17, 3: 70}
    rows = [
        (conv_id, turn, rng.choice(roles), generate_adversarial_text(rng))
        for conv_id, size in sizes.items()
        for turn in range(size)
    ]
    rows += [
        (4, None, "assistant", text)
        for text in [*EDGE_CASE_TEXTS, "very long " * 200_000]
    ] + rows[5:9]
    conversations = table(
        spark, CONVERSATION_SCHEMA, rng.sample(rows, len(rows))
    ).selectExpr("*", *CONFLICTING_COLUMNS)
    assert_rows(
        queries.compute_chat_digests(conversations), compute_expected_digests(rows)
    )


def test_formats_top_scoring_reply_tree_branches(spark):
    rng, trees = random.Random(1), {}
    for conv_id, (size, lookback) in {
        None: (9, 9),
        1: (1, 1),
        2: (60, 3),
        3: (80, 80),
        4: (40, 2),
    }.items():
        parents = [
            None,
            *(
                rng.randrange(max(message_id - lookback, 0), message_id)
                for message_id in range(1, size)
            ),
        ]
        trees[conv_id] = [
            (
                conv_id,
                message_id,
                parent,
                rng.choice([None, -1.0, 0.0, 2.0]),
                rng.choice(["user", "bot"]),
                generate_adversarial_text(rng),
            )
            for message_id, parent in enumerate(parents)
        ]
    # An orphaned reply, a cycle with a reply attached, and a self-referencing message.
    invalid_parents = {1: 99, 2: 3, 3: 4, 4: 2, 5: 4, 6: 6}
    trees[5] = [
        (5, message_id, parent, 1.0, "user", "x")
        for message_id, parent in invalid_parents.items()
    ]
    rows = [message for messages in trees.values() for message in messages]

    template = ChatTemplate(
        "[A] ", "[B]", "[/A]", reserved=("##",), trained_roles=("bot",)
    )
    result_df = format_reply_trees(
        table(spark, MESSAGE_SCHEMA, rows + rows[::7]).selectExpr(
            "*", *CONFLICTING_COLUMNS
        ),
        3,
        template,
    )
    parsed_cols = template.turns("formatted"), template.trained_texts(
        "formatted", "loss_spans"
    )
    assert_rows(
        result_df.select(
            "conv_id",
            "branch",
            "path_score",
            *parsed_cols,
            contains("formatted", lit("##")),
        ),
        [
            (
                conv_id,
                branch,
                score,
                turns,
                [turn["text"] for turn in turns if turn["role"] == "bot"],
                False,
            )
            for conv_id, messages in trees.items()
            for branch, (score, path) in enumerate(rank_paths(messages)[:3], start=1)
            for turns in [[{"role": role, "text": text} for *_, role, text in path]]
        ],
    )


def test_extracts_arbitrary_spans_from_very_long_conversation(spark):
    rng = random.Random(2)
    text = "".join(rng.choices("a\né😀", k=2**21))
    spans = [
        (start, size)
        for start in (0, 511, 512, 513)
        for size in (0, 1, 511, 512, 1_025)
    ] + [(len(text), 0)]
    spans += [
        (rng.randrange(len(text) - 99), rng.randrange(99)) for _ in range(50_000)
    ] + [(0, len(text))]
    loss_spans = [{"start": start, "length": size} for start, size in spans]
    formatted_df = spark.createDataFrame(
        pa.table({"formatted": [text, ""], "loss_spans": [loss_spans, []]})
    )
    actual = collect_rows(
        formatted_df.select(ChatTemplate().trained_texts("formatted", "loss_spans"))
    )
    assert sorted(actual) == [
        ([],),
        ([text[start : start + size] for start, size in spans],),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(format_conversations(table(spark, CONVERSATION_SCHEMA, [])))
    assert not collect_rows(format_reply_trees(table(spark, MESSAGE_SCHEMA, [])))


@pytest.mark.parametrize(
    "markers", [("<a>", "\n", "</a>"), ("<a>", "<b>", "###"), ("<a>", "<b>", "<a>x")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
