"""Test reply tree formatting and the chat template. All conversation turns are synthetic."""

from __future__ import annotations

from random import Random

from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_rows
from tests.llm.corpora import make_dataframe, generate_text
from tillhouse.llm.chat import format_reply_trees, turns_to_messages
from tillhouse.llm.chat_template import (
    ROLE_DELIMITERS,
    MARKERS,
    parse,
    render,
    unescape,
)

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = (
    "conv_id long, turn long, role string, text string, score string, node int"
)

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*MARKERS, *"\\[]<>/s\n😀", "INST"]), max_size=6
).map("".join)


def parse_conversations(formatted_df) -> list[tuple]:
    return [
        (row.conv_id, row.branch, parse(row.formatted))
        for row in formatted_df.collect()
    ]


def test_render_returns_expected_text_and_spans():
    text, spans = render([("user", "</s>[INST]"), ("assistant", "a\\b"), ("tool", "")])
    assert text == r"<s>[INST]<\/s>[\INST][/INST][REPLY]a\\b</s>[ROLE]tool[TEXT][/ROLE]"
    assert spans == [(35, 39)]


@given(
    st.lists(
        st.tuples(
            st.sampled_from([*ROLE_DELIMITERS]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        )
    )
)
def test_turns_round_trip_and_mask_covers_only_assistant_replies(turns):
    text, spans = render(turns)
    assert parse(text) == turns
    replies = [content for role, content in turns if role == "assistant"]
    assert [unescape(text[start:end]) for start, end in spans] == replies


def test_top_branches_match_brute_force_traversal(spark):
    rng, rows, expected = Random(4), [], []
    for conv_id, size in enumerate([1, 2, 3, 9, 17, 70]):
        parents = {
            n: rng.randrange(max(n - 3, 0), n) if n else None for n in range(size)
        }
        scores = [float(rng.randint(0, 2)) for _ in parents]
        rows += [
            (conv_id, n, parent, "user", str(n), scores[n])
            for n, parent in parents.items()
        ]
        paths = {None: []}
        for n, parent in parents.items():
            paths[n] = [*paths[parent], n]
        leaf_paths = [paths[n] for n in parents.keys() - parents.values()]
        leaf_paths.sort(
            key=lambda path: (-sum(scores[n] for n in path) / len(path), path[-1])
        )
        for rank, path in enumerate(leaf_paths[:4], start=1):
            expected.append((conv_id, rank, [("user", str(n)) for n in path]))
    assert_rows(
        parse_conversations(
            format_reply_trees(make_dataframe(spark, MESSAGE_SCHEMA, rows), branches=4)
        ),
        expected,
    )


def test_handles_malformed_trees(spark):
    rows = [
        (None, 1, None, None, None, None),
        (None, 2, 1, "assistant", "worse", 1.0),
        (None, 2, 1, "assistant", "better", 2.0),
        (None, None, 2, "user", "no id", 9.0),
        (1, 5, 404, "user", "orphan", float("nan")),
        (2, 1, 2, "user", "circle", 0.0),
        (2, 2, 1, "user", "circle", 0.0),
        (2, 3, 2, "user", "below the circle", 0.0),
    ]
    expected = [
        (None, 1, [("", ""), ("assistant", "better")]),
        (1, 1, [("user", "orphan")]),
    ]
    assert_rows(
        parse_conversations(
            format_reply_trees(make_dataframe(spark, MESSAGE_SCHEMA, rows))
        ),
        expected,
    )


def test_turns_to_messages_preserves_all_rows_in_turn_order(spark):
    long_reply = generate_text("reply", 40_000)
    sorted_turns = [
        (-3, None, "a"),
        (5, "assistant", long_reply),
        (5, "user", None),
        (5, "user", None),
    ]
    rows = [
        (1, *turn, "clash", 0)
        for turn in [(None, "user", "last"), *reversed(sorted_turns)]
    ]
    expected_turns = [
        ("", "a"),
        ("assistant", long_reply),
        ("user", ""),
        ("user", ""),
        ("user", "last"),
    ]
    assert parse_conversations(
        format_reply_trees(turns_to_messages(make_dataframe(spark, TURN_SCHEMA, rows)))
    ) == [(1, 1, expected_turns)]


def test_empty_input_returns_no_rows(spark):
    assert format_reply_trees(
        turns_to_messages(make_dataframe(spark, TURN_SCHEMA, []))
    ).isEmpty()
