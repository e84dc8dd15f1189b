"""Tests for quote-based message threading and reply order. All messages are synthetic."""

from __future__ import annotations

import random

from flightloom.llm import queries
from flightloom.llm.quotations import assemble_transcripts, thread_conversations
from flightloom.llm.trees import add_preorder_positions
from tests.support import make_df, rows

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_threads(spark, *conversations):
    """Return each conversation's messages as (turn, parent_turn, text) tuples in reply order."""
    input_rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    messages = make_df(spark, MESSAGE_SCHEMA, input_rows)
    threaded_rows = rows(
        thread_conversations(messages),
        "conv_id",
        "position",
        "turn",
        "parent_turn",
        "text",
    )
    assert [row[:2] for row in threaded_rows] == [row[:2] for row in input_rows]
    return [
        [row[2:] for row in threaded_rows if row[0] == conv_id]
        for conv_id in range(len(conversations))
    ]


def test_replies_are_threaded_under_quoted_messages(spark):
    branching = [
        "Shall we meet on Monday? The room on the second floor is free.",
        "Who has the key\nand the badge",
        "On Friday, Sam wrote:\n\n> the ROOM on the second\n> floor is free!\n\nMonday suits me.",
        "> and the badge\nI do.\n> never said by anyone\nReally.",
        ">> Shall we meet on Monday?\r\n> Monday suits me.\r\nMe too.",
        "> Shall we meet on Monday?\nNo, 3 > 2 days.",
    ]
    nested_quotes = [
        "First question.",
        "Unrelated.",
        "An answer.",
        "> > First question.\n> An answer.\nThanks.",
    ]
    unlinked = [
        "> Said later.\nToo early.",
        "Said later.",
        "> Monday suits me.\n Elsewhere. ",
    ]
    multiple_sources = [
        "A long remark about many things.",
        "Short.",
        "> Short.\n> A long remark about many things.",
    ]
    assert collect_threads(
        spark, branching, nested_quotes, unlinked, multiple_sources
    ) == [
        [
            (0, None, branching[0]),
            (2, 0, "Monday suits me."),
            (4, 2, "Me too."),
            (5, 0, "No, 3 > 2 days."),
            (1, None, branching[1]),
            (3, 1, "I do.\nReally."),
        ],
        [
            (0, None, "First question."),
            (2, 0, "An answer."),
            (3, 2, "Thanks."),
            (1, None, "Unrelated."),
        ],
        [(0, None, "Too early."), (1, None, "Said later."), (2, None, " Elsewhere. ")],
        [(0, None, multiple_sources[0]), (2, 0, ""), (1, None, "Short.")],
    ]


def test_duplicate_lines_count_toward_every_candidate_parent(spark):
    # The messages and signature are synthetic.
    signature = "Sam Lee, Example Corp, 12 Main Street"
    signed_messages = [
        f"Shall we meet?\n{signature}",
        "Where?",
        f"Agreed.\n{signature}",
    ]
    reply = f"> Agreed.\n> {signature}\nGood."
    parent_in_middle = [
        "Agreed.",
        *signed_messages,
        "Agreed.",
        f"Bye.\n{signature}",
        reply,
    ]
    repeated_question = [
        "Ready?",
        "Not yet.",
        "Ready?",
        ">> Ready?\n> Not yet.\nPity.",
        "> Ready?\nYes.",
    ]
    threads = collect_threads(
        spark, [*signed_messages, reply], parent_in_middle, repeated_question
    )
    parents = [
        {turn: parent for turn, parent, _ in messages if parent is not None}
        for messages in threads
    ]
    assert parents == [{3: 2}, {6: 3}, {1: 0, 3: 1, 4: 2}]
    assert [turn for turn, _, _ in threads[0]] == [0, 1, 2, 3]


def test_parents_match_brute_force_reference(spark):
    # Synthetic messages with skewed line frequencies: some lines are rare, others appear in hundreds of messages.
    rng = random.Random(0)
    lines = [f"line{n}{'x' * (n % 7)}" for n in range(300)]
    samples = [
        set(rng.choices(lines, [1 / (n + 1) for n in range(300)], k=rng.randint(1, 5)))
        for _ in range(1400)
    ]
    texts = [
        "\n".join(
            [*(f"> {line}" for line in sorted(samples[700 + n])), *sorted(samples[n])]
        )
        for n in range(700)
    ]
    lines_and_sentences = [{*sample, "".join(sorted(sample))} for sample in samples]
    unquoted = lines_and_sentences[:700]
    quoted = lines_and_sentences[700:]

    def find_expected_parent(turn):
        overlap, parent_turn = max(
            ((sum(map(len, quoted[turn] & unquoted[n])), n) for n in range(turn)),
            default=(0, None),
        )
        return parent_turn if overlap else None

    (actual,) = collect_threads(spark, texts)
    assert sorted(row[:2] for row in actual) == [
        (turn, find_expected_parent(turn)) for turn in range(700)
    ]


def test_original_message_blocks_are_parsed_as_nested_quotes(spark):
    question = "Is the report ready?"
    answer = "It will be by noon."
    english_header = (
        "\r\n\r\n-----Original Message-----\r\nFrom: Sam\r\nSubject: Report\r\n\r\n"
    )
    german_header = "\n-------- Ursprüngliche Nachricht --------\nVon: Kim\n\n"
    inline_marker = "Why does it say -----Original Message-----\nthere?"
    assert collect_threads(
        spark,
        [
            question,
            inline_marker,
            answer,
            f"Thanks.{english_header}{answer}{german_header}{question}",
        ],
    ) == [
        [
            (0, None, question),
            (2, 0, answer),
            (3, 2, "Thanks."),
            (1, None, inline_marker),
        ]
    ]


def test_transcripts_deduplicate_messages_and_split_into_parts(spark):
    input_rows = [
        (1, 2, "a", "z"),
        (1, 1, None, None),
        *[(1, 0, "a", "x")] * 2,
        (None, 0, "b", "y"),
    ]
    messages = make_df(
        spark, "conv_id bigint, position bigint, role string, text string", input_rows
    )
    expected = [(None, 0, 1, "b:y;"), (1, 0, 2, "a:x;unknown:;"), (1, 1, 1, "a:z;")]
    assert rows(assemble_transcripts(messages, "%s:%s;", part_messages=2)) == expected
    assert not rows(assemble_transcripts(messages.limit(0)))


def test_preorder_matches_recursive_traversal(spark):
    rng = random.Random(0)
    parents = {
        n: rng.choice([None, *[n - 1] * 12, rng.randrange(n)]) if n else None
        for n in range(300)
    }

    def walk(parent, depth):
        for node in sorted(node for node in parents if parents[node] == parent):
            yield node, depth
            yield from walk(node, depth + 1)

    expected = sorted(
        (node, position, depth) for position, (node, depth) in enumerate(walk(None, 0))
    )
    nodes = [
        *((0, *edge) for edge in parents.items()),
        (1, 1000, None),
        (1, 1001, 1000),
    ]
    actual = add_preorder_positions(
        make_df(spark, "forest bigint, node bigint, parent bigint", nodes)
    )
    assert max(row[2] for row in expected) > 32
    assert rows(actual, "node", "position", "depth") == [
        *expected,
        (1000, 0, 0),
        (1001, 1, 1),
    ]
