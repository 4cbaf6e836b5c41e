"""Tests for reply linking and chat formatting. All chat messages are synthetic."""

import random

import pytest

from footfall.llm.chats import format_chats, link_replies
from tests.llm.corpus import join_words, generate_words
from tests.support import to_multiset


@pytest.fixture
def messages(spark):
    def build(rows):
        df = spark.createDataFrame(
            rows, "conv_id long, turn long, role string, text string"
        )
        return df.selectExpr(
            "*", "1 AS thread", "2 AS lines", "3 AS position"
        ).coalesce(2)

    return build


def test_links_replies_and_strips_quotes(messages):
    code_block = "```\n>>> Which port does it use?\n```"
    rewrapped_reply = (
        "Kim wrote:\r\n\r\n> WHICH port does\r\n> it use\r\n\r\nIt uses 80."
    )
    thread = [
        ("Which port does it use? I could not find it.\nThanks.", None, 0, None, 0),
        ("Is there a manual?\nThanks.", None, 4, None, 0),
        (rewrapped_reply, "It uses 80.", 1, 0, 1),
        ("> Is there a manual?\n> Thanks.\nNot yet.", "Not yet.", 5, 1, 1),
        (
            ">> Which port does it use? I could not find it.\n> It uses 80.\nWhy?",
            "Why?",
            2,
            2,
            2,
        ),
        ("Same here.\n > unheard of\n > > I could not find it.", "Same here.", 3, 0, 1),
        ("> From the future.\nToo early.", "Too early.", 6, None, 0),
        ("From the future.\n\nAs I wrote:", None, 7, None, 0),
        (code_block, None, 8, None, 0),
    ]
    rows = [(1, turn, "user", case[0]) for turn, case in enumerate(thread)]
    expected = [
        (1, position, turn, "user", stripped_text or text, reply_to, depth)
        for turn, (text, stripped_text, position, reply_to, depth) in enumerate(thread)
    ]
    rows.append((2, 9, "user", "> It uses 80.\nElsewhere."))
    expected.append((2, 0, 9, "user", "Elsewhere.", None, 0))
    assert to_multiset(link_replies(messages(rows))) == to_multiset(expected)


def test_orders_large_thread_depth_first(messages):
    rng = random.Random(0)
    parents = {
        turn: rng.choice([0, turn - 1, turn - 1, turn // 2]) for turn in range(1, 300)
    }
    bodies = [join_words(generate_words(turn, 4)) for turn in range(300)]
    texts = [bodies[0]] + [
        f"> {bodies[parents[turn]]}\n> Bye\n{bodies[turn]}\nBye" for turn in parents
    ]

    def walk(turn, depth):
        yield turn, parents.get(turn), depth
        for reply in (reply for reply in parents if parents[reply] == turn):
            yield from walk(reply, depth + 1)

    linked = link_replies(
        messages([(1, turn, "user", text) for turn, text in enumerate(texts)])
    )
    expected = [(position, *node) for position, node in enumerate(walk(0, 0))]
    assert to_multiset(
        linked.select("position", "turn", "reply_to", "depth")
    ) == to_multiset(expected)


def test_formats_edge_case_rows_in_chunks(messages):
    long_text = "\n".join(generate_words(0, 30_000))
    rows = [
        (1, 0, "a", "hi"),
        (1, 0, "a", "hi"),
        (1, None, "b", "> hi\nlast"),
        (1, 1, None, None),
    ]
    rows += [
        (None, 0, "b", ""),
        (None, 0, "a", "tie"),
        (2, 0, "a", long_text + "\n" + ">" * 50_000),
    ]
    assert to_multiset(
        format_chats(messages(rows), "%s=%s;", part_messages=2)
    ) == to_multiset(
        [
            (1, 0, 2, 1, "a=hi;b=last;"),
            (1, 1, 1, 0, "unknown=;"),
            (None, 0, 2, 0, "a=tie;b=;"),
            (2, 0, 1, 0, f"a={long_text};"),
        ]
    )


def test_empty_table(messages):
    assert format_chats(messages([])).isEmpty()
