"""Conversations rebuilt from messages that quote each other (all made up)."""

from __future__ import annotations

from tidemark.llm.quotes import conversations

ROWS = [
    (1, 1, "Shall we meet?"),
    (2, 2, "> Shall we meet?\nYes.\n"),
    (3, 3, "> > Shall  we MEET?\n> Yes.\nWhen?"),
    (4, 1, "Is it done?"),
    (5, 2, ">Is it done?\n\nYes."),
    (6, 3, ">> Is it done?\n> Yes.\nGood."),
    (7, 4, "> never sent\nHello"),
    (8, 5, None),
    (9, 5, ""),
    (10, 9, "> When?\nTomorrow."),
    (11, 0, "> When?\nEarlier than its quote."),
    (None, 1, "no id"),
    (12, None, "no time"),
    (10, 9, "> When?\nTomorrow."),
]


def test_conversations(spark):
    frame = spark.createDataFrame([(*r, "x") for r in ROWS], "message_id long, sent_at long, text string, depth string")
    found = {r.message_id: r for r in conversations(frame).collect()}
    assert {i: (r.conversation_id, r.depth, r.parent_id) for i, r in found.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 10: (1, 3, 3), 4: (4, 0, None), 5: (4, 1, 4), 6: (4, 2, 5),
        7: (7, 0, None), 8: (8, 0, None), 9: (9, 0, None), 11: (11, 0, None),
    }
    assert [found[i].text for i in (2, 5, 6, 7, 8)] == ["Yes.", "Yes.", "Good.", "Hello", ""]
    assert conversations(frame.where("false")).count() == 0


def test_long_chain_and_repeated_texts(spark):
    chain = [(i, i, f"> turn {i - 1}\nturn {i}" if i else "turn 0") for i in range(70)]
    copies = [(1000 + i, i, "turn 0") for i in range(50)]
    found = {r.message_id: r for r in conversations(spark.createDataFrame(chain + copies, "message_id long, sent_at long, text string")).collect()}
    assert all((found[i].conversation_id, found[i].depth) == (0, i) for i in range(70))
    assert all(found[1000 + i].depth == 0 for i in range(50))


def linked(spark, rows):
    return {r.message_id: r.parent_id for r in conversations(spark.createDataFrame(rows, "message_id long, sent_at long, text string")).collect()}


def test_trimmed_and_mixed_quotes(spark):
    rows = [
        (1, 1, "Hi all,\n\nthe boat leaves at noon,\nso be there early.\n\nBring some water."),
        (2, 2, "Hi all,\nwho has the keys of the boat house?"),
        (3, 3, "> Bring some water.\nI will."),
        (4, 3, "> the boat leaves at\n> noon, so be there early.\nToo soon."),
        (5, 4, "> who has the keys of the boat house?\nMe.\n> Bring some water.\nNo."),
        (6, 5, "> Hi all,\n> this text was never sent to anybody here.\nWhat?"),
        (7, 6, "> > Bring some water.\n> No.\nWhy not?"),
    ]
    assert linked(spark, rows) == {1: None, 2: None, 3: 1, 4: 1, 5: 2, 6: None, 7: 5}


def test_threads_that_differ_far_down(spark):
    def said(*turns):
        return "\n".join("> " * level + turn for level, turn in reversed(list(enumerate(turns[::-1]))))

    short = ["Yes.", "Sure?", "Yes.", "Sure?", "Yes."]
    rows = [(10 * thread + n, 2 * n + thread, said(first, *short[:n])) for thread, first in enumerate(["Tea?", "Coffee?"]) for n in range(6)]
    assert linked(spark, rows) == {10 * thread + n: 10 * thread + n - 1 if n else None for thread in range(2) for n in range(6)}
    deep = [(1, 1, "Hello"), (2, 2, ">" * 50_000 + " x\n> Hello\nHi")]
    assert linked(spark, deep) == {1: None, 2: 1}
