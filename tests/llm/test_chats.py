import hashlib
import random

from logsentry.llm import chats


def test_every_turn_reads_back(spark):
    # Made-up turns: every mix of the template's own marks, backslashes and line ends.
    pieces = ["<turn ", "<part>", "</turn>", "\\", "\n", "hi", ">", "é", "", "$1", "\n</turn>\n", "\\<part>"]
    draw = random.Random(5)
    rows = [(c, t, draw.choice(["user", "assistant", "assistant", "a>b\n", None]),
             draw.choice([None, "".join(draw.choices(pieces, k=draw.randint(0, 6)))]))
            for c in range(60) for t in range(draw.randint(1, 9))]
    rows += [(None, 0, "user", "x"), (None, 0, "user", "x")]
    made = chats.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r["conv_id"]: r for r in chats.format_digests(made).collect()}
    assert len(got) == 61
    for conv in got:
        turns = [(r or "", x or "") for _, _, r, x in
                 sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1], r[2] or "", r[3] or ""))]
        learned = "".join(x for r, x in turns if r == "assistant")
        assert got[conv]["n_turns"] == len(turns)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in turns).encode()).hexdigest()
        assert got[conv]["loss_chars"] == len(learned)
        assert got[conv]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_adjacent_turns_of_a_role_share_a_frame(spark):
    rows = [(1, 2, "assistant", "b"), (1, 0, "user", "q"), (1, 1, "assistant", "a")]
    made = chats.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    assert made["formatted"] == "<turn user>\nq\n</turn>\n<turn assistant>\na\n<part>\nb\n</turn>\n"
    assert [made["formatted"][s["begin"] - 1:][:s["length"]] for s in made["loss_spans"]] == ["a", "b"]


def test_empty_table(spark):
    rows = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chats.format_digests(chats.format_conversations(rows)).count() == 0
