"""Chat formatting: exact round trips over conversations that are made up for these tests."""

import hashlib

import pytest

from ledgerspan.llm import chat

SCHEMA = "note string, conv_id long, turn long, role string, text string"


def _joined(pieces):
    """Text and learned texts of each conversation, from its pieces in order."""
    found = {}
    for row in sorted(pieces.collect(), key=lambda r: r["piece"]):
        text, learned = found.setdefault(row["conv_id"], ["", []])
        learned += [chat.unescaped(row["text"][first:last]) for first, last in row["learned"]]
        found[row["conv_id"]][0] = text + row["text"]
    return found


@pytest.mark.parametrize(
    "text",
    ["", "plain", "</s>[INST] ok [/INST]", r"<\/s> [\\INST] <\|start|>", "<|start|>user<|message|>x<|end|>", "é<ß|…\n\t<<s>>", "<" * 5 + "|"],
)
def test_texts_come_back_and_pass_for_no_markup(spark, text):
    turns = spark.createDataFrame([("", 1, 0, "user", text), ("", 1, 1, "assistant", text)], SCHEMA)
    (formatted, learned) = _joined(chat.format_conversations(turns))[1]
    assert chat.read_turns(formatted) == [("user", text), ("assistant", text)]
    assert learned == [text]
    assert formatted.count("<|") == 6 and "</s>" not in formatted and "[INST]" not in formatted


def test_long_and_cut_conversations_are_whole_again(spark, monkeypatch):
    turns = [("", c, t, ("user", "assistant")[t % 2], f"é{c}-{t} <s> " * (t % 7)) for c in range(9) for t in range(400 if c == 4 else 5)]
    rows = spark.createDataFrame(turns, SCHEMA).repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        pieces = chat.format_conversations(rows)
        found = _joined(pieces)
        counts = {r["conv_id"]: r for r in chat.summarise(pieces).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for conv in range(9):
        own = [(role, text) for _, c, _, role, text in turns if c == conv]
        text, learned = found[conv]
        assert chat.read_turns(text) == own
        assert learned == [said for role, said in own if role == "assistant"]
        row = counts[conv]
        assert (row["n_turns"], row["formatted_chars"], row["loss_chars"]) == (len(own), len(text), len("".join(learned)))
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256("".join(learned).encode()).hexdigest()


def test_pieces_of_bounded_size(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(chat, "PIECE", 50)
    batch = pa.record_batch({"conv_id": [1, 1, 2, 2, 3], "role": ["user"] * 5, "text": ["x" * 60] * 5})
    parts = [(rows["conv_id"].to_pylist(), whole.tolist()) for rows, whole in chat._conversations([batch, batch.slice(4)])]
    assert parts == [([1, 1, 2, 2], [False, True]), ([3], [False]), ([3], [False])]


def test_copying_in_steps(monkeypatch):
    import numpy as np

    monkeypatch.setattr(chat, "STEP", 3)
    pool = np.frombuffer(b"abcdefgh", np.uint8)
    assert chat._joined(pool, np.array([4, 0, 2, 1]), np.array([4, 0, 1, 5])).to_pybytes() == b"efghcbcdef"


def test_odd_rows(spark):
    rows = [("", None, 0, None, None), ("", 1, None, "user", "b"), ("", 1, None, "user", "b"), ("", 1, None, None, "a"), ("", 1, 2, "assistant", None)]
    found = _joined(chat.format_conversations(spark.createDataFrame(rows, SCHEMA)))
    assert chat.read_turns(found[None][0]) == [("", "")]
    assert chat.read_turns(found[1][0]) == [("", "a"), ("user", "b"), ("user", "b"), ("assistant", "")]
    none = chat.format_conversations(spark.createDataFrame([], SCHEMA))
    assert none.collect() == [] and chat.summarise(none).collect() == []
