r"""Chat formatting: conversations as training text, with the spans a model learns from.

A turn becomes ``<|start|>role<|message|>text<|end|>``. Control strings inside roles and
texts, of this template and of others that tokenizers know, get a backslash
after their first character (and those that have backslashes there one more),
so that text never passes for markup and can be restored exactly.

Each batch of turns is assembled as bytes: numpy computes the length and place
of every segment, and headers and contents are copied into one preallocated
Arrow buffer.

Conversations are dealt to tasks in order, not as groups, so one that is very long
is shared by several tasks. It then comes in several pieces, as does one that
lies across the edge of a partition; joined in the order of ``piece`` they are
its text.

Turns are ordered by ``turn``, then role and text, nulls first. Null roles and texts
are empty, repeated turns stay, further columns are ignored, and turns with a null
``conv_id`` form a conversation of their own. Without turns there are no pieces.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: A control string: its first character, backslashes put in by escaping, and how it goes on.
_CONTROL = r"([<\[])(\\*){}(\||/?s>|/?INST\])"
_ESCAPED = re.compile(_CONTROL.format(r"\\"))
#: Bytes of one conversation that are assembled together, and bytes copied at once.
PIECE, STEP = 8_000_000, 1_000_000

PIECES = "conv_id long, piece long, whole boolean, text string, learned array<struct<first: long, last: long>>"
SUMMARY = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_COUNTS = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in map(str.split, SUMMARY.split(", "))])
_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def format_conversations(turns: DataFrame, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """The formatted pieces of every conversation (``conv_id, turn, role, text``).

    ``learned`` holds the spans of the texts of the roles of that name, in
    characters of the piece. ``whole`` tells pieces that are a whole
    conversation for certain.
    """
    order = ["conv_id", "turn", "role"]
    rows = turns.select(*order, "text").repartitionByRange(*order, F.left("text", F.lit(32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for rows, whole in _conversations(batches):
            out = _assembled(rows, learned, number, whole)
            number += len(out)
            yield out

    return rows.sortWithinPartitions(*order, "text").mapInArrow(run, PIECES)


def _firsts(ids: pa.Array) -> np.ndarray:
    """Where each conversation begins."""
    values, missing = ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_null().to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.append(True, (values[1:] != values[:-1]) | (missing[1:] != missing[:-1]))[: len(ids)])


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of turns that end with a conversation, unless it is very long, and which of their conversations are whole.

    The first and the last conversation of a partition may go on in another.
    """
    held, begun = None, False  # begun: the next row begins a conversation

    def closed(rows: pa.RecordBatch, ended: bool) -> tuple[pa.RecordBatch, np.ndarray]:
        whole = np.ones(len(_firsts(rows["conv_id"])), bool)
        whole[0] &= begun
        whole[-1] &= ended
        return rows, whole

    for batch in batches:
        if not len(batch):
            continue
        rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        start = int(_firsts(rows["conv_id"])[-1])
        if start:
            yield closed(rows.slice(0, start), True)
            begun = True
        held = rows.slice(start)
        if held.nbytes > PIECE:
            yield closed(held, False)
            held, begun = None, False
    if held is not None:
        yield closed(held, False)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins, with one more entry for the end."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), starts


def _joined(pool: np.ndarray, source: np.ndarray, length: np.ndarray) -> pa.Buffer:
    """Segments of ``pool``, one after the other in a new buffer, copied ``STEP`` bytes at a time."""
    ends = np.cumsum(length)
    out = np.empty(int(ends[-1]), np.uint8)
    for low in range(0, len(out), STEP):
        high = min(low + STEP, len(out))
        part = slice(np.searchsorted(ends, low, "right"), np.searchsorted(ends, high) + 1)
        begins = ends[part] - length[part]
        counts = np.minimum(ends[part], high) - np.maximum(begins, low)
        out[low:high] = pool[np.arange(low, high) + np.repeat(source[part] - begins, counts)]
    return pa.py_buffer(out)


def _assembled(rows: pa.RecordBatch, learned: tuple[str, ...], number: int, whole: np.ndarray) -> pa.RecordBatch:
    """One piece for each conversation among the sorted turns."""
    role, text = (
        pc.replace_substring_regex(rows[name].fill_null(""), _CONTROL.format(""), r"\1\\\2\3") for name in ("role", "text")
    )
    marks = np.frombuffer(f"{START}{MESSAGE}{END}".encode(), np.uint8)
    (roles, role_at), (texts, text_at) = _bytes(role), _bytes(text)
    # Five segments a turn: start, role, message, text, end.
    source, length, chars = (np.empty((len(rows), 5), np.int64) for _ in range(3))
    source[:, 0], source[:, 2], source[:, 4] = np.cumsum([0, len(START), len(MESSAGE)])
    length[:, 0], length[:, 2], length[:, 4] = map(len, (START, MESSAGE, END))
    source[:, 1], source[:, 3] = role_at[:-1] + len(marks), text_at[:-1] + len(marks) + len(roles)
    length[:, 1], length[:, 3] = np.diff(role_at), np.diff(text_at)
    chars[:] = length
    chars[:, 1], chars[:, 3] = (pc.utf8_length(x).to_numpy(zero_copy_only=False) for x in (role, text))
    data = _joined(np.concatenate([marks, roles, texts]), source.ravel(), length.ravel())

    first = _firsts(rows["conv_id"])
    turn_ends = np.append(0, np.cumsum(length.sum(axis=1)))
    offsets = turn_ends[np.append(first, len(rows))]
    ends = np.cumsum(chars.ravel()).reshape(-1, 5)
    before = np.append(0, ends[:, 4])[first]
    turn_of = np.searchsorted(first, np.arange(len(rows)), "right") - 1
    picked = np.flatnonzero(pc.is_in(rows["role"], pa.array(learned, rows["role"].type)).to_numpy(zero_copy_only=False))
    spans = [pa.array(x - before[turn_of[picked]]) for x in (ends[picked, 2], ends[picked, 3])]
    return pa.record_batch(
        {
            "conv_id": rows["conv_id"].take(pa.array(first)),
            "piece": pa.array(np.arange(number, number + len(first))),
            "whole": pa.array(whole),
            "text": pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), data]).cast(pa.string()),
            "learned": pa.ListArray.from_arrays(
                pa.array(np.searchsorted(picked, np.append(first, len(rows))), pa.int32()),
                pa.StructArray.from_arrays(spans, ["first", "last"]),
            ),
        }
    )


def unescaped(text: str) -> str:
    """A role or text as it was before formatting."""
    return _ESCAPED.sub(r"\1\2\3", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted piece."""
    turns = (turn.removesuffix(END).partition(MESSAGE) for turn in text.split(START)[1:])
    return [(unescaped(role), unescaped(said)) for role, _, said in turns]


class _Summary:
    """What has been read of one conversation."""

    def __init__(self) -> None:
        self.turns = self.learned = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, spans: Iterable[dict]) -> _Summary:
        self.chars += len(text)
        for role, said in read_turns(text):
            self.turns += 1
            self.all.update(f"{role}\n{said}\n".encode())
        for span in spans:
            said = unescaped(text[span["first"] : span["last"]])
            self.learned += len(said)
            self.loss.update(said.encode())
        return self

    def row(self) -> dict:
        found = self.turns, self.all.hexdigest(), self.learned, self.loss.hexdigest(), self.chars
        return dict(zip(_COUNTS.names[1:], found))


def summarise(pieces: DataFrame) -> DataFrame:
    """Counts and checksums of each conversation, read back from its formatted pieces.

    A checksum has to see a conversation in order. Whole pieces are read where
    they are; the others meet by conversation, and are read one at a time.
    """
    read = pa.schema([*_COUNTS, ("piece", pa.int64()), ("text", pa.string()), ("learned", _SPANS)])

    def read_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                if row["whole"]:
                    row |= _Summary().add(row.pop("text"), row.pop("learned")).row()
            yield pa.RecordBatch.from_pylist(rows, read)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, summary = None, None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if summary and row["conv_id"] != now:
                    found.append({"conv_id": now} | summary.row())
                    summary = None
                if row["text"] is None:
                    found.append(row)
                else:
                    now, summary = row["conv_id"], (summary or _Summary()).add(row["text"], row["learned"])
            yield pa.RecordBatch.from_pylist(found, _COUNTS)
        if summary:
            yield pa.RecordBatch.from_pylist([{"conv_id": now} | summary.row()], _COUNTS)

    parts = pieces.mapInArrow(read_whole, SUMMARY + ", piece long, text string, learned array<struct<first: long, last: long>>")
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(read_parts, SUMMARY)
