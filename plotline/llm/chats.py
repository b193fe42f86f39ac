r"""Conversations as training texts within a token budget.

Turns are written one after the other as `<turn role>text</turn>` and a line break. In roles and
texts a backslash stands before every `<`, `>` and backslash, so a text can't end its turn or begin
another, and reading back gives exactly what was said.

A conversation that exceeds the budget is cut into windows between turns. Each window begins with
the system turn, if there is one, and with as many of the last turns as the history budget allows.
Loss spans mark the assistant's texts; those that are repeated as history have none, so each is
learnt once. A turn that alone exceeds the budget has a window of its own, which is longer.

Rows are ordered by turn, then by role and text; repeated rows are repeated turns. Null roles and
texts are empty. Rows without a conv_id form one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import plotline
from plotline.llm.packing import WordEncoder
from plotline.llm.words import map_texts
from plotline.session import ship_package

BUDGET = 4096
HISTORY = 1024
LEARNT_ROLE = "assistant"
KEPT_ROLE = "system"
SPECIAL = re.compile(r"([<>\\])")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"<turn ((?:[^<>\\]|\\.)*+)>((?:[^<>\\]|\\.)*+)</turn>\n", re.DOTALL)
WINDOWS = "conv_id long, window int, text string, n_repeated int, n_tokens long, loss array<struct<start:int,end:int>>"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def escaped(text: str) -> str:
    return SPECIAL.sub(r"\\\1", text)


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of the turns in a window's text."""
    return [(unescaped(m[1]), unescaped(m[2])) for m in TURN.finditer(text)]


class _Window:
    """The turns of one window while it is filled; a turn is (role, written text, tokens)."""

    def __init__(self, number: int, repeated: list[tuple[str, str, int]]):
        self.number, self.turns, self.n_repeated = number, list(repeated), len(repeated)
        self.tokens = sum(t[2] for t in repeated)

    def row(self, conv_id: int | None) -> tuple:
        loss, at = [], 0
        for i, (role, written, _) in enumerate(self.turns):
            if role == LEARNT_ROLE and i >= self.n_repeated:
                loss.append({"start": at + len(f"<turn {escaped(role)}>"), "end": at + len(written) - len("</turn>\n")})
            at += len(written)
        return conv_id, self.number, "".join(t[1] for t in self.turns), self.n_repeated, self.tokens, loss

    def next(self, room: int, history: int, system: tuple[str, str, int] | None) -> _Window:
        """An empty window after this one, with the history that leaves `room` for the next turn."""
        first = [system] if system and system[2] <= room else []
        left, last = min(history, room - sum(t[2] for t in first)), []
        for turn in reversed(self.turns):
            left -= turn[2]
            if left < 0 or turn is system:
                break
            last.append(turn)
        return _Window(self.number + 1, first + last[::-1])


def chat_windows(turns: DataFrame, tokenizer_file: str, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Training texts of `turns` (conv_id, turn, role, text).

    Returns conv_id, window (from 0), text, n_repeated (turns at its start that an earlier window
    has), n_tokens and loss (spans of `text` to learn from, in code points).
    """
    encoders: list[WordEncoder] = []

    def write(batch: pa.RecordBatch) -> dict:
        if not encoders:
            encoders.append(WordEncoder(tokenizer_file))
        written = [f"<turn {escaped(role or '')}>{escaped(text or '')}</turn>\n" for role, text in zip(
            batch["role"].to_pylist(), batch["text"].to_pylist())]
        sizes = [len(ids) // 4 for ids in encoders[0]([text.encode() for text in written])]
        return {"conv_id": batch["conv_id"], "turn": batch["turn"], "role": batch["role"], "written": written, "size": sizes}
    rows = map_texts(turns.select("conv_id", "turn", "role", "text"), write,
                     "conv_id long, turn long, role string, written string, size long")
    order = ["conv_id", "turn", "role", "written"]
    ship_package(turns.sparkSession, plotline)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, window, conv, system = [], None, None, None
        for batch in batches:
            for own, role, written, size in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "written", "size"))):
                turn = (role, written, size)
                if window is None or own != conv:
                    done += [window.row(conv)] if window else []
                    window, conv, system = _Window(0, []), own, turn if role == KEPT_ROLE else None
                elif window.tokens + size > budget and len(window.turns) > window.n_repeated:
                    done.append(window.row(conv))
                    window = window.next(budget - size, history, system)
                window.turns.append(turn)
                window.tokens += size
            yield _windows(done)
            done = []
        if window:
            yield _windows([window.row(conv)])
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(fill, WINDOWS)


def _windows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int64(), SPANS)
    names = ("conv_id", "window", "text", "n_repeated", "n_tokens", "loss")
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def read_windows(windows: DataFrame) -> DataFrame:
    """conv_id, window, turns that are new in the window, and the text that its loss spans cover."""
    def read(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].to_pylist()
        turns = [[{"role": role, "text": text} for role, text in read_turns(x)[n:]] for x, n in zip(texts, batch["n_repeated"].to_pylist())]
        learnt = ["".join(unescaped(x[s["start"]:s["end"]]) for s in spans) for x, spans in zip(texts, batch["loss"].to_pylist())]
        return {"conv_id": batch["conv_id"], "window": batch["window"], "learnt": learnt,
                "turns": pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))}
    return map_texts(windows, read, "conv_id long, window int, turns array<struct<role:string,text:string>>, learnt string")
