r"""Chat formatting that is proved by reading it back.

A user turn is rendered as ``[INST] text [/INST]``, an assistant turn as `` text</s>`` and any other
role as ``[ROLE] role [TEXT] text [/ROLE]``. Each rendered turn is parsed again; if a text holds control
strings, so that something else comes back, they are escaped (``[INST]`` becomes ``[\INST]``) until
the parser returns the very turn. Turns start and end with the grammar's own strings, so a
conversation reads back as its turns do.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = ("[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL = re.compile("(" + "|".join(map(re.escape, MARKS)) + ")")
_TAILS = "|".join(re.escape(m[1:]) for m in MARKS)
PLAIN, ESCAPED = re.compile(rf"([\[<])(\\*)(?={_TAILS})"), re.compile(rf"([\[<])\\(\\*)(?={_TAILS})")


def escape(text: str) -> str:
    """One more backslash inside every control string, so none is left as such."""
    return PLAIN.sub(r"\1\2" + r"\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The turns (role, text) of formatted text, or None where the grammar doesn't fit."""
    parts, turns, i = CONTROL.split(formatted), [], 0
    while i + 1 < len(parts):
        marks = parts[i + 1 : i + 6 : 2]
        if marks[0] == "</s>" and parts[i][:1] == " ":
            turns.append(("assistant", parts[i][1:]))
            i += 2
        elif parts[i] == "" and marks[:2] == ["[INST]", "[/INST]"]:
            turns.append(("user", parts[i + 2][1:-1]))
            i += 4
        elif parts[i] == "" and marks == ["[ROLE]", "[TEXT]", "[/ROLE]"]:
            turns.append((parts[i + 2][1:-1], parts[i + 4][1:-1]))
            i += 6
        else:
            return None
    return [(unescape(role), unescape(text)) for role, text in turns] if parts[i] == "" else None


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where in it the text that counts for the loss starts and ends."""
    content, name = text, role
    for _ in range(3):
        if role == "assistant":
            formatted, start = f" {content}</s>", 1
        elif role == "user":
            formatted, start = f"[INST] {content} [/INST]", 0
        else:
            formatted, start = f"[ROLE] {name} [TEXT] {content} [/ROLE]", 0
        if parse(formatted) == [(role, text)]:
            return formatted, start, start + len(content) if role == "assistant" else start
        if content == text:
            content = escape(text)
        name = escape(role)
    raise ValueError(f"a turn of role {role!r} doesn't read back")


def format_turns(conversations: DataFrame) -> DataFrame:
    """One formatted piece per turn: ``conv_id``, ``turn``, ``role``, ``text``, ``formatted``, ``loss_start``, ``loss_end``.

    A conversation is its pieces in order. The loss mask covers assistant texts, in code points of
    the piece. A null text or role counts as empty. No shuffle is needed.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [render(r, t) for r, t in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True)]
            added = [pa.array([d[i] for d in done], kind) for i, kind in enumerate((pa.string(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "formatted", "loss_start", "loss_end"])

    return rows.mapInArrow(run, "conv_id long, turn long, role string, text string, formatted string, loss_start int, loss_end int")


def read_back(pieces: DataFrame) -> DataFrame:
    """What the formatted pieces of each conversation say when they are parsed.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text, newline of every turn), ``loss_chars``
    and ``loss_sha256`` (the unescaped text under the loss mask) and ``formatted_chars``. Turns are taken by
    ``turn``, equal ones by role and text. They stream through the digests, so that memory
    doesn't grow with the length of a conversation; its digest has to see them one after the other.
    """
    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None

        def result(rows: list) -> pa.RecordBatch:
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            return pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], pa.schema(
                [(n, pa.string() if "sha" in n else pa.int64()) for n in names]))

        def closed() -> tuple:
            return now[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

        for batch in batches:
            out = []
            for conv, formatted, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")), strict=True):
                if now != (conv,):
                    if now is not None:
                        out.append(closed())
                    now, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse(formatted):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                learned = unescape(formatted[start:end])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(formatted)
            yield result(out)
        if now is not None:
            yield result([closed()])

    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
