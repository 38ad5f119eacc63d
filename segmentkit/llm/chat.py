"""Chat formatting by replaying each conversation's event log.

A conversation is a log of events, sorted by turn and sequence: a ``message`` begins a
turn, a ``delta`` adds streamed text to it, and an ``edit`` or ``regenerate`` replaces what
it said so far. Each turn is folded to its final text and rendered between the template's
marks. Turns are dealt out by conversation and turn, so a conversation of any length is
formatted in many tasks, and a task holds one turn at a time.

Marks inside texts are escaped with a backslash after their first sign, which reading back
undoes. The loss mask covers the texts of assistant turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands before and after a turn of each role; other roles are named in their mark.
TEMPLATE = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", " </s>"), "system": ("<<SYS>>\n", "\n<</SYS>>\n")}
OTHER = ("<<ROLE:", ">>\n", "\n<</ROLE>>\n")
MARK = r"(\[)(\\*)(?=/?INST\])|(<)(\\*)(?=/s>|</?SYS>>|</?ROLE)"
EVENTS = "conv_id bigint, turn bigint, seq bigint, event string, role string, text string"


def escape(text: str) -> str:
    return re.sub(MARK, lambda m: (m[1] or m[3]) + "\\" + (m[2] or m[4] or ""), text)


def unescape(text: str) -> str:
    return re.sub(MARK, lambda m: (m[1] or m[3]) + (m[2] or m[4] or "")[1:], text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and where its text begins and ends in it."""
    before, after = TEMPLATE.get(role) or (OTHER[0] + role.replace("\\", "\\\\").replace(">", "\\g") + OTHER[1], OTHER[2])
    inside = escape(text)
    return before + inside + after, len(before), len(before) + len(inside)


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and text of a formatted turn."""
    for role, (before, after) in TEMPLATE.items():
        if formatted.startswith(before) and formatted.endswith(after):
            return role, unescape(formatted[len(before) : len(formatted) - len(after)])
    role, _, rest = formatted[len(OTHER[0]) :].partition(OTHER[1])
    return re.sub(r"\\(.)", lambda m: ">" if m[1] == "g" else m[1], role, flags=re.S), unescape(rest[: len(rest) - len(OTHER[2])])


def format_conversations(events: DataFrame) -> DataFrame:
    """One row for each turn: ``conv_id, turn, place, formatted, loss_start, loss_end``.

    ``events`` has the columns of ``EVENTS``. A conversation's text is its ``formatted``
    values by (turn, place), NULL turns first; ``place`` counts from 0 where several
    messages share a turn. ``loss_start`` and ``loss_end`` bound what is trained on, in code
    points of ``formatted``, and are equal for all but assistants. Ties in the log are
    broken by role, then text. NULL text is empty, a NULL role is the role "", and a NULL or
    unknown event is a message. Further columns are ignored.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, role, parts, place = None, "", [], 0

        def row() -> tuple:
            formatted, start, end = render(role, "".join(parts))
            return (*now, place, formatted, start, end if role == "assistant" else start)

        names = ["conv_id", "turn", "place", "formatted", "loss_start", "loss_end"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        for batch in batches:
            rows = []
            for conv_id, turn, event, who, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                same = now == (conv_id, turn)
                if same and event in ("delta", "edit", "regenerate"):
                    if event != "delta":
                        parts.clear()
                    parts.append(text or "")
                    continue
                if now is not None:
                    rows.append(row())
                place = place + 1 if same else 0
                now, role, parts = (conv_id, turn), who or "", [text or ""]
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        if now is not None:
            yield pa.record_batch([pa.array([c], k) for c, k in zip(row(), kinds, strict=True)], names)

    log = events.select(*[c.split()[0] for c in EVENTS.split(", ")]).repartition("conv_id", "turn")
    log = log.sortWithinPartitions("conv_id", "turn", "seq", "role", "text").select("conv_id", "turn", "event", "role", "text")
    return log.mapInArrow(fold, "conv_id bigint, turn bigint, place bigint, formatted string, loss_start bigint, loss_end bigint")


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Read formatted turns back and describe each conversation in one row.

    ``turns_sha256`` covers role, line break, text, line break of every turn, and
    ``loss_sha256`` all text under the loss mask, both unescaped. A digest has to see a
    conversation from end to end, so its turns pass through one task, one at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fresh() -> list:
            return [0, hashlib.sha256(), 0, hashlib.sha256(), 0]

        def done(conv_id: int, s: list) -> tuple:
            return conv_id, s[0], s[1].hexdigest(), s[2], s[3].hexdigest(), s[4]

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        state, now, any_row = fresh(), None, False
        for batch in batches:
            rows = []
            for conv_id, formatted, start, end in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if any_row and conv_id != now:
                    rows.append(done(now, state))
                    state = fresh()
                now, any_row = conv_id, True
                role, text = read_turn(formatted)
                learnt = unescape(formatted[start:end])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += len(formatted)
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        if any_row:
            yield pa.record_batch([pa.array([c], k) for c, k in zip(done(now, state), kinds, strict=True)], names)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "place").select("conv_id", "formatted", "loss_start", "loss_end")
    return ordered.mapInArrow(digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
