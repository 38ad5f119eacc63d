"""Best-fit packing of documents into sequences of several permitted lengths.

Only lengths matter to the packing, and there are no more of them than words in the
longest sequence. So the plan is made on their histogram: longest pieces first, each into
the fullest sequence with room for it, many equal pieces at a time. When none has room, the
permitted length that costs least for what can still be put into it is opened. At the end,
each sequence shrinks to the shortest permitted length that holds its contents. Spark then
numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.tables import byte_blocks, number_rows, saved
from segmentkit.sources.tables import read_table

LENGTHS = (1024, 2048, 4096, 8192)
PIECES = "array<struct<char_start:bigint,char_end:bigint,length:int>>"


def sequence_cost(length: int) -> float:
    """Training cost of a sequence: its tokens, attention over them, and a fixed part."""
    return 64 + length + length * length / 32768


def pieces_of(texts: pa.Array, most: int) -> list[list[dict]]:
    """Cut each text into pieces of at most ``most`` - 1 words, counting one end mark each.

    Pieces meet where a word starts and cover the text; offsets are in code points. Texts
    without words, and NULL, are one piece of length 1.
    """
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    out: list[list[dict]] = []
    for _, data, starts in byte_blocks(texts):
        gap = space[data]
        begins = ~gap
        begins[1:] &= gap[:-1]
        inner = starts[:-1][starts[:-1] < len(data)]
        begins[inner] = ~gap[inner]
        words = np.flatnonzero(begins)
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        first = np.searchsorted(words, starts)
        for a, b, lo, hi in zip(starts[:-1], starts[1:], first[:-1], first[1:], strict=True):
            cuts = [a, *words[lo + most - 1 : hi : most - 1], b]
            out.append(
                [
                    {"char_start": int(points[x] - points[a]), "char_end": int(points[y] - points[a]), "length": int(min(most - 1, hi - lo - i * (most - 1))) + 1}
                    for i, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
                ]
            )
    return out


class Plan(NamedTuple):
    """Places for runs of equal pieces, and the final length of runs of sequences."""

    piece_key: np.ndarray  # length << 40 | first piece of the run among those of its length
    sequence: np.ndarray  # sequence of the run's first piece; the next ones follow
    position: np.ndarray  # where in its sequence each piece of the run begins
    first_sequence: np.ndarray
    capacity: np.ndarray


def look_up(plan: Sequence[np.ndarray], length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, position and capacity of the pieces with these numbers within their length."""
    piece_key, first, position, first_sequence, capacity = plan
    key = (length.astype(np.int64) << 40) | number
    run = np.searchsorted(piece_key, key, "right") - 1
    sequence = first[run] + key - piece_key[run]
    return sequence, position[run], capacity[np.searchsorted(first_sequence, sequence, "right") - 1]


def _filled(capacity: int, length: int, left: Mapping[int, int], lengths: Sequence[int]) -> int:
    """How much of ``capacity`` fills up when the longest remaining pieces that fit go in."""
    room, at = capacity, length
    while room and at:
        room -= at * min(left[at], room // at)
        i = bisect_left(lengths, min(at, room + 1))
        at = lengths[i - 1] if i else 0
    return capacity - room


def plan_packing(counts: Mapping[int, int], capacities: Sequence[int], cost: Callable[[int], float] = sequence_cost) -> Plan:
    """Pack ``counts[length]`` pieces of each length; none may exceed the largest capacity."""
    left, lengths = dict(counts), sorted(counts)
    rooms: list[int] = []  # distinct free rooms of open sequences, ascending
    open_runs: dict[int, list[tuple[int, int, int]]] = {}  # room: runs of (first sequence, how many, capacity)
    placed: list[tuple[int, int, int]] = []
    closed: list[tuple[int, int]] = []
    sequences = 0

    def put(room: int, run: tuple[int, int, int]) -> None:
        if room not in open_runs:
            open_runs[room] = []
            insort(rooms, room)
        open_runs[room].append(run)

    while lengths:
        length, number = lengths[-1], 0
        while left[length]:
            i = bisect_left(rooms, length)
            if i == len(rooms):
                fits = [c for c in capacities if c >= length]
                best = min(fits, key=lambda c: cost(c) / _filled(c, length, left, lengths))
                many = -(-left[length] // (best // length))
                put(best, (sequences, many, best))
                sequences += many
                continue
            room = rooms[i]
            first, many, capacity = open_runs[room].pop()
            now = min(many, left[length])
            placed.append(((length << 40) | number, first, capacity - room))
            if now < many:
                open_runs[room].append((first + now, many - now, capacity))
            if not open_runs[room]:
                del open_runs[room], rooms[i]
            put(room - length, (first, now, capacity))
            left[length] -= now
            number += now
        lengths.pop()
    for room, runs in open_runs.items():
        closed += [(first, min(c for c in capacities if c >= capacity - room)) for first, _, capacity in runs]
    placed.sort()
    closed.sort()
    columns = [np.array(x, np.int64) for x in [*zip(*placed, strict=True), *zip(*closed, strict=True)] or [[]] * 5]
    return Plan(*columns)


def cut_pieces(df: DataFrame, text: str = "text", capacities: Sequence[int] = LENGTHS) -> DataFrame:
    """One row for each piece of a text, with ``piece``, ``char_start``, ``char_end`` and ``length``."""
    most = max(capacities)

    @F.arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        struct = pa.struct([("char_start", pa.int64()), ("char_end", pa.int64()), ("length", pa.int32())])
        return pa.array(pieces_of(texts, most), pa.list_(struct))

    kept = df.drop("piece", "char_start", "char_end", "length", "cut")
    return kept.select("*", F.posexplode(cut(F.col(text))).alias("piece", "cut")).select("*", "cut.*").drop("cut")


def place_pieces(pieces: DataFrame, key: str = "doc_id", capacities: Sequence[int] = LENGTHS) -> DataFrame:
    """Add ``sequence``, ``position`` and ``capacity`` to pieces with a ``length``."""
    pieces = saved(pieces.drop("sequence", "position", "capacity"), "packing")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(tuple(plan_packing(counts, sorted(capacities))))

    @F.arrow_udf("struct<sequence:bigint,position:int,capacity:int>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        sequence, position, capacity = look_up(plan.value, length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(position.astype(np.int32)), pa.array(capacity.astype(np.int32))], ["sequence", "position", "capacity"])

    numbered = number_rows(pieces, [F.col("length")], [F.col(key), F.col("piece")], "number_in_length")
    return numbered.withColumn("place", place("length", "number_in_length")).select(*pieces.columns, "place.*")


def pack(df: DataFrame, text: str = "text", key: str = "doc_id", capacities: Sequence[int] = LENGTHS) -> DataFrame:
    """Cut texts into pieces and give each its place in a sequence.

    Adds ``piece`` (from 0 in its text), ``char_start`` and ``char_end`` (code points; a
    text's pieces cover it), ``length`` (words and an end mark), ``sequence``, ``capacity``
    (the sequence's permitted length) and ``position`` (words before it). Input columns of
    those names are replaced. Texts longer than the longest sequence are cut where a word
    starts. Repeated rows are packed as often as they occur; an empty table packs to none.
    The plan needs one count for each length, so its size depends on ``capacities`` alone.
    """
    return place_pieces(cut_pieces(df, text, capacities), key, capacities)


def piece_text(text: Column) -> Column:
    """A packed piece's part of its text; NULL text stays NULL."""
    return F.substring(text, F.col("char_start").cast("int") + 1, (F.col("char_end") - F.col("char_start")).cast("int"))


def packed_texts(packed: DataFrame, text: str = "text") -> DataFrame:
    """The contents of each sequence in order, as (position, text) pairs.

    A sequence holds no more words than its permitted length, so grouping it is bounded.
    """
    return packed.groupBy("sequence", "capacity").agg(F.array_sort(F.collect_list(F.struct("position", piece_text(F.col(text)).alias("text")))).alias("contents"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 1,024 to 8,192 words, returning the places."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return place_pieces(cut_pieces(documents).drop("text"))
