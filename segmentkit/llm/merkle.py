"""Document fingerprints as Merkle trees.

A text is cut into sections of up to 16 lines, lines, and pieces of lines. Each piece is
hashed, and each line, section and text is hashed from what it holds. Equal roots mean
equal texts. Where roots differ, the comparison follows differing branches only: equal
sections match as wholes, then equal lines in the others, then equal pieces.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from hashlib import blake2b
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from segmentkit.llm.tables import text_bytes

#: A piece ends behind a full stop, a line break, or the first space after 32 bytes.
PIECE = re.compile(rb"[^.\n]{0,32}[^.\n ]*[.\n ]?")
SECTION_LINES = 16
COMPARED = "struct<left_root:string,right_root:string,likeness:double,changed:array<struct<start:bigint,end:bigint>>>"


class Tree(NamedTuple):
    """Hashes by level: the root, sections, lines, pieces.

    ``first[k][i]`` is the first child of node i of level k, and the one behind the last is
    the first of node i + 1. Below the pieces are bytes.
    """

    hashes: list[list[bytes]]
    first: list[list[int]]

    def begins(self, level: int, node: int) -> int:
        """The first byte of a node, or the end of the one before it."""
        for first in self.first[level:]:
            node = first[node]
        return node


def tree(data: bytes) -> Tree:
    pieces = PIECE.findall(data)[:-1]  # the last match is the empty one at the end
    hashes = [list(map(xxhash.xxh3_128_digest, pieces))]
    first = [[0, *accumulate(map(len, pieces))]]
    ends = [i for i, piece in enumerate(pieces, 1) if piece[-1] == 10]
    lines = [0, *ends] if not pieces or ends and ends[-1] == len(pieces) else [0, *ends, len(pieces)]
    sections = [*range(0, len(lines) - 1, SECTION_LINES), len(lines) - 1]
    for cuts in (lines, sections, [0, len(sections) - 1]):
        hashes.insert(0, [blake2b(b"".join(hashes[0][a:b]), digest_size=16).digest() for a, b in pairwise(cuts)])
        first.insert(0, cuts)
    return Tree(hashes, first)


def _without(nodes: list[int], hashes: list[bytes], matched: Counter) -> list[int]:
    """The nodes that are left when as many of each hash are taken away as ``matched`` says."""
    left = []
    for n in nodes:
        if matched.get(hashes[n], 0):
            matched[hashes[n]] -= 1
        else:
            left.append(n)
    return left


def compare_trees(left: Tree, right: Tree) -> tuple[float, list[list[int]]]:
    """Likeness from 0 to 1, and the byte ranges of ``left`` that ``right`` lacks.

    Level by level, nodes match nodes of equal hash, once each. Only what lies below nodes
    without a match is compared further.
    """
    if left.hashes[0] == right.hashes[0]:
        return 1.0, []
    ours, theirs = [0], [0]
    for level in range(1, 4):
        own, other = left.hashes[level], right.hashes[level]
        starts, other_starts = left.first[level - 1], right.first[level - 1]
        held = {h for n in ours for h in own[starts[n] : starts[n + 1]]}
        shared = held.intersection([h for n in theirs for h in other[other_starts[n] : other_starts[n + 1]]])
        if level == 3 and not shared:
            break
        ours = [x for n in ours for x in range(starts[n], starts[n + 1])]
        theirs = [x for n in theirs for x in range(other_starts[n], other_starts[n + 1])]
        if shared:
            matched = Counter([own[n] for n in ours if own[n] in shared]) & Counter([other[n] for n in theirs if other[n] in shared])
            ours, theirs = _without(ours, own, matched.copy()), _without(theirs, other, matched)
    else:
        level = 4
    changed: list[list[int]] = []
    for n in ours:
        start, end = left.begins(level - 1, n), left.begins(level - 1, n + 1)
        if changed and changed[-1][1] == start:
            changed[-1][1] = end
        else:
            changed.append([start, end])
    size = left.first[3][-1]
    return (size - sum(b - a for a, b in changed)) / max(size, right.first[3][-1]), changed


def fingerprint(text: Column) -> Column:
    """The root of a text's tree as 32 hexadecimal digits; NULL counts as empty."""

    @F.arrow_udf("string")
    def root(texts: pa.Array) -> pa.Array:
        return pa.array([tree(t).hashes[0][0].hex() for t in text_bytes(texts)], pa.string())

    return root(text)


def compare(left: Column, *rights: Column) -> Column:
    """Compare a text with others: an array with one entry for each of ``rights``.

    An entry holds both roots, the ``likeness`` (the share of the longer text's bytes found
    in both) and the ranges of ``left`` that were ``changed``, in code points. NULL counts
    as empty; two empty texts are equal.
    """

    @F.arrow_udf(f"array<{COMPARED}>")
    def compared(texts: pa.Array, *others: pa.Array) -> pa.Array:
        known = lru_cache(4)(tree)  # a text compared with the next one comes again as that one
        out = []
        for data, *more in zip(text_bytes(texts), *[text_bytes(o) for o in others], strict=True):
            own, row = known(data), []
            for other in more:
                its = known(other)
                likeness, changed = compare_trees(own, its)
                at, point, ranges = 0, 0, []
                for start, end in changed:
                    begin = point + len(data[at:start].decode(errors="ignore"))
                    point, at = begin + len(data[start:end].decode(errors="ignore")), end
                    ranges.append({"start": begin, "end": point})
                row.append({"left_root": own.hashes[0][0].hex(), "right_root": its.hashes[0][0].hex(), "likeness": likeness, "changed": ranges})
            out.append(row)
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        entry = pa.struct([("left_root", pa.string()), ("right_root", pa.string()), ("likeness", pa.float64()), ("changed", pa.list_(span))])
        return pa.array(out, pa.list_(entry))

    return compared(left, *rights)
