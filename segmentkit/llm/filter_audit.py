"""Filter audit: what each text filter removes, in every order that they could run in.

Documents are counted by failure mask, the set of filters that they fail. For each part, the
counts become a decision diagram: one level for each filter, one branch for texts that pass it
and one for those that fail, equal subdiagrams shared, and every node weighted with the
documents below it. Swapping two neighbouring levels gives the diagram of another order, and a
chain of such swaps passes through all orders. In each, the path on which every filter passes
shows what its filters remove and keep, one step for each node.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.tables import text_bytes
from segmentkit.sources.tables import read_table

#: Text filters by letter, in the order of the mask's bits; the last compares texts with each other.
FILTERS = {"A": "short", "B": "repetitive", "C": "capitals", "D": "special signs", "E": "copy"}
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SPECIAL_SIGNS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: UTF-8 bytes that continue a code point.
FOLLOWING = bytes(range(0x80, 0xC0))

Counts = tuple[int, ...]


def failures(text: bytes) -> int:
    """Mask of the filters but the last that a text fails."""
    words, points = text.split(), len(text.translate(None, FOLLOWING))
    failed = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
        100 * (len(text) - len(text.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * points,
        len(text.translate(None, SPECIAL_SIGNS)) < len(text),
    )
    return sum(fails << bit for bit, fails in enumerate(failed))


def level_swaps(levels: int) -> list[int]:
    """Upper levels of neighbours to swap, one pair at a time, so that each order comes up once."""
    if levels < 2:
        return []
    inner, swaps = [*level_swaps(levels - 1), None], []
    for turn, swap in enumerate(inner):
        up = turn % 2 == 0  # the last filter moves through all others, up and down in turns
        swaps += reversed(range(levels - 1)) if up else range(levels - 1)
        if swap is not None:
            swaps.append(swap + up)
    return swaps


class Diagram:
    """Counts by failure mask as a decision diagram whose levels can be reordered."""

    def __init__(self, counts: Mapping[int, Counts], filters: Sequence[str], width: int):
        self.order = list(filters)
        self.weights: list[Counts] = []  # of each node, the sum over all leaves below it
        self.branches: dict[int, tuple[int, int]] = {}  # of each inner node: those that pass, those that fail
        self.levels: list[dict[tuple[int, int], int]] = [{} for _ in filters]
        leaves: dict[Counts, int] = {}
        nodes = []
        for mask in range(1 << len(filters)):
            weight = tuple(counts.get(mask, (0,) * width))
            if weight not in leaves:
                leaves[weight] = len(self.weights)
                self.weights.append(weight)
            nodes.append(leaves[weight])
        for level in reversed(range(len(filters))):  # the last filter has the highest bit
            half = len(nodes) // 2
            nodes = [self._node(level, *pair) for pair in zip(nodes[:half], nodes[half:], strict=True)]
        self.root = nodes[0]

    def _node(self, level: int, passing: int, failing: int) -> int:
        node = self.levels[level].get((passing, failing))
        if node is None:
            node = self.levels[level][passing, failing] = len(self.weights)
            self.branches[node] = passing, failing
            self.weights.append(tuple(map(sum, zip(self.weights[passing], self.weights[failing], strict=True))))
        return node

    def swap(self, level: int) -> None:
        """Exchange a level with the one below; nodes above keep their branches."""
        upper, self.levels[level], self.levels[level + 1] = self.levels[level], {}, {}
        for (passing, failing), node in upper.items():
            (both, second), (first, neither) = self.branches[passing], self.branches[failing]
            pair = self._node(level + 1, both, first), self._node(level + 1, second, neither)
            self.branches[node] = pair
            self.levels[level][pair] = node
        self.order[level : level + 2] = reversed(self.order[level : level + 2])

    def steps(self) -> list[tuple[str, Counts, Counts]]:
        """(filter, kept, removed) along the path on which all filters pass."""
        node, out = self.root, []
        for name in self.order:
            passing, failing = self.branches[node]
            out.append((name, self.weights[passing], self.weights[failing]))
            node = passing
        return out


def audit_orders(counts: Mapping[int, Counts], filters: Sequence[str], width: int) -> list[dict]:
    """One row for each order of the filters and step in it; the first count is that of documents."""
    diagram, orders = Diagram(counts, filters, width), []
    for swap in [*level_swaps(len(filters)), None]:
        orders.append(("".join(diagram.order), diagram.steps()))
        if swap is not None:
            diagram.swap(swap)
    failing = {steps[0][0]: steps[0][2][0] for _, steps in orders}
    alone = {steps[-1][0]: steps[-1][2][0] for _, steps in orders}
    removed_ever = dict.fromkeys(filters, 0)
    for _, steps in orders:
        for name, _, removed in steps:
            removed_ever[name] += removed[0]
    return [
        {
            "filter_order": order, "step": step, "kept": kept[0], "removed": removed[0], "redundant": failing[name] - removed[0],
            "unique_fails": alone[name], "lost": list(removed[1:]), "shapley": removed_ever[name],
        }
        for order, steps in orders
        for step, (name, kept, removed) in enumerate(steps, 1)
    ]


STEPS = "filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, lost array<bigint>, shapley bigint"


def audit(counts: DataFrame, filters: Sequence[str], flags: Sequence[str] = ()) -> DataFrame:
    """Audit all orders of ``filters`` (one letter each) for each ``part`` of a table of counts.

    ``counts`` has ``part``, ``mask`` (bit i: fails filter i), ``n`` and, for each of ``flags``,
    how many of the n documents have it; a mask may take several rows. Returns, for each part,
    order and step: documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    its filter, but removed earlier), ``unique_fails`` (failing no other filter), ``lost_<flag>``
    (removed with that flag) and ``shapley`` (removed by the filter, summed over all orders).
    NULL is a part of its own, and an empty table has no parts. A part takes 2^f counts for f
    filters, and f! orders, so f should stay below 8.
    """
    if factorial(len(filters)) > 5040:
        raise ValueError("every order of the filters is audited, so there may be at most 7")
    names = ["n", *flags]
    whole = counts.groupBy("part", "mask").agg(*[F.sum(F.col(c)).cast("bigint").alias(c) for c in names])
    kind = counts.schema["part"].dataType

    def of_part(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        found = audit_orders({r["mask"]: tuple(r[c] for c in names) for r in rows}, filters, len(names))
        return pa.Table.from_pylist([{"part": rows[0]["part"], **r} for r in found], schema=schema)

    schema = pa.schema(
        [("part", whole.select("part").limit(0).toArrow().schema.field("part").type), ("filter_order", pa.string()), ("step", pa.int32())]
        + [(c, pa.int64()) for c in ("kept", "removed", "redundant", "unique_fails")]
        + [("lost", pa.list_(pa.int64())), ("shapley", pa.int64())]
    )
    steps = whole.groupBy("part").applyInArrow(of_part, f"part {kind.simpleString()}, {STEPS}")
    lost = [F.col("lost")[i].alias(f"lost_{flag}") for i, flag in enumerate(flags)]
    return steps.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley")


def judge(df: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """One short row per document: ``key``, ``part``, ``mask`` of the failed filters but the last,
    and ``digest``, which tells texts apart. NULL texts count as empty, NULL parts as ''."""

    @F.arrow_udf("int")
    def fails(texts: pa.Array) -> pa.Array:
        return pa.array((failures(t) for t in text_bytes(texts)), pa.int32(), size=len(texts))

    whole = F.coalesce(text, F.lit(""))
    digest = F.struct(F.xxhash64(whole).alias("low"), F.xxhash64(F.lit(1), whole).alias("high"))
    return df.select(F.col(key).alias("key"), F.coalesce(part, F.lit("")).alias("part"), fails(text).alias("mask"), digest.alias("digest"))


def count_failures(judged: DataFrame, flags: Sequence[str] = ()) -> DataFrame:
    """Count rows of :func:`judge` by part and failure mask, with how many have each boolean flag.

    A document is a copy if the table holds its text under a smaller key; of equal texts, one
    document with the smallest key is the original, and a NULL key comes last. NULL flags count
    as false. Equal texts are counted before they move, so a text may have any number of copies.
    """
    kind = F.struct("part", *[F.coalesce(f, F.lit(False)).alias(f) for f in flags])
    rows = judged.select(F.struct(F.col("key").isNull().alias("unknown"), "key").alias("id"), "digest", "mask", kind.alias("kind"))
    copies = rows.groupBy("digest", "mask", "kind").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    texts = copies.groupBy("digest", "mask").agg(F.collect_list(F.struct("kind", "n")).alias("kinds"), F.min_by("kind", F.struct("id", "kind")).alias("original"))
    same = texts.select("mask", "original", F.explode("kinds").alias("same"))
    first = (F.col("same.kind") == F.col("original")).cast("bigint")
    copy = F.struct((F.col("mask") + (1 << (len(FILTERS) - 1))).alias("mask"), (F.col("same.n") - first).alias("n"))
    split = same.select("same.kind", F.explode(F.array(F.struct("mask", first.alias("n")), copy)).alias("counted"))
    counted = split.groupBy("kind", "counted.mask").agg(F.sum("counted.n").alias("n"))
    return counted.select("kind.part", "mask", "n", *[F.when(F.col("kind")[f], F.col("n")).otherwise(0).alias(f) for f in flags])


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five text filters in all 120 orders for each language, with good and toxic documents lost."""
    labels = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("key"))
    flags = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = judge(read_table(spark, data_dir, "documents"))
    steps = audit(count_failures(judged.join(flags, "key", "left"), ["good", "toxic"]), list(FILTERS), ["good", "toxic"])
    return steps.withColumnsRenamed({"lost_good": "good_lost", "lost_toxic": "toxic_lost"})
