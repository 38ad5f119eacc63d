"""Secret scans: every rule in one pass over the bytes of a text.

All rules are compiled into a single minimal automaton whose transition array is followed
byte by byte. Where it reports that a rule has matched, the rule's reversed automaton finds
where the match began and its forward automaton how far it goes, so only found secrets are
looked at twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.automata import Automaton, compile_all, first_end, longest, parse, reverse
from segmentkit.llm.tables import text_bytes
from segmentkit.sources.tables import read_table


class Rule(NamedTuple):
    """``lead`` then ``secret``; a match counts if ``secret`` has at least ``least`` characters.

    A match that is too short still uses up its text for this rule. ``rest`` may follow a
    match and then belongs to it.
    """

    kind: str
    lead: str
    secret: str
    least: int
    any_case: bool = False
    rest: str = ""


VALUE = "[A-Za-z0-9+/_.=-]+"
KEY_NAME = r"\x20([A-Z]+\x20)*PRIVATE\x20KEY-----"
#: What may stand between two lines of a key: white space, also escaped, quotes and comment signs.
KEY_GAP = r"""([\x20\x09\x0A\x0D"'#>*,]|\\[nrt]|\+[\x20\x0A\x0D])+"""
#: A key goes on to its END line, or, if another mark or the text's end comes first, as far as
#: header lines and base64 do; the last of these lines may be short.
KEY_REST = (
    rf"(-?-?-?-?[\x00-\x2C\x2E-\xFF])*-----END{KEY_NAME}"
    rf"|({KEY_GAP}[A-Za-z0-9-]+:\x20[\x20-\x5B\x5D-\x7E]*)*({KEY_GAP}[A-Za-z0-9+/=]{{16,}})+((\x0D?\x0A|\\n)[\x20\x09]*[A-Za-z0-9+/=]+)?"
    "|"
)
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", VALUE, 6, any_case=True),
    Rule("access", "", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "", "[0-9a-f]{8,}", 24),
    Rule("github", "", "gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("slack", "", "xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("jwt", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_.-]+", 30),
    Rule("private_key", "", f"-----BEGIN{KEY_NAME}", 1, rest=f"({KEY_REST})"),
)
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


class Scanner(NamedTuple):
    rules: Sequence[Rule]
    all: Automaton  # every rule, anywhere
    alone: list[Automaton]  # each rule, anywhere
    forward: list[Automaton]  # each rule from where it begins, and what follows
    backward: list[Automaton]  # each rule from where it ends


@lru_cache
def build_scanner(rules: tuple[Rule, ...] = RULES) -> Scanner:
    trees = [("join", [parse(r.lead, r.any_case), parse(r.secret)]) for r in rules]
    return Scanner(
        rules,
        compile_all(trees, anywhere=True),
        [compile_all([t], anywhere=True) for t in trees],
        [compile_all([("join", [t, parse(r.rest)])]) for t, r in zip(trees, rules, strict=True)],
        [compile_all([reverse(t)]) for t in trees],
    )


def scan(scanner: Scanner, data: bytes) -> list[tuple[int, int, int]]:
    """(start byte, rule number, end byte) of every secret, ordered by start, then rule.

    Matches of one rule never overlap; the leftmost comes first and goes as far as it can.
    """
    classes, _, step, accepted, state, accepting, _ = scanner.all
    resume, due = [0] * len(scanner.rules), [1] * len(scanner.rules)
    found = []
    for i, byte in enumerate(data.translate(classes), 1):
        state = step[state + byte]
        if state >= accepting:
            for rule in range(accepted[state].bit_length()):
                if not accepted[state] >> rule & 1 or i < due[rule]:
                    continue
                start = longest(scanner.backward[rule], data, i, resume[rule], back=True)
                if start is None:  # it began inside the match before; wait for one that did not
                    due[rule] = first_end(scanner.alone[rule], data, resume[rule]) or len(data) + 1
                    continue
                resume[rule] = longest(scanner.forward[rule], data, start, len(data))
                due[rule] = resume[rule] + 1
                # After a lead, a match is complete with the secret's first byte.
                secret = i - 1 if scanner.rules[rule].lead else start
                if resume[rule] - secret >= scanner.rules[rule].least:
                    found.append((start, rule, resume[rule]))
    return sorted(found)


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans (kind, start, end) of the secrets in a text, in code points, ends exclusive.

    Ordered by start, then by the rules' order. NULL and empty texts have none.
    """
    scanner = build_scanner(rules)

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        out = []
        for data in text_bytes(texts):
            row, point, at = [], 0, 0
            for start, rule, end in scan(scanner, data):
                point, at = point + len(data[at:start].decode()), start
                row.append({"kind": scanner.rules[rule].kind, "start": point, "end": point + end - start})
            out.append(row)
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return spans(text)


def mask_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with ``<kind>`` for every secret; those that overlap become one mark.

    Clean texts, and NULL, stay as they are.
    """
    scanner = build_scanner(rules)

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        out = []
        for data, value in zip(text_bytes(texts), texts, strict=True):
            parts, at = [], 0
            for start, rule, end in scan(scanner, data):
                if start >= at:
                    parts += [data[at:start], b"<", scanner.rules[rule].kind.encode(), b">"]
                at = max(at, end)
            out.append(b"".join([*parts, data[at:]]).decode() if value.is_valid else None)
        return pa.array(out, pa.string())

    return masked(text)


def remove_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Mask the secrets in ``text``; rows and other columns stay, and so do clean texts."""
    return df.withColumn(text, mask_secrets(F.col(text)))


def secret_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the basic kinds, and all spans."""
    found = read_table(spark, data_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))
    basic = ("assign", "access", "hex")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic]
    digest = F.sha2(joined(of(*basic)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, joined(F.col("found")).alias("spans"))
