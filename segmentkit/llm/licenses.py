"""License scans: headers and license files by TF-IDF likeness, then inheritance by folder.

Templates of license notices are compared with runs of as many words in a file, wherever
its lines break: both are sparse vectors of word counts weighted by how rare the words are
among all files, and the cosine says how alike they are. Only runs around a template's
rarest words are looked at. Its numbers have to occur, since they tell versions apart, and so
do the words that tell licenses apart, without those of any other license. A notice that is
denied is none. Rather no license is reported than a wrong one. Files without a notice of their own take over the license of the
nearest folder above them that holds a license file, found by joining paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.tables import saved, text_bytes

GNU_HEADER = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"


def gnu(name: str, kind: str, version: str, date: str) -> list[str]:
    """Notices of a GNU license; ``kind`` is the word before "General", if any."""
    title = f"GNU {kind}General Public License"
    short = [f"This work is licensed under the {title}, version {version}", f"{title}, version {version}", f"{title} v{version}", f"{name}v{version}"]
    return [*short, GNU_HEADER.format(kind, version), f"{title} Version {version}, {date}"]


def spdx(*names: str) -> list[str]:
    return [f"SPDX-License-Identifier: {name}" for name in names]


def gnu_spdx(name: str) -> list[str]:
    return spdx(name, f"{name}+", f"{name}-only", f"{name}-or-later")


def creative_commons() -> dict[str, list[str]]:
    """Notices of the six Creative Commons licenses in their versions 3.0 and 4.0."""
    kinds = {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }
    found = {}
    for version, where in (("3.0", "Unported"), ("4.0", "International")):
        for code, kind in kinds.items():
            title = f"Creative Commons {kind} {version}"
            name = f"CC-{code}-{version}"
            found[name] = [f"Licensed under CC {code} {version}", f"This work is licensed under a {title} {where} License", f"{title} {where}", title, *spdx(name)]
    return found


#: Notices as they stand in headers and license files, by license identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004", *spdx("Apache-2.0")],
    "MIT": [
        "Released under the MIT License", "Licensed under the MIT License", "under the terms of the MIT License", "The MIT License (MIT)", *spdx("MIT"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction",
    ],
    "ISC": [
        "Released under the ISC License", "Licensed under the ISC License", "under the terms of the ISC License", *spdx("ISC"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear",
    ],
    "GPL-2.0": [*gnu("GPL", "", "2", "June 1991"), *gnu_spdx("GPL-2.0")],
    "GPL-3.0": [*gnu("GPL", "", "3", "29 June 2007"), *gnu_spdx("GPL-3.0")],
    "LGPL-2.1": [*gnu("LGPL", "Lesser ", "2.1", "February 1999"), *gnu_spdx("LGPL-2.1")],
    "LGPL-3.0": [*gnu("LGPL", "Lesser ", "3", "29 June 2007"), *gnu_spdx("LGPL-3.0")],
    "AGPL-3.0": [*gnu("AGPL", "Affero ", "3", "19 November 2007"), *gnu_spdx("AGPL-3.0")],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license", *spdx("BSD-3-Clause"),
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "BSD-2-Clause": [
        *spdx("BSD-2-Clause"),
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY",
    ],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1", "Mozilla Public License Version 1.1", *spdx("MPL-1.1")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0", *spdx("MPL-2.0")],
    "EPL-1.0": ["made available under the terms of the Eclipse Public License v1.0", "Eclipse Public License - v 1.0", *spdx("EPL-1.0")],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0", "Eclipse Public License - v 2.0", *spdx("EPL-2.0")],
    **creative_commons(),
}
#: Words, or parts of words with hyphens, that tell licenses and their siblings apart.
TELLING = frozenset(
    b"spdx mit isc bsd apache mozilla eclipse gnu lesser library affero creative gpl lgpl agpl mpl epl"
    b" sharealike alike noncommercial commercial noderivatives noderivs derivatives sa nc nd".split()
)
#: Words that deny a notice, and how far before and after it they do.
DENIALS = frozenset([b"not", b"never", b"isn", b"no", b"neither", b"nor"])
DENIED_BEFORE, DENIED_AFTER = 3, 2
WORDS = re.compile(rb"[a-z0-9]+(?:[.-][a-z0-9]+)*")
LIKENESS = 0.75
#: Words that a notice may have more or fewer than its template before the rare word.
SHIFT = 2
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-].*)?$"


def words(text: bytes) -> list[bytes]:
    return WORDS.findall(text.lower())


def document_frequencies(texts: DataFrame, terms: list[bytes]) -> tuple[int, dict[bytes, int]]:
    """The number of files, and how many of them hold each of the templates' words."""
    number = {t: i for i, t in enumerate(terms)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for data in text_bytes(batch.column(0)):
                seen[[number[w] for w in number.keys() & set(words(data))]] += 1
                seen[-1] += 1
        yield pa.record_batch([pa.array(range(len(seen))), pa.array(seen)], ["term", "n"])

    found = {r["term"]: r["n"] for r in texts.mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return found.get(len(terms), 0), {t: found.get(i, 0) for t, i in number.items()}


def telling(terms: list[bytes]) -> set[bytes]:
    """Which of the telling words occur, alone or as part of a word."""
    return TELLING.intersection(part for term in terms for part in re.split(rb"[.-]", term))


class Matcher:
    """Cosines of runs of words with templates; words that no template has count as the rarest."""

    def __init__(self, templates: Mapping[str, list[str]], files: int, frequency: Mapping[bytes, int], least: float) -> None:
        self.least = least
        self.rarest = math.log(1 + files) + 1
        self.weight = {t: math.log((1 + files) / (1 + n)) + 1 for t, n in frequency.items()}
        self.vectors = []
        self.around: dict[bytes, list[tuple[int, int]]] = {}  # rare word -> templates and its places in them
        for name, notices in templates.items():
            for notice in notices:
                terms = words(notice.encode())
                vector = {t: n * self.weight[t] for t, n in Counter(terms).items()}
                norm = math.sqrt(sum(v * v for v in vector.values()))
                for rare in sorted(vector, key=lambda t: (-self.weight[t], t))[:2]:
                    self.around.setdefault(rare, []).append((len(self.vectors), terms.index(rare)))
                numbers = {t for t in vector if any(48 <= c < 58 for c in t)}
                self.vectors.append((name, len(terms), {t: v / norm for t, v in vector.items()}, numbers, telling(terms)))

    def likeness(self, run: list[bytes], template: dict[bytes, float]) -> float:
        vector = {t: n * self.weight.get(t, self.rarest) for t, n in Counter(run).items()}
        norm = math.sqrt(sum(v * v for v in vector.values()))
        return round(sum(v * vector.get(t, 0.0) for t, v in template.items()) / norm, 9)

    def best(self, text: bytes) -> tuple[float, str | None]:
        """The likeness and license of the notice most like a template, (0, None) below ``least``.

        Of equally good ones the longest counts, then the first.
        """
        terms = words(text)
        best: tuple[float, int] = (0.0, 0)
        license_name, seen = None, set()
        for at, word in enumerate(terms):
            for number, place in self.around.get(word, ()):
                name, size, template, numbers, names = self.vectors[number]
                first = at - place
                if DENIALS.intersection(terms[max(first - DENIED_BEFORE, 0) : max(first, 0)] + terms[first + size : first + size + DENIED_AFTER]):
                    continue
                for start in range(max(at - place - SHIFT, 0), max(at - place + SHIFT, 0) + 1):
                    run = terms[start : start + size]
                    key = (number, *run)
                    if len(run) < size or (1.0, size) <= best or not numbers.issubset(run) or key in seen:
                        continue
                    seen.add(key)
                    if telling(run) != names:
                        continue
                    found = (self.likeness(run, template), size)
                    if found[0] >= self.least and found > best:
                        best, license_name = found, name
        return best[0], license_name


def inherit(scanned: DataFrame) -> DataFrame:
    """For each ``folder`` in ``scanned`` (path, folder, license, likeness), the ``above``:
    license, likeness and path of the nearest license file at or above it."""
    named = F.regexp_extract("path", "([^/]*)$", 1).rlike(LICENSE_FILE)
    given = scanned.where(named & F.col("license").isNotNull()).groupBy(F.col("folder").alias("ancestor"))
    given = given.agg(F.min(F.struct("path", "license", "likeness")).alias("above"))
    parts = F.split("folder", "/")
    folders = scanned.where("folder is not null").select("folder").distinct()
    steps = folders.select("folder", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"))
    steps = steps.withColumn("ancestor", F.array_join(F.slice(parts, 1, F.col("depth")), "/"))
    return steps.join(given, "ancestor").groupBy("folder").agg(F.max_by("above", "depth").alias("above"))


def scan_licenses(files: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, least: float = LIKENESS) -> DataFrame:
    """Replace ``text`` by ``license``, ``likeness`` and ``license_from`` in rows with a ``path``.

    ``license_from`` is the file's own path, or that of the license file it inherits from:
    of the nearest folder at or above its own, the first by name. Files without either
    have NULL in all three. A NULL text is empty, and a row with a NULL path inherits
    nothing. Repeated rows stay; input columns of the added names are replaced.
    """
    terms = sorted({w for notices in templates.values() for notice in notices for w in words(notice.encode())})
    total, frequency = document_frequencies(files.select("text"), terms)
    matcher = Matcher(templates, total, frequency, least)

    @F.arrow_udf("struct<likeness:double,license:string>")
    def match(texts: pa.Array) -> pa.Array:
        found = [matcher.best(t) for t in text_bytes(texts)]
        return pa.StructArray.from_arrays([pa.array([f[0] if f[1] else None for f in found], pa.float64()), pa.array([f[1] for f in found], pa.string())], ["likeness", "license"])

    kept = [c for c in files.columns if c not in ("license", "likeness", "license_from", "text")]
    scanned = files.select(F.struct(*kept).alias("row"), "path", F.regexp_extract("path", "^(.*)/", 1).alias("folder"), match("text").alias("own"))
    scanned = saved(scanned.select("row", "path", "folder", "own.license", "own.likeness"), "licenses")
    joined = scanned.join(inherit(scanned), "folder", "left")
    own = F.col("license").isNotNull()
    return joined.select(
        "row.*",
        F.when(own, F.col("license")).otherwise(F.col("above.license")).alias("license"),
        F.when(own, F.col("likeness")).otherwise(F.col("above.likeness")).alias("likeness"),
        F.when(own, F.col("path")).otherwise(F.col("above.path")).alias("license_from"),
    )
