"""The training-data operators on small tables that the tests build, odd rows included."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from segmentkit.llm import chat, licenses, merkle, mixing, packing, quality, search, shards, simhash
from segmentkit.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, length int, label string"


def documents(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and long texts, repeated rows, clashing extra columns."""
    rng = random.Random(3)
    names = ["alpha", "beta", "gamma", "delta", "épsilon", "zeta"]
    texts = [" ".join(rng.choices(names, k=rng.randint(1, 60))) + "." for _ in range(60)]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", None]), 1, "x") for i, t in enumerate(texts)]
    rows += [(100, None, None, None, None, None), (101, "", "en", "a", 1, "x"), (102, " \n\t", "en", "b", 1, "x"), (None, "beta gamma", "en", "a", 1, "x")]
    rows += [(103, "é " * 30_000 + "end", "en", "a", 1, "x"), rows[0], rows[0], (None, "beta gamma", "en", "a", 1, "x")]
    return documents(spark, rows).cache()


def content(df, *names):
    return Counter(tuple(r) for r in df.select(*names).collect())


def test_packing_covers_texts_without_overlaps(spark, odd):
    sizes = (16, 64, 256)
    rows = packing.pack(odd, capacities=sizes).withColumn("part", packing.piece_text(F.col("text"))).collect()
    texts, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        texts[r["doc_id"], r["text"]].append((r["piece"], r["part"]))
        bins[r["sequence"], r["capacity"]].append((r["position"], r["length"]))
        assert r["length"] == len((r["part"] or "").encode().split()) + 1
    copies = content(odd, "doc_id", "text")
    assert set(texts) == set(copies)
    for (key, text), parts in texts.items():
        once = [p or "" for _, p in sorted(parts)[:: copies[key, text]]]
        assert "".join(once) == (text or "")
    assert len({s for s, _ in bins}) == len(bins) and {s for s, _ in bins} == set(range(len(bins)))
    for (_, capacity), parts in bins.items():
        at = 0
        for position, length in sorted(parts):
            assert position == at
            at += length
        assert capacity == min(c for c in sizes if c >= at)
    assert packing.pack(odd.limit(0)).count() == 0


def test_packing_wastes_little():
    rng = random.Random(1)
    counts = Counter(min(int(rng.paretovariate(1) * 40), 2048) for _ in range(20_000))
    plan = packing.plan_packing(counts, [512, 1024, 2048])
    last = np.append(plan.first_sequence[1:], plan.sequence.max() + 1)
    assert sum(k * v for k, v in counts.items()) > 0.97 * float(((last - plan.first_sequence) * plan.capacity).sum())


def plain_components(values, near):
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if near(values[i], values[j]) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def test_simhash_follows_its_definition():
    text = "One two  THREE four\tfive É"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text.encode(), 3) % 2**64 == expected
    assert simhash.simhash(b" \n", 3) == 0


@pytest.mark.parametrize(("bits", "crowded"), [(1, 128), (2, 128), (2, 3), (3, 2)])
def test_near_fingerprints_are_linked_like_brute_force(spark, monkeypatch, bits, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(bits)
    values = {rng.getrandbits(64) for _ in range(15)} | {0}
    for _ in range(60):  # near copies of near copies
        values.add(rng.choice(sorted(values)) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = {r["node"]: r["root"] for r in connected_components(simhash.near_links(df, bits)).collect()}
    root = plain_components(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= bits)
    assert [found.get(v, v) for v in signed] == [signed[r] for r in root]


def test_one_of_each_group_of_near_duplicates_stays(spark, odd):
    found = simhash.near_duplicates(odd)
    assert found.count() == odd.count()
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert kept.count() == found.select("root").distinct().count()
    assert {0, 100} <= {r["doc_id"] for r in kept.collect()}  # 100 to 102 hold no words and form one group
    assert not {101, 102} & {r["doc_id"] for r in kept.collect()}
    assert simhash.drop_near_duplicates(odd.limit(0)).count() == 0


def test_chain_of_links_has_one_root(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert content(connected_components(links), "root") == {(0,): 199}


def test_events_fold_to_final_turns(spark):
    # Made-up chat events.
    events = [
        (1, 0, 0, "message", "user", "Hello [INST]"), (1, 0, 1, "edit", "user", "Hi </s> <\\/s>"),
        (1, 1, 0, "message", "assistant", ""), (1, 1, 1, "delta", "assistant", "wro"), (1, 1, 2, "delta", "assistant", "ng"),
        (1, 1, 3, "regenerate", "assistant", "ri"), (1, 1, 4, "delta", "assistant", "ght"),
        (2, None, 0, None, None, None), (2, None, 0, None, None, None), (3, 0, 0, "message", "tool>x\\", "[\\INST] x"),
    ]
    turns = chat.format_conversations(spark.createDataFrame(events, chat.EVENTS)).orderBy("conv_id", "turn", "place").collect()
    assert [chat.read_turn(r["formatted"]) for r in turns] == [("user", "Hi </s> <\\/s>"), ("assistant", "right"), ("", ""), ("", ""), ("tool>x\\", "[\\INST] x")]
    assert [r["formatted"][r["loss_start"] : r["loss_end"]] for r in turns] == ["", "right", "", "", ""]
    assert "</s>" not in turns[0]["formatted"]
    found = {r["conv_id"]: r for r in chat.digest_conversations(chat.format_conversations(spark.createDataFrame(events, chat.EVENTS))).collect()}
    assert [found[c]["n_turns"] for c in (1, 2, 3)] == [2, 2, 1] and found[1]["loss_chars"] == 5
    assert chat.digest_conversations(chat.format_conversations(spark.createDataFrame([], chat.EVENTS))).count() == 0


def test_escaping_is_reversible():
    rng = random.Random(2)
    parts = ["[", "]", "\\", "/", "INST]", "[INST]", "</s>", "<<SYS>>", "<", "s>", "ROLE", "a"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 8)))
        for role in ("user", "assistant", "system", "tool", "\\g>"):
            formatted, start, end = chat.render(role, text)
            assert chat.read_turn(formatted) == (role, text)
            assert not any(mark in formatted[start:end] for mark in ("[INST]", "[/INST]", "</s>", "<<SYS>>", "<</SYS>>"))


def test_licenses_are_found_and_inherited(spark):
    rows = [
        ("a/LICENSE", "Intro.\nReleased under the MIT License.", 1), ("a/b/c/x.py", "some text of its own", 2), ("a/b/LICENSE.txt", "no notice", 3),
        ("a/d/y.py", "# Licensed under the Apache License, Version 2.0.", 4), ("z.py", None, 5), (None, "", 6), ("a/q", "", 7), ("a/q", "", 7),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string, likeness int"))
    assert content(found, "path", "license", "license_from") == {
        ("a/LICENSE", "MIT", "a/LICENSE"): 1, ("a/b/c/x.py", "MIT", "a/LICENSE"): 1, ("a/b/LICENSE.txt", "MIT", "a/LICENSE"): 1,
        ("a/d/y.py", "Apache-2.0", "a/d/y.py"): 1, ("z.py", None, None): 1, (None, None, None): 1, ("a/q", "MIT", "a/LICENSE"): 2,
    }


def test_notices_are_found_among_other_words_and_across_lines(spark):
    gpl = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version."
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    cases = [
        ("Copyright (c) 2021 Jane Doe. Released under the MIT License.", "MIT"), ("This project is released under the MIT License, see LICENSE for details.", "MIT"),
        (gpl.format(3), "GPL-3.0"), (gpl.format(2), "GPL-2.0"), (mit, "MIT"), (bsd, "BSD-3-Clause"), ("GNU General Public License, version 2", "GPL-2.0"),
        ("GNU Lesser General Public License, version 3", "LGPL-3.0"), ("The license of a driver in general, version 3 of the public form", None),
        ("MIT", None), ("SPDX-License-Identifier:", None),
    ]
    rows = [(f"{i}/x", text) for i, (text, _) in enumerate(cases)] + [(f"n{i}/x", f"the river is of this {i}") for i in range(200)]
    found = {r["path"]: r["license"] for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert [found[f"{i}/x"] for i in range(len(cases))] == [name for _, name in cases]


def test_sibling_licenses_and_denied_notices(spark):
    """Every license by its identifier and title; none for notices that are denied or unknown."""
    cases = [(f"x = 1  # SPDX-License-Identifier: {name}", name) for name in licenses.TEMPLATES]
    cases += [(f"Some words. {notice}. More words.", name) for name, notices in licenses.creative_commons().items() for notice in notices]
    cases += [
        ("SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0"), ("This file is not released under the MIT License", None), ("The MIT License does not apply here", None),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 2.5 Generic License", None), ("Released under the Acme License", None),
        ("Permission to use, copy, modify, and distribute this software for any purpose\nwith or without fee is hereby granted, provided that the above copyright notice\nand this permission notice appear in all copies.", "ISC"),
        ("The contents of this file are subject to the Mozilla Public License Version\n1.1 (the License); you may not use this file", "MPL-1.1"),
        ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at", "EPL-2.0"),
        ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance', "Apache-2.0"),
    ]
    rows = [(f"{i}/x", text) for i, (text, _) in enumerate(cases)] + [(f"n{i}/x", f"the river is of this {i}") for i in range(200)]
    found = {r["path"]: r["license"] for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert [(text, found[f"{i}/x"]) for i, (text, _) in enumerate(cases)] == cases


def test_notices_equal_a_search_over_all_runs():
    """Looking only around rare words finds what comparing every run with every template finds."""
    rng = random.Random(6)
    names = [n for n in licenses.TEMPLATES if not n.startswith("CC")]
    terms = {w: rng.randint(0, 30) for notices in licenses.TEMPLATES.values() for n in notices for w in licenses.words(n.encode())}
    matcher = licenses.Matcher(licenses.TEMPLATES, 1000, terms, licenses.LIKENESS)
    for _ in range(60):
        name = rng.choice(names)
        notice = rng.choice(licenses.TEMPLATES[name]).split()
        if rng.random() < 0.4:
            notice[rng.randrange(len(notice))] = "word"
        text = licenses.words(" ".join([*rng.choices(["river", "of", "stone"], k=8), *notice, *rng.choices(["river", "of", "stone"], k=8)]).encode())
        best = (0.0, 0)
        for _, size, template, numbers, telling in matcher.vectors:
            for start in range(len(text) - size + 1):
                run = text[start : start + size]
                if numbers <= set(run) and licenses.telling(run) == telling:
                    found = (matcher.likeness(run, template), size)
                    best = max(best, found if found[0] >= licenses.LIKENESS else best)
        assert matcher.best(b" ".join(text))[0] == best[0]


def test_fingerprints_tell_texts_apart_and_locate_edits(spark):
    text = "\n".join(f"Line {i} of a text. It has two sentences." for i in range(50))
    edited = text.replace("Line 30 of", "Line XX of")
    rows = [(text, edited), (text, text), (None, ""), (text, ""), ("", "é"), ("é" * 200_000, "é" * 200_001)]
    found = [r["c"][0] for r in spark.createDataFrame(rows, "a string, b string").select(merkle.compare(F.col("a"), F.col("b")).alias("c")).collect()]
    assert [r["left_root"] == r["right_root"] for r in found] == [a == b or not a and not b for a, b in rows]
    assert 0.95 < found[0]["likeness"] < 1 and [r["likeness"] for r in found[1:5]] == [1, 1, 0, 0]
    (span,) = found[0]["changed"]
    assert span["start"] <= text.index("Line 30") < span["end"] < text.index("Line 31")


def test_classifier_rejects_noise_and_keeps_held_out_text(spark, odd):
    rng = random.Random(4)
    names = ["the", "cat", "sat", "on", "mat", "and", "dog", "ran", "to", "house"]
    good = [(i, " ".join(rng.choices(names, k=40)).capitalize() + ".", "en", None, 1, None) for i in range(300)]
    bad = [(1000 + i, "".join(rng.choices("XQ#%&{}0123 ", k=200)), "en", None, 1, None) for i in range(50)]
    trusted = spark.range(0, 150).withColumnRenamed("id", "doc_id")
    found = {r["doc_id"]: r["accepted"] for r in quality.classify(documents(spark, good + bad), trusted).collect()}
    assert sum(found[i] for i in range(150, 300)) >= 145 and not any(found[i] for i in range(1000, 1050))
    kept = quality.accept_documents(odd, trusted)
    assert kept.columns == odd.columns and not {100, 101} & {r["doc_id"] for r in kept.collect()}
    assert quality.classify(odd, trusted.limit(0)).where("accepted").count() == odd.where("length(text) > 0").count()
    assert quality.classify(odd.limit(0), trusted).count() == 0


def test_clean_texts_in_a_language_without_trusted_texts_stay(spark):
    rng = random.Random(6)
    known, other = ["the", "cat", "sat", "on", "mat", "and", "dog"], ["où", "forêt", "jusqu'à", "vieux", "quai", "bruyère", "février"]
    texts = [(i, " ".join(rng.choices(known if i < 300 else other, k=40)), "en" if i < 300 else "fr", None, 1, None) for i in range(500)]
    trusted = spark.range(0, 200).withColumnRenamed("id", "doc_id")
    found = {r["doc_id"]: r["accepted"] for r in quality.classify(documents(spark, texts), trusted).collect()}
    assert all(found[i] for i in range(300, 500))


def test_texts_that_are_too_predictable_are_rejected(spark):
    rng = random.Random(7)
    names = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 8))) for _ in range(400)]
    good = [(i, " ".join(rng.choices(names, k=120)), "en", None, 1, None) for i in range(300)]
    often = [(1000 + i, " ".join([names[i]] * 300), "en", None, 1, None) for i in range(20)]
    runs = [(2000 + i, " ".join(w for w in rng.sample(names, 12) for _ in range(15)), "en", None, 1, None) for i in range(20)]
    trusted = spark.range(0, 200).withColumnRenamed("id", "doc_id")
    found = {r["doc_id"]: r["accepted"] for r in quality.classify(documents(spark, good + often + runs), trusted).collect()}
    assert sum(found[i] for i in range(200, 300)) >= 95 and not any(found[r[0]] for r in often + runs)


def test_model_is_a_probability_distribution(spark):
    model, grams = quality.fit_model(spark.createDataFrame([("abc abd é\n" * 5,), (None,), ("Zz, 1",)], "text string"))
    seen = {r["gram"]: r["gain"] for r in grams.collect()}
    for context in {g // quality.WIDTH for g in seen}:
        after = [context * quality.WIDTH + c for c in range(quality.WIDTH)]
        surprise = [model.shorter[g % len(model.shorter)] + model.unseen[context] - seen.get(g, 0) for g in after]
        assert np.exp(-np.array(surprise, float)).sum() == pytest.approx(1, abs=1e-4)
    assert model.mean > 0


def test_perplexity_is_the_same_whether_gains_are_sent_or_joined(spark, odd, monkeypatch):
    found = []
    for entries in (quality.FREQUENT, 7):
        monkeypatch.setattr(quality, "FREQUENT", entries)
        model, grams = quality.fit_model(odd.where("doc_id < 40"))
        assert len(model.frequent) == entries
        rows = quality.perplexities(odd.select("doc_id", F.xxhash64("text").alias("h"), "text"), model, grams)
        found.append(sorted((str(r["doc_id"]), r["h"], r["perplexity"] or 0) for r in rows.collect()))
    assert [r[:2] for r in found[0]] == [r[:2] for r in found[1]] and len(found[0]) == odd.count()
    assert [r[2] for r in found[0]] == pytest.approx([r[2] for r in found[1]], rel=1e-4)


def plain_targets(sizes, weights, most):
    """Share out, fix what is above its ceiling, share the rest again."""
    total, fixed = sum(sizes), {}
    while True:
        open_ = [i for i in range(len(sizes)) if i not in fixed]
        rest, weight = total - sum(fixed.values()), sum(weights[i % len(weights)] for i in open_)
        share = {i: rest * weights[i % len(weights)] / weight for i in open_}
        above = [i for i in open_ if share[i] > most * sizes[i]]
        if not above:
            return [fixed.get(i, share.get(i)) for i in range(len(sizes))]
        fixed |= {i: most * sizes[i] for i in above}


def test_source_targets_match_repeated_sharing(spark):
    rng = random.Random(6)
    for n in (1, 4, 9):
        sizes = [rng.choice([0, 1, 10, 1000]) + 1 for _ in range(n)]
        names = [*"abcdefgh"[: n - 1], None]
        df = spark.createDataFrame([(s, v) for s, v in zip(names, sizes)], "source string, source_size long")
        found = {r["source"]: r["target"] for r in mixing.source_targets(df, (5, 2, 1), 3).collect()}
        assert [found[s] for s in names] == pytest.approx(plain_targets(sizes, (5, 2, 1), 3))


def test_mix_is_near_its_targets_and_repeatable(spark, odd):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 30 > 0, "mid").alias("source"), (F.pmod(F.xxhash64("id"), F.lit(90)) + 5).alias("n"))
    mixed = mixing.mix_sources(rows, size="n").withColumn("taken", F.col("copies") * F.col("n"))
    for r in mixed.groupBy("source", "target").agg(F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.02) and r["most"] <= 3
    assert content(mixed, "doc_id", "copies") == content(mixing.mix_sources(rows.repartition(7), size="n"), "doc_id", "copies")
    sized = odd.withColumn("words", mixing.word_count(F.col("text")))
    assert mixing.mix_sources(sized, size="words").count() == odd.count()
    assert mixing.mix_sources(sized.limit(0), size="words").count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = [(i, (rng.normal(size=6) * rng.choice([1, 30, 900])).astype(int).tolist()) for i in range(400)]
    rows += [(400, [0] * 6), (401, rows[0][1]), (402, None), (403, [1, None, 1, 1, 1, 1]), (None, [1] * 6), (20, rows[20][1])]
    found = search.top_k(spark.createDataFrame(rows, "id long, vector array<long>"), F.col("id") % 20 == 0, k=5)
    usable = [(i, np.array(v)) for i, v in rows if i is not None and v is not None and None not in v]
    expected = Counter()
    for q in {i for i, _ in usable if i % 20 == 0}:
        own = next(v for i, v in usable if i == q)
        best = sorted((-int(own @ v), i) for i, v in usable if i != q)[:5]
        expected.update((q, n, i, -s) for n, (s, i) in enumerate(best, 1))
    assert content(found, "query_id", "rank", "vec_id", "score") == expected


def test_shards_are_gapless_and_growth_moves_rows_only_to_the_new_one(spark, odd):
    rows = shards.assign_shards(spark.range(8000).withColumnRenamed("id", "doc_id"), "doc_id", shards.standard_tree(16), shards.standard_tree(17)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 16)
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(400 < len(s) < 600 for s in slots.values())
    placed = shards.assign_shards(odd, "doc_id", shards.standard_tree(4))
    assert placed.count() == odd.count() and placed.where("doc_id = 0").select("shard").distinct().count() == 1


def test_no_growth_moves_rows_between_old_shards(spark):
    most = 40
    places = [shards.shard_of([F.col("id")], shards.standard_tree(n)).alias(f"n{n}") for n in range(1, most + 1)]
    rows = spark.range(4000).select(*places).collect()
    for row in rows:
        assert row[0] == 0 and all(after in (before, n) for n, (before, after) in enumerate(zip(row, row[1:]), 1))
    sizes = Counter(row[-1] for row in rows)
    assert len(sizes) == most and max(sizes.values()) < 160


def test_a_changed_weight_moves_rows_only_into_or_out_of_its_shard(spark):
    def tree(last):
        return {"a": {"b": {"c": (0, 1.0), "d": (1, 2.0)}}, "e": {"f": {"g": (2, last)}}}

    keys = [F.col("id")]
    moves = Counter(map(tuple, spark.range(8000).select(shards.shard_of(keys, tree(1.0)), shards.shard_of(keys, tree(3.0)), shards.shard_of(keys, tree(0.0))).collect()))
    assert all(more in (now, 2) and (none == now if now != 2 else none in (0, 1)) for now, more, none in moves)
    share = Counter(more for _, more, _ in moves.elements())
    assert abs(share[0] - 8000 / 6) < 150 and abs(share[1] - 8000 / 3) < 200 and abs(share[2] - 4000) < 220
