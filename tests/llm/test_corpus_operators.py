"""The corpus operators against plain Python on small made-up texts, odd rows included."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faultlens.llm import credentials, decontaminate, language, licenses, mixing, near_duplicates, privacy, quality, toxicity, wordpiece

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "r", "st", "la", "vo", "é")]
SCHEMA = "doc_id long, text string, lang string, source string, private string"


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def shout(text):
    return re.sub("[a-z]", lambda m: m[0].upper(), text)


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), prose(2, 80), shout(prose(2, 80)), "one two", "One  two", None, "", " \n\t", prose(3, 30_000)]
    rows = [(i, t, "en", None if i % 3 else "a", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", None, None, None)], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark, docs):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets = [shingles(r.text) for r in rows]
    component = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            old, new = component[j], component[i]
            component = [new if c == old else c for c in component]
    smallest = [min(r.doc_id for r, c in zip(rows, component, strict=True) if c == own) for own in component]
    expected = sorted((r.doc_id, len(s), c) for r, s, c in zip(rows, sets, smallest, strict=True))
    found = near_duplicates.near_duplicate_classes(docs).where("doc_id is not null")
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == expected


def test_one_document_of_each_group_stays(spark, docs):
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 3, 5, 7, 8, 9, 10]
    assert near_duplicates.one_of_each(empty(spark)).count() == 0


def test_passages_are_found_over_several_blocks(spark, docs, monkeypatch):
    passage = " ".join(prose(1, 120).split()[20:35])
    items = spark.createDataFrame([(1, shout(passage)), (2, "two"), (3, None), (None, "...")], "item_id long, text string")
    one = {r.doc_id: r.found for r in decontaminate.find_passages(docs, items).collect()}
    monkeypatch.setattr(decontaminate, "PHRASES_PER_PASS", 2)
    several = {r.doc_id: r.found for r in decontaminate.find_passages(docs, items).collect()}
    assert one == several
    assert one[0]["hits"] == [(20, 35)] and one[0]["items"] == ["1"]
    assert one[5]["items"] == ["2"] and one[7]["n_words"] == 0
    assert 0 not in {r.doc_id for r in decontaminate.without_contaminated(docs, items).collect()}
    assert decontaminate.without_contaminated(docs, items.limit(0)).count() == docs.count()


def test_proximity_ignores_order(spark):
    docs = spark.createDataFrame([(1, "gamma then alpha and beta"), (2, "alpha x x x x x x beta gamma")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    found = {r.doc_id: len(r.found["hits"]) for r in decontaminate.find_passages(docs, items, near=4).collect()}
    assert found == {1: 1, 2: 0}


def test_personal_data_positions_and_redaction(spark):
    # invented addresses and a test card number
    text = "é write to a.b@c.example or +1 (212) 555-0123, host 10.0.0.300 or 10.0.0.30, card 4111 1111 1111 1111."
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "plain", "x")], "doc_id long, text string, private string")
    found = {r.doc_id: r["private_"] for r in privacy.find_private(docs).collect()}
    assert [text[s.start : s.end] for s in found[1]] == ["a.b@c.example", "10.0.0.30", "4111 1111 1111 1111", "+1 (212) 555-0123"]
    assert found[2] == found[3] == []
    clean = {r.doc_id: r.text for r in privacy.sanitized(docs).collect()}
    assert clean[1] == "é write to [EMAIL] or [PHONE], host 10.0.0.300 or [IP], card [CARD]."
    assert clean[2] is None and clean[3] == "plain"


def test_personal_data_beside_columns_of_any_name(spark):
    names = "key string, terms string, row_key string, holder_key string, term string, copy string, spans string"
    docs = spark.createDataFrame([("a",) * 7 + ("write to bo@example.org",), ("b",) * 7 + (None,)], names + ", text string")
    found = {r.key: r for r in privacy.find_private(docs).collect()}
    assert found["a"].terms == "a" and [tuple(s) for s in found["a"].private] == [(0, 9, 23)] and found["b"].private == []


def test_terms_that_disclose_a_value_are_found(spark):
    # the invented code name stands beside one address only, in differing surroundings
    rows = [(i, f"{prose(i, 12)} falcon x@y.example {prose(100 + i, 12)}") for i in range(4)]
    rows += [(i, prose(i, 40)) for i in range(10, 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: {r.text[s.start : s.end] for s in r.private if s.kind == 4} for r in privacy.find_private(docs).collect()}
    assert all(found[i] == {"falcon"} for i in range(4)) and not any(found[i] for i in range(10, 200))


def test_disclosing_terms_are_redacted_everywhere(spark):
    # the invented code name also stands far from its address, at a text's edges, and in a text without the address
    rows = [(i, f"{prose(i, 12)} falcon x@y.example {prose(100 + i, 40)} Falcon") for i in range(8)]
    rows += [(8, f"falcon {prose(8, 40)}"), *((i, prose(i, 40)) for i in range(10, 1000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitized(docs).collect()}
    assert not any("falcon" in text.lower() for text in clean.values())
    assert clean[8] == f"[TERM] {prose(8, 40)}" and clean[0].endswith(" [TERM]") and clean[10] == prose(10, 40)


def test_copies_do_not_hide_disclosing_terms(spark):
    # the invented code name stands beside one address in few texts with many copies
    rows = [(i, f"{prose(i % 4, 12)} falcon x@y.example {prose(100 + i % 4, 12)}") for i in range(400)]
    docs = spark.createDataFrame([*rows, *((i, prose(i, 40)) for i in range(1000, 1200))], "doc_id long, text string")
    assert privacy.sanitized(docs).where("text like '%falcon%'").count() == 0


def test_toxicity_on_documents_not_learned_from(spark):
    rows = [(i, prose(i, 60) + (" blorgface" if i % 4 == 0 else "") + " " + prose(-i, 60), int(i % 4 == 0)) for i in range(1, 600)]
    docs = spark.createDataFrame([*rows, (0, None, None)], "doc_id long, text string, toxic int")
    weights = toxicity.train(docs, docs.where("doc_id % 5 != 0").select("doc_id", "toxic"), steps=3000)
    scored = toxicity.score(docs, weights).where("doc_id % 5 = 0 and toxic is not null").collect()
    assert sum((r.toxicity >= 0.5) == bool(r.toxic) for r in scored) >= 0.98 * len(scored)
    nothing = toxicity.train(docs, docs.limit(0).select("doc_id", "toxic"))
    assert toxicity.without_toxic(docs, nothing).count() == docs.count()


def test_language_of_unseen_texts(spark):
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["zu", "xe", "qi"]}
    text = lambda lang, i, n: " ".join("".join(random.Random(f"{lang}{i}{k}").choices(parts[lang], k=3)) for k in range(n))
    docs = spark.createDataFrame([(lang, text(lang, i, 20)) for lang in parts for i in range(60)], "lang string, text string")
    models = language.train(docs)
    asked = spark.createDataFrame([("aa", text("aa", 99, 5)), ("bb", text("bb", 99, 5).upper()), ("und", "12 .. 3"), ("und", None)], "lang string, text string")
    assert all(r.lang == r.language["lang"] for r in language.identify(asked, models).collect())
    assert {r.language["lang"] for r in language.identify(asked, language.train(docs.limit(0))).collect()} == {"und"}


def test_languages_learn_from_all_texts_despite_copies(spark):
    # one text with many copies, and one made-up word in each of the few others
    words = ["".join(random.Random(i).choices("bcdfghjklm", k=9)) for i in range(100)]
    docs = spark.createDataFrame([*(("aa", "zuxe qi") for _ in range(20_000)), *(("aa", w) for w in words), ("bb", "nopr")], "lang string, text string")
    models = language.train(docs)
    rows = language.ngrams(pa.array(words))[0]
    known = np.isin(language._keys(rows), models.orders[-1][0])
    assert known.mean() > 0.7 and models.languages == ["aa", "bb"]


def test_piece_counts_equal_greedy_matching():
    symbols = lambda piece, end: (*piece[:-1].encode(), piece[-1].encode()[0] + 256 * end)
    pieces = [symbols(p, end) for p in ("a", "b", "ab", "abab", "ba", "bab") for end in (False, True)]
    counter, known = wordpiece.PieceCounter(pieces), set(pieces)
    for n in range(1, 9):
        for letters in itertools.product("ab", repeat=n):
            word = symbols("".join(letters), True)
            at = count = 0
            while at < n:
                at = next(k for k in range(n, at, -1) if word[at:k] in known)
                count += 1
            assert counter["".join(letters)] == count
    assert counter["abc"] == 1 and counter("") == (0, 0)


def test_text_statistics(spark):
    line = "a b c d e f g h"
    rows = spark.createDataFrame([(f"{line}\n{line} x#\n\n{line}",), (None,), (" \n",)], "text string")
    found = [tuple(r[0]) for r in rows.select(quality.text_statistics(F.col("text"))).collect()]
    assert found == [(25, 26, 1, 1, 24), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0)]


def test_junk_is_an_outlier_of_its_source(spark):
    rows = [(i, prose(i, 100 + i % 50), "en", "a", "") for i in range(300)]
    rows += [(1000 + i, "#$% ".join(prose(i, 120).split()), "en", "a", "") for i in range(30)]
    docs = spark.createDataFrame([*rows, (2000, None, None, None, "")], SCHEMA)
    kept = {r.doc_id: r.quality["kept"] for r in quality.quality_verdicts(docs).collect()}
    assert all(kept[i] for i in range(300)) and not any(k for i, k in kept.items() if i >= 1000)


def test_junk_of_small_sources_is_an_outlier(spark):
    # made-up junk in sources and languages too small to estimate from
    rows = [(i, prose(i, 100 + i % 50), "en", f"s{i % 30}", "") for i in range(300)]
    junk = lambda i: "#$% ".join(prose(i, 120).split())
    rows += [(1000, junk(1), "en", "s1", ""), (1001, junk(2), "xx", None, ""), (1002, prose(5, 120), "xx", None, "")]
    kept = {r.doc_id: r.quality["kept"] for r in quality.quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [i for i, k in kept.items() if not k and i < 1000] == [] and (kept[1000], kept[1001], kept[1002]) == (False, False, True)


def test_licences_by_their_sentences(spark):
    mit = "{mit-grant}, to deal in it.\n\nSome words between.\n{mit-condition}.".format(**licenses.SENTENCES)
    wrapped = "x.\nLicensed under the Apache\nLicense, Version 2.0. More."
    texts = ["Released under the MIT License.\nText", wrapped, mit.replace(", to deal in it", ""), "a licence", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.licenses["names"] for r in licenses.find_licenses(docs).collect()}
    assert found == {0: ["MIT"], 1: ["Apache-2.0"], 2: ["MIT"], 3: [], 4: []}


MIT = """MIT License

Copyright (c) 2020 Some Body

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
APACHE = """# Copyright 2020 Some Body
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
"""
GPL = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
BSD_2 = """Copyright (c) 2020, Some Body
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_3 = f"""{BSD_2}
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
MPL = """// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at http://mozilla.org/MPL/2.0/."""


def test_unaltered_licence_texts(spark):
    expected = {
        MIT: ["MIT"],
        APACHE: ["Apache-2.0"],
        GPL: ["GPL-3.0-or-later"],
        BSD_2: ["BSD-2-Clause"],
        BSD_3: ["BSD-3-Clause"],
        MPL: ["MPL-2.0"],
        f"{BSD_2}\n{BSD_3}": ["BSD-2-Clause", "BSD-3-Clause"],
        f"Released under the MIT License\n{APACHE}": ["Apache-2.0", "MIT"],
        "Copyright 2020 Some Body.\nAll rights reserved.": ["Proprietary"],
    }
    docs = spark.createDataFrame([(t,) for t in expected], "text string")
    assert {r.text: r.licenses["names"] for r in licenses.find_licenses(docs).collect()} == expected


def test_mixing_reaches_its_targets(spark):
    rows = [(i, "x" * 10, None, "a" if i % 10 else "b", "") for i in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    targets = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    mixed = mixing.mix(docs, targets)
    count = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(count["a"] - 10_000) < 500 and abs(count["b"] - 10_000) < 500
    # mean and variance of a Poisson distribution are equal
    copies = docs.where("source = 'b'").select("doc_id").join(mixed.groupBy("doc_id").count(), "doc_id", "left").fillna(0)
    mean, variance = copies.agg(F.avg("count"), F.var_samp("count")).first()
    assert abs(mean - variance) < 0.5
    assert mixing.mix(empty(spark), targets).count() == 0


def test_forest_tells_keys_from_look_alikes(spark):
    # invented keys: hexadecimal after a key word, against the same after plain words
    key = lambda i: "".join(random.Random(i).choices("0123456789abcdef", k=24))
    rows = [(i, f"{prose(i, 5)} {'token = ' if i % 2 else 'commit '}{key(i)} {prose(-i, 5)}", "", "a", "") for i in range(400)]
    docs = spark.createDataFrame([*rows, (999, None, None, None, None)], SCHEMA)
    found = credentials.candidates(docs, path="source").withColumn("label", (F.col("doc_id") % 2).cast("int"))
    model = credentials.train(found.where("doc_id < 200"), [])
    judged = credentials.judge(found.where("doc_id >= 200").drop("label"), model, []).collect()
    assert len(judged) == 200 and all((r.score >= 0.5) == bool(r.doc_id % 2) for r in judged)


def test_candidates_in_every_form(spark):
    # invented keys and passwords
    one, two = "abcdef0123456789abcd", "Zbcdef0123456789abcd"
    expected = {
        f"API_KEY={one}": [("api_key", one)],
        f"https://x.example/?user=12&token={one}&page=2": [("token", one)],
        f"{one}, {two}": [("", one), ("", two)],
        'password = "hunter"': [("password", "hunter")],
        "password: P@ss-w0rd.": [("password", "P@ss-w0rd")],
        f'token = "{one}==" then': [("token", f"{one}==")],
        "plain words, nothing else": [],
    }
    docs = spark.createDataFrame([(t, t) for t in expected], "doc_id string, text string")
    found = {t: [] for t in expected}
    for r in credentials.candidates(docs).orderBy("number").collect():
        found[r.doc_id].append((r.before, r.secret))
    assert found == expected


def test_findings_of_one_kind_or_none(spark):
    # invented keys
    docs = spark.createDataFrame([(i, f"token = {'ab12' * (1 + 4 * i)}", "", "", "") for i in range(3)], SCHEMA)
    found = credentials.candidates(docs)
    for labels, score in ((F.lit(1), 1.0), (F.lit(0), 0.0), (F.lit(None).cast("int"), 0.5)):
        judged = credentials.judge(found, credentials.train(found.withColumn("label", labels), []), []).collect()
        assert [r.score for r in judged] == [score] * 3
    nothing = credentials.candidates(empty(spark))
    assert credentials.judge(nothing, credentials.train(nothing.withColumn("label", F.lit(1)), []), []).count() == 0
    shown = found.select(credentials.hidden(F.col("secret")).alias("s")).collect()
    assert sorted(r.s for r in shown) == ["...(4)", "ab12...(20)", "ab12...(36)"]


def test_small_groups_lean_on_wider_ones(spark):
    # one source of each size, all alike but for the made-up junk row that each of them holds
    sizes = [1, 2, 30, 99, 101, 160]
    rows = [(100 * s + i, prose(1000 * s + i, 100 + i % 50), "en", f"s{s}", "") for s in sizes for i in range(s)]
    rows += [(-s, "#$% ".join(prose(s, 120).split()), "en", f"s{s}", "") for s in sizes]
    found = {r.doc_id: r.quality for r in quality.quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len({r[0] for r in rows}) and all(q["kept"] == (i >= 0) for i, q in found.items())
    assert found[-101]["distance"] == pytest.approx(found[-99]["distance"], rel=0.2)
