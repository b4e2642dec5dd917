"""Decontamination, language, licences and quality over made-up texts."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skillgrid.llm import decontamination, language, licenses, quality

SCHEMA = "doc_id bigint, text string, id string, found_id int"


def prose(rng, n, letters="abcdefghiklmnoprstu"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n))


def least_edits(passage, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


@settings(max_examples=60, deadline=None)
@given(st.text("abя😀", min_size=1, max_size=12), st.text("abя😀", max_size=25), st.integers(0, 12))
def test_alignment_counts_the_fewest_edits(passage, text, allowed):
    found, fewest = decontamination.alignment_edits(passage, text, allowed), least_edits(passage, text)
    assert found == fewest if fewest <= allowed else found > allowed


def test_leaked_items_are_found_within_the_edit_budget_and_nothing_else(spark):
    rng = random.Random(4)
    items = [(i, prose(rng, 30)) for i in range(12)] + [(50, None), (51, "short"), (52, prose(rng, 400))]
    documents, expected = [], {}
    for i in range(60):
        text, item = prose(rng, rng.choice([5, 200, 900])), items[i % 12][1]
        if i % 3 == 0:
            passage = list(item)
            for _ in range(i % 9):  # 0, 3 or 6 edits, below the budget of 8 %
                at = rng.randrange(len(passage))
                rng.choice([lambda: passage.insert(at, "x"), lambda: passage.pop(at), lambda: passage.__setitem__(at, "x")])()
            text += " " + "".join(passage).upper().replace(" ", ", ") + ". " + prose(rng, 20)
            expected[i] = items[i % 12][0]
        documents.append((i, text, "extra", 0))
    part_of_long = items[-1][1][500:1400]
    documents += [(100, "say " + part_of_long, "", 0), (101, None, "", 0), (102, "", "", 0), (103, "short", "", 0), (None, items[0][1], "", 0)]
    expected |= {100: 52, 103: 51, None: 0}
    table = spark.createDataFrame(documents, SCHEMA).repartition(5)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.benchmark_matches(table, benchmark).collect()
    assert {r.doc_id: r.item_id for r in found} == expected and len(found) == len(expected)
    kept = decontamination.drop_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {d[0] for d in documents} - set(expected) | {103}  # one word is no leak


def test_benchmark_in_blocks_gives_the_same_matches(spark, monkeypatch):
    rng = random.Random(9)
    items = [(i, prose(rng, 30)) for i in range(6)]
    table = spark.createDataFrame([(i, "so " + t, "", 0) for i, t in items], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 300)
    assert {(r.doc_id, r.item_id, r.edits) for r in decontamination.benchmark_matches(table, benchmark).collect()} == {
        (i, i, 0) for i in range(6)
    }
    assert decontamination.benchmark_matches(table, benchmark.limit(0)).count() == 0
    assert decontamination.benchmark_matches(table.limit(0), benchmark).count() == 0


def test_short_and_cyrillic_items_are_found_as_a_search_of_all_pairs_finds_them(spark):
    rng = random.Random(12)
    letters = "абвгдежзиклмнопрст"
    speech = lambda n: " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n))
    items = {i: speech(14) for i in range(8)} | {20: "What is the capital of France?", 21: "Yes", 22: "да нет", 23: "?!", 24: "capital"}
    documents = []
    for i in range(80):
        passage = list(items[i % 8])
        for at in rng.sample(range(len(passage)), rng.choice([0, 2, 5, 40])):
            passage[at] = rng.choice(letters)
        short = rng.choice(["yes, what is the CAPITAL of France?! so", "yesterday", "да... нет", "да не нет", "capitals", ""])
        documents.append((i, f"{speech(30)} {''.join(passage) if i % 4 else ''} {short} {speech(9)}", "", 0))
    words = lambda text: " ".join("".join(c if c.isalnum() else " " for c in text.lower()).split())
    want = set()
    for doc_id, text, *_ in documents:
        for item, own in ((i, words(t)) for i, t in items.items()):
            if len(own.encode()) < decontamination.MIN_CHARS:
                if own and f" {own} " in f" {words(text)} ":
                    want.add((doc_id, item, 0))
            elif least_edits(own, words(text)) <= int(len(own) * decontamination.EDIT_SHARE):
                want.add((doc_id, item, least_edits(own, words(text))))
    table = spark.createDataFrame(documents, SCHEMA)
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    got = decontamination.benchmark_matches(table, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in got} == want and len(got) == len(want)
    asked = {r.doc_id for r in got if r.item_id == 20}
    kept = {r.doc_id for r in decontamination.drop_contaminated(table, benchmark).collect()}
    assert asked and not asked & kept and any(r.item_id in (21, 22, 24) and r.doc_id in kept for r in got)


def spoken(rng, lang, n):
    syllables = {"en": ["the", "ing", "ion", "wh", "er"], "de": ["ung", "sch", "ein", "ich", "keit"], "fr": ["eau", "que", "ou", "oi", "é"]}
    return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_languages_follow_the_text_then_host_and_declaration(spark):
    rng = random.Random(6)
    rows = []
    for i in range(300):
        lang = ("en", "de", "fr")[i % 3]
        rows.append((i, spoken(rng, lang, 60), lang if i % 10 else None, f"{lang}-host", "extra"))
    wrong = (900, spoken(rng, "de", 80), "en", "en-host", "")  # wrongly declared
    bare = (901, "42", "fr-CA", "fr-host", "")  # only host and declaration speak
    noise = (902, "".join(rng.choices("0123456789+/QXZJKVW", k=3000)), None, "en-host", "")  # encoded data
    rows += [wrong, bare, noise, (903, "", "en", "en-host", ""), (904, None, None, None, ""), rows[0]]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, prior string").repartition(4)
    found = {r.doc_id: r for r in language.identify_languages(table).collect()}
    assert all(found[i].language == ("en", "de", "fr")[i % 3] and found[i].accepted for i in range(300))
    assert found[900].language == "de" and found[901].language == "fr" and found[901].accepted
    assert found[902].language == "und" and not any(found[i].accepted for i in (902, 903, 904))
    kept = language.drop_unidentified(table)
    assert kept.columns == table.columns and kept.count() == len(rows) - 3


def test_rare_languages_among_many_are_learned(spark):
    rng = random.Random(8)
    rows = [(i, spoken(rng, "en", 40), "en", "host") for i in range(1500)]
    for k in range(80):  # invented languages, each with its own few syllables
        syllables = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(6)]
        code = "q" + chr(97 + k // 26) + chr(97 + k % 26)
        rows += [(10_000 + 10 * k + i, " ".join(rng.choices(syllables, k=80)), code if i else None, "host") for i in range(6)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").repartition(4)
    found = {r.doc_id: r for r in language.identify_languages(table, training_rows=20).collect()}
    own = {10 * (i // 10): lang for i, _, lang, _ in rows if lang and i >= 10_000}
    assert len(own) == 80 and len(found) == len(rows)
    assert all(r.accepted and r.language == (own[10 * (i // 10)] if i >= 10_000 else "en") for i, r in found.items())


def test_languages_without_labels_or_rows(spark):
    table = spark.createDataFrame([(1, "some text", None, "h")], "doc_id bigint, text string, lang string, source string")
    only = language.identify_languages(table).collect()
    assert [(r.language, r.accepted) for r in only] == [("und", False)]
    assert language.identify_languages(table.limit(0)).count() == 0


def test_phrases_are_counted_at_every_place(spark):
    words = "under the mit license apache version 2 cc by nc".split()
    rng = random.Random(2)
    texts = [rng.choice([" ", ", ", "-"]).join(rng.choices(words, k=rng.randint(0, 200))) for _ in range(150)]
    texts += [None, "", "Under the MIT License.", "cc-by NC; CC BY-NC", "über cc by ncé"]
    found = licenses.scan_licenses(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(found) == len(texts)
    for r in found:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in texts[r.doc_id] or ""))
        at = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(own)) if own[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in at]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(own), len(at), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in at}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_overlapping_detections_are_resolved():
    rules = licenses.signature_rules()
    assert sum(len(own) for own in rules.values()) > 200

    def labels(text):
        return [d.label for d in licenses.detections(b" " + text.encode() + b" ", rules)]

    assert labels("this is licensed under the gnu lesser general public license version 3 or later") == ["lgpl-3"]
    assert labels("licensed under the gnu general public license version 3") == ["gpl-3"]
    assert labels("licensed under cc by nc 4 0") == ["cc-by-nc"]
    assert labels("released under the mit license and the apache license version 2 0") == ["mit", "apache-2"]
    assert labels("mit dem licht") == labels("nothing of the kind") == []


@settings(max_examples=25, deadline=None)
@given(st.data())
def test_every_name_contains_its_keyword(data):
    for label, keyword, name in licenses.NAMES + licenses.SHORT_NAMES + licenses.SENTENCES:
        text = data.draw(st.from_regex(re.compile(name, re.ASCII), fullmatch=True))
        assert keyword in text, label


def test_names_are_found_without_other_words():
    rules = licenses.signature_rules()
    for text, label in {
        "gnu library general public license version 2": "lgpl-2.1", "creative commons attribution 4 0": "cc-by",
        "expat license": "mit", "x11 license": "mit", "attribution sharealike 4 0": "cc-by-sa", "attribution noderivs": "cc-by-nd",
        "creative commons attribution noncommercial noderivatives 4 0": "cc-by-nc-nd",
    }.items():
        assert [d.label for d in licenses.detections(f" {text} ".encode(), rules)] == [label]


NOTICES = {
    "SPDX-License-Identifier: MIT": ["mit"],
    "SPDX-License-Identifier: GPL-3.0-only": ["gpl-3"],
    "// SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR BSD-3-Clause) AND ISC */ and so on": ["gpl-2", "bsd-3-clause", "isc"],
    "SPDX-License-Identifier: MPL-2.0": ["mpl-2"],
    "SPDX-License-Identifier: CC-BY-SA-4.0": ["cc-by-sa"],
    "This is GPLv3 code": ["gpl-3"], "GNU GPL, version 2": ["gpl-2"], "LGPL": ["lgpl"], "LGPLv2.1+": ["lgpl-2.1"], "AGPL-3.0": ["agpl-3"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    'files (the "Software"), to deal in the Software without restriction, including': ["mit"],
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that": ["bsd"],
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.": ["bsd-3-clause"],
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice": ["isc"],
    "You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n": ["apache-2"],
    "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of": ["lgpl-3"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl-2"],
    "This is free and unencumbered software released into the public domain.": ["unlicense"],
}


def test_usual_notices_are_found():
    rules = licenses.signature_rules()
    for text, labels in NOTICES.items():
        assert [d.label for d in licenses.detections(b" " + licenses.words_of(text) + b" ", rules)] == labels, text
    for words, label in licenses.SPDX.items():
        assert label in [d.label for d in licenses.detections(b" spdx license identifier " + words + b" ", rules)], words


# Made-up texts and the labels they state.
MENTIONS = {
    "It runs on FreeBSD 13 behind Apache 2.4, like the original BSD.": "",
    "Leeds finished EPL 2 in the league, and many songs are public domain by now.": "",
    "This tool is not licensed under the GPL.": "",
    "It is no longer available under the MIT license": "mit",  # the phrase counts wherever it stands
    "Not only licensed under the GPL": "gpl",
    "This is no legal advice. Licensed under the EPL 2.": "epl-2",
    "Available under Apache 2.0": "apache-2",
    "This work is in the public domain": "public-domain",
    "Copyright 2001. All rights reserved.": "proprietary",
    "All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
}


def test_only_statements_are_labelled(spark):
    texts = list(MENTIONS)
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {texts[r.doc_id]: r.labels for r in found} == MENTIONS


def test_held_out_quality_is_predicted(spark):
    rng = random.Random(11)
    rows, marks = [], []
    for i in range(1200):
        good = i % 4 > 0
        text = prose(rng, rng.randint(20, 200))
        rows.append((i, text if good else rng.choice([text.upper().replace(" ", "!! "), " ".join(["again"] * 90), text.replace(" ", "%%% ")]), "", 0))
        marks.append((i, int(good) if i % 50 else None))
    rows += [(5000, None, "", 0), (5001, "", "", 0), (None, "no id", "", 0)]
    table, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(marks, "doc_id bigint, quality int")
    fold = F.col("doc_id") % 5
    found = quality.score_quality(table, labels, fold > 1, fold == 1).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    held = [(r.score >= 0.5) == (r.doc_id % 4 > 0) for r in found if r.doc_id is not None and r.doc_id < 1200 and r.doc_id % 5 == 0]
    assert np.mean(held) > 0.95
    unlabelled = quality.score_quality(table, labels.limit(0), fold > 1, fold == 1).select("score").distinct().collect()
    assert unlabelled == [(0.5,)]
    assert quality.score_quality(table.limit(0), labels, fold > 1, fold == 1).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(1, 9)), min_size=1, max_size=20))
def test_calibration_rises(outcomes):
    ends, levels = quality.isotonic_steps(list(range(len(outcomes))), [min(g, n) for g, n in outcomes], [n for _, n in outcomes])
    assert (np.diff(levels) >= 0).all() and (np.diff(ends) >= 0).all() and (levels > 0).all() and (levels < 1).all()


def test_names_and_codes_of_one_language_are_one_class(spark):
    rng = random.Random(4)
    tags = ["en", "eng", "English", "en-US"]
    rows = [(i, spoken(rng, "en", 30), tags[i % 4]) for i in range(200)] + [(1000 + i, spoken(rng, "de", 30), "Deutsch") for i in range(50)]
    rows.append((2000, spoken(rng, "en", 30), "unknown"))
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(table, host_column=None).collect()}
    assert {(r.language, r.accepted) for i, r in found.items() if i < 1000 or i == 2000} == {("en", True)}
    assert {r.language for i, r in found.items() if 1000 <= i < 2000} == {"de"} and found[2000].declared is None
