"""Collocations against a plain count of every phrase."""

import re
from collections import Counter

import pytest

pytest.importorskip("skillgrid.llm")

from conftest import data_dir
from skillgrid.llm.collocations import collocations, count_phrases, stripe_parts, _texts

LOWER = {upper: upper + 32 for upper in range(65, 91)}


def counted_one_by_one(rows, longest=3, least=10, top=2000):
    """The same ranking from a dictionary of all phrases."""
    times, words_of = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            words_of[lang or "und"] += len(words)
            times.update((lang or "und", *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    candidates = {(p[0], p[1:]): n for p, n in times.items() if len(p) > 2 and n >= least}
    around = Counter()
    for (lang, p), n in candidates.items():
        for size in range(2, len(p)):
            for start in range(len(p) - size + 1):
                around[lang, p[start : start + size]] = max(around[lang, p[start : start + size]], n)
    found = {}
    for (lang, p), a in candidates.items():
        if not 0 < 50 * a <= 100 * around[lang, p]:
            cuts = [(times[lang, *p[:k]], times[lang, *p[k:]]) for k in range(1, len(p))]
            score, cut = min((1_000_000 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), *cuts[cut]))
    return {
        (lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score)
        for lang, phrases in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:top], 1)
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranking_equals_a_plain_count(spark, folder):
    documents = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    rows = [(r.lang, r.text) for r in documents.collect()]
    got = [tuple(r) for r in collocations(documents).collect()]
    assert len(got) == len(set(got)) and set(got) == counted_one_by_one(rows)


def test_longer_phrases_overlaps_and_odd_rows(spark):
    rows = [(None, "A b a b a b c, a b"), ("en", "to be or not to be"), ("en", "to be or not"), ("en", None), ("en", ""), ("en", " .,\t"),
            ("en", "\x1c to be\tor not; to be"), ("xx", "x " * 5000)] * 3
    documents = spark.createDataFrame([(lang, text, 1, 2) for lang, text in rows], "lang string, text string, n int, words int")
    got = {tuple(r) for r in collocations(documents, longest=4, least=2, top=5).collect()}
    assert got == counted_one_by_one(rows, longest=4, least=2, top=5)
    assert collocations(documents.limit(0)).collect() == []


def test_stripes_of_frequent_words_are_split_without_changing_counts(spark):
    rows = [("en", f"the w{i % 50} of the v{i % 7}") for i in range(500)]
    documents = spark.createDataFrame(rows, "lang string, text string")
    assert stripe_parts(_texts(documents, "text", "lang"))[b"the"] > 100
    got = {(tuple(r.words), r.n) for r in count_phrases(documents, 2).collect()}
    assert {n for words, n in got if words == ()} == {2500} and (("the",), 1000) in got
    assert {words for words, n in got if len(words) == 2 and words[0] == "the"} == {("the", f"w{i}") for i in range(50)} | {("the", f"v{i}") for i in range(7)}
