"""Exact and near duplicates against brute-force versions over made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from skillgrid.llm import exact_dedup, simhash
from skillgrid.operators.components import connected_components

SCHEMA = "doc_id bigint, text string, hash string, row int"


def made_up_texts(seed=5, n=120):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(n)]
    texts += [t.replace(" ", "\n\t", 1) for t in texts[:20]] + texts[5:25] * 2
    for t in texts[:60]:  # near copies: a word changed in a long text
        parts = t.split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts))
    return texts + ["", None, " ", "\t\n", " ", "one", "ONE", "one two three"] + ["copied by many"] * 200


def rows(texts):
    order = list(range(len(texts)))
    random.Random(1).shuffle(order)
    return [(i, texts[i], "extra", i) for i in order]


def expected_copies(documents):
    groups = defaultdict(list)
    for i, text, *_ in documents:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    return {
        i: (min(own), len(own), i == min(own), hashlib.sha256(text.encode()).hexdigest())
        for text, own in groups.items() for i in own
    }


@pytest.mark.parametrize("filter_bits", [1 << 28, 1 << 16])
def test_copies_match_grouping_by_text(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(exact_dedup, "MAX_FILTER_BITS", filter_bits)
    documents = rows(made_up_texts())
    found = exact_dedup.find_copies(spark.createDataFrame(documents, SCHEMA).repartition(7))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected_copies(documents)


def test_drop_copies_keeps_the_smallest_id_and_all_columns(spark):
    documents = rows(made_up_texts())
    kept = exact_dedup.drop_copies(spark.createDataFrame(documents, SCHEMA).repartition(5))
    assert kept.columns == ["doc_id", "text", "hash", "row"]
    stays = {i for i, (_, _, kept_, _) in expected_copies(documents).items() if kept_}
    assert {tuple(r) for r in kept.collect()} == {d for d in documents if d[0] in stays}


def test_repeated_rows_and_missing_ids(spark):
    documents = spark.createDataFrame(
        [(3, "a b", "", 0)] * 3 + [(None, "a  b", "", 1), (None, "c", "", 1), (None, "c", "", 1)], SCHEMA
    )
    found = exact_dedup.find_copies(documents).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 2, False), (0, 2, True), (3, 4, False), (3, 4, False), (3, 4, False), (3, 4, True)
    ]
    assert sorted(exact_dedup.drop_copies(documents).select("text").collect()) == [("a b",), ("c",)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.find_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == simhash.drop_near_duplicates(empty).count() == 0


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_search(codes, max_bits):
    label = np.arange(len(codes))
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= max_bits
    while True:
        lower = np.where(near, label[None, :], len(codes)).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def test_near_duplicates_match_all_pairs(spark):
    documents = sorted(rows(made_up_texts(seed=8)))
    codes = np.array([plain_fingerprint(d[1]) for d in documents], dtype=np.uint64)
    component = groups_by_search(codes, 4)
    found = simhash.near_duplicates(spark.createDataFrame(documents, SCHEMA).repartition(6))
    expected = {d[0]: (f"{c:016x}", documents[g][0]) for d, c, g in zip(documents, codes.tolist(), component)}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found.collect()} == expected
    kept = simhash.drop_near_duplicates(spark.createDataFrame(documents, SCHEMA))
    assert {r.doc_id for r in kept.collect()} == {g for _, g in expected.values()}


def clustered_codes(seed, n):
    rng = np.random.default_rng(seed)
    codes = rng.integers(0, 2**64, n // 4, dtype=np.uint64)
    for _ in range(3):
        flips = rng.integers(0, 64, (3, len(codes))).astype(np.uint64)
        codes = np.concatenate([codes, codes ^ np.bitwise_xor.reduce(np.uint64(1) << flips, axis=0)])
    return np.unique(codes)


@pytest.mark.parametrize("tile,target", [(4096, 2048), (16, 2048), (4096, 1), (8, 0)])
def test_links_connect_exactly_the_near_fingerprints(spark, monkeypatch, tile, target):
    """Crowded buckets cut into tiles, and more agreeing blocks, find the same groups."""
    monkeypatch.setattr(simhash, "BUCKET_TARGET", target)
    codes = clustered_codes(tile + target, 600)
    table = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "fingerprint bigint")
    links = simhash.near_links(table, 4, tile)
    place = {int(c): i for i, c in enumerate(codes.view(np.int64))}
    expected = groups_by_search(codes, 4)
    label = {r.node: r.component for r in connected_components(links).collect()}
    groups = defaultdict(set)
    for code, i in place.items():
        groups[label.get(code, code)].add(i)
    assert {frozenset(g) for g in groups.values()} == {
        frozenset(np.flatnonzero(expected == e).tolist()) for e in set(expected.tolist())
    }


def test_components_of_a_long_chain_a_hub_and_text_nodes(spark):
    chain = [(i, i + 1) for i in range(300)]
    random.Random(2).shuffle(chain)
    links = chain + [(1000, 1000 + i) for i in range(1, 400)] + [(5000, 5000), (None, 7), (1001, 1000)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(301)} | {1000 + i: 1000 for i in range(400)}
    named = connected_components(spark.createDataFrame([("c", "b"), ("b", "a"), ("x", "y")], "a string, b string"))
    assert {tuple(r) for r in named.collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("x", "x"), ("y", "x")}


def test_copies_are_dropped_from_tables_with_map_columns(spark):
    table = spark.sql("select id % 3 doc_id, concat('text ', id % 2) text, map('a', id) extra from range(12)")
    kept = exact_dedup.drop_copies(table)
    assert kept.columns == table.columns and sorted((r.doc_id, r.text) for r in kept.collect()) == [(0, "text 0"), (0, "text 1")]
