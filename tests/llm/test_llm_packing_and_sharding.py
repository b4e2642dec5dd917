"""Packing and sharding: exact round trips over made-up rows."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skillgrid.llm import packing, sharding
from skillgrid.llm.tokens import token_encoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def reference(path=TOKENIZER):
    t = Tokenizer.from_file(path)
    t.encode_special_tokens = True
    return lambda text: t.encode(text, add_special_tokens=False).ids


ENCODE, EXACT = token_encoder(open(TOKENIZER, encoding="utf-8").read()), reference()


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.text("abcdEFGst'’_-. \n\t\0ééßİΣ½²9<|endoftext|>")))
def test_ids_equal_those_of_the_tokenizer(text):
    assert ENCODE([text])[0].tolist() == EXACT(text)


def test_other_tokenizers_are_run_as_they_are():
    text = "Some text, <|endoftext|> included."
    encode = token_encoder(open(BYTES_TOKENIZER, encoding="utf-8").read())
    assert encode([text])[0].tolist() == reference(BYTES_TOKENIZER)(text)


def documents():
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["alpha", "beta", "gamma's", "Déjà", "42"], k=rng.choice([1, 3, 20, 60, 300]))) for _ in range(80)]
    return [(i, t, "x", 0) for i, t in enumerate(texts + [None, "", " "] + ["same words"] * 50)] + [(5, texts[5], "x", 0), (None, "no id", "x", 0)]


def test_pieces_restore_every_document_and_fill_sequences_without_gaps(spark):
    rows = documents()
    table = spark.createDataFrame(rows, "doc_id bigint, text string, length string, task int").repartition(6)
    packed = packing.pack(table, TOKENIZER, sequence_length=64, end_token=0).collect()
    whole = Counter(tuple(EXACT(text or "") + [0]) for _, text, *_ in rows)
    assert sum(r.length for r in packed) == sum(len(ids) * n for ids, n in whole.items())
    by_id = defaultdict(list)
    for r in packed:
        assert len(r.ids) == 4 * r.length
        assert r.start == 64 * r.piece
        by_id[r.doc_id].append(r)
    for i, text, *_ in rows:
        if i != 5:
            assert [t for r in sorted(by_id[i], key=lambda r: r.piece) for t in np.frombuffer(r.ids, "<u4").tolist()] == EXACT(text or "") + [0]
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1 + 1.1 * sum(r.length for r in packed) / 64


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 400), max_size=30))
def test_plan_gives_every_rank_one_slot_and_equals_best_fit_decreasing(counts):
    used = defaultdict(list)
    for length, first, sequences, layers, sequence, offset in packing.packing_plan(counts, 50):
        for i in range(sequences * layers):
            used[sequence + i % sequences].append((offset + length * (i // sequences), length, first + i))
    ranks = defaultdict(set)
    for own in used.values():
        end = 0
        for offset, length, rank in sorted(own):
            assert offset == end
            end += length
            ranks[length].add(rank)
        assert end <= 50
    assert ranks == {length: set(range(n)) for length, n in counts.items()}
    free = []  # best fit decreasing, one piece at a time
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [s for s in free if s >= length]
            if fitting:
                free.remove(min(fitting))
            free.append((min(fitting) if fitting else 50) - length)
    assert len(used) == len(free)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack(empty, TOKENIZER).count() == 0
    assert sharding.shuffle_into_shards(empty, 24).count() == 0


@pytest.mark.parametrize("block_rows,n", [(1 << 18, 1000), (7, 500), (1 << 18, 5)])
def test_shards_hold_every_row_once_in_exact_sizes(spark, monkeypatch, block_rows, n):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", block_rows)
    rows = [(i % 90 if i % 7 else None, "source", i) for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, block bigint").repartition(9)
    placed = sharding.shuffle_into_shards(table, 24).collect()
    assert Counter((r.doc_id, r.block) for r in placed) == Counter((i, b) for i, _, b in rows)
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    sizes = [len(slots[s]) for s in range(24)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == n


def test_shuffle_is_uniform_and_follows_its_seed(spark):
    table = spark.range(4000).repartition(4)
    one = {r.id: (r.shard, r.slot) for r in sharding.shuffle_into_shards(table, 4, seed=1).collect()}
    other = {r.id: (r.shard, r.slot) for r in sharding.shuffle_into_shards(table, 4, seed=2).collect()}
    same_shard = sum(one[i][0] == other[i][0] for i in one)
    assert 800 < same_shard < 1200  # a quarter, within seven standard deviations
    place = np.array([s * 1000 + t for s, t in (one[i] for i in range(4000))])
    assert abs(np.corrcoef(np.arange(4000), place)[0, 1]) < 0.1


def test_neighbouring_partitions_are_shuffled_independently(spark):
    placed = sharding.shuffle_into_shards(spark.range(0, 40000, 1, 4), 4).collect()
    place = np.zeros((40000, 2))
    for r in placed:
        place[r.id] = r.shard, r.slot
    parts = place.reshape(4, 10000, 2)
    for gap in (1, 2):
        for one in (0, 1):
            for other in (0, 1):
                same_row = np.corrcoef(parts[:-gap, :, one].ravel(), parts[gap:, :, other].ravel())[0, 1]
                assert abs(same_row) < 0.04  # six standard deviations


def test_columns_named_like_the_result_are_replaced(spark):
    table = spark.createDataFrame([(1, 7, "x", None), (2, 7, "y", 1)], "id int, shard int, Slot string, `a.b` int")
    placed = sharding.shuffle_into_shards(table, 2)
    assert placed.columns == ["id", "a.b", "shard", "slot"]
    assert sorted((r.shard, r.slot) for r in placed.collect()) == [(0, 0), (1, 0)]


def test_matrix_sums_are_exact_on_either_side_of_the_sampler_limit():
    for scale in (1, 10_000_000):
        sources, targets = [300 * scale, 200 * scale, 0, 100 * scale], [150 * scale] * 4
        matrix = sharding.draw_matrix(sources, targets, seed=4)
        assert matrix.sum(axis=1).tolist() == sources and matrix.sum(axis=0).tolist() == targets and (matrix >= 0).all()
        assert abs(matrix[0, 0] / (75 * scale) - 1) < 0.3


def test_large_draws_follow_the_law_of_the_exact_sampler(monkeypatch):
    rng = np.random.default_rng(5)
    for good, bad, taken in [(60, 40, 30), (5, 500, 100), (500, 5, 300), (3, 4, 7), (4, 3, 0)]:
        exact = rng.hypergeometric(good, bad, taken, 20000) if taken else np.zeros(20000)
        with monkeypatch.context() as limited:
            limited.setattr(sharding, "SAMPLER_LIMIT", 0)
            drawn = np.array([sharding._draw(rng, good, bad, taken) for _ in range(20000)])
        shares = [np.bincount(x.astype(int), minlength=taken + 1) / 20000 for x in (exact, drawn)]
        assert np.abs(np.cumsum(shares[0]) - np.cumsum(shares[1])).max() < 0.025
