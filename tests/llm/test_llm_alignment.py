"""Token alignment against byte ranges compared one by one."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

pytest.importorskip("skillgrid.llm")

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from conftest import data_dir
from skillgrid.llm import alignment, tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def aligned_one_by_one(rows):
    """Links from comparing every pair of tokens that begins before the other ends."""
    byte_level, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    byte_level.encode_special_tokens = True
    letters, found, times = tokens._byte_of_letter(), [], Counter()

    def spans(ids, texts):
        ends = np.cumsum([len(t) for t in texts]).tolist()
        return list(zip(ids, [0, *ends], ends))

    for doc_id, text in rows:
        encoded, ids = byte_level.encode(f" {text}", add_special_tokens=False), pieces.encode(text or "")
        of_a = [bytes(letters[c] for c in token) for token in encoded.tokens]
        names = map(pieces.id_to_piece, ids)
        of_b = [bytes([int(p[3:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, names)]
        if not text or {b"".join(of_a), b"".join(of_b)} != {b" " + text.encode()}:
            found.append((doc_id, 0, 0, 0, "", []))
            continue
        a, b = spans(encoded.ids, of_a), spans(ids, of_b)
        links, first = [], 0
        for token, start, end in a:
            while b[first][2] <= start:
                first += 1
            links += [(token, other) for other, from_, to in b[first : first + end - start] if from_ < end and start < to]
        times.update(links)
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [
            "|".join(",".join(str(i) for i, _, end in side if after < end <= cut) for side in (a, b)) for after, cut in zip([0, *cuts], cuts)
        ]
        found.append((doc_id, len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
    highest = Counter()
    for (_, b_id), n in times.items():
        highest[b_id] = max(highest[b_id], n)
    return sorted(
        (doc_id, n_a, n_b, groups, len(links), sum(times[p] == highest[p[1]] for p in links), sum(times[p] for p in links), digest)
        for doc_id, n_a, n_b, groups, digest, links in found
    )


@pytest.mark.parametrize("head_pairs", [0, 300, alignment.HEAD_PAIRS])
def test_alignment_equals_byte_ranges(spark, head_pairs):
    odd = [None, "", " ", "a", "</s> <|endoftext|> <0x41> x", "two  spaces\n\nand\tmore ", "▁ mark", "日本語 текст 😀 é é", "a" * 3000,
           "the the the", "the the the", "ﬁ ½"]
    documents = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").where("length(text) < 3000").select("doc_id", "text")
    rows = [tuple(r) for r in documents.collect()] + [(-i, text) for i, text in enumerate(odd, 1)]
    given = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id bigint, text string, n_a int, row int").repartition(5)
    got = alignment.align_tokens(given, *FILES, head_pairs=head_pairs).drop("n_group_links")
    assert sorted(map(tuple, got.collect())) == aligned_one_by_one(rows)


def test_empty_table(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id int, text string"), *FILES).collect() == []


def test_matrix_products_equal_dense_ones():
    rng = np.random.default_rng(1)
    for _ in range(50):
        left, right = rng.random((6, 5)) < 0.4, rng.random((5, 7)) < 0.4
        sparse = [alignment.Matrix(np.append(0, np.cumsum(m.sum(1))), np.nonzero(m)[1]) for m in (left, right)]
        rows, columns = np.nonzero(left.astype(int) @ right)
        got = alignment.product(*sparse)
        assert got.columns.tolist() == columns.tolist() and got.row_sizes().tolist() == np.bincount(rows, minlength=6).tolist()


def test_links_within_groups():
    a, b = np.array([1, 2, 3, 1]), np.array([3, 1, 1, 2])
    ends, groups_a, groups_b = alignment.shared_groups(a, b)
    assert ends.tolist() == [3, 7] and groups_a.tolist() == [0, 0, 1, 1] and groups_b.tolist() == [0, 1, 1, 1]
    assert alignment.group_links(groups_a, groups_b, 2).tolist() == [1, 1, 3, 3]
