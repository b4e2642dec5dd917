"""Align the tokens of two tokenizers over the same texts, and measure how usual each alignment is in the corpus.

Both tokenizers cut the bytes of a text. A token-byte incidence matrix has a row
for each token and a column for each byte. The product of one tokenizer's matrix
with the other's transpose links the tokens that overlap. Bytes where tokens of both
end cut the tokens into groups, and the product of the group incidences gives the
number of links between tokens of the same group. Matrices are compressed by rows and multiplied row by row.

Linked id pairs are counted over the corpus. The most frequent pairs, up to
``HEAD_PAIRS``, are sent to all tasks, which look up nearly all links there; links
of rarer pairs are joined with their counts.

A text that is null or empty, or that the tokens of one tokenizer don't give back
byte for byte, has no tokens: its numbers are zero. Repeated rows count each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skillgrid.functions.shipping import ship_with_tasks
from skillgrid.llm.tokens import token_bytes, token_encoder
from skillgrid.sources.storage import materialized

ship_with_tasks(__name__)

HEAD_PAIRS = 1_000_000  # id pairs that are sent to every task
BLOCK_BYTES = 2_000_000  # text that is aligned at once
HELD_PAIRS = 4_000_000  # id pairs that a task counts before it passes them on
TOKENIZED = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "n_group_links", "groups_sha256", "a", "b"]


class Matrix(NamedTuple):
    """Compressed rows of a matrix of zeros and ones: row ``i`` has ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def row_sizes(self) -> np.ndarray:
        return np.diff(self.starts)


def incidence(sizes: np.ndarray) -> Matrix:
    """Rows that cover ``sizes[i]`` columns each, one after another, as tokens cover bytes."""
    starts = np.append(0, np.cumsum(sizes))
    return Matrix(starts, np.arange(starts[-1]))


def transposed(matrix: Matrix, width: int) -> Matrix:
    rows = np.repeat(np.arange(len(matrix.starts) - 1), matrix.row_sizes())
    starts = np.append(0, np.cumsum(np.bincount(matrix.columns, minlength=width)))
    return Matrix(starts, rows[np.argsort(matrix.columns, kind="stable")])


def product(left: Matrix, right: Matrix) -> Matrix:
    """Where ``left @ right`` is not zero: each row of ``left`` gathers the rows of ``right`` that it points to."""
    sizes = right.row_sizes()[left.columns]
    before = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) + np.repeat(right.starts[left.columns] - before, sizes)
    columns = right.columns[place]
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), left.row_sizes()), sizes)
    down = rows[1:] == rows[:-1]
    if np.any(columns[1:][down] < columns[:-1][down]):
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
        down = rows[1:] == rows[:-1]
    new = np.append(True, ~down | (columns[1:] != columns[:-1]))[: len(rows)]
    counts = np.bincount(rows[new], minlength=len(left.starts) - 1)
    return Matrix(np.append(0, np.cumsum(counts)), columns[new])


def overlap_links(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Matrix:
    """For each token of A, the tokens of B that share a byte with it."""
    b_tokens = incidence(b_sizes)
    return product(incidence(a_sizes), transposed(b_tokens, b_tokens.starts[-1]))


def shared_groups(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte offsets where groups end, and the group of every token of A and of B."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return ends, np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)


def group_links(a_groups: np.ndarray, b_groups: np.ndarray, groups: int) -> np.ndarray:
    """How many tokens of B share the group of each token of A: the row sizes of the groups' product, without its entries."""
    to_groups = Matrix(np.arange(len(a_groups) + 1), a_groups)
    members = transposed(Matrix(np.arange(len(b_groups) + 1), b_groups), groups)
    return members.row_sizes()[to_groups.columns]


def _piece_bytes(pieces: SentencePieceProcessor) -> list[bytes]:
    return [
        bytes([int(piece[3:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
    ]


class _Aligner:
    """Tokenizes blocks of texts and describes each text's groups."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.encode_a, self.pieces = token_encoder(definition), SentencePieceProcessor(model_proto=model)
        self.bytes_a, self.bytes_b = (pa.array(t, pa.binary()) for t in (token_bytes(definition), _piece_bytes(self.pieces)))
        longest = max(len(self.bytes_a), len(self.bytes_b))
        self.numerals = pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(longest)], pa.binary())
        self.longest = longest

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers; none if one of them doesn't keep every byte."""
        if text:
            whole = b" " + text.encode()
            a, b = self.encode_a([" " + text])[0], np.array(self.pieces.encode(text), dtype="<u4")
            if all(_joined(t, i) == whole for t, i in ((self.bytes_a, a), (self.bytes_b, b))):
                return a, b
        return np.empty(0, dtype="<u4"), np.empty(0, dtype="<u4")

    def describe(self, a: list[np.ndarray], b: list[np.ndarray], sizes_a: np.ndarray, sizes_b: np.ndarray) -> list[list]:
        """Columns with the tokens, groups and links of each text, and a digest of its groups."""
        ids_a, ids_b, n_a, n_b = np.concatenate(a), np.concatenate(b), np.array([*map(len, a)]), np.array([*map(len, b)])
        ends, groups_a, groups_b = shared_groups(sizes_a[ids_a], sizes_b[ids_b])
        links = overlap_links(sizes_a[ids_a], sizes_b[ids_b]).row_sizes()
        in_group = group_links(groups_a, groups_b, len(ends))
        sides = np.concatenate([groups_a * 2, groups_b * 2 + 1])
        order = np.argsort(sides, kind="stable")
        sides = sides[order]
        last = np.append(sides[1:] != sides[:-1], True)[: len(sides)]
        written = self.numerals.take(pa.array(np.concatenate([ids_a, ids_b])[order] + last * (1 + sides % 2) * self.longest))
        characters, offsets = memoryview(written.buffers()[2] or b""), np.frombuffer(written.buffers()[1], dtype=np.int32)
        until_a, until = np.append(0, np.cumsum(n_a)), np.append(0, np.cumsum(n_a + n_b))
        group_starts = np.append(groups_a, len(ends))[until_a]
        link_sums, in_group_sums = (np.append(0, np.cumsum(x))[until_a] for x in (links, in_group))
        digests = [
            hashlib.sha256(characters[offsets[i] : offsets[j] - 1]).hexdigest() if j > i else "" for i, j in zip(until[:-1], until[1:])
        ]
        return [n_a, n_b, np.diff(group_starts), np.diff(link_sums), np.diff(in_group_sums), digests]


def _joined(table: pa.Array, ids: np.ndarray) -> bytes:
    offsets, data = table.take(pa.array(ids)).buffers()[1:]
    return memoryview(data or b"")[: np.frombuffer(offsets, dtype=np.int32)[len(ids)]].tobytes()


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a column of packed ids, and how many each row has."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    data = memoryview(column.buffers()[2] or b"")[offsets[0] : offsets[-1]]
    return np.frombuffer(data, dtype="<u2").astype(np.int64), np.diff(offsets) // 2


def _linked_pairs(batch: pa.RecordBatch, sizes_a: np.ndarray, sizes_b: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Links of the texts in a batch, a block at a time: the block's first row, each link's row in the block, and its id pair as a number."""
    (_, n_a), (_, n_b) = _flat(batch["a"]), _flat(batch["b"])
    blocks = (np.cumsum(n_a + n_b) * 3) // BLOCK_BYTES
    for first in np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])):
        rows = batch.slice(first, np.count_nonzero(blocks == blocks[first]))
        (a, n_a), (b, _) = _flat(rows["a"]), _flat(rows["b"])
        if len(a):
            links = overlap_links(sizes_a[a], sizes_b[b])
            token = np.repeat(np.arange(len(a)), links.row_sizes())
            yield first, np.repeat(np.arange(len(n_a)), n_a)[token], a[token] * len(sizes_b) + b[links.columns]


def _token_sizes(definition: str, model: bytes) -> tuple[np.ndarray, np.ndarray]:
    tables = token_bytes(definition), _piece_bytes(SentencePieceProcessor(model_proto=model))
    sizes = [np.array([*map(len, table)]) for table in tables]
    if max(map(len, sizes)) > 1 << 16:
        raise ValueError("token ids must fit into 16 bits")
    return sizes[0], sizes[1]


def align_tokens(
    documents: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text",
    head_pairs: int = HEAD_PAIRS,
) -> DataFrame:
    """How the tokens of both tokenizers match in each document.

    ``byte_level_file`` is the JSON of a byte-level BPE (A), which reads a space before each text, and ``piece_file`` a
    sentence-piece model (B), which adds that space itself. Columns: the id, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links`` between overlapping tokens, ``n_group_links`` between tokens of one group, ``n_best`` links whose id pair is
    the most frequent one of its B id in the corpus, ``count_sum`` of the pairs' frequencies over all links, and
    ``groups_sha256`` of the groups' ids (``a1,a2|b1;a3|b2,b3``).
    """
    definition, model = Path(byte_level_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()
    sizes_a, sizes_b = _token_sizes(definition, model)
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    numbers = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_group_links bigint"

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = _Aligner(definition, model), TaskContext.get().partitionId() << 40

        def described(ids: list[pa.Array], a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
            *counts, digests = aligner.describe(a, b, sizes_a, sizes_b)
            packed = [pa.array([i.astype("<u2").tobytes() for i in side], pa.binary()) for side in (a, b)]
            columns = [pa.array(np.arange(row, row + len(a))), pa.concat_arrays(ids), *map(pa.array, counts), pa.array(digests), *packed]
            return pa.RecordBatch.from_arrays(columns, TOKENIZED)

        ids, a, b, size = [], [], [], 0
        for batch in batches:
            for place, text in enumerate(batch["text"]):
                of_a, of_b = aligner.tokens(text.as_py())
                ids.append(batch["id"].slice(place, 1))
                a.append(of_a)
                b.append(of_b)
                size += 3 * (len(of_a) + 1)
                if size > BLOCK_BYTES:
                    yield described(ids, a, b)
                    row += len(a)
                    ids, a, b, size = [], [], [], 0
        if a:
            yield described(ids, a, b)

    schema = f"row bigint, id {id_type}, {numbers}, groups_sha256 string, a binary, b binary"
    tokenized = materialized(rows.mapInArrow(tokenize, schema), "alignment")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        found: list[np.ndarray] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            distinct, place = np.unique(np.concatenate([pairs, *found]), return_inverse=True)
            weights = np.append(times, np.ones(sum(map(len, found)), dtype=np.int64))
            return distinct, np.bincount(place, weights, len(distinct)).astype(np.int64)

        for batch in batches:
            for _, _, linked in _linked_pairs(batch, sizes_a, sizes_b):
                found.append(linked)
                if sum(map(len, found)) > HELD_PAIRS:
                    pairs, times = merged()
                    found = []
                if len(pairs) > HELD_PAIRS:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "n"])
                    pairs, times = pairs[:0], times[:0]
        pairs, times = merged()
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "n"])

    counted = tokenized.select("a", "b").mapInArrow(count_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    b_id = F.col("pair") % len(sizes_b)
    pairs = materialized(counted.withColumn("b_id", b_id), "alignment")
    highest = pairs.groupBy("b_id").agg(F.max("n").alias("highest"))  # a row per id of B
    pairs = pairs.join(F.broadcast(highest), "b_id").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))

    # The frequent pairs: those of the highest magnitudes that together are few enough to send.
    magnitude = F.floor(F.log2("n")).cast("int")
    least, sent = 63, 0
    for level, number in sorted(pairs.groupBy(magnitude).count().collect(), reverse=True):
        sent += number
        if sent > head_pairs:
            break
        least = level
    head = pairs.where(magnitude >= least).toArrow().sort_by("pair")
    frequent = documents.sparkSession.sparkContext.broadcast([head[c].to_numpy() for c in ("pair", "n", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times, best = frequent.value
        for batch in batches:
            n_best, count_sum, rare = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64), []
            for first, row, linked in _linked_pairs(batch, sizes_a, sizes_b):
                place = np.minimum(np.searchsorted(known, linked), max(len(known) - 1, 0))
                hit = known[place] == linked if len(known) else np.zeros(len(linked), dtype=bool)
                place, texts = place[hit], row[hit]
                size = row[-1] + 1
                starts = np.searchsorted(texts, np.arange(size + 1))
                n_best[first : first + size] += np.diff(np.append(0, np.cumsum(best[place]))[starts])
                count_sum[first : first + size] += np.diff(np.append(0, np.cumsum(times[place]))[starts])
                rare.append((first + row[~hit], linked[~hit]))
            rows = np.concatenate([r for r, _ in rare]) if rare else np.empty(0, dtype=np.int64)
            others = np.concatenate([p for _, p in rare]) if rare else rows
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)), pa.array(others))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(n_best), pa.array(count_sum), lists], ["row", "n_best", "count_sum", "rare"])

    found = tokenized.select("row", "a", "b").mapInArrow(look_up, "row bigint, n_best bigint, count_sum bigint, rare array<bigint>")
    found = materialized(found, "alignment")
    rare = found.select("row", F.explode("rare").alias("pair")).join(pairs, "pair")
    parts = found.drop("rare").unionByName(rare.select("row", F.col("best").cast("bigint").alias("n_best"), F.col("n").alias("count_sum")))
    sums = parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return tokenized.drop("a", "b").join(sums, "row").select(
        F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", "n_group_links", "n_best", "count_sum", "groups_sha256"
    )
