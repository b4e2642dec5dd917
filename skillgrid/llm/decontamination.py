"""Find benchmark passages in documents, also slightly changed ones, by q-gram filtering and banded alignment.

Documents and benchmark items are compared as lower-case words, so case,
punctuation and spacing do not matter. A passage of n characters that occurs with at
most e edits still shares at least n - q + 1 - q*e of its character q-grams
with the document (the q-gram lemma), and all of them near one diagonal of the
alignment. So shared q-grams are counted in overlapping bands of diagonals;
only regions that reach that number are kept, and each is verified by an
alignment within its band.

Benchmark items are the stated query set. They are sent to the tasks in
blocks of bounded size, each compared with all documents, so their number is
not limited and documents are never shuffled.

Items longer than ``WINDOW`` bytes are searched as overlapping passages;
one found passage is enough. Items under ``MIN_CHARS`` bytes of normalized text are
searched as they are, as whole words without edits. Such a match may be ordinary prose, so the
number of words of each item is reported for the caller to decide. Items without words match
nothing. Null texts are empty; repeated documents and repeated items are each
reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.shipping import ship_with_tasks
from skillgrid.llm.tables import utf8, without

ship_with_tasks(__name__)

Q = 8
WINDOW = 400
MIN_CHARS = 40
EDIT_SHARE = 0.08
BLOCK_CHARS = 4_000_000
SLICE = 1 << 21
TABLE_BITS = 22
MIX = np.uint64(0x9E3779B97F4A7C15)
WORDS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def normalized(text: bytes) -> bytes:
    """Words of a lower-cased text, one space between them."""
    return b" ".join(text.translate(WORDS_ONLY).split())


def _grams(text: bytes) -> np.ndarray:
    """The q-gram at every position, as a number of its eight bytes."""
    return np.ndarray((max(0, len(text) - Q + 1),), "<u8", buffer=text, strides=(1,))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * MIX) >> np.uint64(64 - TABLE_BITS)


def _edged(text: bytes) -> str:
    """A normalized text between spaces, one letter per byte, so that whole words can be searched in it."""
    return f" {text.decode('latin-1')} "


class PassageIndex:
    """Where each q-gram occurs in the passages of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, bytes]], edit_share: float):
        self.items, self.passages, self.words = [], [], {}
        self.short = ahocorasick.Automaton()
        for item, text in items:
            text = normalized(text)
            self.words[item] = len(text.split())
            if len(text) >= MIN_CHARS:
                last = max(0, len(text) - WINDOW)
                for start in sorted({*range(0, last, WINDOW // 2), last}):
                    self.items.append(item)
                    self.passages.append(text[start : start + WINDOW].decode(errors="ignore").encode())  # whole characters
            elif text:
                key = _edged(text)
                self.short.add_word(key, [*self.short.get(key, []), item])
        if self.short:
            self.short.make_automaton()
        lengths = np.array([len(p) for p in self.passages], dtype=np.int64)
        letters = [p.decode() for p in self.passages]
        # An edit of one character changes as many bytes as it has, and the q-grams over them.
        width = np.array([max(map(len, map(str.encode, set(p)))) for p in letters], dtype=np.int64)
        lost = Q + width - 1
        self.edits = (np.array([len(p) for p in letters], dtype=np.int64) * edit_share).astype(np.int64)
        self.edits = np.minimum(self.edits, (lengths - Q) // lost)  # beyond that the lemma promises no shared q-gram
        self.needed = lengths - Q + 1 - lost * self.edits
        self.half_band = int((self.edits * width).max(initial=0)) + 1
        grams = np.concatenate([_grams(p) for p in self.passages] or [np.empty(0, "<u8")])
        passage = np.repeat(np.arange(len(lengths)), lengths - Q + 1)
        place = np.arange(len(grams)) - np.repeat(np.cumsum(lengths - Q + 1) - (lengths - Q + 1), lengths - Q + 1)
        order = np.argsort(grams, kind="stable")
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.passage, self.place = passage[order], place[order]
        self.known = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.known[_slot(self.grams)] = True

    def short_items(self, text: bytes) -> set[int]:
        """Short items that stand in a normalized text as whole words."""
        return {item for _, items in self.short.iter(_edged(text)) for item in items} if self.short else set()

    def hits(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``text`` whose q-gram occurs in a passage, and the number of that q-gram."""
        grams, found = _grams(text), []
        for at in range(0, len(grams), SLICE):
            part = grams[at : at + SLICE]
            place = np.flatnonzero(self.known[_slot(part)])
            own = part[place]
            number = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
            same = self.grams[number] == own
            found.append((place[same] + at, number[same]))
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate([p for p, _ in found]), np.concatenate([n for _, n in found])

    def regions(self, position: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and first diagonals of the bands that share enough q-grams, for the hits of one text."""
        count = self.count[number]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        entry = np.repeat(self.first[number], count) + within
        passage = self.passage[entry]
        # Bands are two half-bands wide and start at every half-band, so any diagonals e apart share one.
        band = (np.repeat(position, count) - self.place[entry] + WINDOW) // self.half_band
        keys, shared = np.unique(np.concatenate([band, band - 1]) * len(self.passages) + np.tile(passage, 2), return_counts=True)
        passage = keys % len(self.passages)
        enough = shared >= self.needed[passage]
        return passage[enough], (keys[enough] // len(self.passages)) * self.half_band - WINDOW


def alignment_edits(passage: str, region: str, allowed: int) -> int:
    """The fewest edits that turn ``passage`` into some part of ``region``; any number over ``allowed`` if more are needed.

    Only the diagonals that ``allowed`` edits can reach are worked out.
    """
    if passage in region:
        return 0
    own, text = (np.frombuffer(t.encode("utf-32-le"), dtype="<u4").astype(np.int64) for t in (passage, region))
    low, never = -allowed, 1 << 30
    width = len(text) - len(own) + 2 * allowed + 1
    if width <= 0:
        return allowed + 1
    steps, edge = np.arange(width), np.full(allowed + 1, -1)
    # Letters before and after the region equal none of the passage, so an alignment gains nothing there.
    padded = np.concatenate([edge, text, edge])
    row, above = np.where(steps + low >= 0, 0, never), np.full(width + 1, never)
    for done, letter in enumerate(own.tolist(), 1):
        above[:-1] = row
        row += padded[done : done + width] != letter
        np.minimum(row, above[1:] + 1, out=row)
        row -= steps
        np.minimum.accumulate(row, out=row)
        row += steps
        if done % 16 == 0 and row.min() > allowed:
            break
    return int(row.min())


def _found(index: PassageIndex, text: bytes, position: np.ndarray, number: np.ndarray) -> dict[int, int]:
    """Fewest edits of each benchmark item found in one normalized text."""
    found = dict.fromkeys(index.short_items(text), 0)
    for passage, start in zip(*(r.tolist() for r in index.regions(position, number))):
        item, own, allowed = index.items[passage], index.passages[passage], int(index.edits[passage])
        if found.get(item) != 0:
            # An alignment within the band touches no other part of the text.
            region = text[max(0, start - index.half_band) : max(0, start + 3 * index.half_band + len(own))]
            edits = alignment_edits(own.decode(), region.decode(errors="ignore"), allowed)
            if edits <= min(allowed, found.get(item, allowed)):
                found[item] = edits
    return found


def _block_matches(documents: DataFrame, items: list[tuple[str, bytes]], schema: str, edit_share: float) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items_column = pa.array([item for item, _ in shared.value], pa.string())
        index = PassageIndex([(at, text) for at, (_, text) in enumerate(shared.value)], edit_share)
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = [normalized(t.as_py()) for t in batch["text"]]
            starts = np.cumsum([0] + [len(t) + Q for t in texts])
            position, number = index.hits((b"\0" * Q).join(texts))
            cuts = np.searchsorted(position, starts)
            rows, matched, edits = [], [], []
            # No passage can be found with fewer hits than the least that any passage needs; short items need none.
            least = 0 if index.short else index.needed.min(initial=1 << 40)
            for row in np.flatnonzero(np.diff(cuts) >= least).tolist():
                own = slice(cuts[row], cuts[row + 1])
                for item, e in _found(index, texts[row], position[own] - starts[row], number[own]).items():
                    rows.append(row), matched.append(item), edits.append(e)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), items_column.take(pa.array(matched, pa.int64())), pa.array(edits, pa.int32()),
                 pa.array([index.words[item] for item in matched], pa.int32())],
                ["id", "item_id", "edits", "item_words"],
            )

    return documents.mapInArrow(search, schema)


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """One row per document and benchmark item found in it: the document's id, ``item_id``, ``edits`` and the item's number of words.

    ``edit_share`` is the edit budget as a share of the passage's length in characters.
    """
    rows = documents.select(F.col(id_column).alias("id"), utf8(F.lower(text_column)).alias("text"))
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), utf8(F.lower(item_text_column)).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item_id string, edits int, item_words int"
    block: list[tuple[str, bytes]] = []
    size, passes = 0, []
    for item, text in items.toLocalIterator():
        if size > BLOCK_CHARS:
            passes.append(_block_matches(rows, block, schema, edit_share))
            block, size = [], 0
        block.append((item, bytes(text)))
        size += len(text)
    passes.append(_block_matches(rows, block, schema, edit_share))
    return reduce(DataFrame.unionAll, passes).select(
        F.col("id").alias(id_column), F.col("item_id").cast(benchmark.schema[item_column].dataType), "edits", "item_words"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, id_column: str = "doc_id", text_column: str = "text",
    least_words: int = 4,
) -> DataFrame:
    """The documents, all columns, in which no benchmark item is found. Rows that share an id go together.

    Items of fewer than ``least_words`` words occur in ordinary prose and don't count.
    """
    found = benchmark_matches(documents, benchmark, edit_share, id_column, text_column).where(F.col("item_words") >= least_words)
    return without(documents, found.select(id_column).distinct(), id_column)
