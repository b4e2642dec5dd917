"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Each document gets a 64-bit fingerprint: every word shingle is hashed, and a
fingerprint bit is set where more than half of the hashes set it. Documents
are linked when their fingerprints differ in at most ``max_bits`` bits, and
linked documents form groups.

Finding the links compares distinct fingerprints only, so any number of equal
copies counts once. The bits are cut into blocks. Two fingerprints within the
distance agree in all but ``max_bits`` of the blocks, so for every choice of
agreeing blocks the fingerprints with the same bits there meet in one bucket:
the top nodes of the index. Inside a bucket the fingerprints are sorted by
Gray rank, which puts similar bit patterns side by side. Runs of neighbours
share a node that holds the bits they agree in, runs of nodes share a node
above, and so on. Descending from the top, the differences in the shared bits
of two nodes are a lower bound for every pair below them, so whole groups are
pruned as soon as that bound exceeds the distance.

More blocks must agree, and buckets stay small, as the number of fingerprints
grows; every choice finds every link. A bucket of very many similar
fingerprints is cut into tiles that are compared pairwise in separate tasks.
Each task returns a spanning set of links, never all pairs of a group.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A
text of fewer words than a shingle is one shingle; a text without words (or a
null text) has fingerprint zero and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.shipping import ship_with_tasks
from skillgrid.operators.components import connected_components
from skillgrid.llm.tables import sorted_groups, utf8, without
from skillgrid.sources.storage import materialized

ship_with_tasks(__name__)

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BUCKET_TARGET = 2048
TILE = 4096
FAN = 8
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash fingerprint of one UTF-8 text, as an unsigned 64-bit number."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), last.tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    # Rows are summed in slices whose counts fit 16 bits, which is several times faster.
    ones = sum(bits[at : at + 60_000].sum(axis=0, dtype=np.uint16).astype(np.int64) for at in range(0, len(bits), 60_000))
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big")


def fingerprints(documents: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """Columns ``id`` and ``fingerprint`` (bigint with the 64 bits), one row per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "fingerprint": codes.view(np.int64)})

    rows = documents.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")


def gray_rank(code: Column) -> Column:
    """Position of a 64-bit pattern in the reflected Gray sequence, as a bigint that sorts the same way."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(1 << 63)))


def block_masks(max_bits: int, agreeing: int) -> list[int]:
    """Masks of every choice of ``agreeing`` blocks out of ``agreeing + max_bits``."""
    cuts = [round(64 * i / (agreeing + max_bits)) for i in range(agreeing + max_bits + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, agreeing)]


def _levels(codes: np.ndarray, starts: np.ndarray) -> list[dict[str, np.ndarray]]:
    """The index over sorted codes: from the codes up to one node per group."""
    sizes = np.diff(np.append(starts, len(codes)))
    levels = [{"pattern": codes, "mask": np.full(len(codes), ~np.uint64(0)), "first": None, "count": None}]
    while sizes.max() > 1:
        below = levels[-1]
        group_first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        within = np.arange(len(below["pattern"])) - np.repeat(group_first, sizes)
        first = np.flatnonzero(within % FAN == 0)
        both, any_ = (f.reduceat(below["pattern"], first) for f in (np.bitwise_and, np.bitwise_or))
        levels.append({
            "pattern": both,
            "mask": np.bitwise_and.reduceat(below["mask"], first) & ~(both ^ any_),
            "first": first,
            "count": np.diff(np.append(first, len(below["pattern"]))),
        })
        sizes = -(-sizes // FAN)
    return levels


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking rows ``a`` and ``b``; a label is the smallest row of its group."""
    while len(a):
        a, b = label[a], label[b]
        open_ = a != b
        a, b = a[open_], b[open_]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(label, above := label[label]):
            label = above
    return label


def near_groups(codes: np.ndarray, starts: np.ndarray, max_bits: int) -> np.ndarray:
    """Per row, the first row it is linked to within its group, directly or through others.

    ``codes`` are in Gray order inside each group; groups begin at ``starts``.
    """
    levels = _levels(codes, starts)
    label = np.arange(len(codes))
    tops = np.arange(len(levels[-1]["pattern"]))
    pending = [(len(levels) - 1, tops, tops)]
    grid_a, grid_b = (g.ravel() for g in np.meshgrid(np.arange(FAN), np.arange(FAN), indexing="ij"))
    while pending:
        level, a, b = pending.pop()
        if level == 0:
            label = _joined(label, a, b)
            continue
        if len(a) > 8192:
            pending += [(level, a[at : at + 8192], b[at : at + 8192]) for at in range(0, len(a), 8192)]
            continue
        node, below = levels[level], levels[level - 1]
        there = (grid_a < node["count"][a][:, None]) & (grid_b < node["count"][b][:, None])
        # A node is compared with itself once: each pair of its children in one order.
        there &= (a != b)[:, None] | (grid_a < grid_b if level == 1 else grid_a <= grid_b)
        x, y = (node["first"][a][:, None] + grid_a)[there], (node["first"][b][:, None] + grid_b)[there]
        apart = np.bitwise_count((below["pattern"][x] ^ below["pattern"][y]) & below["mask"][x] & below["mask"][y])
        near = apart <= max_bits
        if near.any():
            pending.append((level - 1, x[near], y[near]))
    return label


def near_links(codes: DataFrame, max_bits: int, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``codes`` has one column ``fingerprint`` without repeats. Fingerprints are
    connected through these links exactly when a chain of near ones joins them.
    """
    n = codes.count()
    agreeing = 1
    while n >> (64 * agreeing // (agreeing + max_bits)) > BUCKET_TARGET and agreeing < 8:
        agreeing += 1
    masks = block_masks(max_bits, agreeing)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    placed = codes.select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")) for m in signed]))
    ).toDF("fingerprint", "choice", "bits")
    crowded = (
        placed.groupBy("choice", "bits").count().where(F.col("count") > tile)
        .select("choice", "bits", F.ceil(F.col("count") / tile).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (
        placed.join(crowded, ["choice", "bits"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", part).withColumn("other", other)
        .select("fingerprint", "choice", "bits", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                gray_rank(F.col("fingerprint")).alias("rank"))
    )
    keys = ["choice", "bits", "i", "j"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def handle(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
            own = rows["fingerprint"].to_numpy()
            first = near_groups(own.view(np.uint64), starts, max_bits)
            linked = np.flatnonzero(first != np.arange(len(first)))
            return pa.RecordBatch.from_pydict({"a": own[linked], "b": own[first[linked]]})

        return sorted_groups(batches, keys, handle)

    return dealt.repartition(*keys).sortWithinPartitions(*keys, "rank").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` in hex and ``component_id``.

    ``component_id`` is the smallest id that the document reaches over links,
    itself included. Ids that are null are passed over for it, and a group in
    which no document has an id has a null one.
    """
    marked = materialized(fingerprints(documents, id_column, text_column, shingle_words), "simhash")
    codes = materialized(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash")
    components = connected_components(near_links(codes.select("fingerprint"), max_bits))
    members = codes.join(components, codes["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = members.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """The documents, all columns, with one document of each group: that with the smallest id.

    Rows that share an id are one document and stay or go together: they stay
    if any of them is the smallest of its group. Documents without an id stay
    only where their whole group has none.
    """
    groups = near_duplicates(documents, id_column, text_column, shingle_words, max_bits)
    own = F.col(id_column)
    dropped = (
        groups.groupBy(own.alias("dropped_id")).agg(F.max(own.eqNullSafe(F.col("component_id"))).alias("stays"))
        .where("not stays").select("dropped_id")
    )
    return without(documents, dropped, id_column)
