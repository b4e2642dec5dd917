"""Exact duplicates by two-pass Bloom filtering.

The first pass folds the hashes of all texts into one Bloom filter that
remembers which cells were hit more than once. The second pass tests every
hash against those cells: a text whose cells were each hit only by itself has
no copy and passes straight through; only the possibly repeated rows are
shuffled and compared by their SHA-256.

The filter has a fixed upper size (``MAX_FILTER_BITS``), so it can be sent to
every executor at any scale. Beyond its capacity it lets more rows through to
the exact comparison; results stay the same.

Two texts are equal when they are identical after each run of ASCII white
space is replaced by one space; a null text counts as empty. Rows without an
id rank after all others. If the smallest id itself is repeated, exactly one
of its rows stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.shipping import ship_with_tasks
from skillgrid.sources.storage import materialized

ship_with_tasks(__name__)

MAX_FILTER_BITS = 1 << 28
CELLS_PER_ROW = 16
SEGMENT = 1 << 16


def normalized(text: Column) -> Column:
    """Text with every run of ASCII white space as one space."""
    # Runs that are one space already are left alone.
    run = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), run, " ")


def _cells(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The two filter cells of each 64-bit hash, as an array of shape (2, rows)."""
    h = hashes.view(np.uint64)
    return np.stack([h & np.uint64(bits - 1), (h >> np.uint64(32)) & np.uint64(bits - 1)]).astype(np.int64)


def _part_filters(bits: int):
    """Per task: the cells hit once and more than once, by segment of the filter."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hit = [_cells(b["hash"].to_numpy(zero_copy_only=False), bits).ravel() for b in batches if b.num_rows]
        if not hit:
            return
        cells, counts = np.unique(np.concatenate(hit), return_counts=True)
        segments, first = np.unique(cells // SEGMENT, return_index=True)
        ends = np.append(first[1:], len(cells))
        low = (cells % SEGMENT).astype(np.uint16)
        for at in range(0, len(segments), 256):
            rows = [(low[a:b], counts[a:b] > 1) for a, b in zip(first[at : at + 256], ends[at : at + 256])]
            yield pa.RecordBatch.from_pydict({
                "segment": segments[at : at + 256].astype(np.int32),
                "hit": pa.array([c.tobytes() for c, _ in rows], pa.binary()),
                "again": pa.array([c[more].tobytes() for c, more in rows], pa.binary()),
            })

    return build


def _merged_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the part filters of each segment; keep the cells hit more than once as a bitmap."""
    segment, hits = None, np.zeros(SEGMENT, dtype=np.uint8)

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "segment": pa.array([segment], pa.int32()),
            "repeated": pa.array([np.packbits(hits > 1, bitorder="little").tobytes()], pa.binary()),
        })

    for batch in batches:
        for at, hit, again in zip(*(batch[c].to_pylist() for c in ("segment", "hit", "again"))):
            if at != segment:
                if segment is not None:
                    yield finished()
                segment, hits = at, np.zeros(SEGMENT, dtype=np.uint8)
            for cells in (hit, again):
                own = np.frombuffer(cells, np.uint16)
                hits[own] = np.minimum(hits[own] + 1, 2)
    if segment is not None:
        yield finished()


def possibly_repeated(hashes: DataFrame, rows: int, max_filter_bits: int = MAX_FILTER_BITS):
    """First pass: a test, as a function of a hash column, that is true for every repeated hash.

    ``hashes`` has one bigint column ``hash``, with ``rows`` rows. The test is
    also true for a small share of hashes that occur once.
    """
    bits = min(max_filter_bits, max(SEGMENT, 1 << int(CELLS_PER_ROW * rows).bit_length()))
    parts = hashes.select("hash").mapInArrow(_part_filters(bits), "segment int, hit binary, again binary")
    merged = (
        parts.repartition("segment").sortWithinPartitions("segment")
        .mapInArrow(_merged_segments, "segment int, repeated binary")
    )
    bitmap = np.zeros(bits // 8, dtype=np.uint8)
    for row in merged.toLocalIterator():  # at most max_filter_bits / 8 bytes in all
        start = row.segment * (SEGMENT // 8)
        bitmap[start : start + SEGMENT // 8] = np.frombuffer(row.repeated, np.uint8)
    shared = hashes.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def test(hashes: pa.Array) -> pa.Array:
        cells = _cells(hashes.to_numpy(zero_copy_only=False), bits)
        found = (shared.value[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1
        return pa.array(found.all(axis=0))

    return test


def find_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document, copies included: which row of its group of equal texts stays.

    Columns: the id, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalized text.
    """
    digests = materialized(
        documents.select(
            F.col(id_column).alias("id"),
            F.unhex(F.sha2(normalized(F.col(text_column)), 256)).alias("digest"),
        ).select("id", "digest", F.xxhash64("digest").alias("hash"), F.monotonically_increasing_id().alias("row")),
        "exact_dedup",
    )
    repeated = possibly_repeated(digests, digests.count())(F.col("hash"))
    single = digests.where(~repeated).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    suspects = digests.where(repeated).select("id", "digest", "row")
    # Written, so that the join below has a small side of known size and can split a digest with very many rows.
    groups = materialized(
        suspects.groupBy("digest").agg(
            F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"), F.count("*").alias("group_size")
        ),
        "exact_dedup",
    )
    grouped = suspects.join(groups, "digest").select(
        "id", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "digest"
    )
    return single.unionAll(grouped).select(
        F.col("id").alias(id_column), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all columns, with one row of each group of equal texts: that with the smallest id."""
    rows = documents.select(
        F.struct("*").alias("document"), F.col(id_column).alias("id"), F.sha2(normalized(F.col(text_column)), 256).alias("digest")
    ).withColumn("hash", F.xxhash64("digest"))
    hashes = materialized(rows.select("hash"), "exact_dedup")
    repeated = possibly_repeated(hashes, hashes.count())(F.col("hash"))
    single = rows.where(~repeated).select("document")
    first = F.struct(F.col("id").isNull().alias("no_id"), "id")
    one_each = rows.where(repeated).groupBy("digest").agg(F.min_by("document", first).alias("document")).select("document")
    return single.unionAll(one_each).select("document.*")
