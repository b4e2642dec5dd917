"""Pack tokenized documents into training sequences of a fixed token length, by best fit over a length histogram.

Each document is its token ids and one end token. Only documents longer than a
sequence are cut, into pieces of full length and a last one that may be
shorter. The pieces are then packed longest first, each into the open sequence
that it fills best. That choice depends on lengths only, so it is planned on the number
of pieces per length, which stays small at any corpus size: pieces of one
length are placed in whole runs of sequences at once. Every piece has a rank
among those of its length, and takes the planned slot of that rank.

A null text is an empty one and becomes a piece of just the end token.
Repeated rows are packed as often as they occur; an empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.functions.shipping import ship_with_tasks
from skillgrid.sources.storage import materialized
from skillgrid.llm.tokens import token_encoder

ship_with_tasks(__name__)

ROWS_AT_ONCE = 1000  # documents whose ids a task holds at a time
PLAN_SCHEMA = "length int, first_rank bigint, sequences bigint, layers int, first_sequence bigint, first_offset int"


def pieces(
    documents: DataFrame, tokenizer_file: str, sequence_length: int, end_token: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The tokenized pieces of all documents, with their place among the pieces of equal length in the same task.

    Columns: ``id``, ``piece`` (from 0), ``start`` (tokens of the document before it), ``length``, ``task``, ``nth``,
    and ``ids``, which holds the token ids as unsigned little-endian 32-bit numbers.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = token_encoder(definition), TaskContext.get().partitionId()
        seen = np.zeros(sequence_length + 1, dtype=np.int64)
        for batch in (whole.slice(i, ROWS_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, ROWS_AT_ONCE)):
            texts = [np.append(encode([text.as_py()])[0], np.uint32(end_token)) for text in batch["text"]]
            sizes = np.array([*map(len, texts)])
            counts = -(-sizes // sequence_length)
            owner = np.repeat(np.arange(len(texts)), counts)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * sequence_length
            length = np.minimum(sizes[owner] - start, sequence_length)
            order = np.argsort(length, kind="stable")
            nth = np.empty(len(owner), dtype=np.int64)
            nth[order] = np.arange(len(owner)) - np.searchsorted(length[order], length[order]) + seen[length[order]]
            seen += np.bincount(length, minlength=sequence_length + 1)
            ends = np.append(0, np.cumsum(length) * 4).astype(np.int32)
            ids = pa.Array.from_buffers(
                pa.binary(), len(owner), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(texts).astype("<u4"))]
            )
            columns = [piece.astype(np.int32), start, length.astype(np.int32), np.full(len(owner), task, dtype=np.int32), nth]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(owner)), *map(pa.array, columns), ids], ["id", "piece", "start", "length", "task", "nth", "ids"]
            )

    return rows.mapInArrow(cut, f"id {id_type}, piece int, start bigint, length int, task int, nth bigint, ids binary")


def packing_plan(counts: dict[int, int], sequence_length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for ``counts[length]`` pieces of each length, best fit in descending length.

    Each row gives slots to the next ``sequences * layers`` ranks of one length: rank
    ``first_rank + i`` goes to sequence ``first_sequence + i % sequences`` at offset
    ``first_offset + length * (i // sequences)``. Filling a run of sequences at least halves the
    space left in it, so the number of rows depends on the sequence length and not on the counts.
    """
    plan: list[tuple[int, int, int, int, int, int]] = []
    open_runs: list[list[tuple[int, int]]] = [[] for _ in range(sequence_length + 1)]  # by space left: first sequence, number
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            space = next((s for s in range(length, sequence_length + 1) if open_runs[s]), None)
            if space is None:
                space, fits = sequence_length, sequence_length // length
                first, number = opened, -(-left // fits)
                opened += number
            else:
                first, number = open_runs[space].pop()
                fits = space // length
            layers = min(fits, left)
            used = min(number, left // layers)
            plan.append((length, rank, used, layers, first, sequence_length - space))
            open_runs[space - layers * length].append((first, used))
            if used < number:
                open_runs[space].append((first + used, number - used))
            rank, left = rank + used * layers, left - used * layers
    return plan


def pack(
    documents: DataFrame, tokenizer_file: str, sequence_length: int = 2048, end_token: int = 0,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per piece with its ``sequence_id`` and ``offset`` there; sequences have no gaps.

    The other columns are the document's id, ``piece``, ``start``, ``length`` and the token ``ids`` as
    unsigned little-endian 32-bit numbers.
    """
    cut = materialized(pieces(documents, tokenizer_file, sequence_length, end_token, id_column, text_column), "packing")
    by_task = cut.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Written first, so that Spark knows how small the ranks are and does not move the token ids to join them.
    ranks = materialized(by_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "packing")
    counts = {r.length: r.n for r in ranks.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # a row per length
    plan = documents.sparkSession.createDataFrame(packing_plan(counts, sequence_length), PLAN_SCHEMA)
    ranked = cut.join(ranks.drop("n"), ["task", "length"]).withColumn("i", F.col("before") + F.col("nth"))
    placed = ranked.join(
        F.broadcast(plan.withColumnRenamed("length", "slot_length")),
        (F.col("length") == F.col("slot_length")) & (F.col("i") >= F.col("first_rank"))
        & (F.col("i") < F.col("first_rank") + F.col("sequences") * F.col("layers")),
    )
    i = F.col("i") - F.col("first_rank")
    return placed.select(
        F.col("id").alias(id_column), "piece", "start", F.col("length").cast("bigint").alias("length"),
        (F.col("first_sequence") + i % F.col("sequences")).alias("sequence_id"),
        (F.col("first_offset") + F.col("length") * F.floor(i / F.col("sequences"))).cast("bigint").alias("offset"),
        "ids",
    )

