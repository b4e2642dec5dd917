"""Uniformly random order over shards of exact size, by a hypergeometric communication matrix.

A uniform shuffle decides at once how many rows each partition sends to
each shard: those counts follow a multivariate hypergeometric law. Every partition first
permutes its rows. The matrix of counts is then drawn, each partition deals its rows
out by its counts, the rows move once, and every shard permutes what it got.
The outcome is a uniformly random order of all rows in which shard sizes are
exact: they differ by one row at most.

Shards are permuted in blocks of about ``BLOCK_ROWS`` rows, so no task sorts a whole
shard. The matrix has one row per partition of the table and one column per shard.
Nulls, equal draws and repeated rows do not matter: rows are told apart by partition
and place, which are written down before they are used. Columns named ``shard`` or ``slot`` are
replaced. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.sources.storage import materialized

BLOCK_ROWS = 1 << 18
SAMPLER_LIMIT = 1_000_000_000  # numpy draws from fewer items than this
PLACE_BITS = 33  # of Spark's row ids, below the number of the partition


def _draw(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` items, picked from ``good`` and ``bad`` ones, are good.

    Above numpy's limit the law is summed up outwards from its likeliest value, where neighbours have simple ratios.
    """
    if good + bad < SAMPLER_LIMIT:
        return int(rng.hypergeometric(good, bad, taken)) if taken else 0
    total = good + bad
    least, most = max(0, taken - bad), min(taken, good)
    middle = min(max((taken + 1) * (good + 1) // (total + 2), least), most)
    spread = (taken * (good / total) * (bad / total) * ((total - taken) / (total - 1))) ** 0.5
    reach = int(12 * spread) + 50
    up, down = (np.arange(n, dtype=float) for n in (min(reach, most - middle), min(reach, middle - least)))
    k = middle + up
    above = np.cumprod((good - k) * (taken - k) / ((k + 1) * (bad - taken + k + 1)))
    k = middle - down
    below = np.cumprod(k * (bad - taken + k) / ((good - k + 1) * (taken - k + 1)))
    weights = np.cumsum(np.concatenate([below[::-1], [1.0], above]))
    return middle - len(below) + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def draw_matrix(sources: list[int], targets: list[int], seed: int) -> np.ndarray:
    """Counts of rows from each source to each target, as a uniform shuffle would give."""
    rng, left = np.random.default_rng(seed), np.array(targets, dtype=np.int64)
    matrix = np.zeros((len(sources), len(targets)), dtype=np.int64)
    for row, size in enumerate(sources):
        total = int(left.sum())
        if total < SAMPLER_LIMIT:
            matrix[row] = rng.multivariate_hypergeometric(left, size, method="marginals")
        else:
            for column, room in enumerate(left.tolist()):
                matrix[row, column] = _draw(rng, room, total - room, size)
                size, total = size - int(matrix[row, column]), total - room
        left -= matrix[row]
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """All rows with all columns, plus ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard)."""
    # Spark adds the partition's number to a seed, so the seeds of two draws must lie further apart than that.
    first, second = (F.rand((2 * seed + i) << 32) for i in (0, 1))
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    row_id = F.monotonically_increasing_id()
    permuted = materialized(
        rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), first.alias("first_draw"), second.alias("draw"))
        .sortWithinPartitions("first_draw")
        .select("row", "draw", F.shiftright(row_id, PLACE_BITS).cast("int").alias("source"), row_id.bitwiseAND((1 << PLACE_BITS) - 1).alias("place")),
        "sharding",
    )
    sizes = sorted((r["source"], r["count"]) for r in permuted.groupBy("source").count().collect())  # a row per partition
    total = sum(n for _, n in sizes)
    matrix = draw_matrix([n for _, n in sizes], [total // shards + (i < total % shards) for i in range(shards)], seed)
    deal = rows.sparkSession.createDataFrame(
        [(source, ends) for (source, _), ends in zip(sizes, matrix.cumsum(axis=1).tolist())], "source int, ends array<bigint>"
    )
    blocks = max(1, -(-total // shards // BLOCK_ROWS))
    dealt = permuted.join(deal, "source").withColumns({
        "shard": F.size(F.filter("ends", lambda end: end <= F.col("place"))), "block": F.floor(F.col("draw") * blocks),
    }).drop("ends")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("draw", "source", "place")) - 1
    return (
        dealt.withColumn("within", within).join(starts, ["shard", "block"])
        .select("row", "shard", (F.col("start") + F.col("within")).alias("slot")).select("row.*", "shard", "slot")
    )
