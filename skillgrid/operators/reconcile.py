"""Compare two copies of a table and name every row that was lost, doubled or changed.

Rows are summed up in ranges of their source position, as a count and sums of row
hashes in which order plays no part. One side counts up and the other down, so a range
that agrees sums to zero. Only rows of the other ranges are then compared, column by column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.sources.storage import materialized

RANGE_ROWS = 32  # positions per range; all rows of a range with a difference move
FEW_RANGES = 1_000_000  # so many ranges are sent to every task, so that rows of other ranges stay where they are


def differing_rows(delivered: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row per (file_id, row_num) whose rows differ, with how many each side has and what became of them.

    Both tables have the same columns. Nulls are equal, and repeated rows count each time.
    """
    columns = delivered.columns
    block = F.floor(F.col("row_num") / RANGE_ROWS).alias("block")
    # A null is hashed as such, so that it can't stand for a value of a neighbouring column.
    row_hash = F.xxhash64(*[x for c in columns for x in (F.col(c), F.col(c).isNull())])
    sides = [delivered.select(*columns, F.lit(1).alias("sign")), loaded.select(*columns, F.lit(-1).alias("sign"))]
    both = reduce(DataFrame.unionAll, sides)
    # The halves of a hash are summed apart, since sums of whole hashes would overflow.
    halves = [F.shiftright("hash", 32), F.col("hash").bitwiseAND((1 << 32) - 1)]
    sums = both.select("file_id", block, "sign", row_hash.alias("hash")).groupBy("file_id", "block").agg(
        F.sum("sign").alias("rows"), *[F.sum(half * F.col("sign")).alias(f"half{i}") for i, half in enumerate(halves)]
    )
    differing = materialized(sums.where("rows != 0 or half0 != 0 or half1 != 0").select("file_id", "block"), "reconcile")
    if differing.count() <= FEW_RANGES:
        differing = F.broadcast(differing)
    suspects = both.withColumn("block", block).join(differing, ["file_id", "block"], "left_semi")
    per_content = suspects.groupBy(*columns).agg(F.count_if(F.col("sign") > 0).alias("delivered"), F.count_if(F.col("sign") < 0).alias("loaded"))
    rows = per_content.groupBy("file_id", "row_num").agg(
        F.sum("delivered").alias("delivered_rows"), F.sum("loaded").alias("loaded_rows"),
        F.max(F.col("delivered") != F.col("loaded")).alias("differs"),
    ).where("differs")
    status = F.when(F.col("loaded_rows") < F.col("delivered_rows"), "lost").when(F.col("loaded_rows") > F.col("delivered_rows"), "doubled")
    return rows.select("file_id", "row_num", "delivered_rows", "loaded_rows", status.otherwise("changed").alias("status"))


def reconcile(delivered: dict[str, DataFrame], loaded: dict[str, DataFrame]) -> DataFrame:
    """Differing rows of several tables, by name."""
    found = [differing_rows(rows, loaded[name]).select(F.lit(name).alias("table_name"), "*") for name, rows in delivered.items()]
    return reduce(DataFrame.unionAll, found)
