"""Withdraw a faulty release from the current ratings as if it had never been delivered.

The current ratings, one row per key, are stored in a folder for each release that
delivered them. Withdrawing a release hides its folder and adds a folder with the rows that the
release had replaced, so ratings of other releases are neither read nor written again. A withdrawal
counts once the folder is complete and listed; until then, readers see the former state. Releases can be
withdrawn one after another: what one withdrawal restores is hidden in turn when its own release is withdrawn.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.functions.cells import normalized_code, numeric_value, sql_code, sql_number
from skillgrid.sources.sheets import Sheets
from skillgrid.sources.storage import path_exists
from skillgrid.spec import RATING_SHEETS

KEY = ("table_name", "onet_soc_code", "item_id", "scale_id")
STORED = (
    "table_name string, onet_soc_code string, item_id string, scale_id string, value double, "
    "file_id bigint, row_num bigint, delivered_at timestamp, release string"
)
FOLDERS = "withdrawn string, folder string"


def _last_ratings(sheets: Sheets, files: DataFrame) -> DataFrame:
    """The last row of every key among ``files``, in order of delivery."""
    rows = reduce(DataFrame.unionAll, [
        sheets[r.sheet].select(
            F.lit(r.sheet).alias("table_name"), normalized_code("onet_soc_code").alias("onet_soc_code"), F.col(r.key).alias("item_id"),
            "scale_id", numeric_value("data_value").alias("value"), "file_id", "row_num",
        )
        for r in RATING_SHEETS
    ]).where("onet_soc_code <> '' and item_id is not null and scale_id is not null")
    placed = rows.join(files.select("file_id", "delivered_at", "release"), "file_id")
    last = F.max_by(
        F.struct("value", "file_id", "row_num", "delivered_at", "release"), F.struct("delivered_at", "file_id", "row_num")
    )
    return placed.groupBy(*KEY).agg(last.alias("last")).select(*KEY, "last.*")


def _listed(spark: SparkSession, target: str) -> dict[str | None, str]:
    """The complete folders of ``target`` by the release withdrawn with them; that of the first state under None."""
    if not path_exists(spark, f"{target}/folders"):
        return {}
    return {r.withdrawn: r.folder for r in spark.read.schema(FOLDERS).parquet(f"{target}/folders").collect()}  # one per withdrawal


def _store(ratings: DataFrame, target: str, withdrawn: str | None) -> str:
    """Write ratings to a folder of their own, then list it."""
    folder = f"{target}/ratings/{uuid.uuid4().hex}"
    ratings.write.partitionBy("release").parquet(folder)
    listing = ratings.sparkSession.createDataFrame([(withdrawn, folder)], FOLDERS)
    listing.coalesce(1).write.mode("append").parquet(f"{target}/folders")
    return folder


def _stored(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """Every row in these folders, hidden ones included."""
    return reduce(DataFrame.unionAll, [spark.read.schema(STORED).parquet(folder) for folder in folders])


def _delivered_by(releases: Iterable[str | None]) -> Column:
    return F.coalesce(F.col("release").isin([r for r in releases if r is not None]), F.lit(False))


def current_ratings(spark: SparkSession, target: str) -> DataFrame:
    """The ratings in force in ``target``, one row per key."""
    folders = _listed(spark, target)
    return _stored(spark, folders.values()).where(~_delivered_by(folders))


def withdraw_release(sheets: Sheets, files: DataFrame, release: str, target: str) -> DataFrame:
    """Take ``release`` out of the ratings stored in ``target`` and report every key whose value it had delivered.

    The first call stores the current ratings of all ``files``. A key gets back the value of its last row that no
    withdrawn release delivered (``restored``), or is ``removed`` if there is none. Withdrawing a release again changes
    nothing and gives the same report; an unknown release has no rows in it.
    """
    spark = files.sparkSession
    folders = _listed(spark, target) or {None: _store(_last_ratings(sheets, files), target, None)}
    # A key has at most one stored row of a release, since the row stays in force until that release is withdrawn.
    faulty = _stored(spark, folders.values()).where(F.col("release") == release)
    if release not in folders:
        left = files.where(~_delivered_by([*folders, release]))
        replaced = _last_ratings(sheets, left).join(faulty.select(*KEY), list(KEY), "left_semi")
        folders[release] = _store(replaced, target, release)
    restored = _stored(spark, [folders[release]])
    return (
        faulty.select(*KEY, F.col("value").alias("withdrawn_value"))
        .join(restored.select(*KEY, F.col("value").alias("restored_value"), F.lit("restored").alias("status")), list(KEY), "left")
        .na.fill("removed", ["status"])
    )


# --- reference SQL (DuckDB) stating the same result, used by the tests ---------

REPLACED_BY_FAULTY_RELEASE_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{r.sheet}' AS table_name, {sql_code('onet_soc_code')} AS onet_soc_code, {r.key} AS item_id, scale_id, "
    f"struct_pack(v := {sql_number('data_value')}, faulty := release = 'r25.2') AS rating, (delivered_at, file_id, row_num) AS place "
    f"FROM {r.sheet} JOIN workbook_files USING (file_id)"
    for r in RATING_SHEETS
) + """)
SELECT table_name, onet_soc_code, item_id, scale_id, arg_max(rating, place).v AS withdrawn_value,
       (arg_max(rating, place) FILTER (WHERE NOT rating.faulty)).v AS restored_value,
       CASE WHEN bool_and(rating.faulty) THEN 'removed' ELSE 'restored' END AS status
FROM v WHERE onet_soc_code <> '' AND item_id IS NOT NULL AND scale_id IS NOT NULL
GROUP BY ALL HAVING arg_max(rating, place).faulty"""
