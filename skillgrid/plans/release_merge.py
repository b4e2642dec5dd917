"""Bring the warehouse forward release by release without rewriting what did not change.

Every table holds one row per key and is stored in parts by a hash of the key. Merging a
release writes new versions of only those parts that it brings newer rows for. A
manifest per release lists the folder of each part of all nine tables. Readers follow the last complete
manifest, so all tables move to a release at the moment its manifest is complete, and
earlier releases stay readable, also when a merge stops halfway.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillgrid.functions.cells import normalized_code, sql_code, sql_count, sql_number
from skillgrid.operators.model import rating_fact, task_dimension
from skillgrid.sources.sheets import Sheets
from skillgrid.sources.storage import path_exists
from skillgrid.spec import BY_DIMENSION, RATING_SHEETS, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES

MANIFEST = "table_name string, part int, folder string, added bigint, updated bigint, total_rows bigint"
PLACE = ("delivered_at", "file_id", "row_num")
KEYS: dict[str, tuple[str, ...]] = {d.name: (d.key,) for d in BY_DIMENSION.values()} | {
    r.fact: ("onet_soc_code", r.key, "scale_id") for r in RATING_SHEETS
}
_UNSTORED = ("fact_id", "file_id", "row_num")
TABLE_COLUMNS = {name: [f for f in WAREHOUSE_SCHEMAS[name].fields if f.name not in _UNSTORED] for name in WAREHOUSE_TABLES}
_PLACE_FIELDS = [T.StructField("delivered_at", T.TimestampType()), T.StructField("file_id", T.LongType()), T.StructField("row_num", T.LongType())]


def _typed_rows(sheets: Sheets, table: str, files: DataFrame) -> DataFrame:
    """Rows that ``files`` deliver for a table, with normalized codes and their place in delivery order."""
    source = next((r for r in RATING_SHEETS if r.fact == table), None)
    if source:
        rows = rating_fact(sheets[source.sheet], source.key, keep_source=True)
    elif table == "dim_tasks":
        rows = task_dimension(sheets.task_sheet, keep_source=True)
    else:
        rows = sheets[BY_DIMENSION[table].sheet].select("file_id", "row_num", *[f.name for f in TABLE_COLUMNS[table]])
    if "onet_soc_code" in rows.columns:
        rows = rows.withColumn("onet_soc_code", normalized_code("onet_soc_code"))
    for key in KEYS[table]:
        rows = rows.where(F.col(key) != "")
    return rows.join(files.select("file_id", "delivered_at"), "file_id")


def merged_rows(delivered: DataFrame, known: DataFrame | None, keys: tuple[str, ...]) -> DataFrame:
    """The last row of each key among ``delivered`` and ``known`` ones, and in ``before`` the content of the known one.

    Both have ``part``, the keys, the other columns as ``content``, and ``place``. Rows move to their part once, ready to be written there.
    """
    last = [F.max_by("content", "place").alias("content"), F.max("place").alias("place")]
    rows = delivered.groupBy("part", *keys).agg(*last).withColumn("stored", F.lit(False))
    if known is not None:
        rows = rows.unionByName(known.withColumn("stored", F.lit(True)))
    before = F.first(F.when(F.col("stored"), F.col("content")), ignorenulls=True).alias("before")
    return rows.repartition("part").groupBy("part", *keys).agg(*last, before)


def _merge_table(sheets: Sheets, table: str, files: DataFrame, stored: dict[int, str], folder: str, parts: int) -> DataFrame:
    """Write the parts of a table that get newer rows; the result has a manifest row for each of them."""
    spark, keys = files.sparkSession, KEYS[table]
    content = F.struct(*[f.name for f in TABLE_COLUMNS[table] if f.name not in keys]).alias("content")
    place, part = F.struct(*PLACE).alias("place"), F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int").alias("part")
    delivered = _typed_rows(sheets, table, files).select(part, *keys, content, place)
    touched = [r.part for r in delivered.select("part").distinct().collect()]  # at most ``parts``
    old, known = [stored[p] for p in touched if p in stored], None
    if old:
        known = spark.read.schema(T.StructType(TABLE_COLUMNS[table] + _PLACE_FIELDS)).parquet(*old).select(part, *keys, content, place)
    merged = merged_rows(delivered, known, keys)
    change = F.when(F.col("before").isNull(), "added").when(~F.col("before").eqNullSafe(F.col("content")), "updated")
    merged.select("part", *keys, "content.*", "place.*", change.alias("change")).write.partitionBy("part").mode("overwrite").parquet(folder)
    written = spark.read.schema("change string, part int").parquet(folder)
    return written.groupBy("part").agg(
        F.count_if(F.col("change") == "added").alias("added"), F.count_if(F.col("change") == "updated").alias("updated"),
        F.count("*").alias("total_rows"),
    ).select(F.lit(table).alias("table_name"), "part", F.concat(F.lit(f"{folder}/part="), "part").alias("folder"), "added", "updated", "total_rows")


def _manifest_path(target: str, release: str) -> str:
    return f"{target}/manifests/release={release}"


def merged_releases(spark: SparkSession, target: str, releases: list[str]) -> list[str]:
    """Those of ``releases`` whose manifest is complete, in order."""
    return [r for r in sorted(releases) if path_exists(spark, f"{_manifest_path(target, r)}/_SUCCESS")]


def read_release(spark: SparkSession, target: str, release: str, table: str) -> DataFrame:
    """A warehouse table as it was after a merged release."""
    manifest = spark.read.schema(MANIFEST).parquet(_manifest_path(target, release)).where(F.col("table_name") == table)
    folders = [r.folder for r in manifest.collect()]  # at most one per part
    schema = T.StructType(TABLE_COLUMNS[table])
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_releases(sheets: Sheets, files: DataFrame, target: str, parts: int = 16) -> DataFrame:
    """Merge every release in ``files`` that ``target`` lacks, in text order, and report what each one added and updated.

    ``parts`` is the number of parts per table and must stay the same for one target; choose it so that a part of the largest
    table is some hundred megabytes. Merging a release again changes nothing.
    """
    spark = files.sparkSession
    releases = sorted(r.release for r in files.select("release").distinct().collect())
    done = merged_releases(spark, target, releases)
    for release in releases:
        if release in done:
            continue
        earlier = [r for r in releases if r < release]
        manifest = spark.read.schema(MANIFEST).parquet(_manifest_path(target, earlier[-1])).collect() if earlier else []
        stored: dict[str, dict[int, str]] = {name: {} for name in WAREHOUSE_TABLES}
        for r in manifest:
            stored[r.table_name][r.part] = r.folder
        own = files.where(F.col("release") == release)

        def merge(table: str) -> list[tuple]:
            return _merge_table(sheets, table, own, stored[table], f"{target}/tables/{table}/{release}", parts).collect()

        with ThreadPoolExecutor(len(WAREHOUSE_TABLES)) as pool:
            entries = [tuple(r) for rows in pool.map(merge, WAREHOUSE_TABLES) for r in rows]
        rewritten = {e[:2] for e in entries}
        kept = [(r.table_name, r.part, r.folder, 0, 0, r.total_rows) for r in manifest if (r.table_name, r.part) not in rewritten]
        spark.createDataFrame(entries + kept, MANIFEST).coalesce(1).write.mode("overwrite").parquet(_manifest_path(target, release))
    listed = spark.createDataFrame([(r, t) for r in releases for t in WAREHOUSE_TABLES], "release string, table_name string")
    manifests = spark.read.schema(f"{MANIFEST}, release string").parquet(f"{target}/manifests")
    sums = manifests.groupBy("release", "table_name").agg(*[F.sum(c).alias(c) for c in ("added", "updated", "total_rows")])
    return listed.join(sums, ["release", "table_name"], "left").na.fill(0)


# --- reference SQL (DuckDB): the state after every release, worked out from all rows ---------


def _versions_sql(table: str, sheet: str, keys: str, columns: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, release, (delivered_at, file_id, row_num) AS place, CAST(({keys}) AS VARCHAR) AS k, "
        f"CAST(({columns}) AS VARCHAR) AS content FROM {sheet} JOIN workbook_files USING (file_id) WHERE "
        + " AND ".join(f"{key} <> ''" for key in keys.split("; "))
    ).replace("; ", ", ")


_CODE = sql_code("onet_soc_code")
_MEASURES = f"{sql_number('data_value')}, {sql_count('n')}, {sql_number('standard_error')}, date, domain_source"

CHANGES_PER_RELEASE_SQL = "WITH v AS (" + " UNION ALL ".join([
    _versions_sql("dim_occupations", "occupation_sheet", _CODE, "title, description"),
    _versions_sql("dim_tasks", "task_sheet", "task_id", f"task, task_type, {sql_count('incumbents_responding')}"),
    *[_versions_sql(table, sheet, "element_id", "element_name, 0") for table, sheet in (
        ("dim_skills", "skill_sheet"), ("dim_knowledge", "knowledge_sheet"), ("dim_abilities", "ability_sheet"))],
    *[_versions_sql(table, sheet, f"{_CODE}; {key}; scale_id", _MEASURES) for table, sheet, key in (
        ("fact_skills", "skill_sheet", "element_id"), ("fact_knowledge", "knowledge_sheet", "element_id"),
        ("fact_abilities", "ability_sheet", "element_id"), ("fact_task_ratings", "task_rating_sheet", "task_id"))],
]) + """),
releases AS (SELECT DISTINCT release FROM workbook_files),
state AS (SELECT r.release, table_name, k, arg_max(content, place) AS content FROM releases r JOIN v ON v.release <= r.release GROUP BY ALL),
steps AS (SELECT *, row_number() OVER w AS nth, lag(content) OVER w AS before FROM state WINDOW w AS (PARTITION BY table_name, k ORDER BY release))
SELECT release, table_name, count(*) FILTER (WHERE nth = 1) AS added, count(*) FILTER (WHERE nth > 1 AND content <> before) AS updated,
       count(k) AS total_rows
FROM (SELECT release, unnest(['dim_occupations', 'dim_skills', 'dim_knowledge', 'dim_abilities', 'dim_tasks', 'fact_skills', 'fact_knowledge',
                              'fact_abilities', 'fact_task_ratings']) AS table_name FROM releases)
LEFT JOIN steps USING (release, table_name) GROUP BY 1, 2"""
