"""Jobs that write: full refresh, incremental file loads, partitioned facts,
quarantine, deduplicated facts and the nested occupation export.

All output goes under a folder the caller names (normally inside the
cluster's shared folder, see :func:`skillgrid.sources.storage.run_dir`).
"""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.functions.cells import sql_number
from skillgrid.operators.model import (
    element_dimension, numbered_fact, occupation_dimension, rating_fact, task_dimension, warehouse_frames,
)
from skillgrid.operators.profiles import occupation_profiles
from skillgrid.operators.repair import with_quarantine_reason
from skillgrid.plans.catalog import publish_tables
from skillgrid.sources.sheets import Sheets
from skillgrid.sources.storage import materialized, path_exists
from skillgrid.spec import DIMENSIONS, KIND_TO_SHEET, RATING_SHEETS, WAREHOUSE_TABLES, BY_SHEET

FACTS = {r.fact: r for r in RATING_SHEETS}
# Rows that a task compares with each other when repeats are dropped.
ROWS_PER_TASK = 250_000
# Up to this many parts Spark writes a shuffle row by row; for more, a task first gathers and sorts all that it read.
UNSORTED_PARTS = 200


def _write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet and return the rows written, counted from the
    written files (row counts come from the Parquet footers)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def _conflicting_keys(df: DataFrame, key: str) -> int:
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .count()
    )


class KeyConflictError(ValueError):
    """A dimension key occurs on more than one dimension row."""


def refresh_warehouse(
    sheets: Sheets, root: str, database: str = "skillgrid", strict: bool = False, parallelism: int = 9
) -> DataFrame:
    """Full reload of the nine warehouse tables, replacing them only if every
    dimension key is unique.

    All nine tables are staged under a fresh folder first (facts numbered
    1..N in source order), dimension keys are checked on the staged data, and
    only then are the catalog tables of ``database`` pointed at the new
    folder. A conflict leaves the previous tables untouched (and raises
    :class:`KeyConflictError` when ``strict``).
    """
    spark = sheets.spark
    stage = f"{root.rstrip('/')}/staged-{uuid.uuid4().hex}"
    frames = warehouse_frames(sheets)

    def stage_table(name: str) -> int:
        fact = FACTS.get(name)
        df = numbered_fact(sheets[fact.sheet], fact.key) if fact else frames[name]
        return _write_counted(df, f"{stage}/{name}")

    def conflicts_of(dim) -> int:
        return _conflicting_keys(spark.read.parquet(f"{stage}/{dim.name}"), dim.key)

    # The nine tables are independent: their jobs are submitted concurrently.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        staged_rows = dict(zip(WAREHOUSE_TABLES, pool.map(stage_table, WAREHOUSE_TABLES)))
        conflicts = dict(zip([d.name for d in DIMENSIONS], pool.map(conflicts_of, DIMENSIONS)))
    loaded = not any(conflicts.values())
    if strict and not loaded:
        raise KeyConflictError(f"conflicting dimension keys: { {k: v for k, v in conflicts.items() if v} }")
    if loaded:
        publish_tables(spark, database, stage)
    rows = [(n, staged_rows[n], conflicts.get(n, 0), loaded) for n in WAREHOUSE_TABLES]
    return spark.createDataFrame(
        rows, "table_name string, staged_rows bigint, conflicting_keys bigint, loaded boolean"
    )


MANIFEST_SCHEMA = "file_id bigint, sheet_kind string, rows_loaded bigint, status string, load string"


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """The record of files loaded into ``target``, with the load that each came with."""
    if not path_exists(spark, f"{target}/_manifest"):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{target}/_manifest")


def loaded_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Rows of one warehouse table in ``target``, without those of a load that stopped before it was recorded."""
    recorded = loaded_files(spark, target).select("load").distinct()
    return spark.read.parquet(f"{target}/{table}").join(recorded, "load", "left_semi").drop("load")


def load_new_files(
    sheets: Sheets, target: str, files_per_batch: int | None = None, max_batches: int | None = None
) -> DataFrame:
    """Append only files not loaded before to the warehouse tables, recording each file's outcome.

    Every load appends one part to each table it has rows for and then records its files
    (``loaded`` or ``empty``). Parts count only once they are recorded, see :func:`loaded_table`: files of a load
    that stopped half-way are simply loaded again, so none is ever loaded twice.
    ``max_batches`` stops early; calling again resumes.
    """
    spark = sheets.spark
    files = sheets.workbook_files.select("file_id", "sheet_kind", "delivered_at")
    loads = 0
    while max_batches is None or loads < max_batches:
        pending = files.join(loaded_files(spark, target), "file_id", "left_anti")
        if files_per_batch:
            pending = pending.orderBy("delivered_at", "file_id").limit(files_per_batch)
        batch = materialized(pending, "incremental")
        if batch.isEmpty():
            break
        _load_files(sheets, batch, target)
        loads += 1
    return loaded_files(spark, target).drop("load")


def _load_files(sheets: Sheets, batch: DataFrame, target: str) -> None:
    """Append the rows of the files in ``batch`` to their dimensions and facts, then record the files."""
    spark, load = sheets.spark, f"load-{uuid.uuid4().hex}"

    def append(rows: DataFrame, table: str) -> DataFrame:
        path = f"{target}/{table}/load={load}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    counts = spark.createDataFrame([], "file_id bigint, n bigint")
    for kind in [r.sheet_kind for r in batch.select("sheet_kind").distinct().collect()]:
        sheet = KIND_TO_SHEET[kind]
        rows = sheets[sheet].join(batch.where(F.col("sheet_kind") == kind), "file_id", "left_semi")
        if sheet in BY_SHEET:
            rating = BY_SHEET[sheet]
            written = append(rating_fact(rows, rating.key, keep_source=True), rating.fact)
            if rating.domain:
                elements = element_dimension(rows)
                if path_exists(spark, f"{target}/{rating.dimension}"):
                    known = loaded_table(spark, target, rating.dimension)
                    same = [elements[c].eqNullSafe(known[c]) for c in elements.columns]
                    elements = elements.join(known, same, "left_anti")
                append(elements, rating.dimension)
        elif sheet == "task_sheet":
            written = append(task_dimension(rows, keep_source=True), "dim_tasks")
        else:
            written = append(occupation_dimension(rows, keep_source=True), "dim_occupations")
        counts = counts.unionAll(written.groupBy("file_id").agg(F.count("*").alias("n")))
    n = F.coalesce("n", F.lit(0).cast("bigint"))
    batch.join(counts, "file_id", "left").select(
        "file_id", "sheet_kind", n.alias("rows_loaded"), F.when(n > 0, "loaded").otherwise("empty").alias("status"),
        F.lit(load).alias("load"),
    ).write.mode("append").parquet(f"{target}/_manifest")


def write_partitioned_facts(sheets: Sheets, target: str) -> DataFrame:
    """Write the four typed facts partitioned by scale_id, replacing only the
    partitions present in the input, and report rows per partition."""
    spark = sheets.spark
    parts = []
    for r in RATING_SHEETS:
        fact = rating_fact(sheets[r.sheet], r.key, keep_source=True)
        path = f"{target}/{r.fact}"
        (
            fact.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("scale_id")
            .parquet(path)
        )
        present = fact.select(F.col("scale_id").alias("_present")).distinct()
        written = spark.read.parquet(path)
        written = written.join(present, written["scale_id"].eqNullSafe(present["_present"]), "left_semi")
        parts.append(
            written.groupBy("scale_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(r.fact).alias("table_name"), "scale_id", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_task_ratings(task_ratings: DataFrame, target: str) -> DataFrame:
    """Split task rating rows into loadable facts (written to ``{target}/fact_task_ratings``) and
    quarantined rows with their reason (``{target}/quarantined``); returns the latter."""
    tagged = with_quarantine_reason(task_ratings)
    loadable = rating_fact(tagged.where("reason is null"), "task_id", keep_source=True)
    loadable.write.mode("overwrite").parquet(f"{target}/fact_task_ratings")
    bad = tagged.where("reason is not null").select("file_id", "row_num", "reason")
    bad.write.mode("overwrite").parquet(f"{target}/quarantined")
    return task_ratings.sparkSession.read.schema(bad.schema).parquet(f"{target}/quarantined")


def distinct_rows(df: DataFrame) -> tuple[int, DataFrame]:
    """The number of rows of ``df``, and its rows without exact repeats.

    Rows are dealt out before any are compared, so a task's memory follows its part of them and not the size of the files' splits.
    All copies of a row meet in one task; if they are very many, they are collapsed where they are read.
    """
    row_hash = F.xxhash64(*df.columns)
    found = df.select(row_hash.alias("h")).agg(F.count(F.lit(1)).alias("rows"), F.expr("approx_top_k(h, 100, 1000)").alias("top")).first()
    spread = max(1, min(UNSORTED_PARTS, math.ceil(found.rows / ROWS_PER_TASK)))
    frequent = [r.item for r in found.top or [] if r["count"] > ROWS_PER_TASK / 10]
    if not frequent:
        return found.rows, df.repartition(spread, *df.columns).dropDuplicates()
    often = row_hash.isin(frequent)
    rest = df.where(~often).repartition(spread, *df.columns).dropDuplicates()
    return found.rows, rest.unionAll(df.where(often).dropDuplicates())


def deduplicate_ratings(sheets: Sheets, target: str, parallelism: int = 4) -> DataFrame:
    """Drop exact repeated rows from each rating sheet, write the result as the
    typed fact table, and report rows before and after (see :func:`distinct_rows`);
    the four sheets are processed concurrently."""
    spark = sheets.spark

    def dedup(r) -> tuple:
        total, kept = distinct_rows(sheets[r.sheet])
        written = _write_counted(rating_fact(kept, r.key, keep_source=True), f"{target}/{r.fact}")
        return (r.sheet, total, written, total - written)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(dedup, RATING_SHEETS))
    return spark.createDataFrame(rows, "table_name string, rows bigint, distinct_rows bigint, removed bigint")


PROFILE_SCHEMA = (
    "onet_soc_code string, title string, "
    "elements array<struct<domain:string,element_id:string,importance:double>>"
)


def export_occupation_profiles(sheets: Sheets, target: str) -> DataFrame:
    """Write one JSON record per occupation (its element importances) and
    return the exported records as read back from the JSON files."""
    occupation_profiles(sheets).write.mode("overwrite").json(target)
    return sheets.spark.read.schema(PROFILE_SCHEMA).json(target)


def table_preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest (file_id, row_num), plus the table's row count."""
    total = df.count()
    return (
        df.orderBy("file_id", "row_num")
        .limit(n)
        .withColumn("total_rows", F.lit(total).cast("bigint"))
    )


# How task ratings are distributed over their scales.
DEFAULT_WAREHOUSE_SQL = """
SELECT scale_id, count(*) AS ratings, count(DISTINCT task_id) AS tasks, min(data_value) AS lowest, max(data_value) AS highest
FROM fact_task_ratings GROUP BY scale_id"""


def register_warehouse(sheets: Sheets, numbered: bool = False) -> list[str]:
    """Register the nine warehouse tables as temporary views by name.

    With ``numbered``, facts carry their ``fact_id``; numbering a fact shuffles it, so it is left out otherwise.
    """
    frames = warehouse_frames(sheets)
    for name, df in frames.items():
        if numbered and name in FACTS:
            df = numbered_fact(sheets[FACTS[name].sheet], FACTS[name].key)
        df.createOrReplaceTempView(name)
    return list(frames)


def warehouse_sql(sheets: Sheets, text: str = DEFAULT_WAREHOUSE_SQL) -> DataFrame:
    """Run ad hoc SQL over the warehouse tables by name."""
    register_warehouse(sheets, numbered="fact_id" in text.lower())
    return sheets.spark.sql(text)


# --- reference SQL (DuckDB) stating the same results, used by the tests ------

_V = sql_number("data_value")

TASK_RATINGS_BY_SCALE_SQL = f"""
SELECT scale_id, count(*) AS ratings, count(DISTINCT task_id) AS tasks, min({_V}) AS lowest, max({_V}) AS highest
FROM task_rating_sheet GROUP BY scale_id"""

SKILL_SHEET_PREVIEW_SQL = """
SELECT *, (SELECT count(*) FROM skill_sheet) AS total_rows FROM skill_sheet
ORDER BY file_id, row_num LIMIT 5"""

_FACT_SHEETS = (
    ("fact_skills", "skill_sheet"), ("fact_knowledge", "knowledge_sheet"),
    ("fact_abilities", "ability_sheet"), ("fact_task_ratings", "task_rating_sheet"),
)

ROWS_PER_SCALE_PARTITION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{fact}' AS table_name, scale_id, count(*) AS rows FROM {sheet} GROUP BY scale_id"
    for fact, sheet in _FACT_SHEETS
)

LOADED_FILES_SQL = """
WITH c AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{kind}' AS kind, file_id, count(*) AS rows FROM {sheet} GROUP BY file_id"
    for kind, sheet in (
        ("Occupation Data", "occupation_sheet"), ("Task Statements", "task_sheet"), ("Skills", "skill_sheet"),
        ("Knowledge", "knowledge_sheet"), ("Abilities", "ability_sheet"), ("Task Ratings", "task_rating_sheet"),
    )
) + """)
SELECT f.file_id, f.sheet_kind, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows_loaded,
       CASE WHEN coalesce(c.rows, 0) > 0 THEN 'loaded' ELSE 'empty' END AS status
FROM workbook_files f LEFT JOIN c ON f.file_id = c.file_id AND f.sheet_kind = c.kind"""

STAGED_WAREHOUSE_SQL = """
WITH dim_skills AS (SELECT DISTINCT element_id, element_name FROM skill_sheet),
dim_knowledge AS (SELECT DISTINCT element_id, element_name FROM knowledge_sheet),
dim_abilities AS (SELECT DISTINCT element_id, element_name FROM ability_sheet),
t AS (""" + "\nUNION ALL\n".join(
    [
        f"""SELECT {i} AS ord, '{name}' AS table_name, (SELECT count(*) FROM {src}) AS staged_rows,
  (SELECT count(*) FROM (SELECT {key} FROM {src} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))
    AS conflicting_keys"""
        for i, (name, src, key) in enumerate(
            (
                ("dim_occupations", "occupation_sheet", "onet_soc_code"),
                ("dim_skills", "dim_skills", "element_id"),
                ("dim_knowledge", "dim_knowledge", "element_id"),
                ("dim_abilities", "dim_abilities", "element_id"),
                ("dim_tasks", "task_sheet", "task_id"),
            )
        )
    ]
    + [
        f"SELECT {5 + i} AS ord, '{fact}', (SELECT count(*) FROM {sheet}), 0"
        for i, (fact, sheet) in enumerate(_FACT_SHEETS)
    ]
) + """)
SELECT table_name, staged_rows, CAST(conflicting_keys AS BIGINT) AS conflicting_keys,
       (SELECT sum(conflicting_keys) FROM t) = 0 AS loaded
FROM t"""
