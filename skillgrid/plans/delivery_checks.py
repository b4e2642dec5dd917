"""Keep the quality figures of the warehouse current after every delivered file, reading each file's rows once.

A kept folder holds two things between deliveries: the running figures of every
table after each file, and which keys each table has held so far. New files add to
both. Counts, extremes and sums add up; a key can only start or stop being
bad at the file that brings it, or the key it refers to, so only keys of the new files are looked up again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillgrid.functions.cells import numeric_value, sql_number
from skillgrid.sources.sheets import Sheets
from skillgrid.sources.storage import path_exists
from skillgrid.spec import DATA_SHEETS, DIMENSIONS, RATING_SHEETS, WAREHOUSE_TABLES

FIGURES = "batch int, delivered_at timestamp, file_id bigint, table_name string, rows bigint, nulls bigint, total double, smallest double, largest double, bad bigint"
KEYS = "batch int, table_name string, key string, name string, times bigint"
# Stands for the time before the files of a batch.
EARLIER = "struct(timestamp '0001-01-01 00:00:00' as delivered_at, bigint(-1) as file_id)"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _delivered_keys(sheets: dict[str, DataFrame], files: DataFrame) -> DataFrame:
    """Every key that the files bring to each table, with the file and how many rows hold it."""
    place = F.struct("delivered_at", "file_id").alias("at")
    nothing = F.lit(None).cast("string")
    sources = [(d.name, d.sheet, d.key, F.col("element_name") if d.distinct_pairs else nothing) for d in DIMENSIONS]
    sources += [(r.fact, r.sheet, "onet_soc_code", nothing) for r in RATING_SHEETS]
    return _union([
        sheets[sheet].select("file_id", F.col(key).alias("key"), name.alias("name")).join(files, "file_id")
        .groupBy(F.lit(table).alias("table_name"), "key", "name", place).agg(F.count("*").alias("times"))
        for table, sheet, key, name in sources
    ])


def _figure_changes(sheets: dict[str, DataFrame], files: DataFrame) -> DataFrame:
    """What each file's fact rows add to the counts, sums and extremes of its table."""
    value = F.col("value")
    return _union([
        sheets[r.sheet].select("file_id", numeric_value("data_value").alias("value")).join(files, "file_id")
        .groupBy(F.lit(r.fact).alias("table_name"), F.struct("delivered_at", "file_id").alias("at")).agg(
            F.count("*").alias("rows"), F.count_if(value.isNull()).alias("nulls"), F.sum("value").alias("total"),
            F.min("value").alias("smallest"), F.max("value").alias("largest"),
        )
        for r in RATING_SHEETS
    ])


def _key_changes(seen: DataFrame) -> DataFrame:
    """How the number of rows of derived dimensions and the number of bad keys change, and at which file.

    ``seen`` holds all appearances of the keys concerned; earlier ones stand at ``EARLIER`` and change nothing.
    """
    pairs = [d.name for d in DIMENSIONS if d.distinct_pairs]
    sheet_rows = [d.name for d in DIMENSIONS if not d.distinct_pairs]
    first = seen.groupBy("table_name", "key", "name").agg(F.min("at").alias("at"))
    new_pairs = first.where(F.col("table_name").isin(pairs)).select("table_name", "key", "at", F.lit(1).cast("bigint").alias("times"))
    dimension_rows = seen.where(F.col("table_name").isin(sheet_rows)).select("table_name", "key", "at", "times").unionByName(new_pairs)
    upto = Window.partitionBy("table_name", "key").orderBy("at")
    repeated = (
        dimension_rows.where("key is not null").groupBy("table_name", "key", "at").agg(F.sum("times").alias("times"))
        .withColumn("so_far", F.sum("times").over(upto)).where("so_far >= 2").groupBy("table_name", "key").agg(F.min("at").alias("at"))
    )
    listed = first.where("table_name = 'dim_occupations'").select("key", F.col("at").alias("listed_at"))
    orphans = (
        first.where(F.col("table_name").isin([r.fact for r in RATING_SHEETS])).join(listed, "key", "left")
        .where("listed_at is null or listed_at > at")
    )

    def change(keys: DataFrame, at: str, bad: int, rows: int = 0) -> DataFrame:
        return keys.select("table_name", F.col(at).alias("at"), F.lit(bad).alias("bad"), F.lit(rows).alias("rows"))

    changes = _union([
        change(new_pairs, "at", 0, 1), change(repeated, "at", 1), change(orphans, "at", 1),
        change(orphans.where("listed_at is not null"), "listed_at", -1),
    ])
    return changes.where(f"at > {EARLIER}").groupBy("table_name", "at").agg(F.sum("bad").alias("bad"), F.sum("rows").alias("rows"))


def check_deliveries(sheets: Sheets | dict[str, DataFrame], files: DataFrame, target: str) -> DataFrame:
    """Add the files that ``target`` has not seen to its figures, and return the figures after every file so far.

    Files must come in order of (delivered_at, file_id). Keys are written before figures, and a
    batch counts only once its figures are complete, so a stopped run is repeated and a file
    delivered again changes nothing.
    """
    spark = files.sparkSession
    figures, keys = _kept(spark, f"{target}/figures", FIGURES), _kept(spark, f"{target}/keys", KEYS)
    batch = figures.agg(F.max("batch")).first()[0] or 0
    new = files.select("file_id", "delivered_at").join(figures.select("file_id").distinct(), "file_id", "left_anti")
    if new.isEmpty():
        return delivery_report(figures)
    # A range of ids is a filter that Parquet files can skip row groups by.
    span = F.col("file_id").between(*new.agg(F.min("file_id"), F.max("file_id")).first())
    new_rows = {name: sheets[name].where(span) for name in DATA_SHEETS}
    path = f"{target}/keys/batch={batch + 1}"
    delivered = _delivered_keys(new_rows, new)
    delivered.write.mode("overwrite").parquet(path)
    delivered = spark.read.schema(delivered.schema).parquet(path)
    known = (
        keys.where(F.col("batch") <= batch).alias("k").join(delivered.select("key").distinct().alias("d"), F.expr("k.key <=> d.key"), "left_semi")
        .select("table_name", "key", "name", F.expr(EARLIER).alias("at"), "times")
    )
    changes = _union([
        _figure_changes(new_rows, new).withColumn("bad", F.lit(0)),
        _key_changes(delivered.unionByName(known)).selectExpr(
            "table_name", "at", "rows", "0 nulls", "double(null) total", "double(null) smallest", "double(null) largest", "bad"
        ),
        delivered.where("table_name in ('dim_occupations', 'dim_tasks')").groupBy("table_name", "at").agg(F.sum("times").alias("rows")).selectExpr(
            "table_name", "at", "rows", "0 nulls", "double(null) total", "double(null) smallest", "double(null) largest", "0 bad"
        ),
        figures.groupBy("table_name").agg(
            *[F.max_by(c, F.struct("delivered_at", "file_id")).alias(c) for c in ("rows", "nulls", "total", "smallest", "largest", "bad")]
        ).withColumn("at", F.expr(EARLIER)),
        new.select(F.explode(F.array(*map(F.lit, WAREHOUSE_TABLES))).alias("table_name"), F.struct("delivered_at", "file_id").alias("at")).selectExpr(
            "table_name", "at", "0 rows", "0 nulls", "double(null) total", "double(null) smallest", "double(null) largest", "0 bad"
        ),
    ])
    upto = Window.partitionBy("table_name").orderBy("at")

    def so_far(total: Column, name: str) -> Column:
        return total.over(upto).alias(name)

    per_file = changes.groupBy("table_name", "at").agg(
        *[F.sum(c).alias(c) for c in ("rows", "nulls", "total", "bad")], F.min("smallest").alias("smallest"), F.max("largest").alias("largest")
    )
    running = per_file.select(
        "at", "table_name", so_far(F.sum("rows"), "rows"), so_far(F.sum("nulls"), "nulls"),
        so_far(F.sum("total"), "total"), so_far(F.min("smallest"), "smallest"), so_far(F.max("largest"), "largest"), so_far(F.sum("bad"), "bad"),
    )
    running.where(f"at > {EARLIER}").select("at.*", *running.columns[1:]).write.mode("overwrite").parquet(f"{target}/figures/batch={batch + 1}")
    return delivery_report(_kept(spark, f"{target}/figures", FIGURES))


def _kept(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A kept table, without the batch of a run that stopped while writing it; empty before the first batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    batches = [b for b in range(1, 1 + _batches(spark, path)) if path_exists(spark, f"{path}/batch={b}/_SUCCESS")]
    folders = [f"{path}/batch={b}" for b in batches]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _batches(spark: SparkSession, path: str) -> int:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return len(folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder))


def delivery_report(figures: DataFrame) -> DataFrame:
    """The kept figures as a report: one row per file and table."""
    is_fact = F.col("table_name").startswith("fact_")
    return figures.select(
        "file_id", "table_name", "rows", F.when(is_fact, F.col("nulls")).alias("null_values"), F.col("smallest").alias("min_val"),
        F.col("largest").alias("max_val"), F.try_divide("total", F.col("rows") - F.col("nulls")).alias("mean_val"), F.col("bad").alias("bad_keys"),
    )


# --- reference SQL (DuckDB): a full check of all rows up to each file ---------

_FACT_ROWS = " UNION ALL ".join(
    f"SELECT '{fact}' AS table_name, file_id, onet_soc_code AS k, {sql_number('data_value')} AS v FROM {sheet}"
    for fact, sheet in (
        ("fact_skills", "skill_sheet"), ("fact_knowledge", "knowledge_sheet"), ("fact_abilities", "ability_sheet"),
        ("fact_task_ratings", "task_rating_sheet"),
    )
)
_DIMENSION_ROWS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {key} AS k, file_id, delivered_at FROM {sheet} JOIN workbook_files USING (file_id)"
    for table, key, sheet in (("dim_occupations", "onet_soc_code", "occupation_sheet"), ("dim_tasks", "task_id", "task_sheet"))
) + "".join(
    f""" UNION ALL SELECT '{table}', element_id, p.file_id, p.delivered_at FROM (SELECT element_id, element_name,
        min((delivered_at, file_id)) AS first FROM {sheet} JOIN workbook_files USING (file_id) GROUP BY 1, 2) JOIN workbook_files p ON p.file_id = first[2]"""
    for table, sheet in (("dim_skills", "skill_sheet"), ("dim_knowledge", "knowledge_sheet"), ("dim_abilities", "ability_sheet"))
)

FULL_CHECK_AFTER_EACH_FILE_SQL = f"""
WITH facts AS (SELECT r.*, f.delivered_at FROM ({_FACT_ROWS}) r JOIN workbook_files f USING (file_id)),
listed AS (SELECT onet_soc_code AS k, min((delivered_at, file_id)) AS first FROM occupation_sheet JOIN workbook_files USING (file_id)
           WHERE k IS NOT NULL GROUP BY 1),
dimensions AS ({_DIMENSION_ROWS}),
key_rows AS (SELECT f.file_id, d.table_name, d.k, count(*) AS n FROM workbook_files f
             JOIN dimensions d ON (d.delivered_at, d.file_id) <= (f.delivered_at, f.file_id) GROUP BY ALL),
fact_names AS (SELECT DISTINCT unnest(['fact_skills', 'fact_knowledge', 'fact_abilities', 'fact_task_ratings']) AS table_name),
dimension_names AS (SELECT unnest(['dim_occupations', 'dim_skills', 'dim_knowledge', 'dim_abilities', 'dim_tasks']) AS table_name)
SELECT f.file_id, n.table_name, count(r.file_id) AS rows, count(r.file_id) - count(r.v) AS null_values,
       min(r.v) AS min_val, max(r.v) AS max_val, avg(r.v) AS mean_val,
       count(DISTINCT coalesce(r.k, chr(1))) FILTER (WHERE r.file_id IS NOT NULL
             AND (l.first IS NULL OR l.first > (f.delivered_at, f.file_id))) AS bad_keys
FROM workbook_files f CROSS JOIN fact_names n
LEFT JOIN facts r ON r.table_name = n.table_name AND (r.delivered_at, r.file_id) <= (f.delivered_at, f.file_id)
LEFT JOIN listed l ON l.k = r.k GROUP BY 1, 2
UNION ALL
SELECT f.file_id, n.table_name, CAST(coalesce(sum(r.n), 0) AS BIGINT), NULL, NULL, NULL, NULL, count(r.k) FILTER (WHERE r.n > 1)
FROM workbook_files f CROSS JOIN dimension_names n LEFT JOIN key_rows r ON r.file_id = f.file_id AND r.table_name = n.table_name GROUP BY 1, 2"""
