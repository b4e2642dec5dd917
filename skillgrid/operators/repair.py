"""Repairs and rule checks on delivered rating rows: numeric coercion, code
normalization, suppression, quarantine, deduplication and scale bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.cells import (
    count_value,
    is_suppressed,
    normalized_code,
    numeric_value,
    sql_code,
    sql_count,
    sql_number,
    sql_trim,
    trim_space,
)
from skillgrid.operators.model import _union
from skillgrid.sources.sheets import Sheets
from skillgrid.spec import RATING_SHEETS

# rating_scales is a fixed reference list (one row per scale); it is broadcast.
NUMERIC_COLUMNS = (("data_value", numeric_value), ("n", count_value), ("standard_error", numeric_value))


def coerce_numeric(sheets: Sheets) -> DataFrame:
    """Per rating sheet and numeric column: non-null cells, cells that convert,
    and cells rejected (empty text counts as rejected)."""
    parts = []
    for r in RATING_SHEETS:
        df = sheets[r.sheet]
        aggs = []
        for col, reader in NUMERIC_COLUMNS:
            aggs += [
                F.count(col).alias(f"{col}__cells"),
                F.count(reader(col)).alias(f"{col}__parsed"),
            ]
        one = df.agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(col).alias("column_name"),
                        F.col(f"{col}__cells").alias("cells"),
                        F.col(f"{col}__parsed").alias("parsed"),
                    )
                    for col, _ in NUMERIC_COLUMNS
                ]
            )
        )
        parts.append(
            one.select(rows.alias("c")).select(
                F.lit(r.sheet).alias("table_name"),
                "c.column_name",
                "c.cells",
                "c.parsed",
                (F.col("c.cells") - F.col("c.parsed")).alias("rejected"),
            )
        )
    return _union(parts)


def normalize_codes(sheets: Sheets) -> DataFrame:
    """How many fact rows stop being orphans once codes are normalized.

    Facts are first counted per distinct raw code; normalization and both
    membership tests then run on that much smaller set.
    """
    occ = sheets.occupation_sheet
    raw_codes = occ.select(F.col("onet_soc_code").alias("code")).where("code IS NOT NULL").distinct()
    norm_codes = (
        occ.select(normalized_code("onet_soc_code").alias("norm"))
        .where("norm IS NOT NULL AND norm <> ''")
        .distinct()
        .withColumn("norm_known", F.lit(True))
    )
    raw_known = raw_codes.withColumn("raw_known", F.lit(True))
    parts = []
    for r in RATING_SHEETS:
        per_code = (
            sheets[r.sheet].groupBy(F.col("onet_soc_code").alias("code"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("norm", normalized_code("code"))
        )
        flagged = per_code.join(raw_known, "code", "left").join(norm_codes, "norm", "left")
        parts.append(
            flagged.agg(
                F.coalesce(F.sum(F.when(F.col("raw_known").isNull(), F.col("rows"))), F.lit(0)).alias("b"),
                F.coalesce(F.sum(F.when(F.col("norm_known").isNull(), F.col("rows"))), F.lit(0)).alias("a"),
            ).select(
                F.lit(r.sheet).alias("table_name"),
                F.col("b").cast("bigint").alias("orphans_before"),
                F.col("a").cast("bigint").alias("orphans_after"),
                (F.col("b") - F.col("a")).cast("bigint").alias("repaired"),
            )
        )
    return _union(parts)


def suppression_drop(task_ratings: DataFrame) -> DataFrame:
    """Task rating rows without a suppression recommendation ('Y'); null and 'N' stay."""
    return task_ratings.where(~is_suppressed("recommend_suppress")).select(
        "file_id",
        "row_num",
        "onet_soc_code",
        "task_id",
        "scale_id",
        numeric_value("data_value").alias("data_value"),
    )


def suppression_mark(sheets: Sheets) -> DataFrame:
    """Per rating sheet and scale: rows, rows marked suppressed, rows with no mark."""
    return _union(
        [
            sheets[r.sheet]
            .groupBy("scale_id")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(is_suppressed("recommend_suppress")).alias("suppressed"),
                F.count_if(F.col("recommend_suppress").isNull()).alias("unknown"),
            )
            .select(F.lit(r.sheet).alias("table_name"), "scale_id", "rows", "suppressed", "unknown")
            for r in RATING_SHEETS
        ]
    )


def quarantine_reason(df: DataFrame) -> F.Column:
    """The first rule a task rating row breaks, or null when it is loadable."""
    code = F.col("onet_soc_code")
    return (
        F.when(code.isNull() | (trim_space(code) == ""), "null_code")
        .when(F.col("task_id").isNull(), "null_task")
        .when(F.col("data_value").isNotNull() & numeric_value("data_value").isNull(), "bad_value")
        .when(F.col("n").isNotNull() & count_value("n").isNull(), "bad_count")
    )


def with_quarantine_reason(task_ratings: DataFrame) -> DataFrame:
    return task_ratings.withColumn("reason", quarantine_reason(task_ratings))


def out_of_range_values(sheets: Sheets) -> DataFrame:
    """Rating rows whose value lies outside its scale's declared bounds."""
    scales = F.broadcast(sheets.rating_scales.select("scale_id", "minimum", "maximum"))
    parts = []
    for r in RATING_SHEETS:
        rows = sheets[r.sheet].select(
            "file_id", "row_num", "scale_id", numeric_value("data_value").alias("data_value")
        )
        parts.append(
            rows.join(scales, "scale_id")
            .where((F.col("data_value") < F.col("minimum")) | (F.col("data_value") > F.col("maximum")))
            .select(F.lit(r.sheet).alias("table_name"), "file_id", "row_num", "scale_id", "data_value")
        )
    return _union(parts)


def scale_ranges(sheets: Sheets) -> DataFrame:
    """Per rating sheet and scale: value statistics and values outside the bounds
    (null when the scale is not listed in rating_scales)."""
    scales = F.broadcast(sheets.rating_scales.select("scale_id", "minimum", "maximum"))
    parts = []
    for r in RATING_SHEETS:
        rows = sheets[r.sheet].select("scale_id", numeric_value("data_value").alias("v"))
        v = F.col("v")
        parts.append(
            rows.join(scales, "scale_id", "left")
            .groupBy("scale_id")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(v).alias("value_count"),
                F.min(v).alias("min_val"),
                F.max(v).alias("max_val"),
                F.avg(v).alias("mean_val"),
                F.count_if((v < F.col("minimum")) | (v > F.col("maximum"))).alias("_oor"),
                F.max(F.col("minimum").isNotNull() | F.col("maximum").isNotNull()).alias("_listed"),
            )
            .select(
                F.lit(r.sheet).alias("table_name"),
                "scale_id",
                "rows",
                "value_count",
                "min_val",
                "max_val",
                "mean_val",
                F.when(F.col("_listed"), F.col("_oor")).alias("out_of_range"),
            )
        )
    return _union(parts)


# --- reference SQL (DuckDB) stating the same results, used by the tests ------

_SHEETS = ("skill_sheet", "knowledge_sheet", "ability_sheet", "task_rating_sheet")
_V = sql_number("data_value")

NUMERIC_CELL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS table_name, '{c}' AS column_name, count({c}) AS cells, count({conv}) AS parsed,
       count({c}) - count({conv}) AS rejected FROM {s}"""
    for s in _SHEETS
    for c, conv in (
        ("data_value", sql_number("data_value")),
        ("n", sql_count("n")),
        ("standard_error", sql_number("standard_error")),
    )
)

CODE_REPAIR_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS table_name, b AS orphans_before, a AS orphans_after, b - a AS repaired FROM (
  SELECT count(*) FILTER (WHERE onet_soc_code IS NULL OR onet_soc_code NOT IN
           (SELECT onet_soc_code FROM occupation_sheet WHERE onet_soc_code IS NOT NULL)) AS b,
         count(*) FILTER (WHERE {sql_code("onet_soc_code")} IS NULL OR {sql_code("onet_soc_code")} NOT IN
           (SELECT {sql_code("onet_soc_code")} FROM occupation_sheet
            WHERE onet_soc_code IS NOT NULL AND {sql_code("onet_soc_code")} <> '')) AS a
  FROM {s})"""
    for s in _SHEETS
)

UNSUPPRESSED_TASK_RATINGS_SQL = f"""
SELECT file_id, row_num, onet_soc_code, task_id, scale_id, {_V} AS data_value
FROM task_rating_sheet WHERE recommend_suppress IS DISTINCT FROM 'Y'"""

SUPPRESSION_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS table_name, scale_id, count(*) AS rows,
       count(*) FILTER (WHERE recommend_suppress = 'Y') AS suppressed,
       count(*) FILTER (WHERE recommend_suppress IS NULL) AS unknown
FROM {s} GROUP BY scale_id"""
    for s in _SHEETS
)

OUT_OF_RANGE_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS table_name, f.file_id, f.row_num, f.scale_id, f.v AS data_value
FROM (SELECT file_id, row_num, scale_id, {_V} AS v FROM {s}) f JOIN rating_scales r ON f.scale_id = r.scale_id
WHERE f.v < r.minimum OR f.v > r.maximum"""
    for s in _SHEETS
)

SCALE_RANGE_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS table_name, f.scale_id, count(*) AS rows, count(v) AS value_count,
       min(v) AS min_val, max(v) AS max_val, avg(v) AS mean_val,
       CASE WHEN max(r.scale_id) IS NOT NULL
            THEN count(*) FILTER (WHERE v < r.minimum OR v > r.maximum) END AS out_of_range
FROM (SELECT scale_id, {_V} AS v FROM {s}) f LEFT JOIN rating_scales r ON f.scale_id = r.scale_id
GROUP BY f.scale_id"""
    for s in _SHEETS
)

QUARANTINED_TASK_RATINGS_SQL = f"""
SELECT file_id, row_num, reason FROM (
  SELECT file_id, row_num, CASE
    WHEN onet_soc_code IS NULL OR {sql_trim("onet_soc_code")} = '' THEN 'null_code'
    WHEN task_id IS NULL THEN 'null_task'
    WHEN data_value IS NOT NULL AND {_V} IS NULL THEN 'bad_value'
    WHEN n IS NOT NULL AND {sql_count("n")} IS NULL THEN 'bad_count' END AS reason
  FROM task_rating_sheet) WHERE reason IS NOT NULL"""

EXACT_REPEATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS table_name, (SELECT count(*) FROM {s}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {s})) AS distinct_rows,
       (SELECT count(*) FROM {s}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {s})) AS removed"""
    for s in _SHEETS
)
