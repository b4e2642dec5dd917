"""Data-quality checks over the warehouse tables as loaded from the sheets.

Each check is one aggregate (or one anti join) per table, so only
report-sized results leave the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.cells import numeric_value, sql_number
from skillgrid.operators.model import _union, dimension_frame
from skillgrid.sources.sheets import Sheets
from skillgrid.spec import DIMENSIONS, FOREIGN_KEYS, RATING_SHEETS, BY_DIMENSION


def percent_half_even(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded to 2 places, halves to even, in exact integer
    arithmetic (no binary floating-point ties); null when ``whole`` is 0."""
    num = part.cast("bigint") * F.lit(10000)
    r = num % whole
    q = ((num - r).cast("decimal(38,0)") / whole).cast("bigint")
    up = (r * 2 > whole) | ((r * 2 == whole) & (q % 2 == 1))
    return F.when(whole > 0, (q + F.when(up, 1).otherwise(0)) / F.lit(100.0))


def value_profile(ratings: DataFrame) -> DataFrame:
    """One row: rows, null values, min, max and mean of the parsed value."""
    v = numeric_value("data_value")
    return ratings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("null_values"),
        F.min(v).alias("min_val"),
        F.max(v).alias("max_val"),
        F.avg(v).alias("mean_val"),
    )


def null_percentages(sheets: Sheets) -> DataFrame:
    """Per rating sheet: rows, rows with a null value, and their percentage."""
    parts = [
        value_profile(sheets[r.sheet]).select(
            F.lit(r.sheet).alias("table_name"),
            "rows",
            "null_values",
            percent_half_even(F.col("null_values"), F.col("rows")).alias("null_pct"),
        )
        for r in RATING_SHEETS
    ]
    return _union(parts)


def numeric_stats(sheets: Sheets) -> DataFrame:
    """Per rating sheet: min, max and mean of values, all scales pooled, unrounded."""
    return _union(
        [
            value_profile(sheets[r.sheet]).select(
                F.lit(r.sheet).alias("table_name"), "min_val", "max_val", "mean_val"
            )
            for r in RATING_SHEETS
        ]
    )


def orphans(fact: DataFrame, fact_col: str, dim: DataFrame, dim_col: str) -> DataFrame:
    """Distinct fact key values with no exactly equal dimension key, with row counts.

    The fact side is counted per key first (a hot key collapses map-side), then
    anti-joined to the distinct dimension keys. A null fact key never matches,
    so it is reported as one orphan value.
    """
    keys = dim.select(F.col(dim_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    per_key = fact.groupBy(F.col(fact_col).alias("_k")).agg(F.count(F.lit(1)).alias("rows"))
    return per_key.join(keys, "_k", "left_anti")


def orphan_keys(sheets: Sheets) -> DataFrame:
    """Per rating sheet, every fact code equal to no occupation_sheet code, with rows."""
    occ = sheets.occupation_sheet
    return _union(
        [
            orphans(sheets[r.sheet], "onet_soc_code", occ, "onet_soc_code").select(
                F.lit(r.sheet).alias("table_name"), F.col("_k").alias("onet_soc_code"), "rows"
            )
            for r in RATING_SHEETS
        ]
    )


def duplicate_keys(sheets: Sheets) -> DataFrame:
    """Dimension keys (null included as a value) carried by more than one row."""
    order = ["dim_skills", "dim_knowledge", "dim_abilities", "dim_tasks", "dim_occupations"]
    parts = []
    for name in order:
        d = BY_DIMENSION[name]
        parts.append(
            dimension_frame(sheets, name)
            .groupBy(F.col(d.key).alias("key"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("table_name"), "key", "rows")
        )
    return _union(parts)


def all_foreign_keys(sheets: Sheets) -> DataFrame:
    """Orphan values and rows for each of the eight declared fact foreign keys."""
    facts = {r.fact: sheets[r.sheet] for r in RATING_SHEETS}
    parts = []
    for fact, col, dim_name, dim_col in FOREIGN_KEYS:
        dim = dimension_frame(sheets, dim_name)
        parts.append(
            orphans(facts[fact].select(col), col, dim, dim_col)
            .agg(
                F.count(F.lit(1)).alias("orphan_values"),
                F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            )
            .select(
                F.lit(fact).alias("table_name"),
                F.lit(col).alias("column_name"),
                "orphan_values",
                "orphan_rows",
            )
        )
    return _union(parts)


def quality_thresholds(sheets: Sheets, max_null_pct: float = 50.0) -> DataFrame:
    """The documented rules: every table has rows; a fact's null share is at most 50%."""
    parts = []
    for d in DIMENSIONS:
        parts.append(
            dimension_frame(sheets, d.name)
            .agg(F.count(F.lit(1)).cast("double").alias("measure"))
            .select(
                F.lit(d.name).alias("table_name"),
                F.lit("non_empty").alias("rule"),
                "measure",
                (F.col("measure") > 0).alias("passed"),
            )
        )
    for r in RATING_SHEETS:
        # one aggregate per fact yields both of its rule rows
        rows = F.col("rows")
        pct = F.when(rows > 0, F.col("null_values") * 100.0 / rows)
        both = F.array(
            F.struct(
                F.lit("non_empty").alias("rule"),
                rows.cast("double").alias("measure"),
                (rows > 0).alias("passed"),
            ),
            F.struct(
                F.lit("null_threshold").alias("rule"),
                pct.alias("measure"),
                F.coalesce(pct <= max_null_pct, F.lit(False)).alias("passed"),
            ),
        )
        parts.append(
            value_profile(sheets[r.sheet])
            .select(F.explode(both).alias("x"))
            .select(F.lit(r.fact).alias("table_name"), "x.rule", "x.measure", "x.passed")
        )
    return _union(parts)


# --- reference SQL (DuckDB) stating the same results, used by the tests ------

_SHEETS = ("skill_sheet", "knowledge_sheet", "ability_sheet", "task_rating_sheet")
_V = sql_number("data_value")


def _pct_half_even_sql(part: str, whole: str) -> str:
    num = f"(CAST({part} AS BIGINT) * 10000)"
    q, r = f"({num} // {whole})", f"({num} % {whole})"
    return (
        f"CASE WHEN {whole} > 0 THEN ({q} + CASE WHEN 2 * {r} > {whole} OR "
        f"(2 * {r} = {whole} AND {q} % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END"
    )


NULL_VALUE_PERCENTAGES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS table_name, rows, nv AS null_values, {_pct_half_even_sql("nv", "rows")} AS null_pct
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE {_V} IS NULL) AS nv FROM {s})"""
    for s in _SHEETS
)

VALUE_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s}' AS table_name, min({_V}) AS min_val, max({_V}) AS max_val, avg({_V}) AS mean_val FROM {s}"
    for s in _SHEETS
)

ORPHAN_CODES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS table_name, onet_soc_code, count(*) AS rows FROM {s} f
WHERE NOT EXISTS (SELECT 1 FROM occupation_sheet o WHERE o.onet_soc_code = f.onet_soc_code)
GROUP BY onet_soc_code"""
    for s in _SHEETS
)

_DIM_KEYS_SQL = f"""
WITH dim_skills AS (SELECT DISTINCT element_id, element_name FROM skill_sheet),
dim_knowledge AS (SELECT DISTINCT element_id, element_name FROM knowledge_sheet),
dim_abilities AS (SELECT DISTINCT element_id, element_name FROM ability_sheet)"""

DUPLICATE_DIMENSION_KEYS_SQL = _DIM_KEYS_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{d}' AS table_name, {k} AS key, count(*) AS rows FROM {src} GROUP BY {k} HAVING count(*) > 1"
    for d, k, src in (
        ("dim_skills", "element_id", "dim_skills"),
        ("dim_knowledge", "element_id", "dim_knowledge"),
        ("dim_abilities", "element_id", "dim_abilities"),
        ("dim_tasks", "task_id", "task_sheet"),
        ("dim_occupations", "onet_soc_code", "occupation_sheet"),
    )
)


def _fk_sql(fact: str, sheet: str, col: str, dim: str, dim_col: str) -> str:
    return f"""SELECT '{fact}' AS table_name, '{col}' AS column_name,
  count(*) AS orphan_values, CAST(coalesce(sum(rows), 0) AS BIGINT) AS orphan_rows
FROM (SELECT {col} AS k, count(*) AS rows FROM {sheet} f
      WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{dim_col} = f.{col}) GROUP BY {col})"""


FOREIGN_KEY_ORPHANS_SQL = _DIM_KEYS_SQL + "\n" + "\nUNION ALL\n".join(
    _fk_sql(fact, sheet, col, dim, dcol)
    for fact, sheet, pairs in (
        ("fact_skills", "skill_sheet", (("element_id", "dim_skills", "element_id"),)),
        ("fact_knowledge", "knowledge_sheet", (("element_id", "dim_knowledge", "element_id"),)),
        ("fact_abilities", "ability_sheet", (("element_id", "dim_abilities", "element_id"),)),
        ("fact_task_ratings", "task_rating_sheet", (("task_id", "task_sheet", "task_id"),)),
    )
    for col, dim, dcol in (("onet_soc_code", "occupation_sheet", "onet_soc_code"), *pairs)
)

QUALITY_RULES_SQL = _DIM_KEYS_SQL + "\n" + "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, 'non_empty' AS rule, CAST(count(*) AS DOUBLE) AS measure, "
        f"count(*) > 0 AS passed FROM {src}"
        for t, src in (
            ("dim_occupations", "occupation_sheet"), ("dim_skills", "dim_skills"),
            ("dim_knowledge", "dim_knowledge"), ("dim_abilities", "dim_abilities"),
            ("dim_tasks", "task_sheet"), ("fact_skills", "skill_sheet"),
            ("fact_knowledge", "knowledge_sheet"), ("fact_abilities", "ability_sheet"),
            ("fact_task_ratings", "task_rating_sheet"),
        )
    ]
    + [
        f"""SELECT '{t}', 'null_threshold', m, coalesce(m <= 50, false) FROM (
  SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {_V} IS NULL) * 100.0 / count(*) END AS m FROM {s})"""
        for t, s in (
            ("fact_skills", "skill_sheet"), ("fact_knowledge", "knowledge_sheet"),
            ("fact_abilities", "ability_sheet"), ("fact_task_ratings", "task_rating_sheet"),
        )
    ]
)
