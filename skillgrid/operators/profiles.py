"""Occupation and element profiles: means per scale, weighted means, pivots,
roll-ups, distributions, coverage and freshness."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.functions.cells import (
    count_value,
    normalized_code,
    numeric_value,
    sql_code,
    sql_count,
    sql_number,
    sql_trim,
    trim_space,
)
from skillgrid.operators.model import _union, with_surrogate_key
from skillgrid.sources.sheets import Sheets
from skillgrid.sources.storage import materialized
from skillgrid.spec import ELEMENT_SHEETS, RATING_SHEETS


def _coded(df: DataFrame, *cols: str) -> DataFrame:
    """Normalized code, the given columns, and the parsed value ``v``."""
    return df.select(
        normalized_code("onet_soc_code").alias("onet_soc_code"),
        *cols,
        numeric_value("data_value").alias("v"),
    )


def _mean_if(cond: F.Column) -> F.Column:
    return F.avg(F.when(cond, F.col("v")))


def occupation_element_profile(ratings: DataFrame) -> DataFrame:
    """Per (normalized code, element): mean importance and mean level side by side."""
    im, lv = F.col("scale_id") == "IM", F.col("scale_id") == "LV"
    return (
        _coded(ratings, "element_id", "scale_id")
        .where(F.col("onet_soc_code").isNotNull() & F.col("element_id").isNotNull())
        .groupBy("onet_soc_code", "element_id")
        .agg(
            _mean_if(im).alias("mean_importance"),
            _mean_if(lv).alias("mean_level"),
            F.count(F.when(im, F.col("v"))).alias("im_ratings"),
            F.count(F.when(lv, F.col("v"))).alias("lv_ratings"),
        )
    )


def weighted_importance(ratings: DataFrame, scale: str = "IM") -> DataFrame:
    """Per (normalized code, element): value averaged with respondent counts as weights."""
    rows = ratings.where(F.col("scale_id") == scale).select(
        normalized_code("onet_soc_code").alias("onet_soc_code"),
        "element_id",
        numeric_value("data_value").alias("v"),
        count_value("n").alias("n"),
    )
    return (
        rows.where(
            F.col("onet_soc_code").isNotNull()
            & F.col("element_id").isNotNull()
            & F.col("v").isNotNull()
            & (F.col("n") > 0)
        )
        .groupBy("onet_soc_code", "element_id")
        .agg(
            (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("weighted_mean"),
            F.sum("n").alias("respondents"),
            F.count(F.lit(1)).alias("ratings"),
        )
    )


def cross_domain_summary(sheets: Sheets) -> DataFrame:
    """Per normalized code: mean importance in skills, knowledge and abilities."""
    unioned = _union(
        [
            _coded(sheets[r.sheet].where(F.col("scale_id") == "IM")).withColumn(
                "domain", F.lit(r.domain)
            )
            for r in ELEMENT_SHEETS
        ]
    ).where(F.col("onet_soc_code").isNotNull())
    d = F.col("domain")
    return unioned.groupBy("onet_soc_code").agg(
        _mean_if(d == "skills").alias("mean_skill_importance"),
        _mean_if(d == "knowledge").alias("mean_knowledge_importance"),
        _mean_if(d == "abilities").alias("mean_ability_importance"),
        F.count("v").alias("total_ratings"),
    )


def scale_pivot(task_ratings: DataFrame) -> DataFrame:
    """Per (normalized code, task): mean importance, relevance and frequency."""
    s = F.col("scale_id")
    return (
        _coded(task_ratings, "task_id", "scale_id")
        .where(F.col("onet_soc_code").isNotNull() & F.col("task_id").isNotNull())
        .groupBy("onet_soc_code", "task_id")
        .agg(
            _mean_if(s == "IM").alias("mean_im"),
            _mean_if(s == "RT").alias("mean_rt"),
            _mean_if(s == "FT").alias("mean_ft"),
            F.count(F.lit(1)).alias("ratings"),
        )
    )


def rollup_importance(ratings: DataFrame) -> DataFrame:
    """Mean importance by major group, occupation and element, with subtotals
    and a grand total (ROLLUP, so partial aggregates combine map-side)."""
    rows = (
        _coded(ratings.where(F.col("scale_id") == "IM"), "element_id")
        .where(F.col("onet_soc_code").isNotNull() & F.col("element_id").isNotNull() & F.col("v").isNotNull())
        .withColumn("major", F.substring("onet_soc_code", 1, 2))
    )
    return rows.rollup("major", "onet_soc_code", "element_id").agg(
        F.avg("v").alias("mean_importance"), F.count(F.lit(1)).alias("ratings")
    ).select("major", "onet_soc_code", "element_id", "mean_importance", "ratings")


def skill_gap(ratings: DataFrame, from_code: str, to_code: str, scale: str = "IM") -> DataFrame:
    """Element-by-element mean difference between two normalized occupation codes."""
    rows = _coded(ratings.where(F.col("scale_id") == scale), "element_id").where(
        F.col("onet_soc_code").isin(from_code, to_code) & F.col("v").isNotNull()
    )
    c = F.col("onet_soc_code")
    return (
        rows.groupBy("element_id")
        .agg(
            F.avg(F.when(c == from_code, F.col("v"))).alias("from_mean"),
            F.avg(F.when(c == to_code, F.col("v"))).alias("to_mean"),
        )
        .withColumn("gap", F.col("to_mean") - F.col("from_mean"))
    )


def rating_intervals(ratings: DataFrame, z: float = 1.96) -> DataFrame:
    """Per rating row with value and standard error: a 95% interval, not clipped."""
    v, se = numeric_value("data_value"), numeric_value("standard_error")
    return (
        ratings.select("file_id", "row_num", v.alias("data_value"), se.alias("se"))
        .where(F.col("data_value").isNotNull() & F.col("se").isNotNull())
        .select(
            "file_id",
            "row_num",
            "data_value",
            (F.col("data_value") - F.lit(z) * F.col("se")).alias("lower"),
            (F.col("data_value") + F.lit(z) * F.col("se")).alias("upper"),
        )
    )


def histogram_bucket(v: F.Column, scale: F.Column) -> F.Column:
    """Fixed-width bucket: tens for relevance (RT, 0-100), halves for other scales."""
    return F.when(scale == "RT", F.floor(v / 10) * 10.0).otherwise(F.floor(v * 2) / 2.0)


def value_histogram(sheets: Sheets) -> DataFrame:
    """Rows per (sheet, scale, bucket) of rating values."""
    parts = []
    for r in RATING_SHEETS:
        rows = sheets[r.sheet].select("scale_id", numeric_value("data_value").alias("v"))
        parts.append(
            rows.where(F.col("scale_id").isNotNull() & F.col("v").isNotNull())
            .groupBy("scale_id", histogram_bucket(F.col("v"), F.col("scale_id")).cast("double").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(r.sheet).alias("table_name"), "scale_id", "bucket", "rows")
        )
    return _union(parts)


def domain_source_mix(sheets: Sheets) -> DataFrame:
    """Share of rating rows by domain source within each sheet and scale."""
    counts = _union(
        [
            sheets[r.sheet]
            .groupBy("scale_id", "domain_source")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(r.sheet).alias("table_name"), "scale_id", "domain_source", "rows")
            for r in RATING_SHEETS
        ]
    )
    w = Window.partitionBy("table_name", "scale_id")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(w))


def occupation_task_counts(tasks: DataFrame) -> DataFrame:
    """Per normalized code: task statements by type and total respondents."""
    t = F.lower(trim_space("task_type"))
    rows = tasks.select(
        normalized_code("onet_soc_code").alias("onet_soc_code"),
        t.alias("t"),
        count_value("incumbents_responding").alias("resp"),
    ).where(F.col("onet_soc_code").isNotNull())
    core, supp = F.col("t") == "core", F.col("t") == "supplemental"
    return rows.groupBy("onet_soc_code").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(core).alias("core_tasks"),
        F.count_if(supp).alias("supplemental_tasks"),
        F.count_if(~F.coalesce(core | supp, F.lit(False))).alias("untyped_tasks"),
        F.coalesce(F.sum("resp"), F.lit(0)).cast("bigint").alias("respondents"),
    )


def task_types(tasks: DataFrame) -> DataFrame:
    """Type of each task id, from its first row in source order, trimmed and lower-cased."""
    return (
        tasks.where(F.col("task_id").isNotNull())
        .groupBy("task_id")
        .agg(F.min_by(F.lower(trim_space("task_type")), F.struct("file_id", "row_num")).alias("task_type"))
    )


def task_relevance_by_type(task_ratings: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per (normalized code, task type): mean relevance, mean importance, distinct tasks."""
    scales = {"relevance": "RT", "importance": "IM"}
    value = {name: F.when(F.col("scale_id") == scale, F.col("v")) for name, scale in scales.items()}
    # One row per code and task before the join, however often a task is rated.
    rated = (
        _coded(task_ratings, "task_id", "scale_id").where(F.col("onet_soc_code").isNotNull())
        .groupBy("onet_soc_code", "task_id")
        .agg(*[f(v).alias(f"{part}_{name}") for name, v in value.items() for part, f in (("sum", F.sum), ("n", F.count))])
    )
    return (
        rated.join(task_types(tasks), "task_id", "left")
        .groupBy("onet_soc_code", "task_type")
        .agg(
            *[F.try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(f"mean_{name}") for name in scales],
            F.count("task_id").alias("tasks"),
        )
    )


def survey_month(date: F.Column) -> F.Column:
    """First day of the month of an ``MM/YYYY`` cell (month 01-12); else null."""
    ok = date.rlike(r"\A(0[1-9]|1[0-2])/[0-9]{4}\z")
    year = F.substring(date, 4, 4).cast("int")
    month = F.substring(date, 1, 2).cast("int")
    return F.when(ok & (year >= 1), F.make_date(year, month, F.lit(1)))


def rating_freshness(sheets: Sheets) -> DataFrame:
    """Per rating sheet and normalized code: latest and earliest survey month, rows."""
    parts = []
    for r in RATING_SHEETS:
        rows = sheets[r.sheet].select(
            normalized_code("onet_soc_code").alias("onet_soc_code"),
            survey_month(F.col("date")).alias("m"),
        )
        parts.append(
            rows.where(F.col("onet_soc_code").isNotNull())
            .groupBy("onet_soc_code")
            .agg(
                F.max("m").alias("latest_month"),
                F.min("m").alias("earliest_month"),
                F.count(F.lit(1)).alias("rows"),
            )
            .select(F.lit(r.sheet).alias("table_name"), "onet_soc_code", "latest_month", "earliest_month", "rows")
        )
    return _union(parts)


def listed_codes(occupations: DataFrame) -> DataFrame:
    """Distinct non-empty normalized codes of the occupation list."""
    return (
        occupations.select(normalized_code("onet_soc_code").alias("onet_soc_code"))
        .where("onet_soc_code IS NOT NULL AND onet_soc_code <> ''")
        .distinct()
    )


def element_coverage(sheets: Sheets) -> DataFrame:
    """Per sheet and element (a missing element id is its own group): listed
    occupations rated on it, and their share."""
    listed = listed_codes(sheets.occupation_sheet)
    n_listed = listed.count()
    parts = []
    for r in ELEMENT_SHEETS:
        rows = _coded(sheets[r.sheet], "element_id")
        rated = (
            rows.where(F.col("v").isNotNull())
            .select("element_id", "onet_soc_code")
            .distinct()
            .join(listed, "onet_soc_code", "left_semi")
            .groupBy("element_id")
            .agg(F.count(F.lit(1)).alias("rated"))
        )
        # a missing element id is kept as its own group (null-safe join)
        elements = rows.select("element_id").distinct()
        joined = elements.join(rated, elements["element_id"].eqNullSafe(rated["element_id"]), "left").select(
            elements["element_id"], "rated"
        )
        parts.append(
            joined.select(
                F.lit(r.sheet).alias("table_name"),
                "element_id",
                F.coalesce("rated", F.lit(0)).cast("bigint").alias("rated"),
                (F.coalesce("rated", F.lit(0)) / F.lit(n_listed) if n_listed else F.lit(None).cast("double")).alias(
                    "coverage"
                ),
            )
        )
    return _union(parts)


def occupation_titles(occupations: DataFrame) -> DataFrame:
    """Title of each normalized code, from its first row in source order."""
    return (
        occupations.select(
            normalized_code("onet_soc_code").alias("onet_soc_code"), "title", "file_id", "row_num"
        )
        .where(F.col("onet_soc_code").isNotNull())
        .groupBy("onet_soc_code")
        .agg(F.min_by("title", F.struct("file_id", "row_num")).alias("title"))
    )


def occupation_profiles(sheets: Sheets) -> DataFrame:
    """One nested record per occupation: its mean importance per element and domain.

    Each record's list is bounded by the number of elements over the three
    domains, a fixed small set, so no group grows with the data.
    """
    means = (
        _union(
            [
                _coded(sheets[r.sheet].where(F.col("scale_id") == "IM"), "element_id").withColumn(
                    "domain", F.lit(r.domain)
                )
                for r in ELEMENT_SHEETS
            ]
        )
        .where(F.col("onet_soc_code").isNotNull() & F.col("v").isNotNull())
        .groupBy("onet_soc_code", "domain", "element_id")
        .agg(F.avg("v").alias("importance"))
    )
    nested = means.groupBy("onet_soc_code").agg(
        F.array_sort(F.collect_list(F.struct("domain", "element_id", "importance"))).alias("elements")
    )
    return nested.join(occupation_titles(sheets.occupation_sheet), "onet_soc_code", "left").select(
        "onet_soc_code", "title", "elements"
    )


def importance_level_fit(sheets: Sheets) -> DataFrame:
    """Per element sheet: least-squares line of mean level on mean importance
    over (normalized code, element) pairs that have both."""
    parts = []
    for r in ELEMENT_SHEETS:
        pairs = occupation_element_profile(sheets[r.sheet]).where(
            F.col("mean_importance").isNotNull() & F.col("mean_level").isNotNull()
        )
        y, x = F.col("mean_level"), F.col("mean_importance")
        parts.append(
            pairs.agg(
                F.count(F.lit(1)).alias("pairs"),
                F.regr_slope(y, x).alias("slope"),
                F.regr_intercept(y, x).alias("intercept"),
                F.regr_r2(y, x).alias("r2"),
            ).select(F.lit(r.sheet).alias("table_name"), "pairs", "slope", "intercept", "r2")
        )
    return _union(parts)


def value_shifts(sheets: Sheets) -> DataFrame:
    """How far the distribution of each element's and task scale's ratings moved from one release to the next.

    The distance is the largest difference between the shares of values up to any number. Values are counted first, so
    a release is a short list of values and counts however many ratings it has.
    """
    releases = sheets.workbook_files.select("file_id", "release")
    group = ["table_name", "element_id", "scale_id"]
    counted = _union([
        sheets[r.sheet].select(
            "file_id", F.lit(r.sheet).alias("table_name"), (F.col("element_id") if r.domain else F.lit(None).cast("string")).alias("element_id"),
            "scale_id", numeric_value("data_value").alias("value"),
        ).where("value is not null and scale_id is not null" + " and element_id is not null" * bool(r.domain))
        for r in RATING_SHEETS
    ]).join(releases, "file_id").groupBy(*group, "release", "value").agg(F.count("*").alias("n"))
    in_order = Window.partitionBy(*group).orderBy("release")
    steps = counted.groupBy(*group, "release").agg(F.sum("n").alias("rating_values")).select(
        *group, "release", "rating_values", F.lag("release").over(in_order).alias("previous_release"), F.lag("rating_values").over(in_order).alias("previous_values")
    ).where("previous_release is not null")
    same = lambda other, release: [F.col(f"s.{c}").eqNullSafe(F.col(f"c.{c}")) for c in group] + [F.col(f"s.{release}") == F.col(f"c.{other}")]
    both = _union([
        steps.alias("s").join(counted.alias("c"), same("release", release)).select("s.*", "value", sign.alias("share"))
        for release, sign in (("release", F.col("n") / F.col("rating_values")), ("previous_release", -F.col("n") / F.col("previous_values")))
    ]).groupBy(*steps.columns, "value").agg(F.sum("share").alias("share"))
    upto = F.sum("share").over(Window.partitionBy(*group, "release").orderBy("value"))
    distances = both.withColumn("gap", F.abs(upto)).groupBy(*steps.columns).agg(F.round(F.max("gap"), 9).alias("distance"))
    limit = 1.95 * F.sqrt(1 / F.col("rating_values") + 1 / F.col("previous_values"))
    return distances.select(*group, "release", "previous_release", "rating_values", "previous_values", "distance", (F.col("distance") > limit).alias("shifted"))


def survey_reach(sheets: Sheets) -> DataFrame:
    """Exact number of occupations rated, and of ratings, by year, source, sheet and element with every subtotal.

    Occupations are numbered without gaps, and each combination of the four columns keeps its occupations as bitmaps over these
    numbers. Subtotals merge bitmaps, so the ratings are read and moved once for all levels.
    """
    levels = ["year", "domain_source", "table_name", "element_id"]
    year = F.when(F.col("date").rlike(r"\A(0[1-9]|1[0-2])/[0-9]{4}\z"), F.substring("date", 4, 4).cast("int"))
    rated = _union([
        sheets[r.sheet].where(numeric_value("data_value").isNotNull()).select(
            year.alias("year"), F.coalesce("domain_source", F.lit("Unknown")).alias("domain_source"), F.lit(r.sheet).alias("table_name"),
            "element_id", normalized_code("onet_soc_code").alias("code"),
        )
        for r in ELEMENT_SHEETS
    ]).where("year is not null and element_id is not null and code != ''").groupBy(*levels, "code").agg(F.count("*").alias("ratings"))
    rated = materialized(rated, "survey_reach")
    numbers = with_surrogate_key(rated.select("code").distinct(), ["code"], "number")
    bitmaps = rated.join(numbers, "code").groupBy(*levels, F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("occupations"), F.sum("ratings").alias("ratings")
    )
    subsets = [["bucket", *chosen] for size in range(5) for chosen in combinations(levels, size)]
    merged = bitmaps.groupingSets(subsets, *levels, "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("occupations")).alias("occupations"), F.sum("ratings").alias("ratings")
    )
    return merged.groupBy(*levels).agg(F.sum("occupations").alias("occupations"), F.sum("ratings").alias("ratings"))


# --- reference SQL (DuckDB) stating the same results, used by the tests ------

_SHEETS = ("skill_sheet", "knowledge_sheet", "ability_sheet", "task_rating_sheet")
_V = sql_number("data_value")
_C = sql_code("onet_soc_code")

SKILL_IMPORTANCE_LEVEL_PROFILE_SQL = f"""
SELECT {_C} AS onet_soc_code, element_id,
       avg({_V}) FILTER (WHERE scale_id = 'IM') AS mean_importance,
       avg({_V}) FILTER (WHERE scale_id = 'LV') AS mean_level,
       count({_V}) FILTER (WHERE scale_id = 'IM') AS im_ratings,
       count({_V}) FILTER (WHERE scale_id = 'LV') AS lv_ratings
FROM skill_sheet WHERE onet_soc_code IS NOT NULL AND element_id IS NOT NULL GROUP BY 1, 2"""

SKILL_WEIGHTED_IMPORTANCE_SQL = f"""
WITH r AS (SELECT {_C} AS c, element_id, {_V} AS v, {sql_count("n")} AS n
           FROM skill_sheet WHERE scale_id = 'IM')
SELECT c AS onet_soc_code, element_id, sum(v * n) / sum(n) AS weighted_mean,
       CAST(sum(n) AS BIGINT) AS respondents, count(*) AS ratings
FROM r WHERE c IS NOT NULL AND element_id IS NOT NULL AND v IS NOT NULL AND n > 0 GROUP BY 1, 2"""

CROSS_DOMAIN_IMPORTANCE_SQL = f"""
WITH u AS (
  SELECT {_C} AS c, 'skills' AS d, {_V} AS v FROM skill_sheet WHERE scale_id = 'IM'
  UNION ALL SELECT {_C}, 'knowledge', {_V} FROM knowledge_sheet WHERE scale_id = 'IM'
  UNION ALL SELECT {_C}, 'abilities', {_V} FROM ability_sheet WHERE scale_id = 'IM')
SELECT c AS onet_soc_code, avg(v) FILTER (WHERE d = 'skills') AS mean_skill_importance,
       avg(v) FILTER (WHERE d = 'knowledge') AS mean_knowledge_importance,
       avg(v) FILTER (WHERE d = 'abilities') AS mean_ability_importance, count(v) AS total_ratings
FROM u WHERE c IS NOT NULL GROUP BY c"""

TASK_SCALE_PIVOT_SQL = f"""
SELECT {_C} AS onet_soc_code, task_id,
       avg({_V}) FILTER (WHERE scale_id = 'IM') AS mean_im,
       avg({_V}) FILTER (WHERE scale_id = 'RT') AS mean_rt,
       avg({_V}) FILTER (WHERE scale_id = 'FT') AS mean_ft, count(*) AS ratings
FROM task_rating_sheet WHERE onet_soc_code IS NOT NULL AND task_id IS NOT NULL GROUP BY 1, 2"""

SKILL_IMPORTANCE_ROLLUP_SQL = f"""
WITH r AS (SELECT {_C} AS c, element_id, {_V} AS v FROM skill_sheet WHERE scale_id = 'IM')
SELECT substr(c, 1, 2) AS major, c AS onet_soc_code, element_id, avg(v) AS mean_importance, count(*) AS ratings
FROM r WHERE c IS NOT NULL AND element_id IS NOT NULL AND v IS NOT NULL
GROUP BY ROLLUP (substr(c, 1, 2), c, element_id)"""

SKILL_RATING_INTERVALS_SQL = f"""
SELECT file_id, row_num, v AS data_value, v - 1.96 * se AS lower, v + 1.96 * se AS upper
FROM (SELECT file_id, row_num, {_V} AS v, {sql_number("standard_error")} AS se FROM skill_sheet)
WHERE v IS NOT NULL AND se IS NOT NULL"""

VALUE_HISTOGRAM_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS table_name, scale_id,
       CAST(CASE WHEN scale_id = 'RT' THEN floor(v / 10) * 10 ELSE floor(v * 2) / 2 END AS DOUBLE) AS bucket,
       count(*) AS rows
FROM (SELECT scale_id, {_V} AS v FROM {s}) WHERE scale_id IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2, 3"""
    for s in _SHEETS
)

DOMAIN_SOURCE_SHARES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS table_name, scale_id, domain_source, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY scale_id) AS share
FROM {s} GROUP BY scale_id, domain_source"""
    for s in _SHEETS
)

OCCUPATION_TASK_COUNTS_SQL = f"""
WITH t AS (SELECT {_C} AS c, lower({sql_trim("task_type")}) AS t,
                  {sql_count("incumbents_responding")} AS resp FROM task_sheet)
SELECT c AS onet_soc_code, count(*) AS tasks, count(*) FILTER (WHERE t = 'core') AS core_tasks,
       count(*) FILTER (WHERE t = 'supplemental') AS supplemental_tasks,
       count(*) FILTER (WHERE t IS NULL OR t NOT IN ('core', 'supplemental')) AS untyped_tasks,
       CAST(coalesce(sum(resp), 0) AS BIGINT) AS respondents
FROM t WHERE c IS NOT NULL GROUP BY c"""

TASK_RELEVANCE_BY_TYPE_SQL = f"""
WITH ty AS (SELECT task_id, arg_min(lower({sql_trim("task_type")}), (file_id, row_num)) AS task_type
            FROM task_sheet WHERE task_id IS NOT NULL GROUP BY task_id),
r AS (SELECT {_C} AS c, task_id, scale_id, {_V} AS v FROM task_rating_sheet)
SELECT r.c AS onet_soc_code, ty.task_type,
       avg(v) FILTER (WHERE scale_id = 'RT') AS mean_relevance,
       avg(v) FILTER (WHERE scale_id = 'IM') AS mean_importance, count(DISTINCT r.task_id) AS tasks
FROM r LEFT JOIN ty ON r.task_id = ty.task_id WHERE r.c IS NOT NULL GROUP BY 1, 2"""

SURVEY_MONTH_RANGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS table_name, c AS onet_soc_code, max(m) AS latest_month, min(m) AS earliest_month,
       count(*) AS rows
FROM (SELECT {_C} AS c, CASE WHEN regexp_matches(date, '^(0[1-9]|1[0-2])/[0-9]{{4}}$')
        AND CAST(substr(date, 4, 4) AS INTEGER) >= 1
        THEN make_date(CAST(substr(date, 4, 4) AS INTEGER), CAST(substr(date, 1, 2) AS INTEGER), 1) END AS m
      FROM {s}) WHERE c IS NOT NULL GROUP BY c"""
    for s in _SHEETS
)

ELEMENT_COVERAGE_SQL = f"""
WITH listed AS (SELECT DISTINCT {_C} AS c FROM occupation_sheet
                WHERE onet_soc_code IS NOT NULL AND {_C} <> ''),
n AS (SELECT count(*) AS l FROM listed)
""" + "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS table_name, e.element_id, coalesce(r.rated, 0) AS rated,
       coalesce(r.rated, 0) / (SELECT l FROM n) AS coverage
FROM (SELECT DISTINCT element_id FROM {s}) e
LEFT JOIN (SELECT element_id, count(DISTINCT {_C}) AS rated FROM {s}
           WHERE {_V} IS NOT NULL AND {_C} IN (SELECT c FROM listed)
           GROUP BY element_id) r ON e.element_id IS NOT DISTINCT FROM r.element_id"""
    for s in ("skill_sheet", "knowledge_sheet", "ability_sheet")
)

LEVEL_ON_IMPORTANCE_FIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS table_name, count(*) AS pairs, regr_slope(l, i) AS slope,
       regr_intercept(l, i) AS intercept, regr_r2(l, i) AS r2
FROM (SELECT avg({_V}) FILTER (WHERE scale_id = 'IM') AS i, avg({_V}) FILTER (WHERE scale_id = 'LV') AS l
      FROM {s} WHERE onet_soc_code IS NOT NULL AND element_id IS NOT NULL GROUP BY {_C}, element_id)
WHERE i IS NOT NULL AND l IS NOT NULL"""
    for s in ("skill_sheet", "knowledge_sheet", "ability_sheet")
)

OCCUPATION_PROFILES_SQL = f"""
WITH u AS (
  SELECT {_C} AS c, 'skills' AS domain, element_id, {_V} AS v FROM skill_sheet WHERE scale_id = 'IM'
  UNION ALL SELECT {_C}, 'knowledge', element_id, {_V} FROM knowledge_sheet WHERE scale_id = 'IM'
  UNION ALL SELECT {_C}, 'abilities', element_id, {_V} FROM ability_sheet WHERE scale_id = 'IM'),
m AS (SELECT c, domain, element_id, avg(v) AS importance FROM u
      WHERE c IS NOT NULL AND v IS NOT NULL GROUP BY c, domain, element_id),
t AS (SELECT {_C} AS c, arg_min(struct_pack(title := title), (file_id, row_num)).title AS title
      FROM occupation_sheet WHERE onet_soc_code IS NOT NULL GROUP BY 1)
SELECT m.c AS onet_soc_code, any_value(t.title) AS title,
       list(struct_pack(domain := m.domain, element_id := m.element_id, importance := m.importance)
            ORDER BY m.domain, m.element_id NULLS FIRST) AS elements
FROM m LEFT JOIN t ON m.c = t.c GROUP BY m.c"""


_VALUES = " UNION ALL ".join(
    f"SELECT '{sheet}' AS table_name, {element} AS element_id, scale_id, release, {sql_number('data_value')} AS v "
    f"FROM {sheet} JOIN workbook_files USING (file_id) WHERE v IS NOT NULL AND scale_id IS NOT NULL{more}"
    for sheet, element, more in (
        *[(r.sheet, "element_id", " AND element_id IS NOT NULL") for r in ELEMENT_SHEETS], ("task_rating_sheet", "CAST(NULL AS VARCHAR)", ""),
    )
)

VALUE_SHIFTS_SQL = f"""
WITH v AS (SELECT *, coalesce(element_id, '') AS e FROM ({_VALUES})),
s AS (SELECT table_name, e, any_value(element_id) AS element_id, scale_id, release, count(*) AS n, list(v) AS vs,
             lag(release) OVER w AS p, lag(count(*)) OVER w AS pn, lag(list(v)) OVER w AS ps
      FROM v GROUP BY table_name, e, scale_id, release WINDOW w AS (PARTITION BY table_name, e, scale_id ORDER BY release)),
x AS (SELECT table_name, e, scale_id, release, unnest(list_distinct(list_concat(vs, ps))) AS x FROM s WHERE p IS NOT NULL),
up AS (SELECT x.*, count(*) FILTER (WHERE v.release = s.release) / s.n AS own, count(*) FILTER (WHERE v.release = s.p) / s.pn AS before
       FROM x JOIN s USING (table_name, e, scale_id, release)
       JOIN v ON v.table_name = x.table_name AND v.e = x.e AND v.scale_id = x.scale_id AND v.release IN (s.release, s.p) AND v.v <= x.x
       GROUP BY x.table_name, x.e, x.scale_id, x.release, x.x, s.n, s.pn)
SELECT table_name, s.element_id, scale_id, release, s.p AS previous_release, s.n AS rating_values, s.pn AS previous_values,
       round(max(abs(own - before)), 9) AS distance, distance > 1.95 * sqrt(1 / s.n + 1 / s.pn) AS shifted
FROM up JOIN s USING (table_name, e, scale_id, release) GROUP BY table_name, s.element_id, scale_id, release, s.p, s.n, s.pn"""

_SURVEYED = " UNION ALL ".join(
    f"""SELECT CASE WHEN regexp_full_match(date, '(0[1-9]|1[0-2])/[0-9][0-9][0-9][0-9]') THEN CAST(right(date, 4) AS INTEGER) END AS year,
    coalesce(domain_source, 'Unknown') AS domain_source, '{r.sheet}' AS table_name, element_id, {sql_code("onet_soc_code")} AS c
    FROM {r.sheet} WHERE {sql_number("data_value")} IS NOT NULL AND element_id IS NOT NULL"""
    for r in ELEMENT_SHEETS
)

SURVEYED_OCCUPATIONS_SQL = f"""
SELECT year, domain_source, table_name, element_id, count(DISTINCT c) AS occupations, count(*) AS ratings
FROM ({_SURVEYED}) WHERE year IS NOT NULL AND c <> '' GROUP BY CUBE (year, domain_source, table_name, element_id)"""
