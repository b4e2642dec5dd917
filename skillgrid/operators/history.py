"""How occupations and ratings change over deliveries, releases and survey years."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.functions.cells import normalized_code, numeric_value, sql_code, sql_number
from skillgrid.sources.sheets import Sheets
from skillgrid.spec import ELEMENT_SHEETS, RATING_SHEETS

# Decimal places of a mean change between two years.
CHANGE_DECIMALS = 9


def occupation_history(occupations: DataFrame, files: DataFrame) -> DataFrame:
    """Every version of an occupation's title and description, with the time it was valid.

    Rows of one code that arrived at the same moment count as one delivery, of which the
    last row is taken; so a code has at most one row per delivery before its
    versions are ordered. The same texts again start no version, a return to earlier ones does.
    """
    delivered = (
        occupations.join(files.select("file_id", "delivered_at"), "file_id")
        .withColumn("code", normalized_code("onet_soc_code")).where("code != ''")
        .groupBy("code", "delivered_at")
        .agg(F.max_by(F.struct("title", "description"), F.struct("file_id", "row_num")).alias("texts"))
    )
    order = Window.partitionBy("code").orderBy("delivered_at")
    starts = delivered.withColumn("before", F.lag("texts").over(order)).where("before is null or not texts <=> before")
    return starts.select(
        F.col("code").alias("onet_soc_code"), F.row_number().over(order).alias("version"), "texts.title", "texts.description",
        F.col("delivered_at").alias("valid_from"), F.lead("delivered_at").over(order).alias("valid_to"),
    )


def release_diff(sheets: Sheets, from_release: str = "r26.1", to_release: str = "r26.2") -> DataFrame:
    """Value of every rating as of two releases, its change, and whether it is added, changed or unchanged.

    A rating's value as of a release is the last one delivered in files of that or earlier releases.
    Both values come from one aggregation over the ratings.
    """
    files = sheets.workbook_files.where(F.col("release") <= to_release).select(
        "file_id", "delivered_at", (F.col("release") <= from_release).alias("is_old")
    )
    rated = reduce(DataFrame.unionAll, [
        sheets[r.sheet].select(
            F.lit(r.sheet).alias("table_name"), normalized_code("onet_soc_code").alias("onet_soc_code"),
            F.col(r.key).alias("item_id"), "scale_id", numeric_value("data_value").alias("value"), "file_id", "row_num",
        )
        for r in RATING_SHEETS
    ]).where("onet_soc_code != '' and item_id is not null and scale_id is not null")
    place = F.struct("delivered_at", "file_id", "row_num")
    ends = rated.join(files, "file_id").groupBy("table_name", "onet_soc_code", "item_id", "scale_id").agg(
        F.max_by(F.struct("value"), F.when(F.col("is_old"), place)).alias("old"), F.max_by("value", place).alias("new_value")
    )
    status = F.when(F.col("old").isNull(), "added").when(F.col("old.value").eqNullSafe(F.col("new_value")), "unchanged")
    return ends.select(
        "table_name", "onet_soc_code", "item_id", "scale_id", F.col("old.value").alias("old_value"), "new_value",
        (F.col("new_value") - F.col("old.value")).alias("change"), status.otherwise("changed").alias("status"),
    )


def element_trends(sheets: Sheets, scale: str = "IM") -> DataFrame:
    """Mean yearly change of each element's rating over the occupations rated in both years, all weighted equally."""
    survey_year = F.when(F.col("date").rlike(r"\A(0[1-9]|1[0-2])/[0-9]{4}\z"), F.substring("date", 4, 4).cast("int"))
    rated = reduce(DataFrame.unionAll, [
        sheets[r.sheet].where(F.col("scale_id") == scale).select(
            F.lit(r.sheet).alias("table_name"), normalized_code("onet_soc_code").alias("code"), "element_id",
            survey_year.alias("year"), numeric_value("data_value").alias("value"),
        )
        for r in ELEMENT_SHEETS
    ]).where("code != '' and element_id is not null and year is not null and value is not null")
    yearly = rated.groupBy("table_name", "code", "element_id", "year").agg(F.avg("value").alias("mean"))
    by_year = Window.partitionBy("table_name", "code", "element_id").orderBy("year")
    changes = yearly.select(
        "table_name", "element_id", "year", (F.col("year") - F.lag("year").over(by_year)).alias("years"),
        (F.col("mean") - F.lag("mean").over(by_year)).alias("change"),
    ).where("years = 1")
    return changes.groupBy("table_name", "element_id", "year").agg(
        F.count("*").alias("occupations"), F.round(F.avg("change"), CHANGE_DECIMALS).alias("mean_change")
    )


def titles_at_delivery(sheets: Sheets) -> DataFrame:
    """Every rating row with the occupation title that was in force when it was delivered.

    All ratings of a code in one file share the title, so one row per code and file is placed on
    the code's timeline, between the deliveries of its titles, and takes the last one before it. A code rated very often
    has no more such rows than there are files.
    """
    files = sheets.workbook_files.select("file_id", "delivered_at")
    rated = reduce(DataFrame.unionAll, [
        sheets[r.sheet].select(F.lit(r.sheet).alias("table_name"), "file_id", "row_num", normalized_code("onet_soc_code").alias("code"))
        for r in RATING_SHEETS
    ]).join(files, "file_id")
    title = F.struct("title", F.col("delivered_at").alias("title_delivered_at"))
    titles = sheets.occupation_sheet.join(files, "file_id").select(
        normalized_code("onet_soc_code").alias("code"), "delivered_at", F.lit(False).alias("rated"), "file_id", "row_num", title.alias("named")
    )
    ratings = rated.where("code != ''").groupBy("code", "file_id", "delivered_at").agg(F.lit(True).alias("rated")).select(
        "code", "delivered_at", "rated", "file_id", F.lit(0).cast("bigint").alias("row_num"), F.lit(None).cast(titles.schema["named"].dataType).alias("named")
    )
    timeline = Window.partitionBy("code").orderBy("delivered_at", "rated", "file_id", "row_num")
    in_force = titles.unionByName(ratings).withColumn("named", F.last("named", ignorenulls=True).over(timeline)).where("rated")
    return rated.join(in_force.select("code", "file_id", "named"), ["code", "file_id"], "left").select(
        "table_name", "file_id", "row_num", F.col("code").alias("onet_soc_code"), "named.*"
    )


def ambiguous_title_periods(occupations: DataFrame, files: DataFrame) -> DataFrame:
    """Periods in which a title stood for two or more occupations, with their number.

    A code takes a title up when a version of it starts and lays it down when that version ends. Changes at
    the same moment are added up first, so a period only ends when the number of occupations changes.
    """
    held = occupation_history(occupations, files).where("title is not null")
    changes = held.select("title", F.col("valid_from").alias("at"), F.lit(1).alias("change")).unionAll(
        held.where("valid_to is not null").select("title", "valid_to", F.lit(-1))
    ).groupBy("title", "at").agg(F.sum("change").alias("change")).where("change != 0")
    timeline = Window.partitionBy("title").orderBy("at")
    return changes.select(
        "title", F.col("at").alias("valid_from"), F.lead("at").over(timeline).alias("valid_to"), F.sum("change").over(timeline).alias("codes")
    ).where("codes >= 2")


# --- reference SQL (DuckDB) stating the same results, used by the tests ------

_V = sql_number("data_value")
_C = sql_code("onet_soc_code")

OCCUPATION_VERSIONS_SQL = f"""
WITH d AS (SELECT {_C} AS c, f.delivered_at, s.title, s.description
           FROM occupation_sheet s JOIN workbook_files f USING (file_id) WHERE {_C} <> ''
           QUALIFY row_number() OVER (PARTITION BY c, f.delivered_at ORDER BY s.file_id DESC, s.row_num DESC) = 1),
p AS (SELECT *, lag(title) OVER w AS old_title, lag(description) OVER w AS old_description, row_number() OVER w AS nth
      FROM d WINDOW w AS (PARTITION BY c ORDER BY delivered_at)),
v AS (SELECT * FROM p WHERE nth = 1 OR title IS DISTINCT FROM old_title OR description IS DISTINCT FROM old_description)
SELECT c AS onet_soc_code, CAST(row_number() OVER w AS INTEGER) AS version, title, description,
       delivered_at AS valid_from, lead(delivered_at) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY c ORDER BY delivered_at)"""

_RATED_ITEMS = " UNION ALL ".join(
    f"SELECT '{sheet}' AS table_name, file_id, row_num, {_C} AS c, {key} AS item_id, scale_id, date, {_V} AS v FROM {sheet}"
    for sheet, key in (
        ("skill_sheet", "element_id"), ("knowledge_sheet", "element_id"), ("ability_sheet", "element_id"), ("task_rating_sheet", "task_id"),
    )
)

RELEASE_DIFFERENCES_SQL = f"""
WITH r AS (SELECT u.*, f.release, f.delivered_at FROM ({_RATED_ITEMS}) u JOIN workbook_files f USING (file_id)
           WHERE c <> '' AND item_id IS NOT NULL AND scale_id IS NOT NULL AND f.release <= 'r26.2'),
new AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY table_name, c, item_id, scale_id
                                                   ORDER BY delivered_at DESC, file_id DESC, row_num DESC) = 1),
old AS (SELECT * FROM r WHERE release <= 'r26.1' QUALIFY row_number() OVER (PARTITION BY table_name, c, item_id, scale_id
                                                   ORDER BY delivered_at DESC, file_id DESC, row_num DESC) = 1)
SELECT table_name, c AS onet_soc_code, item_id, scale_id, old.v AS old_value, new.v AS new_value, new.v - old.v AS change,
       CASE WHEN old.file_id IS NULL THEN 'added' WHEN old.v IS NOT DISTINCT FROM new.v THEN 'unchanged' ELSE 'changed' END AS status
FROM new LEFT JOIN old USING (table_name, c, item_id, scale_id)"""

YEARLY_IMPORTANCE_CHANGES_SQL = f"""
WITH m AS (SELECT table_name, c, item_id, CAST(right(date, 4) AS INTEGER) AS year, avg(v) AS mean FROM ({_RATED_ITEMS})
           WHERE table_name <> 'task_rating_sheet' AND scale_id = 'IM' AND c <> '' AND item_id IS NOT NULL AND v IS NOT NULL
             AND regexp_full_match(date, '(0[1-9]|1[0-2])/[0-9][0-9][0-9][0-9]') GROUP BY ALL)
SELECT a.table_name, a.item_id AS element_id, a.year, count(*) AS occupations, round(avg(a.mean - b.mean), 9) AS mean_change
FROM m a JOIN m b ON a.table_name = b.table_name AND a.c = b.c AND a.item_id = b.item_id AND a.year = b.year + 1
GROUP BY a.table_name, a.item_id, a.year"""


TITLES_IN_FORCE_SQL = f"""
WITH t AS (SELECT {_C} AS c, f.delivered_at, s.title FROM occupation_sheet s JOIN workbook_files f USING (file_id)
           QUALIFY row_number() OVER (PARTITION BY c, f.delivered_at ORDER BY s.file_id DESC, s.row_num DESC) = 1),
r AS (SELECT u.*, f.delivered_at FROM ({_RATED_ITEMS}) u JOIN workbook_files f USING (file_id))
SELECT r.table_name, r.file_id, r.row_num, r.c AS onet_soc_code, t.title, t.delivered_at AS title_delivered_at
FROM r ASOF LEFT JOIN t ON nullif(r.c, '') = t.c AND r.delivered_at >= t.delivered_at"""

SHARED_TITLE_PERIODS_SQL = f"""
WITH h AS ({OCCUPATION_VERSIONS_SQL}),
times AS (SELECT DISTINCT title, unnest([valid_from, valid_to]) AS moment FROM h WHERE title IS NOT NULL),
counted AS (SELECT t.title, t.moment, count(h.title) AS codes FROM times t
            LEFT JOIN h ON h.title = t.title AND h.valid_from <= t.moment AND (h.valid_to IS NULL OR h.valid_to > t.moment)
            WHERE t.moment IS NOT NULL GROUP BY 1, 2),
changed AS (SELECT * FROM counted QUALIFY codes IS DISTINCT FROM lag(codes) OVER (PARTITION BY title ORDER BY moment))
SELECT title, moment AS valid_from, lead(moment) OVER (PARTITION BY title ORDER BY moment) AS valid_to, codes FROM changed QUALIFY codes >= 2"""
