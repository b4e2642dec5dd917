"""Shape raw sheets into the star schema: dimensions, facts and surrogate keys."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.cells import count_value, numeric_value, sql_count, sql_number
from skillgrid.spec import DIMENSIONS, RATING_SHEETS
from skillgrid.sources.sheets import Sheets
from skillgrid.sources.storage import materialized


SOURCE = ("file_id", "row_num")


def occupation_dimension(occupations: DataFrame, keep_source: bool = False) -> DataFrame:
    """Every occupation row as delivered: code, title, description (no dedup, no trim)."""
    return occupations.select(*SOURCE * keep_source, "onet_soc_code", "title", "description")


def element_dimension(ratings: DataFrame) -> DataFrame:
    """Distinct exact (element_id, element_name) pairs of an element rating sheet.

    Deduplication is on the pair, so an id delivered under two spellings yields
    two rows and shows up as a key conflict rather than being hidden.
    """
    return ratings.select("element_id", "element_name").distinct()


def task_dimension(tasks: DataFrame, keep_source: bool = False) -> DataFrame:
    """Every task statement row, with the respondent count typed as a whole number."""
    return tasks.select(
        *SOURCE * keep_source,
        "task_id",
        "task",
        "task_type",
        count_value("incumbents_responding").alias("incumbents_responding"),
    )


def rating_fact(ratings: DataFrame, key: str, keep_source: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed fact rows of a rating sheet, one per sheet row, repeats kept.

    Codes, keys, scale, date and domain source are copied unchanged; value and
    standard error are read as numbers and n as a count, unreadable cells null.
    """
    return ratings.select(
        *SOURCE * keep_source,
        "onet_soc_code",
        key,
        "scale_id",
        numeric_value("data_value").alias("data_value"),
        count_value("n").alias("n"),
        numeric_value("standard_error").alias("standard_error"),
        "date",
        "domain_source",
        *extra,
    )


def element_fact(ratings: DataFrame, keep_source: bool = False) -> DataFrame:
    return rating_fact(ratings, "element_id", keep_source)


def task_fact(ratings: DataFrame, keep_source: bool = False) -> DataFrame:
    return rating_fact(ratings, "task_id", keep_source)


def with_surrogate_key(df: DataFrame, order_by: list[str], name: str = "fact_id") -> DataFrame:
    """Number rows 1..N without gaps in ``order_by`` order, fully in parallel.

    Rows move once, into ranges of the order, and are written in order with their place in their
    range. The number of a row is that place plus the rows of all ranges before, one number per range.
    Rows equal in all ``order_by`` columns take any order among themselves; a random draw spreads
    them over ranges, so one row repeated very often is not one task's work.
    """
    ranges = df.withColumn("_draw", F.rand(11)).repartitionByRange(*order_by, "_draw").sortWithinPartitions(*order_by, "_draw")
    # The id holds the range in its upper bits and the row's place there in the lower 33.
    placed = materialized(ranges.drop("_draw").withColumn("_place", F.monotonically_increasing_id()), "numbering")
    part = F.shiftright("_place", 33).cast("int")
    sizes = {r["part"]: r["count"] for r in placed.groupBy(part.alias("part")).count().collect()}  # one per range
    starts = accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1)
    start = F.array(*[F.lit(n).cast("bigint") for n in starts])[part]
    number = start + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.select(number.alias(name), *df.columns)


def numbered_fact(ratings: DataFrame, key: str) -> DataFrame:
    """Typed fact rows with their ``fact_id``. Rows are numbered as delivered, so their cells are read after they are spread."""
    cells = ["onet_soc_code", key, "scale_id", "data_value", "n", "standard_error", "date", "domain_source"]
    numbered = with_surrogate_key(ratings.select("file_id", "row_num", *cells), ["file_id", "row_num"])
    return rating_fact(numbered, key, keep_source=True, extra=("fact_id",)).select("fact_id", "file_id", "row_num", *cells)


def surrogate_keys(task_ratings: DataFrame) -> DataFrame:
    """Task rating facts numbered 1..N in source order (file_id, then row_num)."""
    keyed = with_surrogate_key(
        task_ratings.select("file_id", "row_num", "onet_soc_code", "task_id", "scale_id"),
        ["file_id", "row_num"],
    )
    return keyed


def warehouse_frames(sheets: Sheets) -> dict[str, DataFrame]:
    """The nine warehouse tables as lazy frames over the raw sheets."""
    frames: dict[str, DataFrame] = {
        "dim_occupations": occupation_dimension(sheets.occupation_sheet),
        "dim_tasks": task_dimension(sheets.task_sheet),
    }
    for r in RATING_SHEETS:
        raw = sheets[r.sheet]
        if r.domain:
            frames[r.dimension] = element_dimension(raw)
        frames[r.fact] = rating_fact(raw, r.key, keep_source=True)
    return frames


def dimension_frame(sheets: Sheets, dim_name: str) -> DataFrame:
    dim = next(d for d in DIMENSIONS if d.name == dim_name)
    if dim.distinct_pairs:
        return element_dimension(sheets[dim.sheet])
    if dim.name == "dim_tasks":
        return task_dimension(sheets.task_sheet)
    return occupation_dimension(sheets.occupation_sheet)


def key_conflicts(sheets: Sheets) -> DataFrame:
    """Non-null dimension keys carried by more than one dimension row.

    ``rows`` counts the dimension rows with the key and ``distinct_rows`` how
    many different rows they are. Rows are first collapsed to distinct
    (key, row) groups with their multiplicity, so a hot key's exact copies are
    combined map-side before the per-key shuffle.
    """
    parts = []
    for d in DIMENSIONS:
        dim = dimension_frame(sheets, d.name).where(F.col(d.key).isNotNull())
        per_row = dim.groupBy(*dim.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            per_row.groupBy(F.col(d.key).alias("key"))
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(d.name).alias("table_name"), "key", "rows", "distinct_rows")
        )
    return _union(parts)


def table_row_counts(sheets: Sheets) -> DataFrame:
    """Rows each of the nine warehouse tables receives from the delivered sheets."""
    parts = []
    for d in DIMENSIONS:
        parts.append(
            dimension_frame(sheets, d.name)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(d.name).alias("table_name"), "rows")
        )
    for r in RATING_SHEETS:
        parts.append(
            sheets[r.sheet].agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(r.fact).alias("table_name"), "rows")
        )
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- reference SQL (DuckDB) stating the same results, used by the tests ------


OCCUPATION_DIMENSION_SQL = "SELECT onet_soc_code, title, description FROM occupation_sheet"
SKILL_DIMENSION_SQL = "SELECT DISTINCT element_id, element_name FROM skill_sheet"
TASK_DIMENSION_SQL = f"""
SELECT task_id, task, task_type, {sql_count("incumbents_responding")} AS incumbents_responding
FROM task_sheet"""


def _fact_sql(sheet: str, key: str) -> str:
    return f"""
SELECT onet_soc_code, {key}, scale_id, {sql_number("data_value")} AS data_value,
       {sql_count("n")} AS n, {sql_number("standard_error")} AS standard_error, date, domain_source
FROM {sheet}"""


SKILL_FACT_SQL = _fact_sql("skill_sheet", "element_id")
TASK_FACT_SQL = _fact_sql("task_rating_sheet", "task_id")
TASK_FACT_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY file_id, row_num) AS fact_id,
       file_id, row_num, onet_soc_code, task_id, scale_id
FROM task_rating_sheet"""

_DIMS_SQL = f"""
dim_occupations AS (SELECT onet_soc_code, title, description FROM occupation_sheet),
dim_skills AS (SELECT DISTINCT element_id, element_name FROM skill_sheet),
dim_knowledge AS (SELECT DISTINCT element_id, element_name FROM knowledge_sheet),
dim_abilities AS (SELECT DISTINCT element_id, element_name FROM ability_sheet),
dim_tasks AS (SELECT task_id, task, task_type,
              {sql_count("incumbents_responding")} AS incumbents_responding FROM task_sheet)"""

WAREHOUSE_ROW_COUNTS_SQL = f"""
WITH {_DIMS_SQL}
SELECT 'dim_occupations' AS table_name, count(*) AS rows FROM dim_occupations
UNION ALL SELECT 'dim_skills', count(*) FROM dim_skills
UNION ALL SELECT 'dim_knowledge', count(*) FROM dim_knowledge
UNION ALL SELECT 'dim_abilities', count(*) FROM dim_abilities
UNION ALL SELECT 'dim_tasks', count(*) FROM dim_tasks
UNION ALL SELECT 'fact_skills', count(*) FROM skill_sheet
UNION ALL SELECT 'fact_knowledge', count(*) FROM knowledge_sheet
UNION ALL SELECT 'fact_abilities', count(*) FROM ability_sheet
UNION ALL SELECT 'fact_task_ratings', count(*) FROM task_rating_sheet"""


def _conflicts_sql(dim: str, key: str) -> str:
    return f"""
SELECT '{dim}' AS table_name, {key} AS key, count(*) AS rows,
       count(DISTINCT {dim}) AS distinct_rows
FROM {dim} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""


DIMENSION_KEY_CONFLICTS_SQL = f"WITH {_DIMS_SQL}\n" + "\nUNION ALL".join(
    _conflicts_sql(d, k)
    for d, k in (
        ("dim_occupations", "onet_soc_code"),
        ("dim_skills", "element_id"),
        ("dim_knowledge", "element_id"),
        ("dim_abilities", "element_id"),
        ("dim_tasks", "task_id"),
    )
)
