"""The 26-row data-quality report over the nine warehouse tables.

Checks run concurrently. Each fact table's counts, null share and value
statistics come from one fused aggregate; foreign keys take one anti join and
dimension keys one grouped count. Every check runs inside its own handler, so a
check that fails (a missing table, a missing column, an unreadable file) is
recorded as ``ERROR`` and the remaining checks still run. Only report-sized
results (one row per check, at most five sample keys) reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillgrid.functions.cells import sql_number
from skillgrid.spec import DIMENSIONS, RATING_SHEETS

SAMPLE_KEYS = 5

# Check labels of the text report, by check name.
LABELS = {
    "row_count": "row_count",
    "null_pct": "% nulls in data_value",
    "fk_onet_soc_code": "FK check (onet_soc_code)",
    "numeric_stats": "numeric_stats",
}

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.IntegerType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("pct", T.DoubleType()),
        T.StructField("min_val", T.DoubleType()),
        T.StructField("max_val", T.DoubleType()),
        T.StructField("mean_val", T.DoubleType()),
        T.StructField("bad_keys", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


@dataclass
class CheckResult:
    table_name: str
    check_name: str
    key: str | None = None
    count: int | None = None
    pct: float | None = None
    min_val: float | None = None
    max_val: float | None = None
    mean_val: float | None = None
    bad_keys: int | None = None
    status: str = "OK"
    sample: list = field(default_factory=list)
    error: str | None = None


TableSource = Callable[[], DataFrame]


def _percent_half_even(part: int, whole: int) -> float | None:
    if not whole:
        return None
    q, r = divmod(part * 10000, whole)
    if 2 * r > whole or (2 * r == whole and q % 2 == 1):
        q += 1
    return q / 100.0


def _guard(result: CheckResult, fn: Callable[[CheckResult], None]) -> CheckResult:
    try:
        fn(result)
    except Exception as exc:  # any failure becomes an ERROR row; the report goes on
        result.status = "ERROR"
        result.error = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
    return result


def _fact_profile(df: DataFrame) -> dict:
    v = F.col("data_value")
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.min(v).alias("min_val"),
        F.max(v).alias("max_val"),
        F.avg(v).alias("mean_val"),
    ).first()
    return row.asDict()


def _offending(keys: DataFrame) -> tuple[int, list]:
    """Number of offending keys and the first few in key order (nulls first).
    The keys are cached so the count and the sample share one computation."""
    cached = keys.cache()
    try:
        n = cached.count()
        first = cached.orderBy(F.col(cached.columns[0]).asc_nulls_first()).limit(SAMPLE_KEYS)
        return n, [r[0] for r in first.collect()]
    finally:
        cached.unpersist()


def run_checks(tables: Mapping[str, TableSource], parallelism: int = 8) -> list[CheckResult]:
    """Run all 26 checks in report order over table sources (callables returning frames).

    Checks are independent, so they are submitted to Spark concurrently from a
    small thread pool; each fact's count, null share and value statistics come
    from one fused aggregate computed first.
    """
    dims = [d.name for d in DIMENSIONS]
    facts = [r.fact for r in RATING_SHEETS]

    def fused(name: str):
        try:
            return _fact_profile(tables[name]())
        except Exception as exc:  # kept; each check using it re-runs on its own
            return exc

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        profiles = dict(zip(facts, pool.map(fused, facts)))

    def profile(name: str) -> dict:
        p = profiles[name]
        if isinstance(p, Exception):
            raise p
        return p

    def row_count(name: str):
        def run(res: CheckResult):
            if name in facts and not isinstance(profiles[name], Exception):
                res.count = int(profiles[name]["rows"])
                return
            res.count = int(tables[name]().count())

        return run

    def null_pct(name: str):
        def run(res: CheckResult):
            p = profile(name)
            res.pct = _percent_half_even(int(p["nulls"]), int(p["rows"]))

        return run

    def fk(name: str):
        def run(res: CheckResult):
            fact_keys = tables[name]().select(F.col("onet_soc_code").alias("k")).distinct()
            occ = tables["dim_occupations"]().select(F.col("onet_soc_code").alias("k")).where("k IS NOT NULL")
            res.bad_keys, res.sample = _offending(fact_keys.join(occ.distinct(), "k", "left_anti"))
            res.status = "MISMATCH" if res.bad_keys else "OK"

        return run

    def stats(name: str):
        def run(res: CheckResult):
            p = profile(name)
            res.min_val, res.max_val, res.mean_val = p["min_val"], p["max_val"], p["mean_val"]

        return run

    def dup(name: str, key: str):
        def run(res: CheckResult):
            keys = (
                tables[name]()
                .where(F.col(key).isNotNull())
                .groupBy(F.col(key).alias("k"))
                .agg(F.count(F.lit(1)).alias("n"))
                .where("n > 1")
                .select("k")
            )
            res.bad_keys, res.sample = _offending(keys)
            res.status = "DUPLICATES" if res.bad_keys else "OK"

        return run

    keys = {d.name: d.key for d in DIMENSIONS}
    plan = (
        [(CheckResult(n, "row_count"), row_count(n)) for n in dims + facts]
        + [(CheckResult(n, "null_pct"), null_pct(n)) for n in facts]
        + [(CheckResult(n, "fk_onet_soc_code", key="onet_soc_code"), fk(n)) for n in facts]
        + [(CheckResult(n, "numeric_stats"), stats(n)) for n in facts]
        + [
            (CheckResult(n, "duplicate_key", key=keys[n]), dup(n, keys[n]))
            for n in ("dim_skills", "dim_knowledge", "dim_abilities", "dim_tasks", "dim_occupations")
        ]
    )
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda item: _guard(*item), plan))


def report_frame(spark: SparkSession, results: list[CheckResult]) -> DataFrame:
    """The typed report: one row per check in ``seq`` order."""
    rows = [
        (
            i,
            r.table_name,
            r.check_name,
            r.count,
            r.pct,
            r.min_val,
            r.max_val,
            r.mean_val,
            r.bad_keys,
            r.status,
        )
        for i, r in enumerate(results, start=1)
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _py_float(v) -> float | None:
    return None if v is None else float(v)


def render_result(r: CheckResult) -> tuple[str, str, str]:
    """(table, check, result) exactly as the text report writes them."""
    label = LABELS.get(r.check_name) or f"duplicate_{r.key}"
    if r.status == "ERROR":
        return r.table_name, label, f"ERROR: {r.error}"
    if r.check_name == "row_count":
        text = str(r.count)
    elif r.check_name == "null_pct":
        text = repr(_py_float(r.pct))
    elif r.check_name == "numeric_stats":
        text = repr(
            {"min_val": _py_float(r.min_val), "max_val": _py_float(r.max_val), "mean_val": _py_float(r.mean_val)}
        )
    elif r.check_name == "fk_onet_soc_code":
        text = "OK" if r.status == "OK" else f"MISMATCH: {list(r.sample)!r}"
    else:
        text = "OK" if r.status == "OK" else f"DUPLICATES: {list(r.sample)!r}"
    return r.table_name, label, text


def rendered_frame(spark: SparkSession, results: list[CheckResult]) -> DataFrame:
    rows = [(i, *render_result(r)) for i, r in enumerate(results, start=1)]
    return spark.createDataFrame(rows, "seq int, table string, check string, result string")


def write_report_csv(rendered: DataFrame, path: str) -> None:
    """Write the text report as one CSV file (a single part file in ``path``),
    header ``table,check,result``, replacing any earlier report. Fields holding
    commas or quotes are quoted, with quotes doubled; spaces are kept."""
    (
        rendered.coalesce(1)
        .sortWithinPartitions("seq")
        .select("table", "check", "result")
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# --- reference SQL (DuckDB) stating the same results, used by the tests ------


def _report_sql() -> str:
    v = sql_number("data_value")
    facts = (
        ("fact_skills", "skill_sheet"), ("fact_knowledge", "knowledge_sheet"),
        ("fact_abilities", "ability_sheet"), ("fact_task_ratings", "task_rating_sheet"),
    )
    dims = (
        ("dim_occupations", "occupation_sheet"), ("dim_skills", "dim_skills"), ("dim_knowledge", "dim_knowledge"),
        ("dim_abilities", "dim_abilities"), ("dim_tasks", "task_sheet"),
    )
    rows = []
    seq = 0
    for name, src in dims + facts:
        seq += 1
        rows.append(
            f"SELECT {seq}, '{name}', 'row_count', (SELECT count(*) FROM {src}), "
            "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::BIGINT, 'OK'"
        )
    for name, src in facts:
        seq += 1
        num = f"(CAST(count(*) FILTER (WHERE {v} IS NULL) AS BIGINT) * 10000)"
        q, r = f"({num} // count(*))", f"({num} % count(*))"
        pct = (
            f"CASE WHEN count(*) > 0 THEN ({q} + CASE WHEN 2 * {r} > count(*) OR (2 * {r} = count(*) AND {q} % 2 = 1)"
            " THEN 1 ELSE 0 END) / 100.0 END"
        )
        rows.append(
            f"SELECT {seq}, '{name}', 'null_pct', NULL::BIGINT, (SELECT {pct} FROM {src}), "
            "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::BIGINT, 'OK'"
        )
    for name, src in facts:
        seq += 1
        bad = (
            f"(SELECT count(*) FROM (SELECT DISTINCT onet_soc_code FROM {src}) d WHERE onet_soc_code IS NULL OR "
            "onet_soc_code NOT IN (SELECT onet_soc_code FROM occupation_sheet WHERE onet_soc_code IS NOT NULL))"
        )
        rows.append(
            f"SELECT {seq}, '{name}', 'fk_onet_soc_code', NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, "
            f"NULL::DOUBLE, {bad}, CASE WHEN {bad} > 0 THEN 'MISMATCH' ELSE 'OK' END"
        )
    for name, src in facts:
        seq += 1
        rows.append(
            f"SELECT {seq}, '{name}', 'numeric_stats', NULL::BIGINT, NULL::DOUBLE, (SELECT min({v}) FROM {src}), "
            f"(SELECT max({v}) FROM {src}), (SELECT avg({v}) FROM {src}), NULL::BIGINT, 'OK'"
        )
    keys = {"dim_occupations": "onet_soc_code", "dim_tasks": "task_id"}
    for name in ("dim_skills", "dim_knowledge", "dim_abilities", "dim_tasks", "dim_occupations"):
        seq += 1
        src = dict(dims)[name]
        key = keys.get(name, "element_id")
        bad = f"(SELECT count(*) FROM (SELECT {key} FROM {src} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))"
        rows.append(
            f"SELECT {seq}, '{name}', 'duplicate_key', NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, "
            f"NULL::DOUBLE, {bad}, CASE WHEN {bad} > 0 THEN 'DUPLICATES' ELSE 'OK' END"
        )
    body = "\nUNION ALL\n".join(rows)
    return f"""
WITH dim_skills AS (SELECT DISTINCT element_id, element_name FROM skill_sheet),
dim_knowledge AS (SELECT DISTINCT element_id, element_name FROM knowledge_sheet),
dim_abilities AS (SELECT DISTINCT element_id, element_name FROM ability_sheet),
r(seq, table_name, check_name, count, pct, min_val, max_val, mean_val, bad_keys, status) AS (
{body})
SELECT CAST(seq AS INTEGER) AS seq, table_name, check_name, count, pct, min_val, max_val, mean_val,
       CAST(bad_keys AS BIGINT) AS bad_keys, status
FROM r ORDER BY seq"""


DATA_QUALITY_REPORT_SQL = _report_sql()
