"""Delivery bookkeeping: late and empty files, per-release volumes, per-file
quality, correction deltas and the latest-value (upsert) view of ratings."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.functions.cells import (
    is_rejected_number,
    is_suppressed,
    normalized_code,
    numeric_value,
    sql_code,
    sql_number,
)
from skillgrid.operators.model import _union
from skillgrid.sources.sheets import Sheets
from skillgrid.sources.storage import path_exists
from skillgrid.spec import DATA_SHEETS, RATING_SHEETS

# Nominal publication date of each release, 00:00 UTC, in release order.
RELEASE_DATES = (
    ("r24.1", "2024-01-15"),
    ("r24.2", "2024-07-15"),
    ("r25.1", "2025-01-15"),
    ("r25.2", "2025-07-15"),
    ("r26.1", "2026-01-15"),
    ("r26.2", "2026-07-15"),
)
CORRECTION_SUFFIX = "(correction).xlsx"


def _utc_micros(day: str) -> int:
    return int(datetime.fromisoformat(day).replace(tzinfo=timezone.utc).timestamp()) * 1_000_000


def _next_release_date(release: F.Column) -> F.Column:
    expr = None
    for (rel, _), (_, nxt) in zip(RELEASE_DATES, RELEASE_DATES[1:]):
        ts = F.timestamp_micros(F.lit(_utc_micros(nxt)))
        expr = F.when(release == rel, ts) if expr is None else expr.when(release == rel, ts)
    return expr


def late_files(files: DataFrame) -> DataFrame:
    """Files delivered at or after the nominal date of the release after theirs."""
    nxt = _next_release_date(F.col("release"))
    micros = F.unix_micros(F.col("delivered_at")) - F.unix_micros(nxt)
    return files.where(F.col("delivered_at") >= nxt).select(
        "file_id",
        "release",
        "delivered_at",
        F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("days_late"),
    )


def file_row_counts(sheets: Sheets, names=DATA_SHEETS) -> DataFrame:
    """Sheet rows per file_id over the given sheets (counted map-side per sheet)."""
    return _union(
        [
            sheets[n].groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
            for n in names
        ]
    ).groupBy("file_id").agg(F.sum("rows").alias("rows"))


def empty_deliveries(sheets: Sheets) -> DataFrame:
    """Listed files that contributed no row to any sheet."""
    seen = _union([sheets[n].select("file_id").distinct() for n in DATA_SHEETS])
    return sheets.workbook_files.join(seen, "file_id", "left_anti").select(
        "file_id", "path", "sheet_kind", "size_bytes"
    )


def release_summary(sheets: Sheets) -> DataFrame:
    """Listed files and sheet rows per (release, sheet kind) of the file list."""
    files = sheets.workbook_files.select("file_id", "release", "sheet_kind")
    return (
        files.join(file_row_counts(sheets), "file_id", "left")
        .groupBy("release", "sheet_kind")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def file_quality_audit(sheets: Sheets) -> DataFrame:
    """Per rating-kind file: rows and quality counts, to decide on acceptance.

    Rows are first reduced to (file, code) groups with their counts; only the
    distinct codes then meet the occupation list in the orphan test.
    """
    occ = (
        sheets.occupation_sheet.select(F.col("onet_soc_code").alias("code"))
        .where("code IS NOT NULL")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    files = sheets.workbook_files
    parts = []
    for r in RATING_SHEETS:
        v = F.col("data_value")
        per_code = (
            sheets[r.sheet]
            .groupBy("file_id", F.col("onet_soc_code").alias("code"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(numeric_value(v).isNull()).alias("null_values"),
                F.count_if(is_rejected_number(v)).alias("rejected_values"),
                F.count_if(is_suppressed("recommend_suppress")).alias("suppressed"),
            )
        )
        per_file = (
            per_code.join(occ, "code", "left")
            .groupBy("file_id")
            .agg(
                F.sum("rows").alias("rows"),
                F.sum("null_values").alias("null_values"),
                F.sum("rejected_values").alias("rejected_values"),
                F.sum(F.when(F.col("known").isNull(), F.col("rows")).otherwise(0)).alias("orphan_codes"),
                F.sum("suppressed").alias("suppressed"),
            )
        )
        cols = ["rows", "null_values", "rejected_values", "orphan_codes", "suppressed"]
        parts.append(
            files.where(F.col("sheet_kind") == r.kind)
            .select("file_id")
            .join(per_file, "file_id", "left")
            .select("file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
        )
    return _union(parts)


# Default acceptance limits for a delivered rating file, as shares of its rows.
ACCEPTANCE_LIMITS = {"null_share": 0.10, "rejected_share": 0.02, "orphan_share": 0.10, "suppressed_share": 0.25}


def file_acceptance(audit: DataFrame, limits: dict | None = None) -> DataFrame:
    """Accept or reject each delivered rating file from its quality counts.

    A file is rejected when it has no rows or when any share (null values,
    unreadable values, orphan codes, suppressed rows) exceeds its limit;
    ``reasons`` names every limit broken.
    """
    limits = {**ACCEPTANCE_LIMITS, **(limits or {})}
    rows = F.col("rows")
    shares = {
        "null_share": F.col("null_values") / rows,
        "rejected_share": F.col("rejected_values") / rows,
        "orphan_share": F.col("orphan_codes") / rows,
        "suppressed_share": F.col("suppressed") / rows,
    }
    with_shares = audit.select(
        "file_id", "rows", *[F.when(rows > 0, expr).alias(name) for name, expr in shares.items()]
    )
    broken = [F.when(F.col(name) > F.lit(limits[name]), F.lit(name)) for name in shares]
    reasons = F.array_compact(F.array(F.when(rows == 0, F.lit("no_rows")), *broken))
    return with_shares.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def delivery_order(ratings: DataFrame, files: DataFrame) -> DataFrame:
    """Rating rows with their file's delivery time and correction flag; rows of
    unlisted files drop."""
    listed = files.select("file_id", "delivered_at", F.col("path").endswith(CORRECTION_SUFFIX).alias("is_correction"))
    return ratings.join(listed, "file_id")


def _rating_key(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        normalized_code("onet_soc_code").alias("code"),
        numeric_value("data_value").alias("value"),
    )


RATING_KEY = ("code", "task_id", "scale_id")


def with_previous(df: DataFrame, keys: list[str], segment: list[str], order: str, value: str) -> DataFrame:
    """Add the previous row's ``value`` within each key (``prev_value``) and whether there is such a row (``has_prev``).

    Rows are in the order of the ``segment`` columns, then ``order``. The value before a row is found
    within its own segment; a segment's first row takes the last value of the segment before it, from a table with
    one row per key and segment. So no task holds all rows of a frequent key, only those of one segment.
    """
    inner = Window.partitionBy(*keys, *segment).orderBy(order)
    local = df.withColumns({"_lag": F.lag(value).over(inner), "_first": F.row_number().over(inner) == 1})
    across = Window.partitionBy(*keys).orderBy(*segment)
    segments = df.groupBy(*keys, *segment).agg(F.max_by(F.struct(value), order).alias("_last"))
    carried = segments.select(
        F.lag("_last").over(across).alias("_carry"), *[F.col(c).alias(f"_{c}") for c in (*keys, *segment)]
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*keys, *segment)]
    return local.join(carried, same).select(
        *df.columns,
        F.when(F.col("_first"), F.col(f"_carry.{value}")).otherwise(F.col("_lag")).alias("prev_value"),
        (~F.col("_first") | F.col("_carry").isNotNull()).alias("has_prev"),
    )


def correction_changes(task_ratings: DataFrame, files: DataFrame) -> DataFrame:
    """For each correction-file row, the previous delivered value of its key.

    Only keys that a correction file rates are ordered. Exact copies of a sheet
    row (same file and row) share one position in delivery order, so they are
    collapsed first and expanded at the end; a copy is never its own predecessor.
    """
    keyed = _rating_key(delivery_order(task_ratings, files)).where(
        F.col("code").isNotNull() & F.col("task_id").isNotNull() & F.col("scale_id").isNotNull()
    )
    corrected = keyed.where("is_correction").select(*RATING_KEY).distinct()
    positions = keyed.join(corrected, list(RATING_KEY), "left_semi").groupBy(
        *RATING_KEY, "delivered_at", "file_id", "row_num", "is_correction"
    ).agg(F.first("value", ignorenulls=True).alias("value"), F.count(F.lit(1)).alias("copies"))
    with_prev = with_previous(positions, list(RATING_KEY), ["delivered_at", "file_id"], "row_num", "value")
    return with_prev.where(F.col("is_correction") & F.col("has_prev")).select(
        F.col("code").alias("onet_soc_code"),
        "task_id",
        "scale_id",
        F.col("prev_value").alias("old_value"),
        F.col("value").alias("new_value"),
        "file_id",
        "row_num",
        (~F.col("prev_value").eqNullSafe(F.col("value"))).alias("changed"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy"),
    ).drop("_copy")


UPSERT_KEY = ("onet_soc_code", "task_id", "scale_id")


def rating_versions(task_ratings: DataFrame, files: DataFrame) -> DataFrame:
    """Keyed, ordered task rating rows ready to merge: key, value, date, source
    position, and one version each."""
    keyed = _rating_key(delivery_order(task_ratings, files)).where(
        F.col("code").isNotNull() & F.col("task_id").isNotNull() & F.col("scale_id").isNotNull()
    )
    return keyed.select(
        F.col("code").alias("onet_soc_code"),
        "task_id",
        "scale_id",
        F.col("value").alias("data_value"),
        "date",
        "file_id",
        "row_num",
        "delivered_at",
        F.lit(1).cast("bigint").alias("versions"),
    )


def latest_by_key(versions: DataFrame) -> DataFrame:
    """Collapse versions to the last one per key in delivery order, summing versions.

    ``max_by`` is an ordinary aggregate with map-side partial results, so a key
    delivered many times does not pile its rows into one task.
    """
    order = F.struct("delivered_at", "file_id", "row_num")
    latest = F.max_by(F.struct("data_value", "date", "file_id", "row_num", "delivered_at"), order)
    return (
        versions.groupBy(*UPSERT_KEY)
        .agg(latest.alias("_l"), F.sum("versions").alias("versions"))
        .select(*UPSERT_KEY, "_l.data_value", "_l.date", "_l.file_id", "_l.row_num", "_l.delivered_at", "versions")
    )


def merge_delivery(current: DataFrame, applied_files: DataFrame, delivery: DataFrame) -> DataFrame:
    """Merge one delivery's versions into the current table by key.

    Rows of files already listed in ``applied_files`` are skipped, so applying
    the same delivery twice changes nothing.
    """
    fresh = delivery.join(applied_files.select("file_id").distinct(), "file_id", "left_anti")
    return latest_by_key(current.unionByName(fresh.select(*current.columns)))


def upsert_ratings(task_ratings: DataFrame, files: DataFrame, target: str) -> DataFrame:
    """Merge the deliveries in ``files`` that ``target`` has not seen into its current table, and return that table.

    Each merge writes a new version of the current table and then records its
    files; a version counts only once its files are recorded, so a merge that
    stopped half-way is repeated, and applying a delivery twice changes nothing.
    """
    spark = task_ratings.sparkSession
    record = spark.read.schema("file_id bigint, version int")
    applied = record.parquet(f"{target}/applied") if path_exists(spark, f"{target}/applied") else None
    version = (applied.agg(F.max("version")).first()[0] or 0) if applied is not None else 0
    new_files = files if applied is None else files.join(applied, "file_id", "left_anti")
    if not new_files.isEmpty():
        delivery = rating_versions(task_ratings, new_files)
        if version:
            merged = merge_delivery(spark.read.parquet(f"{target}/current-{version}"), applied, delivery)
        else:
            merged = latest_by_key(delivery)
        version += 1
        merged.write.mode("overwrite").parquet(f"{target}/current-{version}")
        new_files.select("file_id", F.lit(version).alias("version")).distinct().write.mode("append").parquet(f"{target}/applied")
    elif not version:
        return latest_by_key(rating_versions(task_ratings, files)).drop("delivered_at")
    return spark.read.parquet(f"{target}/current-{version}").drop("delivered_at")


# --- reference SQL (DuckDB) stating the same results, used by the tests ------

_V = sql_number("data_value")
_RATING = ("skill_sheet", "knowledge_sheet", "ability_sheet", "task_rating_sheet")
_ALL = ("occupation_sheet", "task_sheet", *_RATING)

LATE_FILES_SQL = """
WITH r(release, nominal) AS (VALUES
  ('r24.1', TIMESTAMPTZ '2024-01-15 00:00:00+00'), ('r24.2', TIMESTAMPTZ '2024-07-15 00:00:00+00'),
  ('r25.1', TIMESTAMPTZ '2025-01-15 00:00:00+00'), ('r25.2', TIMESTAMPTZ '2025-07-15 00:00:00+00'),
  ('r26.1', TIMESTAMPTZ '2026-01-15 00:00:00+00'), ('r26.2', TIMESTAMPTZ '2026-07-15 00:00:00+00')),
n AS (SELECT release, lead(nominal) OVER (ORDER BY nominal) AS next_date FROM r)
SELECT f.file_id, f.release, f.delivered_at,
       CAST(floor((epoch_us(f.delivered_at) - epoch_us(n.next_date)) / 86400000000) AS INTEGER) AS days_late
FROM workbook_files f JOIN n ON f.release = n.release
WHERE n.next_date IS NOT NULL AND f.delivered_at >= n.next_date"""

EMPTY_DELIVERIES_SQL = "SELECT file_id, path, sheet_kind, size_bytes FROM workbook_files WHERE file_id NOT IN (" + (
    " UNION ".join(f"SELECT file_id FROM {s}" for s in _ALL)
) + ")"

RELEASE_VOLUMES_SQL = """
WITH rows_per_file AS (SELECT file_id, count(*) AS rows FROM (""" + " UNION ALL ".join(
    f"SELECT file_id FROM {s}" for s in _ALL
) + """) GROUP BY file_id)
SELECT f.release, f.sheet_kind, count(*) AS files, CAST(coalesce(sum(r.rows), 0) AS BIGINT) AS rows
FROM workbook_files f LEFT JOIN rows_per_file r ON f.file_id = r.file_id GROUP BY 1, 2"""

FILE_QUALITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT f.file_id, count(s.file_id) AS rows,
       count(s.file_id) FILTER (WHERE {_V.replace("data_value", "s.data_value")} IS NULL) AS null_values,
       count(s.file_id) FILTER (WHERE s.data_value IS NOT NULL
                                AND {_V.replace("data_value", "s.data_value")} IS NULL) AS rejected_values,
       count(s.file_id) FILTER (WHERE s.onet_soc_code IS NULL OR s.onet_soc_code NOT IN
           (SELECT onet_soc_code FROM occupation_sheet WHERE onet_soc_code IS NOT NULL)) AS orphan_codes,
       count(s.file_id) FILTER (WHERE s.recommend_suppress = 'Y') AS suppressed
FROM workbook_files f LEFT JOIN {sheet} s ON f.file_id = s.file_id
WHERE f.sheet_kind = '{kind}' GROUP BY f.file_id"""
    for sheet, kind in (
        ("skill_sheet", "Skills"), ("knowledge_sheet", "Knowledge"),
        ("ability_sheet", "Abilities"), ("task_rating_sheet", "Task Ratings"),
    )
)

_KEYED_TASK_RATINGS = f"""
k AS (SELECT {sql_code("t.onet_soc_code")} AS c, t.task_id, t.scale_id, {_V.replace("data_value", "t.data_value")} AS v,
             t.date, t.file_id, t.row_num, f.delivered_at, ends_with(f.path, '(correction).xlsx') AS corr
      FROM task_rating_sheet t JOIN workbook_files f ON t.file_id = f.file_id
      WHERE {sql_code("t.onet_soc_code")} IS NOT NULL AND t.task_id IS NOT NULL AND t.scale_id IS NOT NULL)"""

CORRECTION_CHANGES_SQL = f"""
WITH {_KEYED_TASK_RATINGS},
p AS (SELECT c, task_id, scale_id, delivered_at, file_id, row_num, corr, any_value(v) AS v, count(*) AS copies
      FROM k GROUP BY ALL),
w AS (SELECT *, lag(v) OVER o AS old_value, lag(1) OVER o AS has_prev FROM p
      WINDOW o AS (PARTITION BY c, task_id, scale_id ORDER BY delivered_at, file_id, row_num))
SELECT c AS onet_soc_code, task_id, scale_id, old_value, v AS new_value, file_id, row_num,
       old_value IS DISTINCT FROM v AS changed
FROM w, range(copies) WHERE corr AND has_prev IS NOT NULL"""

LATEST_TASK_RATINGS_SQL = f"""
WITH {_KEYED_TASK_RATINGS}
SELECT onet_soc_code, task_id, scale_id, l.v AS data_value, l.date, l.file_id, l.row_num, versions FROM (
  SELECT c AS onet_soc_code, task_id, scale_id,
         arg_max(struct_pack(v := v, date := date, file_id := file_id, row_num := row_num),
                 (delivered_at, file_id, row_num)) AS l,
         count(*) AS versions
  FROM k GROUP BY 1, 2, 3)"""
