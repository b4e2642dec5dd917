"""Writing jobs: refresh, incremental loads, partitioned facts, streams, keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import write_golden
from skillgrid import jobs
from skillgrid.operators.deliveries import upsert_ratings, with_previous
from skillgrid.operators.model import with_surrogate_key
from skillgrid.plans import warehouse
from skillgrid.sources.sheets import Sheets


def test_surrogate_keys_are_gap_free_in_source_order(spark):
    df = jobs.surrogate_keys(spark, data_dir("odd"))
    rows = df.select("fact_id", "file_id", "row_num").collect()
    n = Sheets(spark, data_dir("odd")).task_rating_sheet.count()
    ids = sorted(r.fact_id for r in rows)
    assert ids == list(range(1, n + 1))
    by_id = sorted(rows, key=lambda r: r.fact_id)
    keys = [(r.file_id, r.row_num) for r in by_id]
    assert keys == sorted(keys)


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    base = Sheets(spark, data_dir("sf0.001")).task_rating_sheet.select("file_id", "row_num", "task_id")
    a = with_surrogate_key(base.repartition(1), ["file_id", "row_num"])
    b = with_surrogate_key(base.repartition(7), ["file_id", "row_num"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_surrogate_keys_of_heavily_repeated_rows(spark):
    # Made up: one sheet row delivered 50 times among a few ordinary rows.
    rows = [(1, 5, "hot")] * 50 + [(1, 2, "a"), (1, 9, "b"), (2, 1, "c")]
    df = spark.createDataFrame(rows, "file_id bigint, row_num bigint, v string")
    got = sorted(tuple(r) for r in with_surrogate_key(df, ["file_id", "row_num"]).collect())
    assert [g[0] for g in got] == list(range(1, 54))
    assert got[0][1:] == (1, 2, "a") and got[-1][1:] == (2, 1, "c")
    assert {g[3] for g in got[1:51]} == {"hot"} and got[51][1:] == (1, 9, "b")
    assert with_surrogate_key(df.where("false"), ["file_id", "row_num"]).count() == 0


def test_refresh_aborts_on_conflicts_and_keeps_old_tables(spark, tmp_path):
    clean = write_golden(spark, str(tmp_path / "clean"))
    first = {r.table_name: r for r in warehouse.refresh_warehouse(Sheets(spark, clean), str(tmp_path / "wh"), "golden_wh").collect()}
    assert all(r.loaded for r in first.values())
    assert first["fact_skills"].staged_rows == 10
    before = spark.table("golden_wh.fact_skills").count()
    ids = sorted(r.fact_id for r in spark.table("golden_wh.fact_skills").collect())
    assert ids == list(range(1, 11))
    # the sf0.001 deliveries repeat occupation codes, so nothing may be replaced
    second = warehouse.refresh_warehouse(Sheets(spark, data_dir("sf0.001")), str(tmp_path / "wh"), "golden_wh").collect()
    assert not any(r.loaded for r in second)
    assert any(r.conflicting_keys > 0 for r in second)
    assert spark.table("golden_wh.fact_skills").count() == before
    # a rerun on the clean input gives the same tables
    warehouse.refresh_warehouse(Sheets(spark, clean), str(tmp_path / "wh"), "golden_wh")
    assert sorted(map(tuple, spark.table("golden_wh.fact_skills").collect())) == sorted(
        map(tuple, spark.read.parquet(spark.table("golden_wh.fact_skills").inputFiles()[0].rsplit("/", 1)[0]).collect())
    )


def test_incremental_load_resumes_without_duplicates(spark, tmp_path):
    sheets = Sheets(spark, data_dir("sf0.001"))
    target = str(tmp_path / "inc")
    partial = warehouse.load_new_files(sheets, target, files_per_batch=4, max_batches=2).collect()
    assert len(partial) == 8
    final = warehouse.load_new_files(sheets, target, files_per_batch=4).collect()
    again = warehouse.load_new_files(sheets, target, files_per_batch=4).collect()
    assert sorted(map(tuple, final)) == sorted(map(tuple, again))
    once = warehouse.load_new_files(sheets, str(tmp_path / "inc_once")).collect()
    assert sorted(map(tuple, final)) == sorted(map(tuple, once))
    files = sheets.workbook_files.count()
    assert len(final) == files and len({r.file_id for r in final}) == files
    # a load that stopped before it was recorded leaves rows behind, which do not count
    left = spark.read.parquet(f"{target}/fact_task_ratings").drop("load").limit(3)
    left.write.parquet(f"{target}/fact_task_ratings/load=load-stopped")
    facts = warehouse.loaded_table(spark, target, "fact_task_ratings")
    assert facts.count() == sheets.task_rating_sheet.count()
    assert dict(facts.dtypes)["data_value"] == "double"
    assert warehouse.loaded_table(spark, target, "dim_occupations").count() == sheets.occupation_sheet.count()
    assert warehouse.loaded_table(spark, target, "dim_tasks").count() == sheets.task_sheet.count()
    elements = warehouse.loaded_table(spark, target, "dim_skills")
    assert elements.exceptAll(sheets.skill_sheet.select("element_id", "element_name").distinct()).count() == 0
    assert elements.count() == sheets.skill_sheet.select("element_id", "element_name").distinct().count()
    counts = {r.file_id: r.rows_loaded for r in final}
    per_file = {r.file_id: r["count"] for r in sheets.skill_sheet.groupBy("file_id").count().collect()}
    for fid, n in per_file.items():
        assert counts[fid] == n
    assert {r.status for r in final if r.rows_loaded == 0} <= {"empty"}


def test_partitioned_write_replaces_only_present_partitions(spark, tmp_path):
    sheets = Sheets(spark, data_dir("sf0.001"))
    target = str(tmp_path / "parts")
    report = {(r.table_name, r.scale_id): r.rows for r in warehouse.write_partitioned_facts(sheets, target).collect()}
    expected = {
        ("fact_skills", r.scale_id): r["count"] for r in sheets.skill_sheet.groupBy("scale_id").count().collect()
    }
    for key, n in expected.items():
        assert report[key] == n
    # rewrite with only IM rows: the LV partition must survive
    im_only = sheets.skill_sheet.where("scale_id = 'IM'")
    from skillgrid.operators.model import rating_fact

    (
        rating_fact(im_only, "element_id", keep_source=True).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("scale_id").parquet(f"{target}/fact_skills")
    )
    after = {r.scale_id: r["count"] for r in spark.read.parquet(f"{target}/fact_skills").groupBy("scale_id").count().collect()}
    assert after["LV"] == expected[("fact_skills", "LV")]


def _split_input(spark, tmp_path, parts: int) -> str:
    src = str(tmp_path / "landing")
    rows = Sheets(spark, data_dir("sf0.001")).task_rating_sheet
    rows.repartition(parts, "file_id", "row_num").write.mode("overwrite").parquet(os.path.join(src, "task_rating_sheet.parquet"))
    return src


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_quarantine_splits_every_row(spark, tmp_path, folder):
    sheets = Sheets(spark, data_dir(folder))
    target = str(tmp_path / "q")
    quarantined = warehouse.quarantine_task_ratings(sheets.task_rating_sheet, target).count()
    loaded = spark.read.parquet(f"{target}/fact_task_ratings")
    assert quarantined + loaded.count() == sheets.task_rating_sheet.count()
    assert quarantined == spark.read.parquet(f"{target}/quarantined").count()
    assert dict(loaded.dtypes)["data_value"] == "double"
    clean = sheets.task_rating_sheet.where("onet_soc_code is null and false")
    assert warehouse.quarantine_task_ratings(clean, str(tmp_path / "none")).count() == 0


def test_previous_value_across_segments_matches_a_plain_lag(spark):
    """Made up: one key with 300,000 rows over many files, small keys, null values, and columns that are only carried."""
    hot = spark.range(300_000).selectExpr(
        "'hot' as k", "id % 97 as file_id", "id div 97 as o", "if(id % 5 = 0, null, cast(id % 1009 as double)) as v", "'kept' as extra"
    )
    few = spark.createDataFrame([(k, f, o, float(o), "kept") for k in ("a", "b") for f in (1, 2) for o in range(3)], hot.schema)
    df = hot.unionAll(few).withColumn("at", F.when(F.col("file_id") != 3, F.col("file_id") % 10))
    out = with_previous(df, ["k"], ["at", "file_id"], "o", "v")
    plain = Window.partitionBy("k").orderBy("at", "file_id", "o")
    expected = df.select("*", F.lag("v").over(plain).alias("prev_value"), F.lag(F.lit(1)).over(plain).isNotNull().alias("has_prev"))
    assert out.count() == df.count()
    assert out.exceptAll(expected).count() == 0


def test_upserting_deliveries_one_at_a_time_equals_one_pass(spark, tmp_path):
    sheets = Sheets(spark, data_dir("sf0.001"))
    ratings, files = sheets.task_rating_sheet, sheets.workbook_files
    kinds = files.where("sheet_kind = 'Task Ratings'")
    ids = [r.file_id for r in kinds.orderBy(F.desc("file_id")).select("file_id").collect()]
    target = str(tmp_path / "current")
    for file_id in [*ids, ids[0]]:  # the latest delivery arrives first and is repeated at the end
        result = upsert_ratings(ratings, files.where(F.col("file_id") == file_id), target)
    once = upsert_ratings(ratings, files, str(tmp_path / "once"))
    assert sorted(map(str, result.collect())) == sorted(map(str, once.collect()))


def test_deduplicated_ratings_are_typed_facts(spark, tmp_path):
    sheets = Sheets(spark, data_dir("sf0.001"))
    report = {r.table_name: r for r in warehouse.deduplicate_ratings(sheets, str(tmp_path)).collect()}
    written = spark.read.parquet(str(tmp_path / "fact_skills"))
    assert dict(written.dtypes)["data_value"] == "double" and written.count() == report["skill_sheet"].distinct_rows


def test_facts_have_their_number_in_ad_hoc_sql(spark):
    sheets = Sheets(spark, data_dir("sf0.001"))
    found = warehouse.warehouse_sql(sheets, "select min(fact_id), max(fact_id), count(distinct fact_id) from fact_skills").first()
    assert tuple(found) == (1, sheets.skill_sheet.count(), sheets.skill_sheet.count())
