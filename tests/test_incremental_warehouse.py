"""Work that is kept up to date delivery by delivery, against the same work done at once."""

from __future__ import annotations

import glob
import os
import shutil
import time
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_dir
from skillgrid.plans import delivery_checks, release_merge, withdrawal
from skillgrid.sources.sheets import Sheets
from skillgrid.spec import DATA_SHEETS, WAREHOUSE_TABLES


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_checks_after_each_delivery_equal_full_checks(spark, scratch_dir, duck_odd, duck_sf001, folder):
    sheets, target = Sheets(spark, data_dir(folder)), os.path.join(scratch_dir, uuid.uuid4().hex)
    order = [r.file_id for r in sheets.workbook_files.orderBy("delivered_at", "file_id").collect()]
    for start, end in [(0, 1), (1, 7), (5, 7), (7, len(order))]:  # the third delivery repeats two files
        ids = order[start:end]
        files = sheets.workbook_files.where(F.col("file_id").isin(ids))
        only_these = {name: sheets[name].where(F.col("file_id").isin(ids)) for name in DATA_SHEETS}
        report = delivery_checks.check_deliveries(only_these, files, target)
        assert report.count() == 9 * max(end, 7 if start else 0)
    assert_same_rows(report, (duck_odd if folder == "odd" else duck_sf001).sql(delivery_checks.FULL_CHECK_AFTER_EACH_FILE_SQL))


def _folders(spark, target, release):
    manifest = spark.read.parquet(f"{target}/manifests/release={release}").collect()
    return {(r.table_name, r.part): r.folder for r in manifest}


class _Interrupted(dict):
    """Sheets of which one can't be read, as when a merge stops halfway."""

    def __getattr__(self, name):
        return self[name]


def test_small_release_rewrites_few_parts_and_a_stopped_merge_changes_nothing(spark, scratch_dir):
    sheets, target = Sheets(spark, data_dir("sf0.001")), os.path.join(scratch_dir, uuid.uuid4().hex)
    delivered = {name: sheets[name] for name in DATA_SHEETS}
    files = sheets.workbook_files
    release_merge.merge_releases(_Interrupted(delivered), files, target)
    last = max(r.release for r in files.collect())
    before = {t: sorted(map(str, release_merge.read_release(spark, target, last, t).collect())) for t in WAREHOUSE_TABLES}

    row = sheets.occupation_sheet.where("onet_soc_code is not null").limit(1).withColumns({"file_id": F.lit(-1).cast("bigint"), "title": F.lit("New")})
    more = files.unionByName(spark.createDataFrame(
        [(-1, "new.xlsx", "Occupation Data", "r99.1", None)], "file_id bigint, path string, sheet_kind string, release string, size_bytes bigint"
    ).withColumn("delivered_at", F.expr("timestamp '2030-01-01'")))
    new = delivered | {"occupation_sheet": delivered["occupation_sheet"].unionByName(row)}
    stopped = {name: rows for name, rows in new.items() if name != "task_rating_sheet"}
    with pytest.raises(KeyError):
        release_merge.merge_releases(_Interrupted(stopped), more, target)
    assert release_merge.merged_releases(spark, target, [last, "r99.1"]) == [last]
    assert before == {t: sorted(map(str, release_merge.read_release(spark, target, last, t).collect())) for t in WAREHOUSE_TABLES}

    report = release_merge.merge_releases(_Interrupted(new), more, target)
    assert report.where("release = 'r99.1' and updated = 1 and table_name = 'dim_occupations'").count() == 1
    assert report.where("release = 'r99.1' and (updated > 0 or added > 0)").count() == 1
    old, now = _folders(spark, target, last), _folders(spark, target, "r99.1")
    assert len(set(now.items()) - set(old.items())) == 1 and old.keys() == now.keys()
    assert before["dim_tasks"] == sorted(map(str, release_merge.read_release(spark, target, "r99.1", "dim_tasks").collect()))


def _state(spark, target):
    return sorted(map(str, withdrawal.current_ratings(spark, target).select(*withdrawal.KEY, "value", "release").collect()))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_withdrawn_releases_might_never_have_been_delivered(spark, scratch_dir, folder):
    sheets, target = Sheets(spark, data_dir(folder)), os.path.join(scratch_dir, uuid.uuid4().hex)
    files = sheets.workbook_files
    assert withdrawal.withdraw_release(sheets, files, "unknown", target).count() == 0
    for nth, release in enumerate(["r25.2", "r25.1", "r26.1"]):
        before = _state(spark, target)
        unreadable = F.raise_error(F.lit("stopped")).cast("string")  # a made-up fault halfway through a withdrawal
        broken = {name: sheets[name] for name in DATA_SHEETS} | {"task_rating_sheet": sheets.task_rating_sheet.withColumn("scale_id", unreadable)}
        with pytest.raises(Exception, match="stopped"):
            withdrawal.withdraw_release(broken, files, release, target)
        assert _state(spark, target) == before
        report = sorted(map(str, withdrawal.withdraw_release(sheets, files, release, target).collect()))
        after = _state(spark, target)
        assert sorted(map(str, withdrawal.withdraw_release(sheets, files, release, target).collect())) == report
        assert _state(spark, target) == after
        gone = ["r25.2", "r25.1", "r26.1"][: nth + 1]
        never = os.path.join(scratch_dir, uuid.uuid4().hex)
        others = files.where(~F.col("release").isin(gone) | F.col("release").isNull())
        withdrawal.withdraw_release(sheets, others, "unknown", never)
        assert after == _state(spark, never)
