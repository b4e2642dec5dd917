"""Steps that keep their memory, passes and moved rows small as tables grow."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skillgrid.operators import learning
from skillgrid.operators.reconcile import differing_rows
from skillgrid.plans import release_merge, warehouse
from skillgrid.sources.sheets import Sheets
from conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeats_are_dropped_after_rows_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "ROWS_PER_TASK", 1000)
    # Made-up rows: each twice, half of them with a null; then also one row with very many copies.
    twice = spark.range(4000).selectExpr("if(id % 2 = 0, id % 2000, null) as a", "string(id % 2000) as b")
    total, kept = warehouse.distinct_rows(twice)
    plan = plan_of(kept)
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")  # nothing is gathered before the exchange
    assert total == 4000 and sorted(map(str, kept.collect())) == sorted(map(str, set(twice.collect())))
    frequent = twice.unionAll(spark.range(5000).selectExpr("7 as a", "'many' as b"))
    total, kept = warehouse.distinct_rows(frequent)
    assert plan_of(kept).count("Exchange hashpartitioning") == 2
    assert total == 9000 and sorted(map(str, kept.collect())) == sorted(map(str, set(frequent.collect())))


def test_stored_rows_move_once_when_a_release_is_merged(spark):
    rows = lambda values: spark.createDataFrame(values, "part int, id int, content struct<v: int>, place struct<n: int>")
    merged = release_merge.merged_rows(rows([(0, 1, (5,), (2,)), (0, 1, (6,), (3,)), (1, 2, (7,), (4,))]), rows([(0, 1, (4,), (1,))]), ("id",))
    assert plan_of(merged).count("Exchange hashpartitioning") == 2  # the delivered rows by key, then all by part
    assert {(r.id, r.content.v, r.before and r.before.v) for r in merged.collect()} == {(1, 6, 4), (2, 7, None)}


def test_only_rows_near_a_difference_move(spark):
    rows = spark.range(2000).selectExpr("1L AS file_id", "id AS row_num", "cast(id AS string) AS data_value")
    changed = rows.selectExpr("file_id", "row_num", "if(row_num % 1000 = 303, '0.01', data_value) AS data_value")
    found = differing_rows(rows, changed)
    assert "BroadcastHashJoin" in plan_of(found)
    assert {(r.row_num, r.status) for r in found.collect()} == {(303, "changed"), (1303, "changed")}


def test_offsets_for_several_shrinkages_come_from_one_fit(spark):
    rows = [("t", "IM", f"c{i % 3}", f"e{i % 4}", float(i % 5)) for i in range(40)]
    known = spark.createDataFrame(rows, "table_name string, scale_id string, onet_soc_code string, item_id string, v double")
    both = {r.item_id: r.b_item for r in learning.fit_biases(known, 5.0, 100.0)[2].collect()}
    for i, shrink in enumerate((5.0, 100.0)):
        for r in learning.fit_biases(known, shrink)[2].collect():
            assert both[r.item_id][i] == pytest.approx(r.b_item[0])


def test_offsets_with_and_without_held_out_rows_come_from_one_fit(spark):
    rows = [("t", "IM", f"c{i % 3}", f"e{i % 4}", float(i % 5), i % 7 > 0) for i in range(40)] + [("t", "LV", "c0", "e9", 2.0, False)]
    known = spark.createDataFrame(rows, "table_name string, scale_id string, onet_soc_code string, item_id string, v double, seen boolean")
    both = {(r.scale_id, r.item_id): r.b_item for r in learning.fit_biases(known, 5.0, 100.0, seen=F.col("seen"))[2].collect()}
    assert both["LV", "e9"][:2] == [None, None]
    for start, part in ((0, known.where("seen")), (2, known)):
        for r in learning.fit_biases(part, 5.0, 100.0)[2].collect():
            assert both[r.scale_id, r.item_id][start:start + 2] == pytest.approx(r.b_item)


def test_suppression_model_trains_on_cells_read_once(spark, monkeypatch):
    plans, fit = [], learning.fit_suppression_model
    monkeypatch.setattr(learning, "fit_suppression_model", lambda train: plans.append(plan_of(train)) or fit(train))
    assert learning.suppression_classifier(Sheets(spark, data_dir("sf0.001"))).count() == 2
    assert "data_value" not in plans[0]
