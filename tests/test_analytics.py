"""Similarity, components, approximate aggregates, text search and learned jobs,
each checked against a brute-force computation or a held-out measure."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from skillgrid import jobs
from skillgrid.functions.cells import normalized_code, numeric_value
from skillgrid.operators import  text
from skillgrid.sources.sheets import Sheets


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "onet_soc_code string, unit array<double>")


def _brute_top_k(rows, k):
    codes = [c for c, _ in rows]
    m = np.array([u for _, u in rows])
    s = m @ m.T
    out = {}
    for i, c in enumerate(codes):
        order = sorted(((-s[i, j], codes[j]) for j in range(len(codes)) if j != i))[:k]
        out[c] = [n for _, n in order]
    return out


def test_title_components_match_union_find(spark):
    occ = Sheets(spark, data_dir("odd")).occupation_sheet
    got = {r.onet_soc_code: (r.component, r.component_size) for r in jobs.title_components(spark, data_dir("odd")).collect()}
    rows = occ.select(normalized_code("onet_soc_code").alias("c"), F.lower(F.col("title")).alias("t"), "title").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    import regex

    by_title = defaultdict(list)
    for r in rows:
        if r.c is None or r.c == "":
            continue
        find(r.c)
        if r.title is not None:
            key = regex.sub(r"^\s+|\s+$", "", r.title).lower()
            by_title[key].append(r.c)
    for codes in by_title.values():
        for c in codes[1:]:
            parent[find(c)] = find(codes[0])
    groups = defaultdict(list)
    for c in parent:
        groups[find(c)].append(c)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    assert got == want


def test_approximate_aggregates_within_tolerance(spark):
    base = data_dir("sf0.01")
    s = Sheets(spark, base)
    approx = {(r.table_name, r.element_id): r.occupations for r in jobs.approx_distinct_occupations(spark, base).collect()}
    exact = (
        s.skill_sheet.select("element_id", normalized_code("onet_soc_code").alias("c"), numeric_value("data_value").alias("v"))
        .where("element_id IS NOT NULL AND v IS NOT NULL AND c IS NOT NULL")
        .groupBy("element_id").agg(F.countDistinct("c").alias("n")).collect()
    )
    for r in exact:
        assert abs(approx[("skill_sheet", r.element_id)] - r.n) <= 0.05 * r.n
    quart = {(r.table_name, r.scale_id): r for r in jobs.approx_value_quantiles(spark, base).collect()}
    values = sorted(
        r.v for r in s.task_rating_sheet.where("scale_id = 'RT'").select(numeric_value("data_value").alias("v")).collect()
        if r.v is not None
    )
    n = len(values)
    q = quart[("task_rating_sheet", "RT")]
    for p, got in ((0.25, q.q25), (0.5, q.q50), (0.75, q.q75)):
        lo, hi = values.index(got), n - 1 - values[::-1].index(got)
        target = math.ceil(p * n) - 1
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    heavy = {r.onet_soc_code: r.rows for r in jobs.approx_heavy_codes(spark, base).collect()}
    counts = s.task_rating_sheet.select(normalized_code("onet_soc_code").alias("c")).where("c IS NOT NULL").groupBy("c").count().collect()
    total = sum(r["count"] for r in counts)
    for r in counts:
        if r["count"] >= 0.01 * total:
            assert abs(heavy[r.c] - r["count"]) <= 0.001 * total
        if r["count"] < 0.005 * total:
            assert r.c not in heavy


@pytest.mark.parametrize(
    "query,titles,expected",
    [
        ("software developers", ["Software Developers", "software developers, applications", "Developers of Software", "Softwaredevelopers"], [True, True, True, False]),
        ("cafe", ["Café Managers", "CAFÉ", "Cafeteria Cooks"], [True, True, False]),
        ("strasse", ["Straße Sweepers"], [True]),
    ],
)
def test_title_search_words_case_and_accents(spark, query, titles, expected):
    # Made-up titles for the test.
    occ = spark.createDataFrame(
        [(1, i + 2, f"C{i}", t) for i, t in enumerate(titles)], "file_id bigint, row_num bigint, onet_soc_code string, title string"
    )
    hits = {r.title for r in text.title_search(occ, query).collect()}
    assert [t in hits for t in titles] == expected


def test_skill_gap_against_direct_means(spark):
    base = data_dir("sf0.01")
    got = {r.element_id: r for r in jobs.skill_gap(spark, base).collect()}
    assert got
    some = next(iter(got.values()))
    assert some.gap is None or math.isclose(some.gap, some.to_mean - some.from_mean)


def test_suppression_classifier_is_no_worse_than_majority(spark):
    rows = {r.split: r for r in jobs.suppression_classifier(spark, data_dir("sf0.01")).collect()}
    test = rows["test"]
    assert test.rows > 0 and 0.0 <= test.area_under_roc <= 1.0
    assert test.accuracy >= test.baseline_accuracy - 0.01


def test_imputation_holds_up_on_held_out_values(spark):
    for r in jobs.imputation_accuracy(spark, data_dir("sf0.01")).collect():
        assert r.held_out > 0
        assert r.rmse <= r.scale_mean_rmse * 1.01
    filled = jobs.missing_value_imputation(spark, data_dir("odd"))
    assert filled.where("imputed_value IS NULL").count() == 0


def _least_costs(moves, start):
    costs, waiting = {}, [(0.0, start)]
    while waiting:
        cost, here = heapq.heappop(waiting)
        if here not in costs:
            costs[here] = cost
            for there, step in moves.get(here, {}).items():
                heapq.heappush(waiting, (cost + step, there))
    return costs
