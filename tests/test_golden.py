"""Hand-computed results on a ten-row delivery (one case per semantic trap)."""

from __future__ import annotations

import glob
import os

import pytest

from fixtures import write_golden
from skillgrid import jobs


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def test_top_ratings_order_and_drops(spark, golden):
    rows = [tuple(r) for r in jobs.top_ratings(spark, golden).collect()]
    # element names come from the same sheet, so E9 is a known element
    assert rows == [
        ("Analysts", "Unknown", 5.0),
        ("Software Developers", "Logic", 4.5),
        ("lead software developers", "Logic", 4.5),
        ("Software Developers", "Writing", 3.0),
        ("Analysts", "Logic", 2.25),
        ("Analysts", "Logic", 2.0),
        ("lead software developers", "Writing", None),
    ]


def test_top_by_average_merges_titles_and_rounds_half_up(spark, golden):
    rows = [tuple(r) for r in jobs.top_by_average(spark, golden).collect()]
    assert rows == [("lead software developers", 4.5), ("Software Developers", 3.75), ("Analysts", 3.08)]


def test_title_pattern_ignores_case(spark, golden):
    rows = [tuple(r) for r in jobs.top_ratings_matching(spark, golden).collect()]
    assert rows == [
        ("Software Developers", "Logic", 4.5),
        ("lead software developers", "Logic", 4.5),
        ("Software Developers", "Writing", 3.0),
        ("lead software developers", "Writing", None),
    ]


def test_like_pattern_has_no_escape_character(spark, golden):
    assert jobs.top_ratings_matching(spark, golden, pattern="%\\%").count() == 0
    assert jobs.top_ratings_matching(spark, golden, pattern="Analyst_").count() == 3


def test_report_text_rows(spark, golden, tmp_path):
    path = str(tmp_path / "report")
    rows = {(r.table, r.check): r.result for r in jobs.report_csv(spark, golden, csv_path=path).collect()}
    assert rows[("fact_skills", "row_count")] == "10"
    assert rows[("fact_skills", "% nulls in data_value")] == "10.0"
    assert rows[("fact_skills", "FK check (onet_soc_code)")] == "MISMATCH: [None, 'O9']"
    assert rows[("fact_skills", "numeric_stats")] == "{'min_val': 1.5, 'max_val': 6.0, 'mean_val': 3.75}"
    assert rows[("dim_skills", "duplicate_element_id")] == "OK"
    assert rows[("dim_occupations", "duplicate_onet_soc_code")] == "OK"
    parts = glob.glob(os.path.join(path, "*.csv"))
    assert len(parts) == 1
    text = open(parts[0], encoding="utf-8").read().splitlines()
    assert text[0] == "table,check,result"
    assert len(text) == 27
    assert "fact_skills,numeric_stats,\"{'min_val': 1.5, 'max_val': 6.0, 'mean_val': 3.75}\"" in text


def test_typed_report(spark, golden):
    rows = jobs.validation_report(spark, golden).collect()
    assert [r.seq for r in rows] == list(range(1, 27))
    fk = next(r for r in rows if r.table_name == "fact_skills" and r.check_name == "fk_onet_soc_code")
    assert (fk.bad_keys, fk.status) == (2, "MISMATCH")
    stats = next(r for r in rows if r.table_name == "fact_skills" and r.check_name == "numeric_stats")
    assert (stats.min_val, stats.max_val, stats.mean_val) == (1.5, 6.0, 3.75)
    pct = next(r for r in rows if r.table_name == "fact_skills" and r.check_name == "null_pct")
    assert pct.pct == 10.0


def test_unknown_element_is_an_orphan(spark, golden):
    fk = {(r.table_name, r.column_name): (r.orphan_values, r.orphan_rows) for r in jobs.all_foreign_keys(spark, golden).collect()}
    # element dims come from the same sheet, so only the unknown occupation codes are orphans
    assert fk[("fact_skills", "onet_soc_code")] == (2, 2)
    assert fk[("fact_skills", "element_id")] == (0, 0)


def test_file_acceptance_names_broken_limits(spark):
    from skillgrid.operators.deliveries import file_acceptance

    # Made-up audit rows: a clean file, an empty one, one with many orphans.
    audit = spark.createDataFrame(
        [(1, 100, 1, 0, 2, 3), (2, 0, 0, 0, 0, 0), (3, 10, 0, 0, 5, 0)],
        "file_id bigint, rows bigint, null_values bigint, rejected_values bigint, orphan_codes bigint, suppressed bigint",
    )
    got = {r.file_id: (r.accepted, r.reasons) for r in file_acceptance(audit).collect()}
    assert got == {1: (True, []), 2: (False, ["no_rows"]), 3: (False, ["orphan_share"])}


def test_late_files_boundaries(spark):
    import datetime as dt

    from skillgrid.operators.deliveries import late_files
    from skillgrid.spec import SHEET_SCHEMAS

    utc = dt.timezone.utc
    # Made-up deliveries around the r25.1 -> r25.2 boundary (2025-07-15 00:00 UTC).
    files = spark.createDataFrame(
        [
            (1, "a.xlsx", "Skills", "r25.1", dt.datetime(2025, 7, 14, 23, 59, 59, tzinfo=utc), 1),
            (2, "b.xlsx", "Skills", "r25.1", dt.datetime(2025, 7, 15, 0, 0, 0, tzinfo=utc), 1),
            (3, "c.xlsx", "Skills", "r25.1", dt.datetime(2025, 7, 16, 23, 0, 0, tzinfo=utc), 1),
            (4, "d.xlsx", "Skills", "r26.2", dt.datetime(2027, 1, 1, tzinfo=utc), None),
            (5, "e.xlsx", "Skills", "r24.1", dt.datetime(2025, 1, 1, tzinfo=utc), 1),
        ],
        SHEET_SCHEMAS["workbook_files"],
    )
    got = {r.file_id: r.days_late for r in late_files(files).collect()}
    assert got == {2: 0, 3: 1, 5: 170}
