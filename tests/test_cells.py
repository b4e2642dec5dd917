"""Reading raw cells: numbers, counts, codes."""

from __future__ import annotations

from pyspark.sql import functions as F

from skillgrid.functions.cells import count_value, normalized_code, numeric_value


def _read(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(fn("c")).collect()]


def test_numbers(spark):
    cells = [" 3.45 ", "3,45", "NaN", "inf", "1d", "", "NA", "n/a", "*", "bad", None, "-2", "+0.50", " 4.10\t", "3.", ".5"]
    assert _read(spark, numeric_value, cells) == [
        3.45, None, None, None, None, None, None, None, None, None, None, -2.0, 0.5, 4.1, None, None,
    ]


def test_counts(spark):
    cells = ["8", "8.0", " 12.0 ", "8.5", "NA", "", None, "-3", "99999999999999999999"]
    assert _read(spark, count_value, cells) == [8, 8, 12, None, None, None, None, None, None]


def test_codes(spark):
    cells = [" 11-1011.00", "11-1011.00 ", "\t11-1011.00", "ab-1", None, "   "]
    assert _read(spark, normalized_code, cells) == ["11-1011.00", "11-1011.00", "11-1011.00", "AB-1", None, ""]


def test_reading_stays_in_generated_code(spark):
    df = spark.createDataFrame([("1.5",)], "c string").select(numeric_value(F.col("c")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
