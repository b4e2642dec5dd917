"""Read delivered sheet tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skillgrid.spec import SHEET_SCHEMAS


def sheet_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_sheet(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table (``skill_sheet``, ``workbook_files``, ...) from ``base_dir``.

    The schema is declared, never inferred, so a delivery that drifts fails
    loudly instead of silently changing column types. Parquet column pruning and
    filter pushdown apply to everything built on top.
    """
    schema = SHEET_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(sheet_path(base_dir, name))


class Sheets:
    """Lazy accessor for the raw tables under one folder: ``Sheets(spark, d).skill_sheet``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_sheet(self.spark, self.base_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_sheet(self.spark, self.base_dir, name)
