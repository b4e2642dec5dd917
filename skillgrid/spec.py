"""Declarative description of the raw sheets and the star-schema warehouse.

One spec drives loading, querying and validation: which sheet feeds which
dimension and fact, the declared schema of every raw sheet, and the primary and
foreign keys of the warehouse tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_RATING_TAIL = (
    ("scale_id", S),
    ("scale_name", S),
    ("data_value", S),
    ("n", S),
    ("standard_error", S),
    ("date", S),
    ("domain_source", S),
    ("recommend_suppress", S),
)

# Declared schemas of the raw delivery tables: every sheet cell is text.
SHEET_SCHEMAS: dict[str, T.StructType] = {
    "workbook_files": _schema(
        ("file_id", L),
        ("path", S),
        ("sheet_kind", S),
        ("release", S),
        ("delivered_at", T.TimestampType()),
        ("size_bytes", L),
    ),
    "occupation_sheet": _schema(
        ("file_id", L), ("row_num", L), ("onet_soc_code", S), ("title", S), ("description", S)
    ),
    "task_sheet": _schema(
        ("file_id", L),
        ("row_num", L),
        ("onet_soc_code", S),
        ("task_id", S),
        ("task", S),
        ("task_type", S),
        ("incumbents_responding", S),
        ("date", S),
        ("domain_source", S),
    ),
    "skill_sheet": _schema(
        ("file_id", L), ("row_num", L), ("onet_soc_code", S), ("element_id", S),
        ("element_name", S), *_RATING_TAIL,
    ),
    "knowledge_sheet": _schema(
        ("file_id", L), ("row_num", L), ("onet_soc_code", S), ("element_id", S),
        ("element_name", S), *_RATING_TAIL,
    ),
    "ability_sheet": _schema(
        ("file_id", L), ("row_num", L), ("onet_soc_code", S), ("element_id", S),
        ("element_name", S), *_RATING_TAIL,
    ),
    "task_rating_sheet": _schema(
        ("file_id", L), ("row_num", L), ("onet_soc_code", S), ("task_id", S), *_RATING_TAIL,
    ),
    "rating_scales": _schema(
        ("scale_id", S), ("scale_name", S), ("minimum", T.DoubleType()), ("maximum", T.DoubleType())
    ),
}


@dataclass(frozen=True)
class RatingSheet:
    """A rating sheet and the warehouse tables it feeds."""

    sheet: str
    fact: str
    kind: str  # sheet_kind in workbook_files
    key: str  # element_id or task_id
    dimension: str  # dimension of ``key``
    domain: str | None = None  # skills, knowledge or abilities for element sheets


ELEMENT_SHEETS: tuple[RatingSheet, ...] = (
    RatingSheet("skill_sheet", "fact_skills", "Skills", "element_id", "dim_skills", "skills"),
    RatingSheet("knowledge_sheet", "fact_knowledge", "Knowledge", "element_id", "dim_knowledge", "knowledge"),
    RatingSheet("ability_sheet", "fact_abilities", "Abilities", "element_id", "dim_abilities", "abilities"),
)
TASK_RATINGS = RatingSheet(
    "task_rating_sheet", "fact_task_ratings", "Task Ratings", "task_id", "dim_tasks"
)
RATING_SHEETS: tuple[RatingSheet, ...] = (*ELEMENT_SHEETS, TASK_RATINGS)
BY_SHEET: dict[str, RatingSheet] = {r.sheet: r for r in RATING_SHEETS}


@dataclass(frozen=True)
class Dimension:
    """A warehouse dimension, its source sheet and primary key."""

    name: str
    sheet: str
    key: str
    kind: str
    distinct_pairs: bool  # derived as distinct (element_id, element_name) pairs


# Dimensions in the order the load and the report list them.
DIMENSIONS: tuple[Dimension, ...] = (
    Dimension("dim_occupations", "occupation_sheet", "onet_soc_code", "Occupation Data", False),
    Dimension("dim_skills", "skill_sheet", "element_id", "Skills", True),
    Dimension("dim_knowledge", "knowledge_sheet", "element_id", "Knowledge", True),
    Dimension("dim_abilities", "ability_sheet", "element_id", "Abilities", True),
    Dimension("dim_tasks", "task_sheet", "task_id", "Task Statements", False),
)
BY_DIMENSION: dict[str, Dimension] = {d.name: d for d in DIMENSIONS}

# The nine warehouse tables in load order.
WAREHOUSE_TABLES: tuple[str, ...] = (
    *(d.name for d in DIMENSIONS),
    *(r.fact for r in RATING_SHEETS),
)

# Sheet kind of each raw sheet table, as workbook_files names it.
SHEET_KINDS: dict[str, str] = {
    "occupation_sheet": "Occupation Data",
    "task_sheet": "Task Statements",
    "skill_sheet": "Skills",
    "knowledge_sheet": "Knowledge",
    "ability_sheet": "Abilities",
    "task_rating_sheet": "Task Ratings",
}
DATA_SHEETS: tuple[str, ...] = tuple(SHEET_KINDS)

# Declared foreign keys of the facts: (fact, column, dimension, dimension column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = tuple(
    fk
    for r in RATING_SHEETS
    for fk in (
        (r.fact, "onet_soc_code", "dim_occupations", "onet_soc_code"),
        (r.fact, r.key, r.dimension, r.key),
    )
)

# Workbook header of each column, as the delivered spreadsheets spell it.
HEADERS: dict[str, dict[str, str]] = {
    "occupation_sheet": {
        "O*NET-SOC Code": "onet_soc_code", "Title": "title", "Description": "description",
    },
    "task_sheet": {
        "O*NET-SOC Code": "onet_soc_code", "Task ID": "task_id", "Task": "task",
        "Task Type": "task_type", "Incumbents Responding": "incumbents_responding",
        "Date": "date", "Domain Source": "domain_source",
    },
    **{
        r.sheet: {
            "O*NET-SOC Code": "onet_soc_code",
            **({"Element ID": "element_id", "Element Name": "element_name"} if r.domain
               else {"Task ID": "task_id"}),
            "Scale ID": "scale_id", "Scale Name": "scale_name", "Data Value": "data_value",
            "N": "n", "Standard Error": "standard_error", "Date": "date",
            "Domain Source": "domain_source", "Recommend Suppress": "recommend_suppress",
        }
        for r in RATING_SHEETS
    },
}
KIND_TO_SHEET: dict[str, str] = {v: k for k, v in SHEET_KINDS.items()}


def _fact_schema(key: str) -> T.StructType:
    return _schema(
        ("fact_id", L), ("file_id", L), ("row_num", L), ("onet_soc_code", S), (key, S), ("scale_id", S),
        ("data_value", T.DoubleType()), ("n", L), ("standard_error", T.DoubleType()), ("date", S),
        ("domain_source", S),
    )


# Typed schemas of the nine warehouse tables (facts keep their source position).
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_occupations": _schema(("onet_soc_code", S), ("title", S), ("description", S)),
    "dim_skills": _schema(("element_id", S), ("element_name", S)),
    "dim_knowledge": _schema(("element_id", S), ("element_name", S)),
    "dim_abilities": _schema(("element_id", S), ("element_name", S)),
    "dim_tasks": _schema(("task_id", S), ("task", S), ("task_type", S), ("incumbents_responding", L)),
    "fact_skills": _fact_schema("element_id"),
    "fact_knowledge": _fact_schema("element_id"),
    "fact_abilities": _fact_schema("element_id"),
    "fact_task_ratings": _fact_schema("task_id"),
}
