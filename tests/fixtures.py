"""Small hand-built delivery tables written to a folder, for golden tests."""

from __future__ import annotations

import os

from skillgrid.spec import SHEET_SCHEMAS

# Made up for the tests: five occupations, two skill elements, ten ratings.
OCCUPATIONS = [
    ("O1", "Software Developers"),
    ("O2", "lead software developers"),
    ("O3", "Analysts"),
    ("O4", "Analysts"),
    ("O5", "Unrated"),
]
ELEMENT_NAMES = {"E1": "Logic", "E2": "Writing", "E9": "Unknown"}
# (row, code, element, scale, value); row i + 1 is "fact i" of the hand computation.
RATINGS = [
    (1, "O1", "E1", "IM", "4.5"),
    (2, "O1", "E2", "IM", "3.0"),
    (3, "O1", "E1", "LV", "6.0"),
    (4, "O2", "E1", "IM", "4.5"),
    (5, "O2", "E2", "IM", None),
    (6, "O3", "E1", "IM", "2.0"),
    (7, "O4", "E1", "IM", "2.25"),
    (8, "O9", "E1", "IM", "5.0"),
    (9, "O3", "E9", "IM", "5.0"),
    (10, None, "E2", "IM", "1.5"),
]


def _rating_rows(with_element: bool):
    out = []
    for row, code, element, scale, value in RATINGS:
        head = (100, row + 1, code)
        key = (element, ELEMENT_NAMES[element]) if with_element else (str(row),)
        out.append((*head, *key, scale, scale, value, "10", "0.1", "01/2024", "Analyst", "N"))
    return out


def write_golden(spark, folder: str) -> str:
    tables = {
        "occupation_sheet": [(1, i + 2, c, t, f"{t} description") for i, (c, t) in enumerate(OCCUPATIONS)],
        "task_sheet": [(2, i + 2, "O1", str(i + 1), f"Task {i + 1}", "Core", "5", "01/2024", "Analyst") for i in range(10)],
        "skill_sheet": _rating_rows(True),
        "knowledge_sheet": _rating_rows(True),
        "ability_sheet": _rating_rows(True),
        "task_rating_sheet": _rating_rows(False),
        "rating_scales": [("IM", "Importance", 1.0, 5.0), ("LV", "Level", 0.0, 7.0)],
        "workbook_files": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SHEET_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
