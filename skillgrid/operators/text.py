"""Text matching over titles, statements and element names."""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.operators.model import _union
from skillgrid.sources.sheets import Sheets
from skillgrid.spec import ELEMENT_SHEETS


def query_words(query: str) -> list[str]:
    """Words of a query without their accents, however these are encoded."""
    plain = "".join(c for c in unicodedata.normalize("NFD", query) if not unicodedata.combining(c))
    return sorted(set(re.findall(r"[^\W_]+", plain)))


def title_search(occupations: DataFrame, query: str = "software developers") -> DataFrame:
    """Occupation rows whose title contains every query word as a whole word,
    in any order, ignoring case and accents.

    Titles are split as they are, so a sign such as ``™`` never joins or adds
    letters; words are then compared under Spark's collation without case and accents.
    """
    words = F.regexp_extract_all("title", F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)
    alike = lambda word: F.exists(words, lambda own: F.collate(own, "UNICODE_CI_AI") == F.collate(F.lit(word), "UNICODE_CI_AI"))
    found = reduce(lambda both, word: both & alike(word), query_words(query), F.col("title").isNotNull())
    return occupations.where(found).select("file_id", "row_num", "onet_soc_code", "title")


def match_spellings(typed: DataFrame, listed: DataFrame, max_edits: int = 2) -> DataFrame:
    """The listed texts nearest to each typed text, if at most ``max_edits`` characters were inserted, deleted or replaced.

    Both tables have one column ``text`` of distinct texts. A listed text is cut into ``max_edits`` + 1 segments. As
    many edits leave one of them intact, so it stands in the typed text, moved by ``max_edits`` places
    at most. Texts are joined on such segments and only those pairs are compared. A typed text without a match has one row
    with null ``suggestion`` and ``edits`` and no ``suggestions``; among several nearest texts each has a row.
    """
    segments = max_edits + 1
    size, length = F.length("text"), F.col("length")
    cut = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("nth")
    start, end = (F.floor((F.col("nth") + i) * length / segments).cast("int") for i in (0, 1))
    indexed = listed.select("text", size.alias("length"), cut).select(
        F.col("text").alias("suggestion"), "length", "nth", F.expr("text").substr(start + 1, end - start).alias("segment")
    )
    lengths = F.explode(F.sequence(F.greatest(size - max_edits, F.lit(1)), size + max_edits)).alias("length")
    shifts = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))).alias("shift")
    probes = typed.select("text", lengths).select("*", cut).select("*", shifts).where(
        (start + F.col("shift") >= 0) & (end + F.col("shift") <= size)
    ).select("text", "length", "nth", F.expr("text").substr(start + F.col("shift") + 1, end - start).alias("segment")).distinct()
    pairs = probes.join(indexed, ["length", "nth", "segment"]).select("text", "suggestion").distinct()
    near = pairs.withColumn("edits", F.levenshtein("text", "suggestion", max_edits)).where("edits >= 0")
    nearest = near.groupBy("text", "edits").agg(F.collect_set("suggestion").alias("found")).groupBy("text").agg(
        F.min(F.struct("edits", "found")).alias("best")
    )
    return typed.join(nearest, "text", "left").select(
        F.col("text").alias("typed"), F.explode_outer("best.found").alias("suggestion"), "best.edits",
        F.greatest(F.size("best.found"), F.lit(0)).cast("bigint").alias("suggestions"),
    )


def shared_titles(occupations: DataFrame) -> DataFrame:
    """Titles carried by more than one distinct exact code."""
    rows = occupations.where(F.col("title").isNotNull() & F.col("onet_soc_code").isNotNull())
    per_code = rows.groupBy("title", "onet_soc_code").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_code.groupBy("title")
        .agg(F.count(F.lit(1)).alias("codes"), F.sum("rows").alias("rows"))
        .where(F.col("codes") > 1)
    )


def conflicting_texts(df: DataFrame, key: str, text: str) -> DataFrame:
    """(key, text) pairs with row counts, for keys delivered with more than one
    distinct non-null text. Pairs are counted first, then keys, so repeated
    rows collapse map-side."""
    pairs = df.where(F.col(key).isNotNull()).groupBy(key, text).agg(F.count(F.lit(1)).alias("rows"))
    conflicted = pairs.groupBy(key).agg(F.count(text).alias("_texts")).where(F.col("_texts") > 1)
    return pairs.join(conflicted.select(key), key, "left_semi")


def task_statement_conflicts(tasks: DataFrame) -> DataFrame:
    return conflicting_texts(tasks, "task_id", "task").select("task_id", "task", "rows")


def element_name_conflicts(sheets: Sheets) -> DataFrame:
    return _union(
        [
            conflicting_texts(sheets[r.sheet], "element_id", "element_name").select(
                F.lit(r.sheet).alias("table_name"), "element_id", "element_name", "rows"
            )
            for r in ELEMENT_SHEETS
        ]
    )


# --- reference SQL (DuckDB) stating the same results, used by the tests ------

SHARED_TITLES_SQL = """
SELECT title, count(DISTINCT onet_soc_code) AS codes, count(*) AS rows FROM occupation_sheet
WHERE title IS NOT NULL AND onet_soc_code IS NOT NULL GROUP BY title HAVING count(DISTINCT onet_soc_code) > 1"""


def _conflicts_sql(table: str, key: str, text: str, label: str | None) -> str:
    head = f"'{label}' AS table_name, " if label else ""
    return f"""SELECT {head}{key}, {text}, count(*) AS rows FROM {table}
WHERE {key} IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(DISTINCT {text}) > 1)
GROUP BY {key}, {text}"""


TASK_STATEMENT_CONFLICTS_SQL = _conflicts_sql("task_sheet", "task_id", "task", None)
ELEMENT_NAME_CONFLICTS_SQL = "\nUNION ALL\n".join(
    _conflicts_sql(s, "element_id", "element_name", s) for s in ("skill_sheet", "knowledge_sheet", "ability_sheet")
)

SOFTWARE_DEVELOPER_TITLES_SQL = r"""
SELECT file_id, row_num, onet_soc_code, title FROM occupation_sheet
WHERE title IS NOT NULL
  AND list_has_all(regexp_extract_all(strip_accents(lower(title)), '[\pL\pN]+'), ['software', 'developers'])"""
