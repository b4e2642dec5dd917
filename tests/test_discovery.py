"""Keys, spellings and differing rows against versions that try everything, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from skillgrid.operators.reconcile import differing_rows
from skillgrid.operators.text import match_spellings, query_words, title_search


def keys_by_trying_all(rows: list[tuple], columns: list[str]) -> list[tuple[str, ...]]:
    rows, found = set(rows), []
    for size in range(1, len(columns) + 1):
        for places in combinations(range(len(columns)), size):
            if not any(set(key) <= set(places) for key in found):
                if len({tuple(r[i] for i in places) for r in rows}) == len(rows):
                    found.append(places)
    return sorted(tuple(sorted(columns[i] for i in key)) for key in found)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_spellings_equal_comparing_all_pairs(spark, limit):
    rng = random.Random(limit)
    words = lambda n: {"".join(rng.choices("abé😀", k=rng.randint(1, 9))) for _ in range(n)}
    typed, listed = words(60), words(90)
    want = set()
    for text in typed:
        distance = {other: edits(text, other) for other in listed}
        least = min(distance.values())
        nearest = [other for other, n in distance.items() if n == least and n <= limit]
        want |= {(text, other, least, len(nearest)) for other in nearest} or {(text, None, None, 0)}
    table = lambda texts: spark.createDataFrame([(t,) for t in texts], "text string")
    assert {tuple(r) for r in match_spellings(table(typed), table(listed), limit).collect()} == want


def test_differing_rows_equal_a_count_of_all_rows(spark):
    rng = random.Random(5)
    one = [(rng.randint(1, 3), rng.randint(1, 3000), rng.choice([None, "a"]), rng.choice([None, "a"])) for _ in range(4000)]
    other = [r for r in one if rng.random() > 0.01] + [(1, 5000, None, "a"), *one[:9]]
    other[50], other[60] = (*other[50][:2], other[50][3], "z"), (*other[60][:2], "z", other[60][2])
    counts, rows = [Counter(one), Counter(other)], [Counter(r[:2] for r in one), Counter(r[:2] for r in other)]
    want = {(*key, rows[0][key], rows[1][key]) for key in {r[:2] for r in counts[0] | counts[1] if counts[0][r] != counts[1][r]}}
    schema = "file_id bigint, row_num bigint, a string, b string"
    tables = [spark.createDataFrame(r, schema) for r in (one, other)]
    got = differing_rows(*tables).collect()
    assert {tuple(r)[:4] for r in got} == want and len(got) == len(want)
    status = {-1: "doubled", 0: "changed", 1: "lost"}
    assert all(r.status == status[(r.delivered_rows > r.loaded_rows) - (r.delivered_rows < r.loaded_rows)] for r in got)
    assert differing_rows(tables[0], tables[0].repartition(3)).count() == 0


def test_title_words_may_be_written_with_combining_accents(spark):
    assert query_words("résumé Writers") == ["Writers", "resume"]
    titles = spark.createDataFrame([(1, 2, "c", "Résumé writers")], "file_id int, row_num int, onet_soc_code string, title string")
    assert title_search(titles, "résumé").count() == 1
