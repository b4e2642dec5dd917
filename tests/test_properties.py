"""Properties over generated inputs: numbering is gap-free and ordered, and
results do not depend on how the input is partitioned."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skillgrid.operators.checks import orphans
from skillgrid.operators.model import with_surrogate_key

positions = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 40), st.integers(1, 5)), min_size=1, max_size=30
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=positions, parts=st.integers(1, 6))
def test_numbering_is_gap_free_and_ordered(spark, rows, parts):
    # Made-up positions; a row's content depends only on (file, row), so every
    # repeat of a position is an exact copy.
    expanded = [(f, r, f"v{f}-{r}") for f, r, copies in rows for _ in range(copies)]
    df = spark.createDataFrame(expanded, "file_id bigint, row_num bigint, v string").repartition(parts)
    got = sorted(tuple(x) for x in with_surrogate_key(df, ["file_id", "row_num"]).collect())
    assert [g[0] for g in got] == list(range(1, len(expanded) + 1))
    assert [g[1:3] for g in got] == sorted(g[1:3] for g in got)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    facts=st.lists(st.one_of(st.none(), st.sampled_from(["A", "B", " A", "C", "a"])), min_size=0, max_size=25),
    dims=st.lists(st.one_of(st.none(), st.sampled_from(["A", "B", "b"])), min_size=0, max_size=6),
    parts=st.integers(1, 5),
)
def test_orphans_match_a_direct_count_for_any_partitioning(spark, facts, dims, parts):
    fact = spark.createDataFrame([(c,) for c in facts], "k string").repartition(parts)
    dim = spark.createDataFrame([(c,) for c in dims], "k string")
    got = {r["_k"]: r["rows"] for r in orphans(fact, "k", dim, "k").collect()}
    known = {d for d in dims if d is not None}
    want: dict = {}
    for c in facts:
        if c is None or c not in known:
            want[c] = want.get(c, 0) + 1
    assert got == want
