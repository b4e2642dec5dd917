"""Small helpers for document tables and for Arrow code inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.shipping import ship_with_tasks
from skillgrid.sources.storage import materialized

ship_with_tasks(__name__)


def utf8(column: Column | str) -> Column:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def without(documents: DataFrame, dropped: DataFrame, id_column: str) -> DataFrame:
    """The documents, all columns, whose id is not in ``dropped``, a table of one column of distinct ids.

    The ids are written first: Spark then knows their size, and moves the documents only if the ids are too many
    to send to every executor. A null id matches a null id.
    """
    ids = materialized(dropped.toDF("dropped_id"), "dropped")
    return documents.join(ids, documents[id_column].eqNullSafe(ids["dropped_id"]), "left_anti")


def sorted_groups(
    batches: Iterator[pa.RecordBatch], key_columns: list[str], handle: Callable[[pa.Table, np.ndarray], pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Feed rows that arrive sorted by ``key_columns`` to ``handle`` in whole groups.

    ``handle`` gets a table of complete groups and the row at which each group
    starts. Only the unfinished last group is carried to the next batch, so
    memory is bounded by one batch and one group.
    """
    held: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        changed = np.zeros(table.num_rows, dtype=bool)
        changed[0] = True
        for name in key_columns:
            values = table[name].to_numpy()
            changed[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(changed)

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, batch])
        first = starts(table)
        if len(first) > 1:
            yield handle(table.slice(0, first[-1]), first[:-1])
        held = table.slice(first[-1]).combine_chunks().to_batches()
    if held:
        yield handle(pa.Table.from_batches(held), np.zeros(1, dtype=np.int64))
