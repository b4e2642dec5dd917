"""Creating and dropping the typed warehouse tables."""

from __future__ import annotations


def test_strict_refresh_raises_on_conflicts(spark, tmp_path):
    import pytest

    from conftest import data_dir
    from skillgrid.plans.warehouse import KeyConflictError, refresh_warehouse
    from skillgrid.sources.sheets import Sheets

    with pytest.raises(KeyConflictError):
        refresh_warehouse(Sheets(spark, data_dir("sf0.001")), str(tmp_path / "wh"), "strict_db", strict=True)
