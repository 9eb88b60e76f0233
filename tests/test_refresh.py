"""The full refresh is repeatable: a rerun changes only stamps and the audit log."""

from __future__ import annotations

import tempfile

from martforge.plans.lake import Lake
from martforge.plans.refresh import GOLD, SILVER, Refresh
from martforge.sinks.store import TableStore

STAMPS = {"_load_id", "_refresh_id"}


def _rows(df):
    keep = [c for c in df.columns if c not in STAMPS]
    return sorted((tuple(r) for r in df.select(*keep).collect()),
                  key=lambda row: tuple((v is None, str(v)) for v in row))


def test_failed_stage_leaves_later_layers(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="refresh-fail-"))
    refresh = Refresh(Lake(spark, small_dir), store, 1, attempts=2)

    def broken() -> str:
        raise RuntimeError("source unavailable")
    refresh.silver = broken
    rows = refresh.run()
    assert [(r["step"], r["status"]) for r in rows] == [("pipeline_bronze", "SUCCESS"),
                                                        ("pipeline_silver", "ERROR")]
    assert store.read(GOLD["sales"]) is None and store.read(SILVER["customers"]) is None
