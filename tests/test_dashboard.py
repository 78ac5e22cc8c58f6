"""The stored dashboard."""

import os
import shutil
import tempfile
from threading import Barrier

from riskloom.plans import portfolio


def test_panels_are_written_side_by_side(spark, data_dir, monkeypatch):
    """Each of two panels waits until the other has begun."""
    both = Barrier(2, timeout=60)

    def panel(w, selections, options):
        both.wait()
        return selections.select("selection_id")

    monkeypatch.setattr(portfolio, "PANELS", {"one": panel, "two": panel})
    base = shutil.copytree(os.path.join(data_dir, "sf0.001"), os.path.join(tempfile.mkdtemp(prefix="tables-", dir="/tmp"), "tables"))
    rows = portfolio.refresh_dashboard(spark, base).collect()
    assert {r["panel"] for r in rows} == {"one", "two"} and all(r["row_count"] == 1 for r in rows)
