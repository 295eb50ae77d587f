"""Test that jobs never overwrite files they did not create."""

from __future__ import annotations

import pytest

from shelfcast.errors import OutputConflictError
from shelfcast.sources.run_folder import STARTED, RunFolder
from tests.support.warehouses import HEADER

NAMES = ["clean_lines", "data", "forecast_monthly"]


@pytest.fixture
def occupied(tmp_path):
    """Yield a directory with unrelated files at output paths; assert its listing is unchanged."""
    for name in NAMES:
        (tmp_path / name).mkdir()
        (tmp_path / name / "sales.csv").write_text(HEADER)
    paths_before = set(tmp_path.rglob("*"))
    yield str(tmp_path)
    assert set(tmp_path.rglob("*")) == paths_before


def test_starting_run_raises_on_output_conflict(spark, occupied):
    with pytest.raises(OutputConflictError, match="holds forecast_monthly,"):
        RunFolder(spark, occupied).mark("run", STARTED)
