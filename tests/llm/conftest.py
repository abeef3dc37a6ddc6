from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter

from tests.plans import get_physical_plan


@pytest.fixture
def without_python(monkeypatch) -> Iterator[None]:
    """Fail if any Parquet write in the test, including intermediate ones, runs Python on the executors."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    yield
    assert plans and not re.search("Python|Pandas|InArrow", "".join(plans))
