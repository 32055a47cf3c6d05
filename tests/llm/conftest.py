import re
from collections.abc import Iterator

import pytest

from tickloom.folders import UniqueFolder


@pytest.fixture
def in_sql_alone(monkeypatch, capsys) -> Iterator[None]:
    """Fail the test if a written table's plan uses a Python UDF, cross join or single partition."""
    original_fill = UniqueFolder.fill

    def explain_and_fill(folder, df):
        df.explain()
        return original_fill(folder, df)

    monkeypatch.setattr(UniqueFolder, "fill", explain_and_fill)
    yield
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plans
    )
