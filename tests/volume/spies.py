"""Test spies for inspecting the inputs that a job passes to its steps."""

from __future__ import annotations

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf


def spy_on(monkeypatch, target: object, name: str, capture) -> list:
    """Run ``capture`` on the arguments before each ``target.name`` call; return the result list."""
    original, captured = getattr(target, name), []

    def capture_and_call(*args, **kwargs):
        captured.append(capture(*args, **kwargs))
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, capture_and_call)
    return captured


def counted(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts row evaluations."""
    row_count = df.sparkSession.sparkContext.accumulator(0)
    count_udf = udf(
        lambda: row_count.add(1) or True, "boolean", useArrow=False
    ).asNondeterministic()
    return df.filter(count_udf()), row_count
