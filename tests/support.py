"""Comparing result rows in tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(value):
    """A comparable, hashable form of a result value."""
    if value is None:
        return None
    if isinstance(value, float):
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return norm(tuple(value))
    return value


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_sort_key)


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(got: list[tuple], want: list[tuple]) -> None:
    """Equal multisets of rows; floats compare with a tight relative tolerance."""
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)


def most_rows(df) -> int:
    """Run ``df`` and return the most rows that a step of its plan made."""
    df.collect()
    most, steps = 0, [df._jdf.queryExecution().executedPlan()]
    while steps:
        step = steps.pop()
        kind = step.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            steps.append(step.executedPlan())
        elif kind.endswith("QueryStageExec"):
            steps.append(step.plan())
        else:
            steps += [step.children().apply(i) for i in range(step.children().size())]
        made = step.metrics().get("numOutputRows")
        most = max(most, made.get().value() if made.isDefined() else 0)
    return most
