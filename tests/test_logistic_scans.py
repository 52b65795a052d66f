"""Tests for numeric summary statistics on empty input."""

from dataclasses import replace
from lendframe.operators.statistics import NumericSummary, describe


def test_describe_returns_zeroed_summary_for_empty_input(spark):
    assert describe(spark.range(0), numbers=["id"]) == {
        "id": NumericSummary(0, 0, 0.0, 0.0, {})
    }
