"""Window cutoffs: midnight of the reference date minus the days, with the edge cases."""

import datetime as dt

import pytest

from ordertrail.functions.exprs import trailing_cutoff


def test_trailing_cutoff():
    assert trailing_cutoff("2025-12-01", 90) == dt.datetime(2025, 9, 2)
    assert trailing_cutoff(dt.date(2025, 12, 1), 0) == dt.datetime(2025, 12, 1)
    assert trailing_cutoff("2025-12-01", 10**9) == dt.datetime(1, 1, 1)
    with pytest.raises(ValueError):
        trailing_cutoff("2025-12-01", -1)
    with pytest.raises(ValueError):
        trailing_cutoff("2025-12-01", None)
