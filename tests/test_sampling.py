"""Exact sizes and membership laws of the splits and samplers."""

from __future__ import annotations

import math

from staysight.operators.sampling import largest_remainder, three_way_sizes


def test_quota_arithmetic():
    # the validation ratio 0.15 / 0.85 is taken first as a double: 85 x 0.17647... = 15.000000000000002
    assert three_way_sizes(100) == (69, 16, 15)
    assert three_way_sizes(20) == (14, 3, 3)
    assert largest_remainder(15, {0: 88, 1: 12}) == {0: 13, 1: 2}
    assert sum(largest_remainder(7, {"a": 1, "b": 1, "c": 1}).values()) == 7
