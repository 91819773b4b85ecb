"""Target sizes of sources in a mixture."""

import pytest

from spanwood.llm.source_mix import allot


def test_targets_follow_the_weights_where_bounds_allow():
    assert allot([500, 250, 250], [3, 1, 2], 1500, least=1.0) == pytest.approx([750, 250, 500])
    assert allot([900, 50, 50], [1, 1, 1], 1050, least=1.0) == pytest.approx([900, 75, 75])
    assert allot([10, 0, 10], [1, 1, 1], 100) == pytest.approx([20, 0, 20])
    assert allot([], [], 0) == []
