"""Iterative, training and calibration jobs must handle empty input tables."""

import pytest

from postlake.jobs import hybrid


def test_uses_default_fusion_weight_without_grades(spark, empty_dir):
    weights_df = hybrid.learn_fusion_weight(spark, empty_dir)
    assert weights_df.filter("chosen").collect() == [(60, None, None, True)]
