"""Forecasts from scaled samples: limits, laws of the scaling and accuracy on unseen origins."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from voltframe.plans.features import features_from
from voltframe.plans.samples import chronological_split_from, lookback_horizon_from, with_origin_split
from voltframe.session import cut_lineage


@pytest.fixture(scope="module")
def hours(spark, sf001):
    return cut_lineage(with_origin_split(features_from(spark, sf001)))


def test_origins_are_those_of_the_samples(hours):
    found = hours.where("split IS NOT NULL").selectExpr("area", "t AS origin", "split")
    expected = chronological_split_from(lookback_horizon_from(hours.drop("split")))
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()
