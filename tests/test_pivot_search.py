"""Searches for near rows that skip blocks give what comparing all rows gives."""

from collections import defaultdict

import numpy as np
import pytest
from factmine.plans.learning import dbscan_settings
from tests.test_learning_reference import _brute_dbscan


@pytest.fixture(scope="module")
def points():
    """Ten groups, one of them a third of all rows at the same place, and some rows far from all."""
    rng = np.random.default_rng(5)
    centres = rng.uniform(-40, 40, (10, 3))
    return np.concatenate([np.repeat(centres[:1], 200, axis=0), *(c + rng.normal(size=(40, 3)) for c in centres[1:]),
                           rng.uniform(-60, 60, (20, 3))])


@pytest.fixture(scope="module")
def rows(spark, points):
    return spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(points)], "id long, v array<double>").cache()


def test_all_density_settings_in_one_search(rows, points):
    settings = [(1.0, 4), (1.5, 4), (1.5, 12)]
    found = defaultdict(dict)
    for r in dbscan_settings(rows, "id", "v", settings, block_rows=60).collect():
        found[r.setting][r.id] = (r.cluster, r.kind)
    for s, (eps, least) in enumerate(settings):
        assert found[s] == {i: (int(c), kind) for i, (c, kind) in _brute_dbscan(points, eps, least).items()}
