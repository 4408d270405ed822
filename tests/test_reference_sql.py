"""Every layoff query against its reference SQL, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_bag
from tests.conftest import data_root
from tidyspark.plans import layoff_queries
from tidyspark.plans.layoff_sql import REFERENCE_SQL

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(layoff_queries, name)(spark, data_dir)
    assert_same_bag(df, data_dir, REFERENCE_SQL[name])
