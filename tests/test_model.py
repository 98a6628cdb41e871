"""Boosted-tree model: repeatable fits, saved-model round trips, importances and a small seeded search."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from spreadline.plans import jobs

SMALL = {"n_estimators": 5, "max_depth": 2}


def test_tag_splits_drops_later_seasons(spark):
    rows = jobs._splits(spark, sf_dir("sf0.001"))
    assert rows.filter(F.col("season_year") > 2024).count() == 0
