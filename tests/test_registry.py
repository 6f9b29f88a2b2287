"""Runs that register, promote and log at the same time."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.jobs import history, registry
from tidemark.jobs.common import workspace
from tidemark.sources.commits import claim


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.01")


def test_numbers_are_handed_out_once(spark, tmp_path):
    with ThreadPoolExecutor(max_workers=16) as pool:
        numbers = list(pool.map(lambda _: claim(spark, f"{tmp_path}/n", 5), range(60)))
    assert sorted(numbers) == list(range(5, 65))
