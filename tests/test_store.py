"""Versioned tables switch atomically and never lose the committed version."""

import os
import tempfile

import pytest

from riskloom.sources import store


def test_new_version_replaces_and_failed_write_keeps_old(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    store.write_version(spark.range(3), path)
    store.write_version(spark.range(5), path)
    assert store.read_current(spark, path).count() == 5
    failing = spark.range(4).selectExpr("IF(id = 3, raise_error('boom'), id) AS id")
    with pytest.raises(Exception):
        store.write_version(failing, path)
    assert store.read_current(spark, path).count() == 5
