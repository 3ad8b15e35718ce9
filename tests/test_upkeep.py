"""Erasing players and merging files: what is on disk afterwards, and after a job that broke off."""

import os

import pyarrow.parquet as pq
import pytest
from starlayout.plans.wide import wide_relation
from starlayout.session import new_run_folder
from starlayout.sources.bucketed import BucketedStore
from starlayout.sources.match_tables import read_table


def stored_files(location):
    root = location.removeprefix("file:")
    return [os.path.join(d, name) for d, _, names in os.walk(root) for name in names if name.endswith(".parquet")]


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def wide(spark, data_root):
    return wide_relation(spark, f"{data_root}/odd").persist()


def test_replacing_a_table_leaves_the_versions_asked_for(spark):
    store = BucketedStore(spark, "versions_trial", new_run_folder(spark, "store"), buckets=2)
    for nth in range(5):
        store.replace("t", spark.createDataFrame([("a", nth)], "match_id string, v int"), "match_id string, v int")
    root = store.location.removeprefix("file:")
    assert len(os.listdir(root)) == 2
    store.replace("t", store.scan("t"), "match_id string, v int", keep=0)
    assert os.listdir(root) == [store.folder("t").rsplit("/", 1)[-1]]
    store.append("t", spark.createDataFrame([("b", 7)], "match_id string, v int"))
    assert sorted(tuple(row) for row in store.scan("t").collect()) == [("a", 4), ("b", 7)]
