"""Tests for incrementally updated tables and their storage directories."""

import re
from types import SimpleNamespace

import pytest

from kithgraph.sources.folders import create_scratch_folder, shared_folder
from tests.support import tuples

SCHEMA = "key bigint, value bigint"


def input_folders(df):
    return {re.search(r"(batch|merged)-[\d-]+", path)[0] for path in df.inputFiles()}


def test_scratch_folder_is_under_configured_shared_folder(spark):
    assert create_scratch_folder(spark, "any").startswith(shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
