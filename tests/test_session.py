"""Tests for session configuration, intermediate storage, concurrent execution, and task serialization."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from farelake.operators import natural_breaks
from farelake.session import (
    CLUSTER_SHUFFLE_PARTITIONS,
    Scratch,
    materialize,
    run_concurrently,
    get_checkpoint_dir,
    configure_shuffle_partitions,
)
from farelake.sources import parquet_files, shapefiles
from farelake.sources.storage import Folder


def make_mock_cluster_session(conf):
    """Return a mock YARN SparkSession backed by the given config dict."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf=SimpleNamespace(get=conf.get, set=conf.__setitem__), sparkContext=context
    )


def test_cluster_shuffle_partition_default_applies_only_when_unset(spark):
    default_conf = {}
    explicit_conf = {"spark.sql.shuffle.partitions": "64"}
    for conf in (default_conf, explicit_conf):
        configure_shuffle_partitions(make_mock_cluster_session(conf))
    assert (list(default_conf.values()), list(explicit_conf.values())) == (
        [CLUSTER_SHUFFLE_PARTITIONS],
        ["64"],
    )
    assert all(
        spark.conf.isModifiable(key) and spark.conf.get(key, None) is None
        for key in default_conf
    )


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_cluster_session({}))


def test_materialized_dataframe_reads_from_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    assert sorted(row.id for row in df.collect()) == [0, 1, 2, 3, 4]
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )


def test_scratch_data_is_cleaned_up_on_exception(spark):
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    initial_entries = checkpoint_dir.entries()
    with pytest.raises(ZeroDivisionError), Scratch(spark) as scratch:
        assert (
            scratch.store(spark.range(5)).count() == 5
            and checkpoint_dir.entries() != initial_entries
        )
        raise ZeroDivisionError
    checkpoint_dir.release()
    assert checkpoint_dir.exists() and checkpoint_dir.entries() == initial_entries


def test_run_concurrently_raises_after_remaining_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_executor_functions_deserialize_without_package_installed(tmp_path):
    payload = cloudpickle.dumps(
        [
            natural_breaks.optimal_classes,
            parquet_files._convert_file,
            shapefiles._parse_records,
        ]
    )
    script = "import pickle, sys; sys.modules['farelake'] = None; pickle.loads(sys.stdin.buffer.read())"
    subprocess.run(
        [sys.executable, "-c", script],
        input=payload,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
