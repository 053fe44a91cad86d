"""Where jobs store their results."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from actuarium.session import shared_dir


def session(master: str, **conf: str) -> SimpleNamespace:
    """A stand-in for a session on ``master`` whose context has no checkpoint folder."""
    unset = SimpleNamespace(getCheckpointDir=lambda: SimpleNamespace(isDefined=lambda: False))
    context = SimpleNamespace(master=master, _jsc=SimpleNamespace(sc=lambda: unset))
    known = {"spark.sql.warehouse.dir": "file:/warehouse", **{k.replace("_", "."): v for k, v in conf.items()}}
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: known.get(key, default)))


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(session("spark://host:7077"))
    assert shared_dir(session("spark://host:7077", spark_checkpoint_dir="hdfs:///shared/")) == "hdfs:///shared"
    assert shared_dir(session("local[4]")) == "file:/warehouse/_actuarium"
