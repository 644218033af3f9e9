"""Rows of profile pages and order links, written by hand."""

import datetime as dt
from types import SimpleNamespace

import pytest

from placeworks import session
from placeworks.sources.tables import SCHEMAS

NOON = dt.datetime(2025, 3, 9, 12)


def profile(spark, *rows):
    names = SCHEMAS["place_profiles"].names
    return spark.createDataFrame([tuple({"fetched_at": NOON, **r}.get(n) for n in names) for r in rows], SCHEMAS["place_profiles"])


def test_a_cluster_must_name_its_shared_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    cluster = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.work_root(cluster)
