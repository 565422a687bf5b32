"""Lets Python workers import the library wherever the tests are started from."""

import os
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])


@pytest.fixture
def documents(spark):
    """Builds documents from (id, text), with columns whose names operators use inside."""
    def build(rows):
        return spark.createDataFrame(
            [(i, t, "x", 1, None) for i, t in rows],
            "doc_id long, text string, key string, n int, vector string")
    return build
