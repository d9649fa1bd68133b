"""Python workers import the library, so they need its folder on their path."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def corpus(spark):
    """Makes a documents table of (doc_id, text) rows; the other columns are filled in."""

    def make(rows, source=lambda i: "web"):
        data = [(i, t, "en", source(i), None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(data, SCHEMA)

    return make


@pytest.fixture()
def clash():
    """Adds columns whose names operators use for their own results."""
    names = ["kept", "size", "row", "tag", "n_words", "ids", "taken", "digest", "own", "order_id", "number", "block", "label", "component"]
    return lambda docs: docs.withColumns({n: F.lit("mine") for n in names})
