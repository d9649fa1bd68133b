"""Sources: CSV claim-file parsing, staging-folder detection and typed reads."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from claimlens import jobs
from tests.conftest import data_dir

NUMERIC = {
    "npi": ("bigint", 2**63 - 1),
    "total_claim_count": ("int", 2**31 - 1),
    "total_day_supply": ("int", 2**31 - 1),
}


def _split(text):
    """Character-by-character CSV split; None when the line does not split cleanly."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if text[j] != ",":
                return None
            i = j + 1
        else:
            j = i
            while j < n and text[j] not in ',"':
                j += 1
            if j < n and text[j] == '"':
                return None
            fields.append(text[i:j])
            if j == n:
                return fields
            i = j + 1


def _value(text, name):
    if text is None or text == "":
        return None, True
    if name in NUMERIC:
        if not re.fullmatch(r"[0-9]+", text) or int(text) > NUMERIC[name][1]:
            return None, False
        return int(text), True
    if name == "total_drug_cost":
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
            return None, False
        return float(text), True
    return text, True


def test_declared_read_binds_by_name(spark, scratch):
    folder = data_dir("sf0.01")
    out = jobs.claims_declared_read(spark, folder)
    assert [f.simpleString() for f in out.schema.fields][0] == "npi:bigint"
    assert out.count() == pq.ParquetFile(os.path.join(folder, "prescriber_claims.parquet")).metadata.num_rows


def test_binding_matches_names_as_spark_resolves_them(spark):
    from claimlens import schemas
    from claimlens.sources.tables import bind_columns

    df = spark.createDataFrame([("A", "PR", "P", "X", 1, "00601", "extra")],
                               "CITY string, State_Id string, state_name string, county_name string, "
                               "Population int, zips string, other string")
    bound = bind_columns(df, schemas.CITY_USED)
    assert bound.columns == [f.name for f in schemas.CITY_USED.fields]
    assert bound.first().population == 1
