"""Schemas of CSV files and their changes, by hand and against a plain reading of the lines."""

from __future__ import annotations

import csv
import re

from claimlens import jobs, schemas
from claimlens.sources.schema_history import file_schemas, schema_changes
from tests.conftest import data_dir


def _found(df):
    rows = df.collect()
    out = {(r.file_name, r.column_name): (r.data_type, r.nullable, r.change) for r in rows}
    assert len(out) == len(rows)
    return out


def test_changes_by_hand(spark):
    files = {
        "a": ["\ufeffid,name,cost\r", "1,x,2\r", "2,,3.5\r", "", "3,y"],
        "b": ["cost,id,id", "1,7,a", "2,-8,b", "3,,c"],
        "c": ["id,cost,note", *["x,1,"] * 2, *["1,1,"] * 8],
        "d": ["id,cost", "99999999999999999999,1"],
    }
    lines = [(f, i, t) for f, texts in files.items() for i, t in enumerate(texts, 1)] + [("bb", 2, "no header")]
    found = _found(schema_changes(file_schemas(spark.createDataFrame(lines, schemas.CLAIM_CSV_LINES))))
    assert found == {
        ("a", "id"): ("bigint", False, "added"), ("a", "name"): ("string", True, "added"), ("a", "cost"): ("double", False, "added"),
        ("b", "cost"): ("bigint", False, "retyped"), ("b", "id"): ("bigint", True, "same"), ("b", "name"): (None, None, "removed"),
        ("c", "id"): ("string", False, "retyped"), ("c", "cost"): ("bigint", False, "same"), ("c", "note"): (None, True, "added"),
        ("d", "id"): ("double", False, "retyped"), ("d", "cost"): ("bigint", False, "same"), ("d", "note"): (None, None, "removed"),
    }


def _plain(lines):
    """The same schemas read with Python's CSV parser."""
    files = {}
    for f, n, text in sorted(lines):
        files.setdefault(f, {})[n] = text.removesuffix("\r")
    before, out = {}, {}
    for f, texts in files.items():
        if 1 not in texts:
            continue
        header = next(csv.reader([texts[1].removeprefix("\ufeff")]))
        rows = [next(csv.reader([t], strict=True)) for n, t in texts.items() if n > 1 and t]
        rows = [r for r in rows if len(r) == len(header)]
        now = {}
        for i, name in enumerate(header):
            values = [r[i] for r in rows]
            filled = [v for v in values if v]
            fits = lambda p: filled and sum(bool(re.fullmatch(p, v)) for v in filled) >= 0.9 * len(filled)
            kind = None if not filled else "bigint" if fits("-?[0-9]+") else "double" if fits(r"-?[0-9]+(\.[0-9]+)?") else "string"
            now.setdefault(name, (kind, len(filled) < len(values)))
        for name in now.keys() | before.keys():
            old, new = before.get(name), now.get(name)
            change = "added" if old is None else "removed" if new is None else "retyped" if None not in (old[0], new[0]) and old[0] != new[0] else "same"
            out[f, name] = (*(new or (None, None)), change)
        before = now
    return out


def test_delivered_files(spark):
    lines = [tuple(r) for r in spark.read.parquet(data_dir("sf0.1") + "/claim_csv_lines.parquet").select("file_name", "line_no", "line").collect()]
    # Lines that do not split cleanly are left to the parser's own tests.
    clean = [r for r in lines if r[2].count('"') % 2 == 0]
    given = spark.createDataFrame(clean, schemas.CLAIM_CSV_LINES)
    assert _found(schema_changes(file_schemas(given))) == _plain(clean)
    assert jobs.csv_schema_history(spark, data_dir("sf0.001")).count() > 0
