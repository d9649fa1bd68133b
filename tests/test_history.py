"""Report history, version comparison and nearest cities against plain recomputation."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from claimlens import jobs
from claimlens.operators.nearest import nearest_points
from claimlens.plans import history, reports
from claimlens.sources import tables
from tests.conftest import assert_same_rows, data_dir


def _distance(a, b):
    """Great-circle distance in km by the angle between the unit vectors, for comparison with the library's formula."""
    (p, q), (r, s) = ((math.radians(x), math.radians(y)) for x, y in (a, b))
    u = (math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p))
    v = (math.cos(r) * math.cos(s), math.cos(r) * math.sin(s), math.sin(r))
    return 2 * 6371 * math.asin(min(1.0, math.dist(u, v) / 2))


def test_nearest_points_equal_brute_force_across_poles_and_date_line(spark):
    rng = random.Random(3)
    targets = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(40)]
    targets += [(100, 10.0, 179.9), (101, 89.9, 0.0), (99, 10.0, 179.9), (102, None, 5.0), (103, float("nan"), 5.0), (104, 5.0, 181.0)]
    points = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)]
    points += [(200, 10.0, -179.9), (201, 89.9, 180.0), (202, 10.0, 179.9), (203, None, None), (204, 91.0, 0.0)]
    schema = "id bigint, lat double, lng double"
    found = {r.id: r for r in nearest_points(spark.createDataFrame(points, schema), spark.createDataFrame(targets, schema)).collect()}
    assert set(found) == {i for i, *_ in points} - {203, 204}
    for i, *at in points[:-2]:
        expected = min(_distance(at, to) for n, *to in targets if n < 102)
        assert math.isclose(found[i].distance_km, expected, abs_tol=1e-5)
    assert (found[202].nearest_id, found[202].distance_km) == (99, 0)
    assert nearest_points(spark.createDataFrame(points, schema), spark.createDataFrame([], schema)).count() == 0


def test_every_unserved_city_has_one_row(spark):
    folder = data_dir("odd")
    rows = jobs.nearest_prescriber_city(spark, folder).collect()
    near = {r.nearest_city_id for r in rows}
    assert len({r.city_id for r in rows}) == len(rows)
    assert not near & {r.city_id for r in rows}


def test_history_comparison_equals_reports_of_the_claims_seen_by_each_date(spark):
    folder = data_dir("odd")
    cities, claims = tables.read_cities(spark, folder), tables.read_claims(spark, folder)
    earlier, later = (
        Counter(map(tuple, reports.city_report_from_raw(cities, claims.where(F.col("received_at") < F.lit(end).cast("timestamp"))).collect()))
        for end in ("2024-07-01 00:00:00+00:00", "2024-08-01 00:00:00+00:00")
    )
    expected = [(*row, "added", n) for row, n in (later - earlier).items()] + [(*row, "removed", n) for row, n in (earlier - later).items()]
    assert expected
    assert_same_rows(jobs.report_history_diff(spark, folder).collect(), expected)


def test_version_difference_counts_copies_and_matches_nulls(spark):
    schema = "city string, n int"
    a = spark.createDataFrame([("A", 1), ("A", 1), ("A", 1), (None, 2), ("B", None)], schema)
    b = spark.createDataFrame([("A", 1), (None, 2), ("B", 3)], schema)
    assert_same_rows(history.version_difference(a, b).collect(), [("A", 1, "removed", 2), ("B", None, "removed", 1), ("B", 3, "added", 1)])
    assert history.version_difference(a, a).count() == 0


def test_reports_from_csv_files_equal_reports_of_their_parsed_rows(spark):
    folder = data_dir("odd")
    expected = reports.city_report_from_raw(tables.read_cities(spark, folder), jobs.csv_claims_ingest(spark, folder))
    assert_same_rows(jobs.csv_reports_run(spark, folder).collect(), expected.collect())
