"""Sinks and delivery runs: round trips, file layout, rerun behaviour and the manifest."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

import pytest

from claimlens import jobs, schemas
from claimlens.plans import delivery
from tests.conftest import assert_same_rows, data_dir
from tests.fixtures import city_frame, claims_frame

RUN = dt.datetime(2024, 5, 6, 23, 59, 58)


def _targets(scratch: str) -> delivery.DeliveryTargets:
    name = f"t_{uuid.uuid4().hex[:8]}"
    return delivery.DeliveryTargets(
        output_dir=os.path.join(scratch, "exports"),
        snapshot_dir=os.path.join(scratch, "snapshots"),
        database=name,
        database_location=os.path.join(scratch, "catalog", name),
        jdbc_url=f"jdbc:derby:memory:{name};create=true",
        jdbc_properties={"driver": jobs.EMBEDDED_JDBC_DRIVER},
    )


def _data_files(path: str) -> list[str]:
    return [f for f in glob.glob(os.path.join(path, "*")) if not os.path.basename(f).startswith(("_", "."))]


def test_nightly_run_writes_every_sink(spark, scratch):
    targets = _targets(scratch)
    cities, claims = city_frame(spark), claims_frame(spark)
    manifest = delivery.run_reports(spark, cities, claims, targets, RUN)
    rows = {(r.report, r.sink): r.rows_written for r in manifest.collect()}
    assert rows == {(rep, sink): (5 if rep == "city_report" else 11)
                    for rep in ("city_report", "top_prescribers") for sink in delivery.SINKS}
    assert {r.delivery_date for r in manifest.collect()} == {"2024-05-06"}

    city_files = _data_files(targets.file_path("city_report"))
    assert len(city_files) == 1 and city_files[0].endswith(".json.bz2")
    back = spark.read.schema(schemas.CITY_REPORT).json(targets.file_path("city_report"))
    expected = delivery.build_reports(spark, claims, cities)
    assert_same_rows(back.collect(), expected["city_report"].collect())

    orc_files = _data_files(targets.file_path("top_prescribers"))
    assert 1 <= len(orc_files) <= 2 and all(f.endswith(".snappy.orc") for f in orc_files)
    assert_same_rows(spark.read.orc(targets.file_path("top_prescribers")).collect(),
                     expected["top_prescribers"].collect())

    snap = os.path.join(targets.snapshot_base("city_report"), "2024-05-06-23-59-58")
    assert os.path.exists(os.path.join(snap, "_SUCCESS"))

    db = spark.read.jdbc(targets.jdbc_url, "city_report", properties=targets.jdbc_properties)
    assert "delivery_date" not in db.columns and db.count() == 5
    table = spark.table(targets.table("city_report"))
    assert table.columns[-1] == "delivery_date" and table.count() == 5


def test_failed_write_publishes_no_snapshot(spark, scratch):
    targets = _targets(scratch)
    bad = delivery.DeliveryTargets(targets.output_dir, targets.snapshot_dir, targets.database,
                                   "jdbc:nosuchdriver:x", targets.database_location)
    with pytest.raises(Exception):
        delivery.run_reports(spark, city_frame(spark), claims_frame(spark), bad, RUN)
    assert not os.path.exists(targets.snapshot_dir)


def test_restart_gives_single_copies(spark, scratch):
    targets = _targets(scratch)
    cities, claims = city_frame(spark), claims_frame(spark)
    delivery.run_reports(spark, cities, claims, targets, RUN, sinks=("file", "catalog"))
    assert not os.path.exists(targets.snapshot_dir)
    delivery.run_reports(spark, cities, claims, targets, RUN)
    assert spark.table(targets.table("city_report")).count() == 5
    assert spark.read.schema(schemas.CITY_REPORT).json(targets.file_path("city_report")).count() == 5


def test_delivery_jobs_on_tables(spark):
    folder = data_dir("sf0.01")
    report = jobs.city_report(spark, folder).collect()
    replaced = jobs.rerun_replace_delivery(spark, folder)
    assert sorted(r["count"] for r in replaced.groupBy("delivery_date").count().collect()) == [len(report)] * 2
    assert_same_rows(replaced.where("delivery_date = '2024-03-02'").drop("delivery_date").collect(), report)
    appended = jobs.catalog_append_history(spark, folder)
    assert {r.delivery_date: r["count"] for r in appended.groupBy("delivery_date").count().collect()} == {
        "2024-03-01": len(report), "2024-03-02": 2 * len(report)}
    restarted = jobs.restart_after_stop(spark, folder)
    assert_same_rows(restarted.drop("delivery_date").collect(), report)


def test_clean_facts_table_and_cache_give_the_same_reports(spark):
    folder = data_dir("odd")
    cities, claims = jobs._cities(spark, folder), jobs._claims(spark, folder)
    by_table = delivery.build_reports(spark, claims, cities, materialize="table")
    by_cache = delivery.build_reports(spark, claims, cities, materialize="cache")
    for name in (delivery.CITY_REPORT, delivery.TOP_PRESCRIBERS):
        assert_same_rows(by_table[name].collect(), by_cache[name].collect())
    assert_same_rows(by_table[delivery.CITY_REPORT].collect(), jobs.city_report(spark, folder).collect())


def test_catalog_changes_between_two_dates(spark, scratch):
    from tests.fixtures import CLAIM_ROWS

    targets = _targets(scratch)
    cities = city_frame(spark)
    # The second night has one more invented claim row for prescriber 2 in ALDER, OR.
    extra = [(2, "BAY", None, "ALDER", "OR", "GP", "= 50.0", "Z", 40, 1, 1.0)]
    first = delivery.run_reports(spark, cities, claims_frame(spark), targets, RUN, reports=("city_report",))
    assert first.count() == 4
    later = RUN + dt.timedelta(days=1)
    delivery.run_reports(spark, cities, claims_frame(spark, CLAIM_ROWS + extra), targets, later,
                         reports=("city_report",))
    changes = {(r.change, r.city, r.county_name, r.trx_counts)
               for r in delivery.catalog_changes(spark, targets, "city_report", "2024-05-06", "2024-05-07").collect()}
    assert changes == {("removed", "ALDER", "LANE", 390), ("added", "ALDER", "LANE", 430)}


def test_failed_second_snapshot_leaves_none(spark, scratch, monkeypatch):
    targets = _targets(scratch)
    real = delivery.publish

    def publish(name, *rest):
        if name == "top_prescribers":
            raise OSError("no space")
        return real(name, *rest)

    monkeypatch.setattr(delivery, "publish", publish)
    with pytest.raises(OSError):
        delivery.run_reports(spark, city_frame(spark), claims_frame(spark), targets, RUN, sinks=("snapshot",))
    assert not glob.glob(os.path.join(targets.snapshot_base("city_report"), "*"))


def test_new_report_column_on_tables(spark):
    folder = data_dir("odd")
    found = jobs.catalog_new_report_column(spark, folder)
    assert found.columns[-2:] == ["fact_rows", "delivery_date"]
    first, second = (found.where(f"delivery_date = '2024-03-0{d}'") for d in (1, 2))
    assert first.where("fact_rows is not null").isEmpty() and second.where("fact_rows is null").isEmpty()
    report = jobs.city_report(spark, folder).collect()
    assert_same_rows(first.drop("fact_rows", "delivery_date").collect(), report)
    assert_same_rows(second.drop("fact_rows", "delivery_date").collect(), report)


def test_rows_with_a_nan_id_are_dropped(spark):
    from claimlens.operators.cleaning import drop_missing

    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "c"), (2.0, None)], "id double, drug string")
    assert [r.drug for r in drop_missing(df, ["id", "drug"]).collect()] == ["a"]
