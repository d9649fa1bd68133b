"""Command-line entry point of the nightly run.

Example::

    spark-submit --py-files claimlens.zip claimlens/cli.py \
        --cities hdfs:///staging/city_dimension/load_date=2024-05-06 \
        --claims hdfs:///staging/prescriber_fact/load_date=2024-05-06 --output hdfs:///reports \
        --snapshots abfss://exports@acct.dfs.core.windows.net/prescriber --database prescriber \
        --jdbc-url jdbc:postgresql://db:5432/prescriber --jdbc-user etl --jdbc-password-env PGPASSWORD

Input folders are read as Parquet or CSV according to their data files, or to ``--format``. The
process exits with status 1 if any step fails; snapshots are then not
published.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import os
import sys

from claimlens import schemas
from claimlens.plans import delivery, resumable
from claimlens.sources.landing import read_detected


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="claimlens-run", description="Build and deliver the prescriber reports.")
    p.add_argument("--cities", required=True, help="folder of the city dimension (Parquet or CSV)")
    p.add_argument("--claims", required=True, help="folder of the claims fact (Parquet or CSV)")
    p.add_argument("--format", choices=["parquet", "csv"], default=None, help="format of both inputs (default: detected)")
    p.add_argument("--output", required=True, help="base folder of the file exports")
    p.add_argument("--snapshots", required=True, help="base URI of the timestamped snapshots")
    p.add_argument("--database", required=True, help="catalog database of the dated tables")
    p.add_argument("--database-location", default=None, help="location of the catalog database if created")
    p.add_argument("--jdbc-url", required=True)
    p.add_argument("--jdbc-driver", default=None)
    p.add_argument("--jdbc-user", default=None)
    p.add_argument("--jdbc-password-env", default=None, help="environment variable holding the JDBC password")
    p.add_argument("--run-ts", default=None, help="run timestamp YYYY-MM-DDTHH:MM:SS (default: now, local time)")
    p.add_argument("--append", action="store_true", help="append to the catalog instead of replacing the date")
    p.add_argument("--journal", default=None,
                   help="folder for run records: a run killed part way then continues when started again with the same --run-ts")
    args = p.parse_args(argv)
    if args.journal and (args.append or not args.run_ts):
        p.error("--journal needs --run-ts and replaces the date's catalog rows, so it excludes --append")
    return args


def main(argv: list[str] | None = None) -> int:
    from pyspark.sql import SparkSession

    args = parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    run_ts = dt.datetime.fromisoformat(args.run_ts) if args.run_ts else dt.datetime.now().replace(microsecond=0)
    props = {}
    if args.jdbc_driver:
        props["driver"] = args.jdbc_driver
    if args.jdbc_user:
        props["user"] = args.jdbc_user
    if args.jdbc_password_env:
        props["password"] = os.environ[args.jdbc_password_env]
    targets = delivery.DeliveryTargets(
        output_dir=args.output, snapshot_dir=args.snapshots, database=args.database,
        database_location=args.database_location, jdbc_url=args.jdbc_url, jdbc_properties=props,
    )
    spark = SparkSession.builder.appName("claimlens-nightly").getOrCreate()
    try:
        cities = read_detected(spark, args.cities, schemas.CITY_USED, args.format)
        claims = read_detected(spark, args.claims, schemas.CLAIMS_USED, args.format)
        if args.journal:
            manifest = resumable.run_reports(spark, cities, claims, targets, run_ts, args.journal)
        else:
            manifest = delivery.run_reports(spark, cities, claims, targets, run_ts, replace=not args.append)
        for row in manifest.collect():
            logging.info("wrote %s to %s: %d rows", row.report, row.sink, row.rows_written)
        return 0
    except Exception:
        logging.exception("run failed; no snapshot was published")
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
