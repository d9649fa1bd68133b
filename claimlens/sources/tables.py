"""Typed reads of the raw inputs.

Each reader binds columns **by name** and casts them to the declared type, so
extra columns are ignored and a missing column fails loudly at analysis time.
Column pruning and filter pushdown still reach the Parquet scan because the
projection is a plain ``select`` over the file relation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens import schemas


def bind_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to their declared types.

    Names match as Spark resolves them (case-insensitively unless
    ``spark.sql.caseSensitive`` is on). Text that does not parse as the
    declared type (a CSV field such as '123X' for a number) becomes NULL
    whatever the session's ANSI setting; casts between typed columns are
    plain casts.
    """
    case_sensitive = str(df.sparkSession.conf.get("spark.sql.caseSensitive", "false")).lower() == "true"

    def key(name: str) -> str:
        return name if case_sensitive else name.lower()

    current = {key(f.name): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        found = current.get(key(field.name))
        if found is None:
            raise ValueError(f"input lacks column {field.name!r}; has {sorted(f.name for f in df.schema.fields)}")
        c = F.col(f"`{found.name}`")
        source = found.dataType
        if source != field.dataType:
            from_text = isinstance(source, T.StringType) and not isinstance(field.dataType, T.StringType)
            c = c.try_cast(field.dataType) if from_text else c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet scan of ``path`` bound to ``schema`` by column name."""
    return bind_columns(spark.read.parquet(path), schema)


def read_cities(spark: SparkSession, data_dir: str, used_only: bool = False) -> DataFrame:
    schema = schemas.CITY_USED if used_only else schemas.CITIES
    return read_parquet_table(spark, table_path(data_dir, "cities"), schema)


def read_claims(spark: SparkSession, data_dir: str, used_only: bool = False) -> DataFrame:
    """The claims fact; ``used_only`` keeps the eleven columns the cleaning needs."""
    schema = schemas.CLAIMS_USED if used_only else schemas.CLAIMS
    return read_parquet_table(spark, table_path(data_dir, "prescriber_claims"), schema)


def read_claim_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, table_path(data_dir, "claim_csv_lines"), schemas.CLAIM_CSV_LINES)


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, table_path(data_dir, "landing_files"), schemas.LANDING_FILES)
