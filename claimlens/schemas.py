"""Declared schemas of the raw inputs and of the cleaned and report tables.

Inputs are bound by column name and cast to these types, never inferred, so a
reordered or widened delivery still yields the same typed rows.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


STRING = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
TIMESTAMP = T.TimestampType()
DATE = T.DateType()
BOOLEAN = T.BooleanType()

# City dimension as delivered.
CITIES = _schema([
    ("city_id", LONG),
    ("city", STRING),
    ("city_ascii", STRING),
    ("state_id", STRING),
    ("state_name", STRING),
    ("county_fips", STRING),
    ("county_name", STRING),
    ("lat", DOUBLE),
    ("lng", DOUBLE),
    ("population", INT),
    ("density", DOUBLE),
    ("timezone", STRING),
    ("ranking", INT),
    ("zips", STRING),
])

# The six dimension columns the city report uses.
CITY_USED = _schema([
    ("city", STRING),
    ("state_id", STRING),
    ("state_name", STRING),
    ("county_name", STRING),
    ("population", INT),
    ("zips", STRING),
])

# Claims fact as delivered.
CLAIMS = _schema([
    ("npi", LONG),
    ("nppes_provider_last_org_name", STRING),
    ("nppes_provider_first_name", STRING),
    ("nppes_provider_city", STRING),
    ("nppes_provider_state", STRING),
    ("specialty_description", STRING),
    ("description_flag", STRING),
    ("drug_name", STRING),
    ("generic_name", STRING),
    ("bene_count", INT),
    ("total_claim_count", INT),
    ("total_30_day_fill_count", DOUBLE),
    ("total_day_supply", INT),
    ("total_drug_cost", DOUBLE),
    ("years_of_exp", STRING),
    ("service_year", INT),
    ("source_file", STRING),
    ("received_at", TIMESTAMP),
])

# The eleven fact columns the cleaning uses, in the order they are declared.
CLAIMS_USED = _schema([
    ("npi", LONG),
    ("nppes_provider_last_org_name", STRING),
    ("nppes_provider_first_name", STRING),
    ("nppes_provider_city", STRING),
    ("nppes_provider_state", STRING),
    ("specialty_description", STRING),
    ("years_of_exp", STRING),
    ("drug_name", STRING),
    ("total_claim_count", INT),
    ("total_day_supply", INT),
    ("total_drug_cost", DOUBLE),
])

CLAIM_CSV_LINES = _schema([
    ("file_name", STRING),
    ("line_no", INT),
    ("line", STRING),
])

LANDING_FILES = _schema([
    ("folder", STRING),
    ("file_name", STRING),
    ("size_bytes", LONG),
    ("modified_at", TIMESTAMP),
])

CLEAN_CITIES = _schema([
    ("city", STRING),
    ("state_id", STRING),
    ("state_name", STRING),
    ("county_name", STRING),
    ("population", INT),
    ("zips", STRING),
])

CLEAN_PRESCRIBERS = _schema([
    ("presc_id", LONG),
    ("presc_city", STRING),
    ("presc_state", STRING),
    ("presc_spclt", STRING),
    ("years_of_exp", INT),
    ("drug_name", STRING),
    ("trx_cnt", INT),
    ("total_day_supply", INT),
    ("total_drug_cost", DOUBLE),
    ("country_name", STRING),
    ("presc_fullname", STRING),
])

CITY_REPORT = _schema([
    ("city", STRING),
    ("state_name", STRING),
    ("county_name", STRING),
    ("population", INT),
    ("zip_counts", INT),
    ("trx_counts", LONG),
    ("presc_counts", LONG),
])

TOP_PRESCRIBERS = _schema([
    ("presc_id", LONG),
    ("presc_fullname", STRING),
    ("presc_state", STRING),
    ("country_name", STRING),
    ("years_of_exp", INT),
    ("trx_cnt", INT),
    ("total_day_supply", INT),
    ("total_drug_cost", DOUBLE),
])

# Typed fact rows parsed from delivered CSV files.
CSV_CLAIM_ROWS = _schema([
    ("file_name", STRING),
    ("line_no", INT),
    ("npi", LONG),
    ("nppes_provider_last_org_name", STRING),
    ("nppes_provider_first_name", STRING),
    ("nppes_provider_city", STRING),
    ("nppes_provider_state", STRING),
    ("specialty_description", STRING),
    ("drug_name", STRING),
    ("total_claim_count", INT),
    ("total_day_supply", INT),
    ("total_drug_cost", DOUBLE),
    ("years_of_exp", STRING),
])

CSV_QUARANTINE = _schema([
    ("file_name", STRING),
    ("line_no", INT),
    ("line", STRING),
    ("reason", STRING),
])


def with_column(schema: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    """Return ``schema`` with one nullable column appended."""
    return T.StructType(list(schema.fields) + [T.StructField(name, dtype, True)])
