"""The schemas of delivered CSV files, kept in a table and compared from file to file.

A file's schema is its header with a type for each column that fits its values, so a column whose values change from
numbers to text shows up although both arrive as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.sources.csv_lines import split_fields, strip_line_end

WHOLE_NUMBER = r"^-?[0-9]+\z"
NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
# Percentage of a column's values that a type must fit.
FITTING_PERCENT = 90

FILE_SCHEMAS = schemas._schema([
    ("file_name", schemas.STRING), ("column_name", schemas.STRING), ("data_type", schemas.STRING), ("nullable", schemas.BOOLEAN),
])


def file_schemas(lines: DataFrame) -> DataFrame:
    """One row for each file with a header and each of its columns: the type that fits its values, and whether some are empty.

    A file whose header names no column has one row without a column, so that the next file is compared with it.
    """
    text = strip_line_end(F.col("line"))
    headers = lines.where("line_no = 1").select("file_name", split_fields(F.regexp_replace(text, "^\ufeff", "")).alias("header"))
    rows = lines.where("line_no > 1").select("file_name", split_fields(text).alias("fields"), text.alias("text")).where("text <> ''")
    cells = rows.join(headers, "file_name").where(F.size("fields") == F.size("header")).select("file_name", F.posexplode("fields").alias("at", "value"))
    value = F.col("value")
    full = value != ""
    counts = cells.groupBy("file_name", "at").agg(
        F.count_if(full).alias("filled"), F.count_if(~full).alias("empty"),
        F.count_if(value.rlike(WHOLE_NUMBER) & value.try_cast("bigint").isNotNull()).alias("whole"), F.count_if(value.rlike(NUMBER)).alias("numbers"),
    )
    fits = lambda c: 100 * F.col(c) >= FITTING_PERCENT * F.col("filled")
    data_type = F.when(F.col("filled") > 0, F.when(fits("whole"), "bigint").when(fits("numbers"), "double").otherwise("string"))
    columns = headers.select("file_name", "header", F.posexplode_outer("header").alias("at", "column_name"))
    first = F.col("at").isNull() | (F.array_position("header", F.col("column_name")) == F.col("at") + 1)
    return columns.where(first).join(counts, ["file_name", "at"], "left").select(
        "file_name", "column_name", data_type.alias("data_type"), (F.coalesce("empty", F.lit(0)) > 0).alias("nullable")
    )


def schema_changes(stored: DataFrame) -> DataFrame:
    """Each file's columns and those of the file before it, in file-name order, with what changed.

    ``change`` is 'added' (always in the first file), 'removed', 'retyped' (both types known and different) or 'same'.
    Only the list of file names is put in order; it has one short row for each file.
    """
    order = Window.orderBy("file_name")
    files = stored.select("file_name").distinct().select("file_name", F.lead("file_name").over(order).alias("next_file"))
    own = stored.where("column_name is not null").withColumn("here", F.lit(True))
    before = stored.where("column_name is not null").join(files.where("next_file is not null"), "file_name").select(
        F.col("next_file").alias("file_name"), "column_name", F.col("data_type").alias("old_type"), F.lit(True).alias("there")
    )
    change: Column = (
        F.when(F.col("there").isNull(), "added").when(F.col("here").isNull(), "removed")
        .when(F.col("data_type") != F.col("old_type"), "retyped").otherwise("same")
    )
    return own.join(before, ["file_name", "column_name"], "full").select("file_name", "column_name", "data_type", "nullable", change.alias("change"))
