"""Validation and data-quality jobs over the raw and clean inputs.

Row counts, a preview, column profiles, exact-duplicate detection,
re-delivery collapsing and spelling-variant checks. Profiles take one
aggregation pass per dataset: every per-column missing count is a
``count_if`` inside a single ``agg``, then the one-row result is unpivoted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.functions import first_digits_int, is_missing, normalize_key
from claimlens.plans.reports import with_clean

RAW_CLAIM_COLUMNS = [f.name for f in schemas.CLAIMS.fields]
CONTENT_COLUMNS = [c for c in RAW_CLAIM_COLUMNS if c not in ("source_file", "received_at")]


def row_counts(named: dict[str, DataFrame]) -> DataFrame:
    """One row per input: its name and row count, repeated rows and NULLs included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in named.items()
    ]
    return reduce(DataFrame.unionByName, parts)


RAW_ROW_COUNTS_SQL = """
SELECT 'cities' AS table_name, count(*) AS row_count FROM cities
UNION ALL SELECT 'prescriber_claims', count(*) FROM prescriber_claims
UNION ALL SELECT 'claim_csv_lines', count(*) FROM claim_csv_lines
UNION ALL SELECT 'landing_files', count(*) FROM landing_files
"""


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` arbitrary rows for a quick look; nothing is sorted."""
    return df.limit(n)


def drop_missing_ids_drugs(raw_claims: DataFrame) -> DataFrame:
    """Raw rows with both ``npi`` and ``drug_name`` present, every column unchanged."""
    return raw_claims.where(F.col("npi").isNotNull() & F.col("drug_name").isNotNull())


DROP_MISSING_IDS_DRUGS_SQL = "SELECT * FROM prescriber_claims WHERE npi IS NOT NULL AND drug_name IS NOT NULL"

CLAIMS_DECLARED_READ_SQL = """
SELECT npi, nppes_provider_last_org_name, nppes_provider_first_name, nppes_provider_city, nppes_provider_state,
       specialty_description, years_of_exp, drug_name, total_claim_count, total_day_supply, total_drug_cost
FROM prescriber_claims
"""


def extract_years_of_exp(raw_claims: DataFrame) -> DataFrame:
    """Each distinct raw experience text, the integer the cleaning derives from it, and its row count.

    The text is parsed once per distinct value, after the aggregation.
    """
    return (
        raw_claims.groupBy(F.col("years_of_exp").alias("raw_text"))
        .agg(F.count(F.lit(1)).alias("raw_rows"))
        .select("raw_text", first_digits_int(F.col("raw_text")).alias("years_of_exp"), "raw_rows")
    )


EXTRACT_YEARS_OF_EXP_SQL = """
SELECT years_of_exp AS raw_text, TRY_CAST(regexp_extract(years_of_exp, '[0-9]+', 0) AS INTEGER) AS years_of_exp,
       count(*) AS raw_rows
FROM prescriber_claims GROUP BY years_of_exp
"""


def duplicate_claim_rows(raw_claims: DataFrame) -> DataFrame:
    """Distinct raw row contents that occur two or more times, with their number of copies.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN. Few rows have copies, so rows
    whose hash is unique are left out first; only the others are grouped by all their columns.
    """
    hashed = raw_claims.withColumn("__hash", F.xxhash64(*RAW_CLAIM_COLUMNS))
    repeated = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("__hash")
    return (
        hashed.join(repeated, on="__hash", how="left_semi").groupBy(*RAW_CLAIM_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


DUPLICATE_CLAIM_ROWS_SQL = f"""
SELECT {', '.join(RAW_CLAIM_COLUMNS)}, count(*) AS copies FROM prescriber_claims
GROUP BY ALL HAVING count(*) >= 2
"""


def dedup_redelivered_claims(raw_claims: DataFrame) -> DataFrame:
    """One row per content (all columns but file and arrival time), keeping the first arrival.

    The earliest arrival wins, and among equal times the least file name. Rows without a file
    name are left out, and so are contents that have no arrival time at all.

    The claims are shuffled once, by content. Copies seldom lie in the same part of the input, so combining them before the shuffle would only cost a sort.
    """
    arrival = F.when(F.col("received_at").isNotNull(), F.struct("received_at", "source_file"))
    per_content = (
        raw_claims.where(F.col("source_file").isNotNull())
        .repartition(*CONTENT_COLUMNS)
        .groupBy(*CONTENT_COLUMNS)
        .agg(F.min(arrival).alias("first"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("first").isNotNull())
    )
    return per_content.select(
        *CONTENT_COLUMNS, F.col("first.source_file").alias("first_source_file"),
        F.col("first.received_at").alias("first_received_at"), "copies",
    )


DEDUP_REDELIVERED_CLAIMS_SQL = f"""
WITH g AS (
  SELECT {', '.join(CONTENT_COLUMNS)}, min(struct_pack(t := received_at, f := source_file)) AS first_arrival,
         count(*) AS copies
  FROM prescriber_claims GROUP BY ALL
)
SELECT {', '.join(CONTENT_COLUMNS)}, first_arrival.f AS first_source_file, first_arrival.t AS first_received_at, copies
FROM g
"""


def drug_name_variants(raw_claims: DataFrame) -> DataFrame:
    """Normalised drug names written in two or more raw spellings."""
    named = raw_claims.where(F.col("drug_name").isNotNull()).select(
        "drug_name", normalize_key(F.col("drug_name")).alias("normalized_name")
    )
    return (
        named.where(F.col("normalized_name") != F.lit(""))
        .groupBy("normalized_name")
        .agg(F.count_distinct("drug_name").alias("variants"), F.count(F.lit(1)).alias("raw_rows"))
        .where(F.col("variants") >= 2)
    )


DRUG_NAME_VARIANTS_SQL = """
WITH named AS (
  SELECT drug_name, replace(upper(trim(drug_name)), 'ẞ', 'SS') AS normalized_name
  FROM prescriber_claims WHERE drug_name IS NOT NULL
)
SELECT normalized_name, count(DISTINCT drug_name) AS variants, count(*) AS raw_rows FROM named
WHERE normalized_name <> '' GROUP BY normalized_name HAVING count(DISTINCT drug_name) >= 2
"""


def possible_duplicate_prescribers(clean: DataFrame) -> DataFrame:
    """Normalised full names used by two or more prescriber ids in the same state and city."""
    keyed = clean.select(
        normalize_key(F.col("presc_fullname")).alias("name_key"), "presc_state", "presc_city", "presc_id"
    ).where(
        (F.col("name_key") != F.lit("")) & F.col("presc_state").isNotNull() & F.col("presc_city").isNotNull()
    )
    return (
        keyed.groupBy("name_key", "presc_state", "presc_city")
        .agg(
            F.count_distinct("presc_id").alias("ids"),
            F.min("presc_id").alias("min_id"),
            F.max("presc_id").alias("max_id"),
        )
        .where(F.col("ids") >= 2)
    )


POSSIBLE_DUPLICATE_PRESCRIBERS_SQL = with_clean("""
, keyed AS (
  SELECT replace(upper(trim(presc_fullname)), 'ẞ', 'SS') AS name_key, presc_state, presc_city, presc_id
  FROM clean_facts
)
SELECT name_key, presc_state, presc_city, count(DISTINCT presc_id) AS ids, min(presc_id) AS min_id,
       max(presc_id) AS max_id
FROM keyed WHERE name_key <> '' AND presc_state IS NOT NULL AND presc_city IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT presc_id) >= 2
""")


def column_profile(named: dict[str, DataFrame]) -> DataFrame:
    """Per dataset and column: simple type name, row count and missing (NULL, or NaN for floats) count."""
    parts = []
    for dataset, df in named.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("__rows")]
        aggs += [F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f"__m{i}") for i, f in enumerate(fields)]
        one = df.agg(*aggs)
        entries = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"__m{i}").alias("missing_count"),
            )
            for i, f in enumerate(fields)
        ]
        exploded = one.select(F.col("__rows").alias("row_count"), F.explode(F.array(*entries)).alias("__e"))
        parts.append(
            exploded.select(
                F.lit(dataset).alias("dataset"),
                F.col("__e.column_name").alias("column_name"),
                F.col("__e.data_type").alias("data_type"),
                "row_count",
                F.col("__e.missing_count").alias("missing_count"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def drug_generic_consistency(raw_claims: DataFrame) -> DataFrame:
    """Drug names (exact text) coded with two or more distinct generic names, with rows per drug."""
    # Hash-aggregate (drug, generic) pairs first; the string minimum and
    # maximum then run over that small table.
    pairs = raw_claims.where(F.col("drug_name").isNotNull()).groupBy("drug_name", "generic_name").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return (
        pairs.groupBy("drug_name")
        .agg(
            F.count("generic_name").alias("generic_names"),
            F.min("generic_name").alias("first_generic"),
            F.max("generic_name").alias("last_generic"),
            F.sum("rows").alias("raw_rows"),
        )
        .where(F.col("generic_names") >= 2)
    )


DRUG_GENERIC_CONSISTENCY_SQL = """
SELECT drug_name, count(DISTINCT generic_name) AS generic_names, min(generic_name) AS first_generic,
       max(generic_name) AS last_generic, count(*) AS raw_rows
FROM prescriber_claims WHERE drug_name IS NOT NULL
GROUP BY drug_name HAVING count(DISTINCT generic_name) >= 2
"""


def prescriber_state_moves(clean: DataFrame) -> DataFrame:
    """Prescribers whose clean rows name two or more states, with rows and claims per state.

    Such prescribers are counted in every state's report, so their totals
    appear more than once across states.
    """
    per_state = clean.where(F.col("presc_state").isNotNull()).groupBy("presc_id", "presc_state").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("trx_cnt").alias("trx_counts")
    )
    # A window over the aggregated rows (at most one per state for each
    # prescriber) counts the states without reading the facts a second time.
    states = F.count(F.lit(1)).over(Window.partitionBy("presc_id"))
    return per_state.withColumn("states", states).where(F.col("states") >= 2).select(
        "presc_id", "presc_state", "states", "fact_rows", "trx_counts"
    )


PRESCRIBER_STATE_MOVES_SQL = with_clean("""
, per_state AS (
  SELECT presc_id, presc_state, count(*) AS fact_rows, CAST(sum(trx_cnt) AS BIGINT) AS trx_counts
  FROM clean_facts WHERE presc_state IS NOT NULL GROUP BY presc_id, presc_state
), movers AS (
  SELECT presc_id, count(*) AS states FROM per_state GROUP BY presc_id HAVING count(*) >= 2
)
SELECT p.presc_id, p.presc_state, m.states, p.fact_rows, p.trx_counts FROM per_state p JOIN movers m USING (presc_id)
""")


def _profile_sql() -> str:
    datasets = [
        ("cities", "cities", schemas.CITIES),
        ("prescriber_claims", "prescriber_claims", schemas.CLAIMS),
        ("clean_cities", "clean_cities", schemas.CLEAN_CITIES),
        ("clean_prescribers", "clean_facts", schemas.CLEAN_PRESCRIBERS),
    ]
    parts = []
    for dataset, relation, schema in datasets:
        for f in schema.fields:
            missing = f"{f.name} IS NULL"
            if f.dataType.simpleString() in ("double", "float"):
                missing += f" OR lower(CAST({f.name} AS VARCHAR)) LIKE '%nan%'"
            parts.append(
                f"SELECT '{dataset}' AS dataset, '{f.name}' AS column_name, "
                f"'{f.dataType.simpleString()}' AS data_type, "
                f"count(*) AS row_count, count(*) FILTER (WHERE {missing}) AS missing_count FROM {relation}"
            )
    return with_clean("\nUNION ALL\n".join(parts), cities=True)


# One row per dataset and column, generated from the declared schemas.
COLUMN_PROFILE_SQL = _profile_sql()
