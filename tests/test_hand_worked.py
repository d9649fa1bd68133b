"""Summaries and join diagnostics on one small input, with results worked out by hand from each job's rules."""

from __future__ import annotations

import pytest

from claimlens.operators import cleaning
from claimlens.plans import dimension, summaries
from tests.conftest import assert_same_rows
from tests.fixtures import city_frame, claims_frame

NAN = float("nan")

# All rows are invented for the tests.
# (npi, last, first, city, state, specialty, years, drug, claims, days, cost)
CLAIMS = [
    (1, "ASH", "ANN", "ALDER", "OR", "GP", "30", "A", 10, 5, 1.0),
    (1, "ASH", "ANN", "ALDER", "OR", "GP", "30", "A", 10, 5, 1.0),        # repeated row
    (1, "ASH", "ANN", "ELM", None, "GP", "30", "B", None, 0, 2.0),        # filled with 10; no state; no days
    (2, "BAY", "BO", "ALDER", "OR", "ENT", "19", "C", 20, 10, NAN),       # NaN cost
    (3, "COE", "CY", "alder", "OR", "GP", "n/a", "B", 20, None, -3.0),    # city in lower case; negative cost
    (4, None, None, "ELM", None, None, "50", "a", None, 4, None),         # nothing to fill the count from
    (None, "DAY", "DI", "ALDER", "OR", "GP", "30", "A", 900, 1, 1.0),     # dropped
]

# (city, state_id, state_name, county_name, population, zips)
CITIES = [
    ("Alder", "OR", "Oregon", "Lane", 1, "97001"),
    ("ALDER", "OR", "Oregon", None, 2, None),      # repeated key
    ("Elm", None, "Ohio", "Ross", 3, "97002"),     # no state
    ("Fir", "OR", "Oregon", "Linn", 4, ""),
]

SUMMARIES = {
    summaries.state_summary: [("OR", 3, 4, 60, 20, NAN), (None, 2, 2, 10, 4, 2.0)],
    summaries.specialty_summary: [("GP", 2, 50, 1.0, 0.02), ("ENT", 1, 20, NAN, NAN), (None, 1, None, None, None)],
    summaries.drug_summary: [
        ("A", 1, 20, 10, 2.0, 0.2), ("B", 2, 30, 0, -1.0, None), ("C", 1, 20, 10, NAN, NAN), ("a", 1, None, 4, None, None),
    ],
    summaries.prescriber_summary: [
        (1, 2, 1, 3, 30, 4.0), (2, 1, 1, 1, 20, NAN), (3, 1, 1, 1, 20, -3.0), (4, 1, 0, 1, None, None),
    ],
    summaries.cost_share_by_state: [("OR", -1.0, -1.0), (None, 2.0, 2.0)],
    summaries.city_claim_summary: [("OR", "ALDER", 2, 40, 3), ("OR", "alder", 1, 20, 1), (None, "ELM", 2, 10, 2)],
    summaries.experience_histogram: [(30, 1, 3), (19, 1, 1), (50, 1, 1), (None, 1, 1)],
    summaries.top_drugs_by_state: [
        ("OR", "A", 20, 1, 1), ("OR", "B", 20, 1, 1), ("OR", "C", 20, 1, 1), (None, "B", 10, 1, 1), (None, "a", None, 1, 2),
    ],
    summaries.top_prescribers_by_total_claims: [
        ("OR", 1, "ANN ASH", 20, 2, 1), (None, 1, "ANN ASH", 10, 1, 1), (None, 4, "", None, 1, 2),
    ],
    summaries.state_city_rollup: [
        ("city", "OR", "ALDER", 2, 40), ("city", "OR", "alder", 1, 20), ("city", None, "ELM", 2, 10),
        ("state", "OR", None, 3, 60), ("state", None, None, 2, 10), ("all", None, None, 4, 70),
    ],
}


@pytest.mark.parametrize("job", SUMMARIES, ids=lambda f: f.__name__)
def test_summary(spark, job):
    assert_same_rows(job(cleaning.clean_prescribers(claims_frame(spark, CLAIMS))).collect(), SUMMARIES[job])


def test_imputation_audit_and_means(spark):
    claims = claims_frame(spark, CLAIMS)
    audit = summaries.imputation_audit(cleaning.clean_prescribers_with_raw_count(claims))
    assert_same_rows(audit.collect(), [("OR", 4, 0, 0), (None, 2, 1, 1)])
    means = summaries.prescriber_claim_means(cleaning.drop_missing(claims, ["npi", "drug_name"]))
    assert_same_rows(means.collect(), [(1, 2, 1, 10.0, 10), (2, 1, 0, 20.0, 20), (3, 1, 0, 20.0, 20), (4, 0, 1, None, None)])


def test_dimension_diagnostics(spark):
    cities = cleaning.clean_cities(city_frame(spark, CITIES))
    clean = cleaning.clean_prescribers(claims_frame(spark, CLAIMS))
    assert_same_rows(dimension.repeated_city_keys(cities).collect(), [("OR", "ALDER", 2, 1)])
    assert_same_rows(
        dimension.unmatched_fact_cities(cities, clean).collect(), [("OR", "alder", 1, 1, 20, True), (None, "ELM", 2, 2, 10, False)]
    )
    assert_same_rows(
        dimension.city_report_normalized_keys(cities, clean).collect(),
        [("ALDER", "OREGON", "LANE", 1, 1, 60, 3), ("ALDER", "OREGON", None, 2, None, 60, 3)],
    )
