"""Hand-worked input rows that pin the cleaning and report rules.

All rows are invented for the tests. Each row's comment names the rule it pins.
"""

from __future__ import annotations

from claimlens import schemas

# (city, state_id, state_name, county_name, population, zips)
CITY_ROWS = [
    ("Alder", "OR", "Oregon", "Lane", 5000, "97001 97002 97003"),   # plain match
    ("Alder", "WA", "Washington", "King", 800, "98001"),            # same name, other state
    ("Birch", "OR", "Oregon", "Linn", 1200, "97010  97011"),        # doubled blank adds a token
    ("Birch", "OR", "Oregon", "Polk", 300, ""),                     # repeated key; empty list
    ("Cedar", "OR", "Oregon", "Coos", 90, "97020"),                 # no matching fact (mixed-case fact city)
    ("Dogwood", "WA", "Washington", None, None, "98010 "),          # trailing blank; NULL attributes
    ("Elm", "wa", "Washington", "Pierce", 40, "98020"),             # lower-case state code never matches
]

# (npi, last, first, city, state, specialty, years, drug, claims, days, cost)
CLAIM_ROWS = [
    (1, "ASH", "ANN", "ALDER", "OR", "GP", "= 20.0", "A", 100, 1, 1.5),        # lower bound kept
    (1, "ASH", "ANN", "ALDER", "OR", "GP", "= 20.0", "B", 93, 2, 2.5),         # same person ranks again
    (1, "ASH", "ANN", "ALDER", "OR", "GP", "= 20.0", "C", None, 3, 3.5),       # mean 96.5 becomes 97
    (1, "ASH", "ANN", "ALDER", "OR", "GP", "= 20.0", None, 1000, 4, 4.5),      # dropped before the mean
    (2, "BAY", None, "ALDER", "OR", "GP", "= 50.0", "A", 100, 5, 5.5),         # upper bound; one name part
    (3, "COE", "CAL", "BIRCH", "OR", "GP", "= 19.0", "A", 500, 6, 6.5),        # city report only
    (4, "DAY", "DEE", "BIRCH", "OR", "GP", "= 51.0", "A", 400, 7, 7.5),        # city report only
    (5, "EVE", "ELI", "Cedar", "OR", "GP", "30-35 yrs", "A", 80, 8, 8.5),      # first digits; mixed case
    (5, "EVE", "ELI", "Cedar", "OR", "GP", "30-35 yrs", "B", 70, 9, 9.5),      # tie at rank 5
    (5, "EVE", "ELI", "Cedar", "OR", "GP", "30-35 yrs", "C", 70, 10, 10.5),    # tie at rank 5
    (5, "EVE", "ELI", "Cedar", "OR", "GP", "30-35 yrs", "D", 60, 11, 11.5),    # rank 6, cut
    (None, "FOX", "FAY", "CEDAR", "OR", "GP", "= 30.0", "A", 999, 12, 12.5),   # NULL id dropped
    (6, None, None, "DOGWOOD", "WA", "GP", "= 25.0", "A", None, 13, 13.5),     # nothing to impute from
    (7, "GUM", "GIL", "ALDER", "WA", "GP", "n/a", "A", 10, 14, 14.5),          # no digits
    (7, "GUM", "GIL", "ELM", "WA", "GP", "= 21.0", "B", None, 17, 17.5),       # imputed from another city
    (8, "HAY", "HAL", "ELM", "WA", "GP", "-22", "A", 5, 15, 15.5),             # sign ignored
    (9, "IVY", "IDA", "ALDER", None, "GP", "= 40.0", "A", 7, 16, 16.5),        # NULL state
]

EXPECTED_CITY_REPORT = [
    ("ALDER", "OREGON", "LANE", 5000, 3, 390, 2),
    ("ALDER", "WASHINGTON", "KING", 800, 1, 10, 1),
    ("BIRCH", "OREGON", "LINN", 1200, 3, 900, 2),
    ("BIRCH", "OREGON", "POLK", 300, 1, 900, 2),
    ("DOGWOOD", "WASHINGTON", None, None, 2, None, 1),
]

EXPECTED_TOP_PRESCRIBERS = [
    (1, "ANN ASH", "OR", "USA", 20, 100, 1, 1.5),
    (2, "BAY", "OR", "USA", 50, 100, 5, 5.5),
    (1, "ANN ASH", "OR", "USA", 20, 97, 3, 3.5),
    (1, "ANN ASH", "OR", "USA", 20, 93, 2, 2.5),
    (5, "ELI EVE", "OR", "USA", 30, 80, 8, 8.5),
    (5, "ELI EVE", "OR", "USA", 30, 70, 9, 9.5),
    (5, "ELI EVE", "OR", "USA", 30, 70, 10, 10.5),
    (7, "GIL GUM", "WA", "USA", 21, 10, 17, 17.5),
    (8, "HAL HAY", "WA", "USA", 22, 5, 15, 15.5),
    (6, "", "WA", "USA", 25, None, 13, 13.5),
    (9, "IDA IVY", None, "USA", 40, 7, 16, 16.5),
]


def city_frame(spark, rows=CITY_ROWS):
    return spark.createDataFrame(rows, schemas.CITY_USED)


def claims_frame(spark, rows=CLAIM_ROWS):
    return spark.createDataFrame(rows, schemas.CLAIMS_USED)
