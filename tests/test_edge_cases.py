"""Hand-written edge cases of the zone rules, with exact expected rows.

All rows here are made up for the test.  Customers are told apart by
lastUpdateDate, phone readings by x, device readings by distanceFromObject.
"""

from __future__ import annotations

from collections import Counter

import pytest

from consentlake import schemas
from consentlake.plans.checks import trusted_invariants
from consentlake.plans.zones import Zones

C = [  # email, serial, registrationDate, lastUpdateDate (= id), consent
    ("a@x", "D1", 100, 1, 1000),     # earliest record wins
    ("a@x", "D9", 200, 2, 1000),     # later duplicate is dropped
    ("b@x", "D8", 50, 3, None),      # earliest but no consent: the filter runs first
    ("b@x", "D1", 150, 4, 2500),     # survives; shares D1 with customer 1
    ("c@x", "D1", 100, 5, None),     # never consents; also shares D1
    ("d@x", "D2", 100, 6, 0),        # 0 is consent; has no readings
    ("e@x", "D3", None, 7, 1000),    # a NULL date sorts first and wins
    ("e@x", "D4", 100, 8, 1000),     # loses to 7
    (None, "D5", 100, 9, 1000),      # NULL emails are one group
    (None, "D6", 200, 10, 1000),     # loses to 9
    ("f@x", "D7", 100, 11, 1000),    # tie on date, won by the smaller update date
    ("f@x", "D7", 100, 12, 1000),    # tie, lost
    ("f@x", "D7", 300, 13, None),    # a later record without consent revokes nothing
]
A = [  # user, timestamp, x (= id)
    ("a@x", 2000, 1.0), ("b@x", 2000, 2.0), ("c@x", 3000, 3.0), ("e@x", 4000, 4.0), ("e@x", 4000, 4.0),
    ("A@x", 5000, 6.0), (None, 2000, 7.0), ("f@x", 6001, 8.0), ("f@x", None, 9.0),
]
S = [  # sensorReadingTime, serialNumber, distanceFromObject (= id)
    (2000, "D1", 10), (3000, "D1", 20), (4000, "D3", 30), (4000, "D4", 40), (6000, "D7", 50),
    (2000, "D2", 60), (2000, None, 70), (None, "D7", 80),
]


@pytest.fixture(scope="module")
def z(spark):
    customers = spark.createDataFrame(
        [(f"n{u}", e, "p", "b", s, r, u, c, None, None) for e, s, r, u, c in C], schemas.CUSTOMER_LANDING)
    readings = spark.createDataFrame([(u, t, x, 0.0, 0.0) for u, t, x in A], schemas.ACCELEROMETER_LANDING)
    steps = spark.createDataFrame(S, schemas.STEP_TRAINER_LANDING)
    return Zones(customers, readings, steps)


def ids(df, col):
    return Counter(r[0] for r in df.select(col).collect())


def test_customer_trusted(z):
    assert ids(z.customer_trusted, "lastUpdateDate") == Counter([1, 4, 6, 7, 9, 11])


def test_accelerometer_trusted(z):
    assert ids(z.accelerometer_trusted, "x") == Counter([1.0, 2.0, 4.0, 4.0, 8.0, 9.0])


def test_customers_curated(z):
    assert ids(z.customers_curated, "lastUpdateDate") == Counter([1, 4, 7, 11])
    assert z.customers_curated.columns == schemas.CUSTOMERS_CURATED_COLUMNS


def test_step_trainer_trusted(z):
    assert ids(z.step_trainer_trusted, "distanceFromObject") == Counter([10, 10, 20, 20, 30, 50, 80])
    assert ids(z.step_trainer_trusted_once, "distanceFromObject") == Counter([10, 20, 30, 50, 80])


def test_bridge(z):
    assert ids(z.device_owner_bridge, "distanceFromObject") == Counter([10] * 4 + [20] * 4 + [30, 50, 80])


def test_training_table(z):
    pairs = Counter((r[0], r[1]) for r in z.machine_learning_curated.select("distanceFromObject", "x").collect())
    assert pairs == Counter({(10, 1.0): 2, (10, 2.0): 2, (30, 4.0): 2})
    once = Counter((r[0], r[1]) for r in z.machine_learning_curated_once.select("distanceFromObject", "x").collect())
    assert once == Counter({(10, 1.0): 1, (10, 2.0): 1, (30, 4.0): 2})


def test_invariants_hold(z):
    assert all(r["violations"] == 0 for r in trusted_invariants(z).collect())
