"""Matching people across emails, against a comparison of all pairs."""

import random
from itertools import combinations

from consentlake.operators.people import match_people


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_equals_comparison_of_all_pairs(spark):
    # Made-up people: few names, phones and days, with random typing errors.
    rng = random.Random(5)
    people = []
    for i in range(150):
        name = list(rng.choice(["ana li", "jörg maier", "x", "ab", "maria del mar ortega"]))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name[at:at + rng.randrange(2)] = rng.choice(["", "q", "z"])
        people.append((f"p{i:03}", "".join(name).strip(), str(rng.randrange(12)), f"2000-01-{rng.randrange(10, 22)}"))
    want = set()
    for a, b in combinations(people, 2):
        same = (bool(a[1] and b[1]) and edits(a[1], b[1]) <= 2, a[2] == b[2], a[3] == b[3])
        if sum(same) >= 2:
            want.add((a[0], b[0], *same))
    found = match_people(spark.createDataFrame(people, "email string, customerName string, phone string, birthDay string")).collect()
    assert len(found) == len(want) > 100
    assert {tuple(r) for r in found} == want


def test_spelling_and_missing_values(spark):
    rows = [
        ("b", " Ana \t LI ", "(12) 3", "01/31/2000"), ("a", "ana li", "123", "2000-01-31"),
        ("c", None, None, None), ("d", None, None, None), (None, "ana li", "123", "2000-01-31"),
        ("e", "  ", "-", "2000-02-30"), ("f", "", "", "2000-02-30"),
    ]
    found = match_people(spark.createDataFrame(rows, "email string, customerName string, phone string, birthDay string"))
    assert [tuple(r) for r in found.collect()] == [("a", "b", True, True, True)]
