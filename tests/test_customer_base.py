"""Customer movement, return predictions, duplicate registrations, restated sales and compared extracts; small inputs are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from oracle import compare

from starforge.operators.changes import capture_changes
from starforge.plans import duplicate_customers, restatement, retention
from starforge.plans.reference_sql import reference_sql
from starforge.sources.schemas import BRONZE, SALES_CHANGES, struct

D = dt.date


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
@pytest.mark.parametrize("query", [retention.customer_base_movement_query, restatement.sales_as_reported_query])
def test_matches_reference(spark, data_root, query, sample):
    folder = os.path.join(data_root, sample)
    problems = compare(query(spark, folder), folder, reference_sql(query.__name__.removesuffix("_query")))
    assert not problems, problems


def test_customers_lapse_and_return(spark):
    lines = [(1, D(2020, 1, 5)), (1, D(2020, 1, 9)), (1, D(2021, 1, 1)), (1, D(2022, 2, 1)), (2, D(2020, 3, 1)), (None, D(2019, 1, 1)), (7, D(2019, 1, 1)), (2, None)]
    lines = spark.createDataFrame([("A", *r) for r in lines], "sls_ord_num string, sls_cust_id bigint, sls_order_dt date")
    customers = spark.createDataFrame([(1,), (1,), (2,), (None,)], "cst_id bigint")
    months = retention.customer_months(lines, customers)
    found = {r[0]: tuple(r)[1:] for r in retention.customer_base_movement(months).collect()}
    assert len(found) == 26
    assert found[D(2020, 1, 1)] == (1, 1, 0, 0) and found[D(2020, 3, 1)] == (2, 1, 0, 0)
    assert found[D(2021, 1, 1)] == (2, 0, 0, 0) and found[D(2021, 3, 1)] == (1, 0, 0, 1)
    assert found[D(2022, 1, 1)] == (0, 0, 0, 1) and found[D(2022, 2, 1)] == (1, 0, 1, 0)
    assert retention.customer_base_movement(months.limit(0)).isEmpty()


def test_predictions_beat_the_mean_and_ignore_later_lines(spark, data_root):
    months = retention.months_of(spark, os.path.join(data_root, "sf0.01"))
    until = 2025 * 12
    rows = months.collect()
    trial = {r.customer_id: r.return_probability for r in retention.return_probabilities(months, D(2025, 1, 1)).collect()}
    assert set(trial) == {r.customer_id for r in rows if r.month < until}
    returned = {r.customer_id for r in rows if until <= r.month < until + 12}
    share = sum(c in returned for c in trial) / len(trial)
    error = sum((p - (c in returned)) ** 2 for c, p in trial.items()) / len(trial)
    assert error <= 0.8 * share * (1 - share)
    early = months.where(months.month < until)
    assert trial == {r.customer_id: r.return_probability for r in retention.return_probabilities(early, D(2025, 1, 1)).collect()}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_groups(rows):
    people = [(i, b, f"{f.strip(' ')} {l.strip(' ')}".lower()) for i, f, l, b in rows if b and (f or "").strip(" ") and (l or "").strip(" ")]
    root = {i: i for i, *_ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, b, name) in enumerate(people):
        for j, c, other in people[:n]:
            if b == c and abs(len(name) - len(other)) < 3 and edits(name, other) <= 2:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    sizes = Counter(find(i) for i in root)
    return sorted((i, find(i), sizes[find(i)]) for i in root if sizes[find(i)] > 1)


def test_duplicates_equal_brute_force(spark, data_root):
    rng = random.Random(4)
    rows = []
    for base in ("Zoé Li", "Jan Maria Smith", "A" * 20 + " " + "bcdefghij" * 2, "Anna-Maria-Magdalena-Theresia Wolfeschlegelsteinhausen", "x" * 15 + " " + "pqrstuvw" * 4):
        for _ in range(25):
            name = list(base)
            for _ in range(rng.randrange(5)):
                at = rng.randrange(len(name))
                name[at : at + rng.randrange(2)] = rng.choice(["", "e", "É"])
            first, _, last = "".join(name).partition(" ")
            rows.append((rng.randrange(90), first, last, rng.choice([D(1980, 1, 1), D(1980, 1, 1), D(1999, 9, 9), None])))
    rows += [(200, " ", "Li", D(1980, 1, 1)), (201, None, "Li", D(1980, 1, 1)), (202, " ", "Li", D(1980, 1, 1))]
    schema = "customer_id bigint, first_name string, last_name string, birthdate date"
    found = sorted(map(tuple, duplicate_customers.duplicate_customers(spark.createDataFrame(rows, schema)).collect()))
    assert found == plain_groups(rows) and len(found) > 20


def test_late_changes_restate_months(spark):
    line = lambda order, day, sales: (order, "P", 1, day, day, day, sales, 1, sales)
    lines = spark.createDataFrame([line("A", 20250105, 10), line("B", 20250105, 5), line("B", 20250105, 5)], struct(BRONZE["crm_sales_details"]))
    at = lambda month, day: dt.datetime(2025, month, day)
    feed = [
        (9, at(7, 1), "u ", *line("A", 20250105, 30)),
        (8, at(8, 15), "U", *line("A", 20250105, 70)),
        (5, at(8, 31), "D", *line("B", None, None)),
        (6, at(6, 30), "I", *line("C", 20250301, 7)),
        (7, at(7, 2), "U", *line("C", 20250401, 7)),
        (99, at(6, 1), "X", *line("A", 20250105, 1)),
    ]
    changes = spark.createDataFrame(feed, struct(SALES_CHANGES))
    found = restatement.sales_as_reported(lines, changes, [D(2025, m, 1) for m in (7, 8, 9)]).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [
            (D(2025, 7, 1), D(2025, 1, 1), 3, 20, None),
            (D(2025, 7, 1), D(2025, 3, 1), 1, 7, None),
            (D(2025, 8, 1), D(2025, 1, 1), 3, 40, 20),
            (D(2025, 8, 1), D(2025, 4, 1), 1, 7, 7),
            (D(2025, 9, 1), D(2025, 1, 1), 1, 30, -10),
            (D(2025, 9, 1), D(2025, 4, 1), 1, 7, 0),
        ],
        key=str,
    )


def test_captured_changes_rebuild_the_later_extract(spark):
    rng = random.Random(2)
    row = lambda: (rng.choice(["A", "B", "C", "D", None]), rng.choice(["x", "y", None]), rng.choice([1, 2, None]))
    earlier, later = [row() for _ in range(14)], [row() for _ in range(14)]
    later += [r for r in earlier if r[0] == "A"] + [("new", "x", 1)] * 2
    earlier += [r for r in later if r[0] == "A"] + [("gone", None, 1)] * 2
    later += [("same", "x", 1), ("same", "x", None)]
    earlier += [("same", "x", None), ("same", "x", 1)]
    frames = (spark.createDataFrame(rows, "k string, l string, v int") for rows in (earlier, later))
    found = [tuple(r) for r in capture_changes(*frames, ["k", "l"]).collect()]
    touched = {r[1:3] for r in found}
    rebuilt = Counter(r for r in earlier if r[:2] not in touched) + Counter(r[1:] for r in found if r[0] != "D")
    assert rebuilt == Counter(later)
    assert ("same", "x") not in touched and [r for r in found if r[1] == "gone"] == [("D", "gone", None, None)]
    assert [r for r in found if r[1] == "new"] == [("I", "new", "x", 1)] * 2
    was, now = {r[:2] for r in earlier}, {r[:2] for r in later}
    assert all(op == ("D" if (k, l) not in now else "U" if (k, l) in was else "I") for op, k, l, _ in found)
