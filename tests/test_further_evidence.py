"""Tests for comorbidity significance and alerts on changed search results."""

import random
from itertools import combinations

import pytest

from linkscout import TableStore
from linkscout.jobs.alerts import alert_searchers
from linkscout.operators.comorbidity import compute_comorbidity
from tests import brute_force
from tests.support import make_edge_counts, make_df, collect_sorted_rows

NAMES_SCHEMA = "name string, code string"


@pytest.mark.side_by_side
def test_significance_uses_poisson_tail_and_false_discovery_rate(spark):
    rng, patients_by_code = random.Random(1), {}
    for n in range(30):
        population = range(rng.choice([150, 500, 600]))
        patients_by_code[f"{n:02d}"] = set(
            rng.sample(population, rng.choice([3, 40, 120]))
        )
    novel = dict.fromkeys(
        [*combinations(patients_by_code, 2), ("00", "00"), ("00", "unseen")], 1
    )
    pairs_df = make_df(
        spark,
        [(*node_pair, 1) for node_pair in novel],
        "a_node string, b_node string, _weight bigint",
    )
    diagnoses = [
        (patient, code)
        for code, patients in patients_by_code.items()
        for patient in patients
    ]
    actual = collect_sorted_rows(
        compute_comorbidity(
            pairs_df, make_df(spark, diagnoses, "patient_id bigint, code string")
        )
    )
    assert actual == [
        pytest.approx(row)
        for row in sorted(brute_force.comorbidity_stats(novel, patients_by_code))
    ]
    assert {row[-1] for row in actual} == {False, True}


@pytest.mark.side_by_side
def test_alerts_each_recipient_once_per_delivery(spark, tmp_path):
    old_edges = [("a", "x"), *[("x", str(n)) for n in range(1, 5)]]
    new_edges = [*old_edges, ("1", "a"), *[("x", code) for code in "889999"]]
    # The email addresses are fictitious.
    requests = [(" P@x", "ache"), ("p@x", "ACH"), (" ", "ache"), ("q@x", "nothing")]
    inputs = [make_df(spark, requests, "recipient string, content string")]
    inputs += [
        make_df(spark, [("Ache", "a")], NAMES_SCHEMA),
        make_edge_counts(spark, old_edges),
        make_edge_counts(spark, new_edges),
    ]
    run_results = [
        alert_searchers(TableStore(spark, str(tmp_path)), *inputs, "week 2")
        for _ in range(2)
    ]
    assert run_results == [True, False]
    assert collect_sorted_rows(TableStore(spark, str(tmp_path)).read("outbox")) == [
        ("p@x", "a", "1", "confirmed", 1, 1),
        ("p@x", "a", "4", "dropped", 4, 1),
        ("p@x", "a", "8", "entered", 2, 2),
        ("p@x", "a", "9", "entered", 1, 4),
    ]
