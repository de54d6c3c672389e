"""Test fraud detectors and graph algorithms against brute-force results on worst-case inputs."""

from __future__ import annotations

import math
from itertools import pairwise, permutations
from random import Random

import numpy as np
import pytest

from paystrata.fraud.alerting import build_review_queue
from paystrata.fraud.cashouts import match_cashouts
from paystrata.fraud.velocity import with_payment_velocity
from paystrata.graph.cycles import find_round_trips
from paystrata.graph.ranking import compute_weighted_pagerank
from paystrata.graph.rings import find_fraud_ring_members
from paystrata.graph.tracing import compute_distances_to_fraud, trace_funds
from tests.builders import cashout, make_silver_df, silver_row, transfer, values


@pytest.mark.parametrize(("min_percent", "max_hours"), [(90, 24), (35, 3)])
def test_cashout_matching_equals_brute_force(spark, min_percent, max_hours):
    rng = Random(min_percent)
    amounts = [
        *range(1, 130),
        *(base * 10**9 + offset for base in (35, 90, 100) for offset in (-1, 0, 1)),
    ]
    transfers = [
        (f"t{i}", rng.randrange(-5, 40), cents) for i, cents in enumerate(amounts * 3)
    ]
    cashouts = [
        (f"c{i}", rng.randrange(-5, 50), cents) for i, cents in enumerate(amounts * 2)
    ]
    rows = [
        transfer(transfer_id, "origin", "hub", step, amount=cents / 100)
        for transfer_id, step, cents in transfers
    ]
    rows += [
        cashout(cashout_id, "hub", step, amount=cents / 100)
        for cashout_id, step, cents in cashouts
    ]

    expected = []
    for cashout_id, step, cents in cashouts:
        matches = [
            (step - transfer_step, transfer_id)
            for transfer_id, transfer_step, transfer_cents in transfers
            if 0 <= step - transfer_step <= max_hours
            and min_percent * transfer_cents <= 100 * cents <= 100 * transfer_cents
        ]
        if matches:
            expected.append((cashout_id, *min(matches), len(matches)))
    actual_df = match_cashouts(make_silver_df(spark, rows), max_hours, min_percent)
    assert values(
        actual_df, "cashout_id", "hours_between", "transfer_id", "candidates"
    ) == sorted(expected)


def test_receiver_expires_from_24h_window_including_at_max_step(spark):
    max_step = 2**31 - 1
    receiver_steps = [
        ("x", 0),
        ("y", 23),
        ("y", 24),
        ("x", 24),
        ("z", 47),
        ("z", 48),
        ("x", max_step - 23),
        ("y", max_step),
    ]
    rows = [
        transfer(str(i), "a", receiver, step)
        for i, (receiver, step) in enumerate(receiver_steps)
    ]
    actual = values(
        with_payment_velocity(make_silver_df(spark, rows)),
        "transaction_id",
        "receivers_24h",
    )
    assert [receiver_count for _, receiver_count in actual] == [1, 2, 2, 2, 3, 1, 1, 2]


def test_review_queue_ranks_amounts_in_descending_sort_order(spark):
    amounts = {
        "a": None,
        "b": -1.0,
        "c": 5.0,
        "d": 250_000.0,
        "e": math.inf,
        "f": math.nan,
    }
    rows = [
        silver_row(sender, sender_id=sender, amount=amount)
        for sender, amount in amounts.items()
    ]
    queue = values(
        build_review_queue(make_silver_df(spark, rows)), "queue_rank", "sender_id"
    )
    assert [sender for _, sender in queue] == list("fedcba")


def test_round_trips_match_brute_force(spark):
    rng = Random(5)
    edges = [
        (f"t{i}", *rng.sample("abcde", 2), rng.randrange(-8, 14)) for i in range(70)
    ]
    expected = [
        (first[0], second[0], third[0])
        for first, second, third in permutations(edges, 3)
        if (first[2], second[2], third[2]) == (second[1], third[1], first[1])
        and first[3] < second[3] < third[3] <= first[3] + 6
    ]
    actual_df = find_round_trips(
        make_silver_df(spark, [transfer(*edge) for edge in edges]), max_hours=6
    )
    assert expected and values(
        actual_df, "first_id", "second_id", "third_id"
    ) == sorted(expected)


def test_long_transfer_chain_forms_single_fraud_ring(spark):
    accounts = [f"C{i:04d}" for i in range(600)]
    rows = [
        transfer(sender, sender, receiver, isfraud=1)
        for sender, receiver in pairwise(accounts)
    ]
    rows += [
        transfer("apart", "X", "Y", isfraud=1, amount=None),
        transfer("honest", "X", "C0001"),
    ]
    members_df = find_fraud_ring_members(make_silver_df(spark, rows))
    rings_df = members_df.groupBy(
        "ring_id", "ring_size", "ring_transfers", "ring_amount"
    ).count()
    assert values(rings_df, *rings_df.columns) == [
        ("C0000", 600, 599, 59_900.0, 600),
        ("X", 2, 1, 0.0, 2),
    ]


def test_graph_traversals_reach_end_of_transfer_chain(spark):
    rows = [
        transfer(
            f"t{n:02d}", f"C{n:02d}", f"C{n + 1:02d}", step=24 * n, isfraud=int(n == 0)
        )
        for n in range(13)
    ]
    rows += [
        transfer("too late", "C13", "C14", step=24 * 13 + 1),
        transfer("far", "X", "Y"),
    ]
    payments_df = make_silver_df(spark, rows)
    assert values(trace_funds(payments_df), "hops", "origin_id") == [
        (hops, "t00") for hops in range(13)
    ]
    distances = values(compute_distances_to_fraud(payments_df), "account_id", "hops")
    assert [hops for _, hops in distances] == [1, *range(14), None, None]


@pytest.mark.parametrize("iterations", [0, 7])
def test_weighted_pagerank_matches_power_iteration(spark, iterations):
    edge_weights = np.array(
        [[0, 3, 1, 0], [0, 0, 2, 2], [5, 0, 0, 1], [0, 0, 0, 0]], dtype=float
    )
    rows = [
        transfer(f"{i}{j}", str(i), str(j), amount=float(edge_weights[i, j]))
        for i, j in zip(*edge_weights.nonzero())
    ]
    edge_weights[3] = 1
    expected_ranks = np.full(4, 0.25)
    for _ in range(iterations):
        expected_ranks = 0.15 / 4 + 0.85 * expected_ranks @ (
            edge_weights / edge_weights.sum(axis=1, keepdims=True)
        )
    actual = values(
        compute_weighted_pagerank(make_silver_df(spark, rows), iterations),
        "account_id",
        "flow_rank",
    )
    assert [rank for _, rank in actual] == pytest.approx(expected_ranks, rel=1e-12)
