"""Test device rings and fraud proximity against a reference breadth-first search."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations, pairwise
from random import Random

import pytest

from tests import awkward
from tests.builders import NOON, conformed_payments, make_df, payment
from tests.compare import sorted_rows
from tillwatch.operators import graph
from tillwatch.operators.graph import connected_components, nearest_sources
from tillwatch.plans.casework.links import distance_to_fraud
from tillwatch.schemas import LONG, record


def search(edges: Iterable[tuple], sources: Iterable) -> dict:
    """Map each reachable node to (distance, nearest source), breaking ties by smallest source."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    visited = {source: (0, source) for source in sources}
    frontier = sorted(visited)
    while frontier:
        next_frontier = []
        for node in frontier:
            distance, source = visited[node]
            for neighbour in neighbours[node] - visited.keys():
                visited[neighbour] = (distance + 1, source)
                next_frontier.append(neighbour)
        frontier = next_frontier
    return visited


@pytest.fixture(scope="module")
def tangle() -> list[tuple[int, int]]:
    """Build a graph with a long chain, cycle, hub, random edges, self-loop and duplicate edge."""
    rng = Random(5)
    chain = rng.sample(range(150), 150)
    cycle = [*range(200, 216), 200]
    hub_edges = [(340, spoke) for spoke in range(300, 340)]
    random_edges = [
        (rng.randrange(330, 400), rng.randrange(330, 400)) for _ in range(60)
    ]
    return [
        *pairwise(chain),
        *pairwise(cycle),
        *hub_edges,
        *random_edges,
        (500, 500),
        (201, 200),
    ]


def make_edges_df(spark, edges):
    rows = [{"node": src, "neighbour": dst} for src, dst in edges]
    return make_df(spark, rows, record(node=LONG, neighbour=LONG))


def test_connected_components(spark, tangle):
    linked_nodes = {node for src, dst in tangle if src != dst for node in (src, dst)}
    expected = {node: min(search(tangle, [node])) for node in linked_nodes}
    assert sorted_rows(connected_components(make_edges_df(spark, tangle))) == sorted(
        expected.items()
    )


def test_nearest_sources(spark, tangle):
    sources = [3, 204, 208, 301, 302, 999]
    sources_df = make_df(
        spark, [{"node": node} for node in sources * 2], record(node=LONG)
    )
    expected = [(node, *label) for node, label in search(tangle, sources).items()]
    assert sorted_rows(
        nearest_sources(make_edges_df(spark, tangle), sources_df)
    ) == sorted(expected)


@pytest.fixture(scope="module")
def devices() -> dict[str, set[str]]:
    devices_by_user = defaultdict(set)
    for row in awkward.tables()["payments"]:
        devices_by_user[row["user_id"]] |= {row["device_fingerprint"]} - {""}
    return devices_by_user


@pytest.fixture(scope="module")
def links(devices) -> list[tuple[str, str]]:
    return [(a, b) for a, b in combinations(devices, 2) if devices[a] & devices[b]]


def test_device_rings(results, devices, links):
    expected = []
    for user in devices:
        ring = search(links, [user])
        expected.append(
            (user, min(ring), len(ring), len(set().union(*map(devices.get, ring))))
        )
    assert sorted_rows(results("device_rings", "awkward")) == sorted(expected)


def test_fraud_proximity(results, devices, links):
    tables = awkward.tables()
    resolved_labels = [
        label for label in tables["fraud_labels"] if label["is_fraud"] is not None
    ]
    resolved_labels.sort(key=lambda label: (label["labeled_at"], label["is_fraud"]))
    verdicts = {label["transaction_id"]: label["is_fraud"] for label in resolved_labels}
    fraud_users = {
        p["user_id"] for p in tables["payments"] if verdicts.get(p["transaction_id"])
    }
    nearest_fraud = search(links, fraud_users)

    expected = sorted(
        (user, *nearest_fraud.get(user, (None, None))) for user in devices
    )
    assert sorted_rows(results("fraud_proximity", "awkward")) == expected


def test_chain_with_two_devices_per_link_converges_in_few_iterations(
    spark, monkeypatch
):
    session = spark.newSession()
    call_sessions = []
    original_improvements = graph._improvements

    def spy_improvements(improved_df, *args):
        call_sessions.append(improved_df.sparkSession)
        return original_improvements(improved_df, *args)

    monkeypatch.setattr(graph, "_improvements", spy_improvements)
    payments = [
        payment(f"user{link + side:02}", device_fingerprint=f"{device_type} {link}")
        for link in range(40)
        for side in (0, 1)
        for device_type in ("phone", "laptop")
    ]
    label = {
        "transaction_id": payments[0]["transaction_id"],
        "is_fraud": True,
        "labeled_at": NOON,
    }
    labels_df = make_df(session, [label], "fraud_labels")
    distances_df = distance_to_fraud(conformed_payments(session, payments), labels_df)
    assert sorted_rows(distances_df) == [
        (f"user{hops:02}", hops, "user00") for hops in range(41)
    ]
    assert call_sessions.count(session) <= 8
