"""Rings against a plain graph search."""

import random

from shoplens.operators.rings import abuse_rings, stars


def searched(links):
    """Each member's smallest reachable member, neighbour by neighbour."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for first in sorted(near):
        todo = [first]
        while todo:
            member = todo.pop()
            if member not in found:
                found[member] = first
                todo += near[member]
    return found


def test_stars_equal_a_graph_search(spark):
    rng = random.Random(2)
    names = [f"{rng.randrange(10**6)}x{i}" for i in range(400)]
    links = [tuple(sorted(rng.sample(names[:200], 2))) for _ in range(110)]
    chain = names[200:260]  # a long chain whose names are in no order
    links += [tuple(sorted(pair)) for pair in zip(chain, chain[1:])]
    links += [tuple(sorted((names[300], other))) for other in names[301:400]]  # one with many links
    found = stars(spark.createDataFrame(links + links[:50], "low string, high string")).collect()
    want = searched(links)
    assert sorted((r.high, r.low) for r in found) == sorted((m, ring) for m, ring in want.items() if m != ring)


def test_rings_of_alerts(spark):
    # Ten devices in a chain over shared accounts, a pair apart, and an alert
    # that names no account. The device "a1" is not the account "a1".
    alerts = [(f"d{9 - i}", [f"a{i}", f"a{i + 1}", ""]) for i in range(10)]
    alerts += [("a1", ["x", "y"]), ("a1", ["y", "é"]), ("z", [""]), ("nobody", [])]
    rows = abuse_rings(spark.createDataFrame(alerts, "mid string, uids array<string>")).collect()
    found = {(r.kind, r.member): (r.ring_id, r.ring_devices, r.ring_accounts) for r in rows}
    assert len(found) == len(rows)
    assert found == ({("device", f"d{i}"): ("d0", 10, 11) for i in range(10)}
                     | {("account", f"a{i}"): ("d0", 10, 11) for i in range(11)}
                     | {("device", "a1"): ("a1", 1, 3)} | {("account", u): ("a1", 1, 3) for u in ("x", "y", "é")})


def test_no_alerts(spark):
    assert abuse_rings(spark.createDataFrame([], "mid string, uids array<string>")).count() == 0
