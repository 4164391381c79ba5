"""Channel suggestions with contacts who know everyone and follow everything."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from placetrail.operators.social import channel_suggestions


def made_up_network(seed: int):
    """40 users, three of whom write to most others and follow most channels."""
    rng = random.Random(seed)
    users, channels = [str(n) for n in range(1, 41)], range(100, 130)
    follows = {(u, c) for u in users for c in channels if rng.random() < (0.8 if u in "123" else 0.08)}
    talks = {(a, b) for a in users for b in users if a != b and rng.random() < (0.7 if a in "123" else 0.05)}
    return follows, talks


def expected(follows, talks, top, min_contacts):
    contacts = talks | {(b, a) for a, b in talks}
    followers = Counter(c for _, c in follows)
    found = Counter((a, c) for a, b in contacts for u, c in follows if u == b)
    rows = []
    for user in {a for a, _ in contacts}:
        mine = [(-n, -followers[c], c) for (u, c), n in found.items() if u == user and n >= min_contacts and (u, c) not in follows]
        rows += [(user, i, c, -n, -f) for i, (n, f, c) in enumerate(sorted(mine)[:top], 1)]
    return sorted(rows)


def network_events(spark, follows, talks):
    rows = [("subscription", u, c, None, None) for u, c in follows] + [("message", a, None, int(a), int(b)) for a, b in talks]
    return spark.createDataFrame(rows, "event_type string, user_id string, subscription_channel bigint, message_from bigint, message_to bigint") \
        .selectExpr("*", "TIMESTAMP_NTZ '2026-01-01 00:00:00' AS ts")


@pytest.mark.parametrize("hub_size, min_contacts", [(0, 1), (300, 1), (300, 2), (10**6, 2)])
def test_hubs_do_not_change_suggestions(spark, hub_size, min_contacts):
    follows, talks = made_up_network(hub_size + min_contacts)
    got = channel_suggestions(network_events(spark, follows, talks), 5, min_contacts, hub_size).collect()
    assert sorted(map(tuple, got)) == expected(follows, talks, 5, min_contacts)


def test_a_hub_is_not_paired_with_every_user(spark, tmp_path):
    """One account writes to 4,000 users and follows 4,000 channels that nobody else follows: 16 million pairs."""
    ids = spark.range(1, 4_001, numPartitions=4)
    hub = ids.selectExpr("'subscription' AS event_type", "id AS subscription_channel", "CAST(NULL AS BIGINT) AS message_to").unionAll(
        ids.selectExpr("'message'", "CAST(NULL AS BIGINT)", "id + 10")).selectExpr(
        "*", "'7' AS user_id", "7L AS message_from", "TIMESTAMP_NTZ '2026-01-01 00:00:00' AS ts")
    result = channel_suggestions(hub)
    assert result.collect() == []
    plan = result._jdf.queryExecution().executedPlan()
    rows, todo = [], [plan]
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        metric = node.metrics().get("numOutputRows")
        if metric.isDefined():
            rows.append(metric.get().value())
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
    assert rows and max(rows) < 100_000
