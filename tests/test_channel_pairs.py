"""Pairs of users sharing a channel, counted between groups of users."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from placetrail.operators import social


def made_up_events(spark):
    """300 users of whom one follows every channel, one channel that all follow, and some messages."""
    rng = random.Random(5)
    users, channels = [str(n) for n in range(1, 301)], range(100, 140)
    follows = {(u, c) for u in users for c in channels if c == 100 or u == "7" or rng.random() < 0.04}
    talks = {tuple(rng.sample(users, 2)) for _ in range(400)}
    rows = [("subscription", u, c, None, None) for u, c in follows] * 2
    rows += [("message", a, None, int(a), int(b)) for a, b in talks]
    rows += [("subscription", None, 100, None, None), ("subscription", "999", None, None, None)]
    events = spark.createDataFrame(
        rows, "event_type string, user_id string, subscription_channel bigint, message_from bigint, message_to bigint")
    shared = Counter(pair for c in channels for pair in combinations(sorted(u for u, k in follows if k == c), 2))
    return events.selectExpr("*", "TIMESTAMP_NTZ '2026-01-01 00:00:00' AS ts"), shared, {tuple(sorted(t)) for t in talks}


@pytest.mark.parametrize("groups, pairs_per_task", [(1, 10**6), (5, 10**6), (64, 2_000)])
def test_pairs_do_not_depend_on_groups(spark, monkeypatch, groups, pairs_per_task):
    monkeypatch.setattr(social, "USER_GROUPS", groups)
    monkeypatch.setattr(social, "PAIRS_PER_TASK", pairs_per_task)
    events, shared, talks = made_up_events(spark)
    assert sorted(map(tuple, social.shared_channel_pairs(events).collect())) == sorted((*p, n) for p, n in shared.items())
    assert sorted(map(tuple, social.uncontacted_channel_pairs(events).collect())) == sorted(
        (*p, n) for p, n in shared.items() if p not in talks)


def test_pairs_are_not_shuffled(spark):
    events, shared, _ = made_up_events(spark)
    for pairs in (social.shared_channel_pairs(events), social.uncontacted_channel_pairs(events)):
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        made = plan.index("explode(")
        # The plan lists the last step first.
        assert "Exchange" not in plan[:made]


def test_no_subscriptions_give_no_pairs(spark):
    events = made_up_events(spark)[0].where("event_type = 'message'")
    assert social.shared_channel_pairs(events).count() == 0
    assert social.uncontacted_channel_pairs(events).count() == 0
