"""A small hand-built feed whose marts are worked out by hand.

It covers the 26/27-day home boundary, silent days inside a stay, a day
seen in two cities, the antimeridian, the 1 km friend boundary, string
order of ids, contact exclusion and an unlocated event.
"""

from __future__ import annotations

import datetime as dt

import pytest

from placetrail.operators.activity import zone_mart_rows, zone_weekly_counts, zoned_events
from placetrail.operators.nearest import nearest_city
from placetrail.operators.social import friend_candidates, friend_mart_rows

D = dt.datetime
FLAT = ("user_id string, event_type string, ts timestamp_ntz, lat double, lon double, date date, "
        "message_from bigint, message_to bigint, channel_id bigint, subscription_channel bigint, "
        "message_id bigint")


def ev(i, user, kind, ts, lon, to=None, channel=None, lat=0.0):
    msg = kind == "message"
    return (str(user), kind, ts, lat if lon is not None else None, lon, ts.date(),
            int(user) if msg else None, to, None, channel, i if msg else None)


ROWS = [
    ev(1, 1, "message", D(2024, 1, 1, 10), 10.0),
    ev(2, 1, "message", D(2024, 1, 27, 10), 10.0),
    ev(3, 1, "subscription", D(2024, 1, 30, 10), 20.0, channel=7),
    ev(4, 1, "message", D(2024, 1, 31, 10), 20.0),
    ev(5, 2, "message", D(2024, 1, 1, 11), 10.0),
    ev(6, 2, "subscription", D(2024, 1, 26, 11), 10.0, channel=7),
    ev(7, 2, "message", D(2024, 2, 1, 11), 20.005, to=1),
    ev(8, 10, "subscription", D(2024, 2, 1, 12), None, channel=7),
    ev(9, 10, "message", D(2024, 2, 1, 13), 20.0089),
    ev(10, 3, "subscription", D(2024, 2, 1, 14), 20.0, channel=7),
    ev(11, 4, "message", D(2024, 2, 1, 15), 19.991),
    ev(12, 4, "subscription", D(2024, 2, 1, 16), 179.9, channel=7),
    ev(13, 4, "reaction", D(2024, 2, 2, 16), 179.9),
    ev(14, 5, "message", D(2024, 1, 1, 9), 10.0),
    ev(15, 5, "message", D(2024, 1, 27, 9), 10.0),
    ev(16, 5, "message", D(2024, 1, 27, 18), 20.0),
]


@pytest.fixture(scope="module")
def feed(spark):
    events = spark.createDataFrame(ROWS, FLAT)
    cities = spark.createDataFrame(
        [(1, "Alpha", 0.0, 10.0, "Europe/Berlin"), (2, "Beta", 0.0, 20.0, "Asia/Kolkata"),
         (3, "Gamma", 0.0, -179.9, "America/New_York")],
        "city_id int, city_name string, city_lat double, city_lon double, city_timezone string")
    return events, cities


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def test_zone_mart(feed):
    events, cities = feed
    got = [tuple(r) for r in zone_mart_rows(zone_weekly_counts(zoned_events(events, cities))).collect()]
    d = dt.date
    expected = [
        (d(2024, 1, 1), "Alpha", d(2024, 1, 1), 3, 0, 0, 3, 5, 0, 0, 3),
        (d(2024, 1, 1), "Alpha", d(2024, 1, 22), 2, 0, 0, 0, 5, 0, 0, 3),
        (d(2024, 1, 1), "Beta", d(2024, 1, 22), 1, 0, 1, 0, 2, 0, 2, 0),
        (d(2024, 1, 1), "Beta", d(2024, 1, 29), 1, 0, 1, 0, 2, 0, 2, 0),
        (d(2024, 2, 1), "Beta", d(2024, 1, 29), 3, 1, 2, 2, 3, 1, 2, 2),
        (d(2024, 2, 1), None, d(2024, 1, 29), 0, 0, 1, 1, 0, 0, 1, 1),
    ]
    assert sorted(got, key=_order) == sorted(expected, key=_order)


def test_friend_mart(feed):
    events, cities = feed
    as_of = D(2024, 3, 1, 12, 0)
    rows = friend_mart_rows(friend_candidates(events, cities), as_of).collect()
    got = {(r.user_left, r.user_right): (r.zone_id, r.processed_dttm, r.local_time) for r in rows}
    # ('1', '2') talked; ('1', '4') are 1.00075 km apart; '3' has no position; '5' no channel.
    assert got == {("1", "10"): ("Beta", as_of, D(2024, 3, 1, 17, 30)),
                   ("10", "2"): ("Beta", as_of, D(2024, 3, 1, 17, 30))}
    dist = {(r.user_left, r.user_right): r.distance_km for r in friend_candidates(events, cities).collect()}
    assert dist[("1", "10")] == pytest.approx(0.98963, abs=1e-5)
    assert dist[("10", "2")] == pytest.approx(0.43366, abs=1e-5)
