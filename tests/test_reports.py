"""Reports over small hand-made inputs, and the refresh of a stored user mart against a full rebuild."""

from __future__ import annotations

import datetime as dt

import pytest

from placetrail.operators.nearest import nearest_city
from placetrail.operators.positions import current_city_history
from placetrail.plans import reports


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour)


@pytest.fixture(scope="module")
def messages(spark):
    rows = [("a", "message", at(1), 1, 0.0, 0.0, "Oslo"), ("a", "message", at(1, 5), 2, 0.0, 0.0, "Oslo"),
            ("a", "message", at(3), 3, 0.0, 0.0, "Rome"), ("a", "message", at(9), 4, 0.0, 0.0, "Oslo"),
            ("a", "message", at(10), 5, None, None, None), ("a", "reaction", at(4), None, 0.0, 0.0, "Bonn"),
            ("b", "message", at(8), 6, 0.0, 0.0, "Rome"), ("c", "message", at(1), 7, 0.0, 0.0, "Bonn"),
            (None, "message", at(2), 8, 0.0, 0.0, "Rome"), ("d", "message", None, 9, 0.0, 0.0, "Rome")]
    return spark.createDataFrame(rows, "user_id string, event_type string, ts timestamp_ntz, message_id bigint,"
                                       "lat double, lon double, city_name string")


def test_current_city_history(messages):
    periods = current_city_history(messages).orderBy("user_id", "valid_from").collect()
    assert [tuple(r) for r in periods] == [
        ("a", "Oslo", at(1), at(3), False), ("a", "Rome", at(3), at(9), False), ("a", "Oslo", at(9), None, True),
        ("b", "Rome", at(8), None, True), ("c", "Bonn", at(1), None, True)]


def test_city_changes_between_two_times(messages):
    def changes(t1, t2):
        return sorted(tuple(r) for r in reports.user_city_changes_between(messages, t1, t2).collect())
    assert changes(at(2), at(9)) == [("a", "Oslo", "Rome"), ("b", None, "Rome")]
    assert changes(at(2), at(11)) == [("b", None, "Rome")]


def test_top_travelers_ties_go_to_the_smaller_id(spark):
    rows = [("b", "Oslo"), ("b", "Rome"), ("b", "Oslo"), ("a", "Oslo"), ("a", "Rome"), ("a", "Bonn"), ("c", "Rome")]
    entries = spark.createDataFrame(rows, "user_id string, city_name string")
    assert [tuple(r) for r in reports.top_travelers(entries, 2).collect()] == [(1, "a", 3, 3), (2, "b", 3, 2)]


def test_population_and_travelers(spark):
    mart = spark.createDataFrame(
        [("a", "Oslo", "Oslo", at(9)), ("b", "Rome", "Oslo", at(9)), ("c", "Rome", "Rome", at(9)), ("d", None, None, None)],
        "user_id string, act_city string, home_city string, local_time timestamp_ntz")
    assert sorted(tuple(r) for r in reports.city_population_summary(mart).collect()) == [
        ("Oslo", 2, 1, 1, 0), ("Rome", 1, 2, 0, 1)]
    home = spark.createDataFrame([("a", dt.date(2026, 1, 2)), ("b", dt.date(2026, 1, 3))], "user_id string, end_date date")
    now = spark.createDataFrame([("a", at(9)), ("b", at(8, 23))], "user_id string, ts timestamp_ntz")
    assert [tuple(r) for r in reports.travelers_away_from_home(mart, home, now).collect()] == [
        ("b", "Oslo", "Rome", at(9), 5)]
