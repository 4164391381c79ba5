"""Learned models: features on small made-up inputs, and accuracy on held-out rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from placetrail.functions.logistic import with_score
from placetrail.operators import home_model, link_model
from placetrail.plans import jobs
from placetrail.session import shared_dir
from tests.conftest import data_root

PRESENCE = "user_id string, city_name string, day date, last_ts timestamp_ntz, events long, night long, weekend long"
EVENTS = "event_type string, user_id string, message_from long, message_to long, subscription_channel long, ts timestamp_ntz"


def test_home_model_beats_simple_rules(spark):
    shared_dir(spark)
    daily = home_model.daily_activity(jobs.enriched_events(spark, f"{data_root()}/sf0.01")).checkpoint()
    result = home_model.held_out_accuracy(daily).first()
    assert result.users > 50 and result.model_accuracy > max(result.busiest_accuracy, result.common_accuracy)
    known = home_model.home_city(home_model.city_stays(daily)).select("user_id")
    predicted = home_model.predict_missing_homes(daily)
    assert predicted.count() == daily.join(known, "user_id", "left_anti").select("user_id").distinct().count() > 0


def test_homes_without_any_long_stay(spark):
    """Made-up days of two users; nothing can be learned, so the busiest city wins and ties go by name."""
    day = dt.date(2026, 1, 1)
    rows = [(user, city, day, dt.datetime(2026, 1, 1), n, 0, 0) for user, city, n in
            [("1", "B", 2), ("1", "A", 1), ("2", "B", 3), ("2", "A", 3)]]
    got = home_model.predict_missing_homes(spark.createDataFrame(rows, PRESENCE)).collect()
    assert {(r.user_id, r.home_city) for r in got} == {("1", "B"), ("2", "A")}
    assert home_model.predict_missing_homes(spark.createDataFrame([], PRESENCE)).count() == 0


def test_pair_features(spark):
    """Made-up messages: 1 and 2 both wrote with 3 and 4, and follow channel 7; 9 has no contact."""
    start = dt.datetime(2026, 1, 1)
    rows = [("message", str(a), a, b, None, start) for a, b in [(1, 3), (3, 1), (1, 4), (2, 3), (4, 2), (2, 5), (1, None)]]
    rows += [("subscription", u, None, None, 7, start) for u in ("1", "2", "2", "9")]
    pairs = spark.createDataFrame([("1", "2"), ("1", "9"), ("5", "9")], "user_left string, user_right string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in link_model.pair_features(pairs, spark.createDataFrame(rows, EVENTS)).collect()}
    one, two, three, four = (math.log(n) for n in (1, 2, 3, 4))
    want = {("1", "2"): (two, three, 2 / math.sqrt(12), three + four), ("1", "9"): (two, one, 0, three), ("5", "9"): (one, one, 0, two)}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_link_model_beats_shared_channels(spark):
    """Learned on the contacts of March and April, tested on those made later."""
    shared_dir(spark)
    events = jobs.flat_events(spark, f"{data_root()}/sf0.01")
    may = dt.datetime(2026, 5, 1)
    model = link_model.fit_link_model(link_model.link_examples(events, dt.datetime(2026, 3, 1), may))
    later = with_score(link_model.link_examples(events, may), model)
    by_model, by_channels = (BinaryClassificationEvaluator(rawPredictionCol=c).evaluate(later) for c in ("score", "channels"))
    assert by_model > by_channels + 0.05
    pairs = later.select("user_left", "user_right")
    assert link_model.score_pairs(pairs, events, dt.datetime(2030, 1, 1)).where("score IS NOT NULL").count() == 0
