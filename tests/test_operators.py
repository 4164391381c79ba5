"""Operators checked against brute force, exact values and laws on small built inputs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from placetrail.functions.geo import haversine_km, haversine_km_py
from placetrail.operators import approx, graph, social, timeline
from placetrail.operators.nearest import _nearest_by_grid, with_nearest_city
from placetrail.operators.spatial import radius_pairs
from placetrail.plans import jobs
from placetrail.sources.cities import CityListError, city_dictionary_issues, load_cities, read_city_table
from placetrail.sources.tables import read_table, replace_table
from tests.conftest import data_root

CITY_SCHEMA = "id string, city string, lat string, lng string, timezone string"


def test_haversine_values(spark):
    pts = [(0.0, 0.0, 0.0, 1.0, 111.194927), (0.0, 179.9, 0.0, -179.9, 22.238985),
           (0.0, 0.0, 0.0, 180.0, 20015.086796), (None, 0.0, 0.0, 1.0, None)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double, want double")
    for r in df.select(haversine_km("a", "b", "c", "d").alias("km"), "want").collect():
        if r.want is None:
            assert r.km is None
        else:
            assert r.km == pytest.approx(r.want, abs=1e-6)


def test_radius_pairs_match_brute_force_at_poles_and_antimeridian(spark):
    rng = random.Random(7)
    pts = []
    for i in range(300):
        centre = rng.choice([(89.995, 0.0), (-89.995, 120.0), (10.0, 179.999), (10.0, -179.999), (45.0, 7.0)])
        pts.append((f"u{i}", centre[0] + rng.uniform(-0.01, 0.01),
                    ((centre[1] + rng.uniform(-0.02, 0.02) + 180.0) % 360.0) - 180.0))
    pts = [(u, max(-90.0, min(90.0, la)), lo) for u, la, lo in pts]
    df = spark.createDataFrame(pts, "user_id string, lat double, lon double")
    got = {(r.left, r.right) for r in radius_pairs(df, 1.0).collect()}
    want = {(a[0], b[0]) for a in pts for b in pts
            if a[0] < b[0] and haversine_km_py(a[1], a[2], b[1], b[2]) <= 1.0}
    assert got == want and want


def test_radius_pairs_meet_only_within_equal_values(spark):
    """A crowd at one place whose members mostly share nothing."""
    rng = random.Random(3)
    pts = [(f"u{i}", 52.0 + rng.uniform(-0.02, 0.02), 13.0 + rng.uniform(-0.02, 0.02)) for i in range(200)]
    follows = {(u, rng.randrange(60)) for u, _, _ in pts for _ in range(3)}
    place = {u: (la, lo) for u, la, lo in pts}
    df = spark.createDataFrame([(u, *place[u], c) for u, c in follows], "user_id string, lat double, lon double, channel_id int")
    got = [(r.left, r.right, r.channel_id) for r in radius_pairs(df, 1.0, same=["channel_id"]).collect()]
    want = {(a, b, c) for a, c in follows for b, d in follows
            if c == d and a < b and haversine_km_py(*place[a], *place[b]) <= 1.0}
    assert set(got) == want and len(got) == len(want) > 0


def test_grid_nearest_city_equals_inline(spark):
    folder = f"{data_root()}/sf0.001"
    cities = jobs.valid_cities(spark, folder)
    pos = (jobs.flat_events(spark, folder).where(F.col("lat").isNotNull())
           .select("lat", "lon").distinct())
    inline = with_nearest_city(pos, cities).select("lat", "lon", "city_name", "distance_km")
    grid = _nearest_by_grid(pos, cities, "lat", "lon").select("lat", "lon", "city_name", "distance_km")
    a = {(r.lat, r.lon): (r.city_name, round(r.distance_km, 6)) for r in inline.collect()}
    b = {(r.lat, r.lon): (r.city_name, round(r.distance_km, 6)) for r in grid.collect()}
    assert a == b and a


def test_long_city_list_gives_the_nearest_city_everywhere(spark):
    rng = random.Random(11)
    cities = [(f"c{i}", "UTC", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(600)]
    places = [(90.0, 0.0), (-90.0, 180.0), (0.0, 180.0), (12.0, -180.0), (None, 3.0)]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)]
    found = with_nearest_city(spark.createDataFrame(places, "lat double, lon double"), spark.createDataFrame(
        cities, "city_name string, city_timezone string, city_lat double, city_lon double")).collect()
    assert len(found) == len(places)
    for r in found:
        want = None if r.lat is None else min(haversine_km_py(r.lat, r.lon, c[2], c[3]) for c in cities)
        assert r.distance_km == (want if want is None else pytest.approx(want, abs=1e-6))


def test_equidistant_event_goes_to_smaller_name(spark):
    # Mirror-image centres give bit-for-bit equal haversine distances.
    cities = spark.createDataFrame([(1, "Zeta", 0.0, -5.0, "UTC"), (2, "Alpha", 0.0, 5.0, "UTC")],
                                   "city_id int, city_name string, city_lat double, city_lon double, "
                                   "city_timezone string")
    ev = spark.createDataFrame([(0.0, 0.0)], "lat double, lon double")
    assert with_nearest_city(ev, cities).collect()[0].city_name == "Alpha"


def test_city_list_validation(spark):
    good = [("1", " Kelwyn Bay ", "52,4117", " 13.0521", "Europe/Berlin")]
    typed = load_cities(spark.createDataFrame(good, CITY_SCHEMA)).collect()[0]
    assert (typed.city_name, typed.city_lat, typed.city_lon) == ("Kelwyn Bay", 52.4117, 13.0521)
    for bad in ([], [("1", "A", "95", "0", "UTC")], [("1", "A", "x", "0", "UTC")],
                [("1", "A", "0", "0", "Mars/Olympus")], [("1", "A", "0", None, "UTC")]):
        with pytest.raises(CityListError):
            load_cities(spark.createDataFrame(bad, CITY_SCHEMA))


def test_city_dictionary_issues_on_odd_list(spark):
    raw = read_city_table(spark, f"{data_root()}/odd/geo_cities.parquet")
    got = {(r.issue, r.city_name, r.row_no, r.detail) for r in city_dictionary_issues(raw).collect()}
    assert ("bad_coordinates", "Cedarholm", 1, None) in got
    assert ("bad_coordinates", "Mirandel", 1, None) in got
    assert ("bad_zone", "Sundaravel", 1, None) in got
    assert ("shared_name", "Kelwyn Bay", 1, None) in got and ("shared_name", "Kelwyn Bay", 2, None) in got
    assert ("close_centre", "Ravindrapur", 1, "Ravindrapur") in got
    assert ("blank_id", "Ikorodji", 1, None) in got
    assert not any(i == "close_centre" and c == "Kelwyn Bay" for i, c, _, _ in got)


def test_components_match_union_find(spark):
    events = jobs.flat_events(spark, f"{data_root()}/sf0.001")
    pairs = social.contact_pairs(events)
    got = {r.user_id: (r.component, r.size) for r in graph.connected_components(pairs).collect()}
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in pairs.collect():
        a, b = find(r.user_left), find(r.user_right)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members: dict[str, list[str]] = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    assert got == want


def test_approx_quantiles_within_rank_error(spark):
    folder = f"{data_root()}/sf0.001"
    enriched = jobs.enriched_events(spark, folder)
    est = {r.city_name: r for r in approx.approx_city_distance_quantiles(enriched).collect()}
    values: dict[str, list[float]] = {}
    for r in enriched.where(F.col("lat").isNotNull()).select("city_name", "distance_km").collect():
        values.setdefault(r.city_name, []).append(r.distance_km)
    for city, vs in values.items():
        vs.sort()
        n = len(vs)
        assert est[city].events == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(vs) if v == est[city][col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_shared_pair_estimate_close_to_exact(spark):
    events = jobs.flat_events(spark, f"{data_root()}/sf0.001")
    exact = social.shared_channel_pairs(events).count()
    est = approx.approx_shared_channel_pair_count(events).collect()[0]
    assert abs(est.pairs_est - exact) <= 0.05 * exact
    assert est.pairs_upper >= exact


def test_home_boundary_and_multi_city_day(spark):
    import datetime as dt
    d = dt.date
    presence = spark.createDataFrame([
        ("a", "X", d(2024, 1, 1), dt.datetime(2024, 1, 1, 9), 1),
        ("a", "X", d(2024, 1, 27), dt.datetime(2024, 1, 27, 9), 1),
        ("b", "X", d(2024, 1, 1), dt.datetime(2024, 1, 1, 9), 1),
        ("b", "X", d(2024, 1, 26), dt.datetime(2024, 1, 26, 9), 1),
        ("c", "X", d(2024, 1, 1), dt.datetime(2024, 1, 1, 9), 1),
        ("c", "X", d(2024, 1, 26), dt.datetime(2024, 1, 26, 9), 1),
        ("c", "Y", d(2024, 1, 27), dt.datetime(2024, 1, 27, 8), 1),
        ("c", "X", d(2024, 1, 27), dt.datetime(2024, 1, 27, 9), 1),
    ], "user_id string, city_name string, day date, last_ts timestamp_ntz, events long")
    homes = {r.user_id: (r.home_city, r.days) for r in timeline.home_city(timeline.city_stays(presence)).collect()}
    # a: 27 days qualify; b: 26 do not; c: the two-city 27th day opens new stays.
    assert homes == {"a": ("X", 27)}


def test_replace_table_keeps_previous_version_on_failure(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark.range(5), path)
    bad = spark.range(3).select((F.col("id") / F.lit(0)).cast("int").alias("id")).where(
        F.raise_error(F.lit("stop")).isNull())
    with pytest.raises(Exception):
        replace_table(bad, path)
    assert read_table(spark, path).count() == 5
    replace_table(spark.range(7), path)
    assert read_table(spark, path).count() == 7


def test_merge_late_events_is_idempotent(spark, tmp_path):
    from placetrail.plans import store
    folder = f"{data_root()}/sf0.001"
    path = str(tmp_path / "store")
    store.create_raw_store(spark, path, jobs.raw_events(spark, folder))
    first = store.merge_delivery(spark, path, jobs.raw_events(spark, folder, jobs.LATE_EVENTS))
    again = store.merge_delivery(spark, path, jobs.raw_events(spark, folder, jobs.LATE_EVENTS))
    rows = store.read_raw_store(spark, path)
    assert first > 0 and again == 0
    assert rows.count() == rows.distinct().count()


def test_quarantine_and_clean_partition_the_feed(spark):
    from placetrail.operators.quality import quarantine_reason
    from placetrail.sources.events import raw_event_columns
    raw = raw_event_columns(jobs.raw_events(spark, f"{data_root()}/odd"))
    r = quarantine_reason(raw)
    total, bad = raw.count(), r.where(F.col("reason").isNotNull()).count()
    assert r.where(F.col("reason").isNull()).count() + bad == total and bad > 0


def test_hotspot_clusters_on_built_points(spark):
    import datetime as dt
    from placetrail.operators.hotspots import message_hotspot_clusters
    rng = random.Random(3)
    rows = []
    # Two dense blobs about 300 km apart, and scattered single messages.
    for blob, (la, lo) in enumerate([(10.0, 10.0), (12.0, 11.0)]):
        for i in range(60):
            rows.append((f"b{blob}u{i % 6}", la + rng.uniform(-0.003, 0.003), lo + rng.uniform(-0.003, 0.003)))
    for i in range(30):
        rows.append((f"n{i}", rng.uniform(-60, 60), rng.uniform(-170, 170)))
    ts = dt.datetime(2026, 1, 1)
    events = spark.createDataFrame(
        [(u, "message", ts, la, lo, ts.date(), None, None, None, None, k) for k, (u, la, lo) in enumerate(rows)],
        "user_id string, event_type string, ts timestamp_ntz, lat double, lon double, date date, "
        "message_from bigint, message_to bigint, channel_id bigint, subscription_channel bigint, message_id bigint")
    cities = spark.createDataFrame([(1, "Near", 10.0, 10.0, "UTC")],
                                   "city_id int, city_name string, city_lat double, city_lon double, "
                                   "city_timezone string")
    got = message_hotspot_clusters(events, cities, cell_km=1.0, min_messages=5, min_users=3).collect()
    assert len(got) == 2
    assert sorted(r.messages for r in got)[0] >= 5 and sum(r.messages for r in got) <= 120
    assert sorted(round(r.city_distance_km) for r in got)[0] == 0


def test_next_city_model_and_held_out_accuracy(spark):
    import datetime as dt
    from placetrail.operators.routes import held_out_accuracy, predict_next_city
    rows = []
    # Made-up routes: five users go A -> B -> A -> B, one user A -> D.
    for u in range(5):
        for seq, (city, prev) in enumerate([("A", None), ("B", "A"), ("A", "B"), ("B", "A")], start=1):
            rows.append((f"u{u}", seq, dt.datetime(2026, 1, seq), city, prev))
    rows += [("x", 1, dt.datetime(2026, 1, 1), "A", None), ("x", 2, dt.datetime(2026, 1, 2), "D", "A")]
    t = spark.createDataFrame(rows, "user_id string, seq long, ts timestamp_ntz, city_name string, prev_city string")
    pred = {r.user_id: (r.last_city, r.next_city) for r in predict_next_city(t).collect()}
    assert pred["x"] == ("D", None) and pred["u0"] == ("B", "A")
    acc = held_out_accuracy(t).collect()[0]
    assert acc.users == 6 and acc.correct == 5
