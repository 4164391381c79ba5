"""Upkeep of the stored feed and marts: erasure, backfills, changes after late events, city files and samples."""

from __future__ import annotations

import datetime as dt
import glob
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from placetrail.operators.encounters import encounter_pairs
from placetrail.plans import erasure, jobs, store
from placetrail.sources import cities as city_source
from placetrail.sources import events as event_source
from placetrail.sources.tables import current_version, read_table
from tests.conftest import rows_match


def distance_km(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def test_encounters_equal_all_pairs(spark):
    """Made-up events around midnight, on the antimeridian, at a pole and in one crowded place."""
    rng, start = random.Random(5), dt.datetime(2026, 1, 1, 23)
    places = [(10.0, 179.9999), (10.0, -179.9999), (89.9999, 0.0), (89.9999, 170.0), (0.0, 0.0), (0.0, 0.001), (52.5, 13.4)]
    rows = []
    for i in range(500):
        lat, lon = rng.choice(places)
        rows.append((str(rng.randrange(14)), start + dt.timedelta(seconds=rng.randrange(0, 20_000, 100) + 86_400 * rng.randrange(3)),
                     lat + rng.uniform(-8e-5, 8e-5), lon))
    rows += [("60", start, 30.0, 30.0), ("61", start + dt.timedelta(minutes=30), 30.0, 30.0),
             ("62", start + dt.timedelta(minutes=30, microseconds=1), 30.0, 30.0)] + rows[:20]
    want = defaultdict(list)
    for a in rows:
        for b in rows:
            if a[0] < b[0] and abs(a[1] - b[1]) <= dt.timedelta(minutes=30) and distance_km(a[2:], b[2:]) <= 0.1:
                want[a[0], b[0]].append(min(a[1], b[1]))
    broken = [(None, start, 0.0, 0.0), ("9", None, 0.0, 0.0), ("9", start, None, None)]
    got = encounter_pairs(spark.createDataFrame(rows + broken, "user_id string, ts timestamp_ntz, lat double, lon double")).collect()
    assert {(r.user_left, r.user_right): tuple(r)[2:] for r in got} == {
        pair: (len({t.date() for t in times}), min(times), max(times)) for pair, times in want.items()}
    assert ("60", "61") in want and ("60", "62") not in want and len(got) == len(want)


def test_erased_users_are_in_no_file(spark, odd_events_dir, tmp_path):
    raw = jobs.read_raw_events(spark, odd_events_dir)
    gone = {r[0] for r in raw.where("ev_message_from % 5 = 2").select(F.col("ev_message_from").cast("string")).distinct().collect()}
    requests = spark.createDataFrame([(u,) for u in gone] * 2 + [(None,), ("no such user",)], "user_id string")
    left = jobs.erase_users(spark, odd_events_dir, requests, str(tmp_path))

    def named(row):
        return {str(row[f]) for f in erasure.USER_FIELDS if row[f] is not None}
    want = [tuple(r) for r in raw.collect() if not named(r) & gone]
    assert gone and len(want) < raw.count() and rows_match([tuple(r) for r in left.collect()], want) is None
    ids = {"user": ["user_id"], "friend": ["user_left", "user_right"], "enriched": ["user_id", "message_from", "message_to"], "zone": []}
    folders = {name: glob.glob(f"{tmp_path}/marts/{name}/version-*") for name in ids}
    assert all(len(x) == 1 for x in folders.values()) and len(glob.glob(f"{tmp_path}/events/version-*")) == 1
    for name, columns in ids.items():
        stored = spark.read.parquet(folders[name][0])
        assert stored.count() > 0 or name == "friend"
        for column in columns:
            assert not {str(r[0]) for r in stored.select(column).distinct().collect()} & gone
    before = left.count()
    again = erasure.erase_users(spark, f"{tmp_path}/events", f"{tmp_path}/marts", jobs.valid_cities(spark, odd_events_dir), requests, dt.datetime(2026, 7, 1))
    assert again == [] and read_table(spark, f"{tmp_path}/events").count() == before


def test_filtered_store_keeps_its_layout_without_a_shuffle(spark, odd_events_dir, tmp_path):
    path = f"{tmp_path}/events"
    store.replace_raw_store(path, jobs.read_raw_events(spark, odd_events_dir))
    files, seen = len(store.read_raw_store(spark, path).inputFiles()), []

    def messages(rows):
        seen.append(rows.where("event_type = 'message'"))
        return seen[0]
    want = [tuple(r) for r in store.read_raw_store(spark, path).where("event_type = 'message'").collect()]
    store.filter_raw_store(spark, path, messages)
    left = store.read_raw_store(spark, path)
    assert want and rows_match([tuple(r) for r in left.collect()], want) is None
    assert len(left.inputFiles()) <= files and "Exchange" not in seen[0]._jdf.queryExecution().executedPlan().toString()
    assert spark.read.parquet(current_version(spark, path)).where("load_day <> coalesce(cast(date AS string), 'none')").count() == 0


def test_stored_events_are_packed_closely(spark, odd_events_dir):
    files = jobs.merge_late_events(spark, odd_events_dir).inputFiles()
    assert len({f.split("delivery=")[1].split("/")[0] for f in files}) == 2 and all(f.endswith(".zstd.parquet") for f in files)


def test_backfill_replaces_one_date_only(spark, odd_events_dir, tmp_path):
    days = [dt.date(2026, 2, 28), dt.date(2026, 5, 31)]
    history = jobs.backfill_geo_marts(spark, odd_events_dir, days, str(tmp_path)).collect()
    flat = jobs.flat_events(spark, odd_events_dir)
    for day in days:
        rows, known = [r for r in history if r.run_date == day], flat.where(F.col("date") <= F.lit(day))
        assert len({r.city_name for r in rows}) == len(rows)
        assert sum(r.registrations for r in rows) == known.where("ts IS NOT NULL AND user_id IS NOT NULL").select("user_id").distinct().count()
        assert sum(r.present for r in rows) == sum(r.residents for r in rows) == read_table(spark, f"{tmp_path}/{day}/user").count()
        assert sum(r.suggestions for r in rows) == read_table(spark, f"{tmp_path}/{day}/friend").count()
    versions = {day: set(glob.glob(f"{tmp_path}/{day}/*/version-*")) for day in days}
    repeated = jobs.backfill_geo_marts(spark, odd_events_dir, days[:1], str(tmp_path)).collect()
    assert sorted(map(str, repeated)) == sorted(str(r) for r in history if r.run_date == days[0])
    assert set(glob.glob(f"{tmp_path}/{days[1]}/*/version-*")) == versions[days[1]]
    assert set(glob.glob(f"{tmp_path}/{days[0]}/*/version-*")) > versions[days[0]]


def test_friend_mart_changes_lead_from_the_old_to_the_new_mart(spark, odd_events_dir, tmp_path):
    changes = jobs.friend_mart_after_late_events(spark, odd_events_dir, str(tmp_path), km=50.0).collect()

    def pairs(rows):
        return {(r.user_left, r.user_right) for r in rows}
    old = pairs(jobs.friend_recommendation_mart(spark, odd_events_dir, km=50.0).collect())
    new = pairs(read_table(spark, f"{tmp_path}/friend").collect())
    added, withdrawn = (pairs(r for r in changes if r.change == kind) for kind in ("added", "withdrawn"))
    assert added == new - old and withdrawn == old - new and added and len(changes) == len(added) + len(withdrawn)


def test_city_file(spark, tmp_path):
    """Made-up files; names hold the separator, quotes, a line break and accents."""
    def load(name, text):
        path = tmp_path / f"{name}.csv"
        path.write_text(text, encoding="utf-8")
        return [tuple(r) for r in city_source.load_cities(city_source.read_city_file(spark, str(path))).collect()]
    names = ["São; Paulo", 'The "Old" Town', "Two\nLines", "Back\\slash", ""]
    lines = [f'Europe/Berlin;13,5;x;{i};52.{i};"' + name.replace('"', '""') + '"\n' for i, name in enumerate(names)]
    want = sorted((i, name, 52 + i / 10, 13.5, "Europe/Berlin") for i, name in enumerate(names))
    assert sorted(load("all", "timezone;lng;note;id;lat;city\n" + "".join(lines))) == want
    assert sorted(load("turned", "timezone;lng;note;id;lat;city\n" + "".join(reversed(lines)))) == want
    assert load("no-id", "city;lat;lng;timezone\nOslo;59.9;10.7;Europe/Oslo\n") == [(None, "Oslo", 59.9, 10.7, "Europe/Oslo")]
    for name, text in {"header": "city;lat;lng\nOslo;1;2\n", "zone": "city;lat;lng;timezone\nOslo;1;2;Nowhere\n", "empty": "city;lat;lng;timezone\n"}.items():
        with pytest.raises(city_source.CityListError):
            load(name, text)


def test_samples_of_a_partitioned_feed_are_independent(spark, tmp_path):
    """One write task gives its files the same name in every date folder."""
    path = f"{tmp_path}/feed.parquet"
    spark.range(4_000, numPartitions=1).selectExpr("'message' AS event_type", "id * 1.0D AS lat", "date_add(DATE '2026-01-01', int(id % 40)) AS date") \
        .write.partitionBy("date").parquet(path)
    sizes = [event_source.sample_raw_events(spark, path, 0.5, seed).count() for seed in range(8)]
    assert all(abs(n - 2_000) <= 4 * math.sqrt(1_000) for n in sizes) and len(set(sizes)) > 1


def test_single_and_daily_jobs_replace_the_same_marts(spark, odd_events_dir, tmp_path):
    out = str(tmp_path)
    counts = {r.mart: r.rows for r in jobs.refresh_geo_marts(spark, odd_events_dir, out, dt.datetime(2026, 7, 1)).collect()}
    for name, job in {"user": jobs.user_geo_mart, "zone": jobs.zone_geo_mart, "friend": jobs.friend_recommendation_mart}.items():
        stored = [tuple(r) for r in read_table(spark, f"{out}/{name}").collect()]
        assert len(stored) == counts[name] and len(glob.glob(f"{out}/{name}/version-*")) == 1
        again = job(spark, odd_events_dir, out, **({"as_of": dt.datetime(2026, 7, 1)} if name == "friend" else {}))
        assert rows_match([tuple(r) for r in again.collect()], stored) is None and len(glob.glob(f"{out}/{name}/version-*")) == 2
