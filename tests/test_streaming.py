"""Streaming jobs: two deliveries with a restart in between give the batch result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from placetrail.operators import positions, quality, social, timeline
from placetrail.operators.nearest import nearest_city
from placetrail.sources.cities import load_cities, read_city_table
from placetrail.sources.events import dedupe_raw_events, flatten_events, read_raw_events
from placetrail.streaming import jobs as streams
from tests.conftest import rows_match


@pytest.fixture(scope="module")
def landing(spark, odd_events_dir, tmp_path_factory):
    """A landing folder that receives the odd feed in two files, and the full feed."""
    root = tmp_path_factory.mktemp("landing")
    raw = read_raw_events(spark, f"{odd_events_dir}/geo_events.parquet")
    half = F.pmod(F.xxhash64(F.to_json(F.struct("*"))), F.lit(2))
    parts = []
    for i in range(2):
        path = str(root / f"part{i}")
        raw.where(half == i).coalesce(1).write.parquet(path)
        parts.append(path)
    cities = load_cities(read_city_table(spark, f"{odd_events_dir}/geo_cities.parquet"))
    return {"root": root, "parts": parts, "raw": raw, "cities": cities}


def deliver_twice(spark, landing, name, run):
    """Run a stream over the first file, add the second, run again on the same checkpoint."""
    folder = landing["root"] / name
    source = folder / "in"
    source.mkdir(parents=True)
    checkpoint = str(folder / "checkpoint")
    out = str(folder / "out")
    result = None
    for i, part in enumerate(landing["parts"]):
        spark.read.parquet(part).write.parquet(str(source / f"delivery{i}"))
        result = run(f"{source}/*", out, checkpoint)
    return result


def same(a, b):
    cols = a.columns
    problem = rows_match([tuple(r) for r in a.collect()], [tuple(r) for r in b.select(*cols).collect()])
    assert problem is None, problem


def test_latest_positions(spark, landing):
    got = deliver_twice(spark, landing, "latest",
                        lambda src, out, ck: streams.stream_latest_positions(spark, src, out, ck))
    same(got, positions.latest_message(flatten_events(landing["raw"])))


def test_routes_are_repaired_by_late_events(spark, landing):
    got = deliver_twice(spark, landing, "routes",
                        lambda src, out, ck: streams.stream_city_transitions(spark, [src], landing["cities"], out, ck))
    want = timeline.city_transitions(nearest_city(flatten_events(landing["raw"]), landing["cities"]))
    assert want.where("seq > 1").count() > 0
    same(got, want)


def test_contact_pairs(spark, landing):
    got = deliver_twice(spark, landing, "contacts",
                        lambda src, out, ck: streams.stream_contact_pairs(spark, src, out, ck))
    same(got, social.contact_pairs(flatten_events(landing["raw"])))


def test_zone_daily_counts(spark, landing):
    got = deliver_twice(spark, landing, "zone-daily",
                        lambda src, out, ck: streams.stream_zone_daily_counts(spark, src, landing["cities"],
                                                                              out, ck))
    enriched = nearest_city(flatten_events(landing["raw"]), landing["cities"])
    t = F.col("event_type")
    expected = (enriched.where(F.col("ts").isNotNull())
                .groupBy(F.to_date("ts").alias("day"), "city_name")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.count_if(t == "message").cast("bigint").alias("messages"),
                     F.count_if(t == "reaction").cast("bigint").alias("reactions"),
                     F.count_if(t == "subscription").cast("bigint").alias("subscriptions")))
    same(got, expected)


def test_user_registrations(spark, landing):
    got = deliver_twice(spark, landing, "registrations",
                        lambda src, out, ck: streams.stream_user_registrations(spark, src, landing["cities"],
                                                                               out, ck))
    enriched = nearest_city(flatten_events(landing["raw"]), landing["cities"])
    timed = enriched.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    first = timed.groupBy("user_id").agg(F.min("ts").alias("reg_ts"))
    expected = (timed.join(first, "user_id").where(F.col("ts") == F.col("reg_ts"))
                .groupBy("user_id", "reg_ts").agg(F.min("city_name").alias("city_name"),
                                                  F.min("event_type").alias("reg_type")))
    same(got, expected)


def test_merge_deliveries(spark, landing):
    got = deliver_twice(spark, landing, "merge",
                        lambda src, out, ck: streams.stream_merge_deliveries(spark, [src], out, ck))
    same(got, dedupe_raw_events(landing["raw"]))


def test_quality_monitor(spark, landing):
    got = deliver_twice(spark, landing, "quality",
                        lambda src, out, ck: streams.stream_quality_monitor(spark, src, out, ck))
    same(got, quality.event_quality_report(landing["raw"]))


def test_enrich_events(spark, landing):
    got = deliver_twice(spark, landing, "enrich",
                        lambda src, out, ck: streams.stream_enrich_events(spark, src, landing["cities"], out, ck))
    same(got, nearest_city(flatten_events(landing["raw"]), landing["cities"]))


def test_streams_take_a_long_city_list(spark, landing):
    more = spark.range(600).select(
        F.col("id").cast("int").alias("city_id"), F.concat(F.lit("c"), "id").alias("city_name"),
        (F.col("id") % 170 - 85.0).alias("city_lat"), (F.col("id") * 7 % 360 - 180.0).alias("city_lon"),
        F.lit("UTC").alias("city_timezone"))
    cities = landing["cities"].select(*more.columns).unionByName(more)
    want = nearest_city(flatten_events(landing["raw"]), cities)
    got = deliver_twice(spark, landing, "enrich-long", lambda src, out, ck: streams.stream_enrich_events(
        spark, src, cities, out, ck))
    same(got, want)
    got = deliver_twice(spark, landing, "zone-long", lambda src, out, ck: streams.stream_zone_daily_counts(
        spark, src, cities, out, ck))
    same(got.select("day", "city_name", "events"), want.where("ts IS NOT NULL").groupBy(
        F.to_date("ts").alias("day"), "city_name").agg(F.count(F.lit(1)).alias("events")))
