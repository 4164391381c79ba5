"""City lists, event times, samples and table versions at their edges."""

import pytest
from pyspark.sql import functions as F

from placetrail.functions.times import parse_utc_timestamp
from placetrail.plans import jobs
from placetrail.plans.store import create_raw_store, merge_delivery, read_raw_store
from placetrail.sources import cities, tables
from placetrail.sources.events import read_raw_events, sample_raw_events
from tests.conftest import data_root


def test_city_csv_is_read_by_column_name(spark, tmp_path):
    path = tmp_path / "cities.csv"
    path.write_text("lng;timezone;city;lat\n 13,4;Europe/Berlin; Berlin ;52.5\n1;Europe/Paris;;2\n", encoding="utf-8")
    rows = sorted(map(tuple, cities.load_cities(cities.read_city_table(spark, str(path))).collect()), key=str)
    assert [r[0] for r in rows] == [None, None]
    assert ("Berlin", 52.5, 13.4, "Europe/Berlin") in [r[1:] for r in rows]


@pytest.mark.parametrize("lat, zone", [("12.5d", "Europe/Paris"), ("1,2,3", "Europe/Paris"), ("NaN", "Europe/Paris"),
                                       (None, "Europe/Paris"), ("91", "Europe/Paris"), ("1", "Factory"), ("1", None)])
def test_unusable_city_lists_are_refused(spark, lat, zone):
    raw = spark.createDataFrame([("1", "A", lat, "2", zone)], "id string, city string, lat string, lng string, timezone string")
    with pytest.raises(cities.CityListError):
        cities.load_cities(raw)


def test_event_time_edges(spark):
    texts = {"2026-01-01 10:00:00\n": None, "2026-01-01T10:00:00+23:59": "2025-12-31 10:01:00",
             "2026-01-01 10:00:00-19:00": "2026-01-02 05:00:00", "2026-01-01 10:00:00+24:00": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_utc_timestamp("t").cast("string").alias("ts"))
    assert {r.t: r.ts for r in rows.collect()} == texts


def test_samples_do_not_depend_on_partitions(spark):
    path = f"{data_root()}/sf0.001/geo_events.parquet"
    total = spark.read.parquet(path).count()

    def sample(size, seed=1):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        return sorted(map(str, sample_raw_events(spark, path, 0.1, seed).collect()))

    try:
        first = sample("128m")
        assert first == sample("20k") != sample("128m", seed=2)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert abs(len(first) - 0.1 * total) < 4 * (0.09 * total) ** 0.5


def test_readers_see_the_old_version_until_the_new_one_is_published(spark, tmp_path):
    path = str(tmp_path / "table")
    tables.replace_table(spark.range(3), path)
    spark.range(9).write.parquet(f"{path}/version-0000000002-stopped")  # a write that stopped before its marker
    assert tables.read_table(spark, path).count() == 3
    tables.replace_table(spark.range(5), path)
    assert tables.read_table(spark, path).count() == 5


def test_creating_a_store_twice_keeps_one_copy(spark, tmp_path):
    folder, path = f"{data_root()}/sf0.001", str(tmp_path / "store")
    feed, late = (read_raw_events(spark, f"{folder}/{n}.parquet") for n in ("geo_events", "geo_events_late"))
    create_raw_store(spark, path, feed)
    size = read_raw_store(spark, path).count()
    create_raw_store(spark, path, feed)
    assert read_raw_store(spark, path).count() == size
    added = merge_delivery(spark, path, late)
    assert added > 0 and merge_delivery(spark, path, late) == 0
    assert read_raw_store(spark, path).count() == size + added


def test_an_empty_delivery_and_one_without_a_load_date(spark, tmp_path):
    path = str(tmp_path / "store")
    feed = read_raw_events(spark, f"{data_root()}/sf0.001/geo_events.parquet")
    assert merge_delivery(spark, path, feed.limit(0)) == 0 and read_raw_store(spark, path).count() == 0
    undated = feed.limit(5).withColumn("date", F.lit(None).cast("date")).checkpoint()
    assert merge_delivery(spark, path, undated) == undated.distinct().count()
    assert merge_delivery(spark, path, undated.unionByName(undated)) == 0


def test_a_mart_replaces_its_previous_version(spark, tmp_path):
    folder, out = f"{data_root()}/sf0.001", str(tmp_path / "marts")
    whole = jobs.friend_recommendation_mart(spark, folder, out).count()
    wider = jobs.friend_recommendation_mart(spark, folder, out, km=5.0).count()
    assert wider >= whole
    assert tables.read_table(spark, f"{out}/friend").agg(F.count(F.lit(1))).first()[0] == wider
