"""Jobs that need the events several times parse the feed and search the cities once."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from placetrail.operators.timeline import city_transitions
from placetrail.plans import backfill, jobs


@pytest.mark.parametrize("job", [jobs.user_mart_as_of, jobs.travelers_away_from_home, jobs.city_population_summary, jobs.friend_link_scores])
def test_result_comes_from_stored_events(spark, odd_events_dir, job):
    result = job(spark, odd_events_dir)
    assert not [path for path in result.inputFiles() if "geo_events" in path]


def test_backfill_lays_its_events_out_by_user(spark, odd_events_dir, tmp_path):
    backfill.backfill_marts(jobs.flat_events(spark, odd_events_dir), jobs.valid_cities(spark, odd_events_dir),
                            [dt.date(2026, 3, 31)], f"{tmp_path}/marts", f"{tmp_path}/work")
    files = [[r.user_id or "" for r in spark.read.parquet(f).collect()] for f in glob.glob(f"{tmp_path}/work/version-*/*.parquet")]
    assert any(files) and all(users == sorted(users) for users in files)


def test_shared_events_are_written_where_they_are(spark, odd_events_dir, tmp_path):
    jobs.refresh_geo_marts(spark, odd_events_dir, str(tmp_path), dt.datetime(2026, 7, 1))
    assert glob.glob(f"{tmp_path}/enriched/version-*/*.parquet") and not glob.glob(f"{tmp_path}/enriched/version-*/day=*")
