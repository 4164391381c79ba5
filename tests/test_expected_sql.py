"""Each query with expected-result SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from placetrail.plans import jobs
from placetrail.expected_sql import QUERY_FILES, expected_sql
from placetrail.sources.cities import CityListError
from tests.conftest import data_root, rows_match

DATASETS = ["odd-events", "sf0.001"]


def duck_rows(folder: str, name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("geo_events", "geo_events_late", "geo_cities"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(expected_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(QUERY_FILES))
def test_query_matches_expected_sql(spark, dataset_dirs, name, dataset):
    folder = dataset_dirs[dataset]
    cols, expected = duck_rows(folder, name)
    df = getattr(jobs, name)(spark, folder)
    assert list(df.columns) == cols
    got = [tuple(r) for r in df.collect()]
    problem = rows_match(got, expected)
    assert problem is None, problem


@pytest.mark.parametrize("name", ["nearest_city", "current_city", "zone_weekly_counts", "user_geo_mart"])
def test_invalid_city_list_fails_the_job(spark, name):
    with pytest.raises(CityListError):
        getattr(jobs, name)(spark, f"{data_root()}/odd").collect()
