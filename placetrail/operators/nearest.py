"""Nearest city of every event: the enrichment all marts build on."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetrail.functions.geo import EARTH_RADIUS_KM, haversine_km
from placetrail.operators.spatial import expand_to_neighbours, grid_cells
from placetrail.session import shared_dir

# City lists up to this many rows are compiled into one column expression:
# no join, no shuffle, and whole-stage code generation over the event scan.
# Longer lists give the same rows through a join with the table of city_cells.
MAX_INLINE_CITIES = 512

# Side of a map cell is one degree; no point of a cell is further than this from its middle.
CELL_REACH_KM = 80.0
# The table of map cells is broadcast up to this many candidate cities in all (about 100 MB).
MAX_BROADCAST_CANDIDATES = 1_000_000

# Cell sides (km) of the exact grid search used for larger city lists.  The
# last side exceeds the Earth's diameter, so every city is a candidate there.
GRID_LEVELS_KM = (25.0, 200.0, 1600.0, 5000.0, 2.0 * EARTH_RADIUS_KM * 1.01)

# Dot products of unit vectors closer than this to the best one are treated
# as possible ties and settled by exact haversine distances.  Rounding
# noise of the dot products is below 1e-15.
TIE_MARGIN = 1e-12

NEAREST_FIELDS = ["distance_km", "city_name", "city_timezone", "city_lat", "city_lon"]
NEAREST_TYPES = [("distance_km", "double"), ("city_name", "string"), ("city_timezone", "string"),
                 ("city_lat", "double"), ("city_lon", "double")]


def _city_list(cities: DataFrame, limit: int) -> list | None:
    """The city rows when there are at most ``limit`` of them, else None (bounded collect)."""
    rows = cities.select("city_name", "city_timezone", "city_lat", "city_lon").limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def _sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _haversine_sql(lat: str, lon: str, lat2: str, lon2: str) -> str:
    """:func:`haversine_km` as SQL text (same formula, same cap)."""
    a = (f"pow(sin((radians({lat2}) - radians({lat})) / 2), 2) + cos(radians({lat})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon})) / 2), 2)")
    return f"({2.0 * EARTH_RADIUS_KM!r} * asin(sqrt(CASE WHEN ({a}) > 1.0 THEN 1.0 ELSE ({a}) END)))"


def add_nearest_city(df: DataFrame, lat: str, lon: str, city_rows: list, out: str = "_nc") -> DataFrame:
    """Adds struct column ``out``: the nearest city among ``city_rows`` (distance, name, zone, centre).

    Great-circle order equals the order of the dot product of unit vectors,
    so each row computes its unit vector once and one multiply-add per city,
    and the haversine distance only for the winner.  When another city's
    dot product lies within a rounding margin of the best, the row takes the
    exact path: haversine to every city and the smallest ``(distance_km,
    city_name, city_timezone)``, so equal distances go to the smaller name,
    then the smaller zone.  NULL when the position is missing.

    Each step is its own projection, so every intermediate value is computed
    once per row and the expressions stay linear in the number of cities.
    The steps are written as SQL text: one call per step keeps plan
    construction fast on the driver.
    """
    rows = sorted(city_rows, key=lambda r: (r["city_name"], r["city_timezone"],
                                            float(r["city_lat"]), float(r["city_lon"])))
    cities = "array(" + ", ".join(
        f"named_struct('city_name', {_sql_text(r['city_name'])}, "
        f"'city_timezone', {_sql_text(r['city_timezone'])}, "
        f"'city_lat', CAST({float(r['city_lat'])!r} AS DOUBLE), "
        f"'city_lon', CAST({float(r['city_lon'])!r} AS DOUBLE))" for r in rows) + ")"
    dots = []
    for i, r in enumerate(rows):
        cphi, clmb = math.radians(float(r["city_lat"])), math.radians(float(r["city_lon"]))
        dots.append(f"_ux * CAST({math.cos(cphi) * math.cos(clmb)!r} AS DOUBLE) + "
                    f"_uy * CAST({math.cos(cphi) * math.sin(clmb)!r} AS DOUBLE) + "
                    f"_uz * CAST({math.sin(cphi)!r} AS DOUBLE) AS _dot{i}")
    names = [f"_dot{i}" for i in range(len(rows))]
    best = f"greatest({', '.join(names)})" if len(names) > 1 else names[0]
    close = ", ".join(f"{n} >= _best - {TIE_MARGIN!r}" for n in names)

    def with_distance(c: str) -> str:
        return (f"named_struct('distance_km', {_haversine_sql(lat, lon, c + '.city_lat', c + '.city_lon')}, "
                f"'city_name', {c}.city_name, 'city_timezone', {c}.city_timezone, "
                f"'city_lat', {c}.city_lat, 'city_lon', {c}.city_lon)")

    nearest = (f"CASE WHEN {lat} IS NULL OR {lon} IS NULL THEN NULL "
               f"WHEN size(array_remove(_close, false)) = 1 "
               f"THEN {with_distance('_win')} "
               f"ELSE array_min(transform({cities}, c -> {with_distance('c')})) END AS {out}")
    step = df.selectExpr("*", f"cos(radians({lat})) * cos(radians({lon})) AS _ux",
                         f"cos(radians({lat})) * sin(radians({lon})) AS _uy", f"sin(radians({lat})) AS _uz")
    step = step.selectExpr("*", *dots)
    step = step.selectExpr("*", f"{best} AS _best")
    step = step.selectExpr("*", f"array({close}) AS _close")
    step = step.selectExpr("*", f"CASE WHEN _best IS NOT NULL THEN element_at({cities}, "
                           f"CAST(array_position(_close, true) AS INT)) END AS _win")
    return step.selectExpr("*", nearest).drop("_ux", "_uy", "_uz", *names, "_best", "_close", "_win")


def with_nearest_city(events: DataFrame, cities: DataFrame, lat: str = "lat", lon: str = "lon",
                      keep_centre: bool = False) -> DataFrame:
    """Adds ``city_name``, ``city_timezone``, ``distance_km`` (and the centre if asked).

    Small lists (the usual case: a fixed dimension of a few dozen cities) are
    inlined as one expression.  With larger lists every event meets the few
    cities that can be nearest anywhere in its map cell.  Both work on
    streams as well as on tables, and neither changes the number of rows.
    """
    fields = ["city_name", "city_timezone", "distance_km"] + (
        ["city_lat", "city_lon"] if keep_centre else [])
    rows = _city_list(cities, MAX_INLINE_CITIES)
    if rows is not None:
        found = add_nearest_city(events, lat, lon, rows, "_nc")
    else:
        found = events.withColumn("_cell", _map_cell(lat, lon)).join(city_cells(cities), "_cell", "left").withColumn(
            "_nc", F.array_min(F.transform("_candidates", lambda c: F.struct(
                haversine_km(lat, lon, c["city_lat"], c["city_lon"]).alias("distance_km"),
                *[c[f].alias(f) for f in NEAREST_FIELDS[1:]]))))
    # The fields leave through a one-row generator.  A filter on them (or
    # on anything derived from them) stays above it, instead of being
    # pushed down with a copy of the whole search inlined into it.
    empty = F.struct(*[F.lit(None).cast(t).alias(f) for f, t in NEAREST_TYPES])
    return found.select(*[F.col(c) for c in events.columns],
                        F.inline(F.array(F.coalesce(F.col("_nc"), empty)))).select(
        *[F.col(c) for c in events.columns], *fields)


def _map_cell(lat: str, lon: str) -> Column:
    """Number of the one-degree map cell of a position; the pole and the antimeridian belong to the last cells."""
    row = F.least(F.floor(lat), F.lit(89)) + 90
    return F.when(F.col(lat).isNotNull() & F.col(lon).isNotNull(),
                  row * 360 + F.least(F.floor(lon), F.lit(179)) + 180)


def city_cells(cities: DataFrame) -> DataFrame:
    """(_cell, _candidates) for every map cell: all cities that are nearest to some point of the cell.

    With the city nearest to a cell's middle at distance d, the city nearest
    to any point of the cell lies within d plus twice the cell's reach of the
    middle.  Those are found by equi-joins on cubes at least that wide.  The
    table has a row per cell of the map, however many events there are, and
    is written once to the shared folder.
    """
    shared_dir(cities.sparkSession)
    points = cities.select("city_name", "city_timezone", "city_lat", "city_lon")
    number = F.col("id")
    middles = cities.sparkSession.range(180 * 360).select(
        (F.floor(number / 360) - 89.5).cast("double").alias("lat"), (number % 360 - 179.5).cast("double").alias("lon"))
    reaches = _nearest_by_grid(middles, points, "lat", "lon").select(
        "lat", "lon", (F.col("distance_km") + 2 * CELL_REACH_KM).alias("reach")).checkpoint()
    near, below = None, 0.0
    for side in GRID_LEVELS_KM:
        last = side == GRID_LEVELS_KM[-1]
        level = reaches.where((F.col("reach") > below) & (F.lit(last) | (F.col("reach") <= side)))
        found = expand_to_neighbours(grid_cells(level, side)).join(
            grid_cells(points, side, "city_lat", "city_lon"), ["cx", "cy", "cz"]).where(
            haversine_km("lat", "lon", "city_lat", "city_lon") <= F.col("reach"))
        near, below = found if near is None else near.unionByName(found), side
    table = near.groupBy(_map_cell("lat", "lon").alias("_cell")).agg(
        F.collect_set(F.struct("city_name", "city_timezone", "city_lat", "city_lon")).alias("_candidates")).checkpoint()
    total = table.agg(F.sum(F.size("_candidates"))).first()[0]
    return F.broadcast(table) if total <= MAX_BROADCAST_CANDIDATES else table


def nearest_city(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Every event with the name and zone of its nearest city centre and the distance.

    Unlocated events keep their row with NULL city, zone and distance; the
    row count never changes.
    """
    return with_nearest_city(events, cities)


def _nearest_by_grid(positions: DataFrame, cities: DataFrame, lat: str, lon: str) -> DataFrame:
    """Exact nearest city for distinct positions, by cube cells of growing size.

    At a level of side ``s`` a position looks at the cities in its 27
    neighbouring cells.  If the best of them is at most ``s`` away, no closer
    city can lie outside those cells (a chord never exceeds its arc), so the
    answer is final; other positions move to the next, coarser level.  The
    last level covers the whole sphere, so every position is answered.
    """
    pending = positions
    answers = None
    city_pts = cities.select("city_name", "city_timezone", "city_lat", "city_lon")
    for i, side in enumerate(GRID_LEVELS_KM):
        last = i == len(GRID_LEVELS_KM) - 1
        cells = grid_cells(city_pts, side, "city_lat", "city_lon")
        probe = expand_to_neighbours(grid_cells(pending, side, lat, lon))
        cand = probe.join(cells, ["cx", "cy", "cz"]).select(
            lat, lon, F.struct(haversine_km(lat, lon, "city_lat", "city_lon").alias("distance_km"),
                               "city_name", "city_timezone", "city_lat", "city_lon").alias("c"))
        best = cand.groupBy(lat, lon).agg(F.min("c").alias("c"))
        done = best if last else best.where(F.col("c.distance_km") <= F.lit(side))
        done = done.select(lat, lon, *[F.col(f"c.{f}").alias(f) for f in NEAREST_FIELDS])
        answers = done if answers is None else answers.unionByName(done)
        if not last:
            pending = pending.join(done.select(lat, lon), [lat, lon], "left_anti")
    return answers
