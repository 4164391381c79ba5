"""Reading and validating the city list, the dimension every event is matched to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placetrail.functions.geo import haversine_km
from placetrail.sources.schemas import CITY_COLUMNS, RAW_CITY_SCHEMA

# Decimal text: digits with at most one point or comma, and an optional exponent.
DECIMAL = r"^[+-]?(?:[0-9]+(?:[.,][0-9]*)?|[.,][0-9]+)(?:[eE][+-]?[0-9]+)?\z"


class CityListError(ValueError):
    """The city list cannot be used: empty, bad coordinates or unknown zones."""


def iana_zone_ids(spark: SparkSession) -> frozenset[str]:
    """The IANA time-zone ids that Spark can convert times with."""
    return frozenset(spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())


def read_city_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw city list, every cell as text.

    Parquet is read under the declared schema, a ``.csv`` path by
    :func:`read_city_file`.
    """
    if path.lower().endswith(".csv"):
        return read_city_file(spark, path)
    return spark.read.schema(RAW_CITY_SCHEMA).parquet(path)


def read_city_file(spark: SparkSession, path: str) -> DataFrame:
    """A delivered ``;``-separated text file with a header line, every cell as text.

    Columns are found by their header names, in any order; further ones are
    ignored.  A missing ``id`` column or an empty id gives NULL, an empty city
    an empty name.  Cells in double quotes may hold ``;``, line breaks and
    doubled quotes.  Raises :class:`CityListError` when another column is missing.
    """
    raw = spark.read.csv(path, sep=";", header=True, inferSchema=False, multiLine=True, quote='"', escape='"', encoding="UTF-8")
    missing = [name for name in ("city", "lat", "lng", "timezone") if name not in raw.columns]
    if missing:
        raise CityListError(f"the city file has no column {', '.join(missing)}")
    known = F.col("id") if "id" in raw.columns else F.lit(None)
    return raw.select(known.cast("string").alias("id"), F.coalesce("city", F.lit("")).alias("city"), "lat", "lng", "timezone")


def parse_decimal(text: Column) -> Column:
    """Decimal text with a point or a comma, surrounding blanks allowed; NULL if unreadable."""
    plain = F.trim(text)
    return F.when(plain.rlike(DECIMAL), F.replace(plain, F.lit(","), F.lit(".")).try_cast("double"))


def typed_cities(raw: DataFrame) -> DataFrame:
    """Typed city rows without any check: ids, trimmed names, decimal centres, zones."""
    return raw.select(
        F.trim(F.col("id")).try_cast("int").alias("city_id"),
        F.trim(F.col("city")).alias("city_name"),
        parse_decimal(F.col("lat")).alias("city_lat"),
        parse_decimal(F.col("lng")).alias("city_lon"),
        F.trim(F.col("timezone")).alias("city_timezone"),
    )


def bad_centre(lat: Column, lon: Column) -> Column:
    """True when a centre is missing, unreadable, NaN or out of range."""
    return (lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
            | ~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0))


def load_cities(raw: DataFrame) -> DataFrame:
    """Typed, validated city list; raises :class:`CityListError` on an unusable list.

    The whole list is checked before any event is touched: it must not be
    empty, every centre must be readable and in range, and every zone must be
    an IANA id.  Names that occur twice are kept; zones compare by name.
    """
    cities = typed_cities(raw)
    stats = cities.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad_centre(F.col("city_lat"), F.col("city_lon"))).alias("bad_centres"),
    ).collect()[0]
    if stats["rows"] == 0:
        raise CityListError("the city list is empty")
    if stats["bad_centres"]:
        raise CityListError(f"{stats['bad_centres']} cities have a missing or invalid centre")
    known = iana_zone_ids(raw.sparkSession)
    # A valid list has at most as many distinct zones as the tz database; more means bad ones,
    # so a bounded sample of them is enough to report.
    zones = [r[0] for r in cities.select("city_timezone").distinct().limit(len(known) + 10).collect()]
    unknown = sorted(str(z) for z in zones if z not in known)
    if unknown:
        raise CityListError(f"unknown time zones: {', '.join(unknown[:10])}")
    return cities.select(*CITY_COLUMNS)


def city_dictionary_issues(raw: DataFrame, close_km: float = 10.0) -> DataFrame:
    """Problems in the city list that change zone results, one row per issue and city row.

    Issues: ``shared_name`` (a trimmed name used by several rows),
    ``blank_id``, ``bad_coordinates``, ``bad_zone`` (not an IANA id) and
    ``close_centre`` (another row's centre within ``close_km``; ``detail``
    names the smallest such other city).  ``row_no`` numbers the rows of one
    name by raw id (NULL first), then latitude text, then longitude text.
    Nothing is rejected here, unlike :func:`load_cities`.
    """
    spark = raw.sparkSession
    typed = raw.select(
        F.col("id").alias("raw_id"), F.col("lat").alias("raw_lat"), F.col("lng").alias("raw_lng"),
        F.trim(F.col("city")).alias("city_name"),
        parse_decimal(F.col("lat")).alias("city_lat"),
        parse_decimal(F.col("lng")).alias("city_lon"),
        F.trim(F.col("timezone")).alias("city_timezone"))
    # The list is a small dimension: windows over a name are bounded by it.
    by_name = Window.partitionBy("city_name").orderBy(
        F.col("raw_id").asc_nulls_first(), F.col("raw_lat").asc_nulls_first(),
        F.col("raw_lng").asc_nulls_first())
    rows = typed.withColumns({
        "row_no": F.row_number().over(by_name),
        "name_rows": F.count(F.lit(1)).over(Window.partitionBy("city_name")),
        "bad_coords": bad_centre(F.col("city_lat"), F.col("city_lon")),
    })
    zones = spark.createDataFrame([(z,) for z in sorted(iana_zone_ids(spark))], "zone string")
    rows = rows.join(F.broadcast(zones), rows["city_timezone"] == zones["zone"], "left")
    located = rows.where(~F.col("bad_coords")).select(
        "city_name", "row_no", "city_lat", "city_lon")
    near = _close_centres(located, close_km)
    flags = rows.join(near, ["city_name", "row_no"], "left")
    def flag(name: str, detail=None):
        return F.struct(F.lit(name).alias("issue"),
                        (detail if detail is not None else F.lit(None).cast("string")).alias("detail"))
    issue = F.explode(F.array(
        F.when(F.col("name_rows") > 1, flag("shared_name")),
        F.when(F.col("raw_id").isNull() | (F.trim(F.col("raw_id")) == ""), flag("blank_id")),
        F.when(F.col("bad_coords"), flag("bad_coordinates")),
        F.when(F.col("zone").isNull(), flag("bad_zone")),
        F.when(F.col("close_to").isNotNull(), flag("close_centre", F.col("close_to"))),
    ))
    return (flags.select("city_name", "row_no", issue.alias("i"))
            .where(F.col("i").isNotNull())
            .select(F.col("i.issue").alias("issue"), "city_name",
                    F.col("row_no").cast("int").alias("row_no"),
                    F.col("i.detail").alias("detail")))


def _close_centres(located: DataFrame, km: float) -> DataFrame:
    """For each located city row, the smallest name of another row within ``km``."""
    from placetrail.operators.spatial import radius_pairs

    keyed = located.withColumn("node", F.concat_ws("\u0001", "city_name", F.col("row_no").cast("string")))
    pairs = radius_pairs(keyed.select("node", F.col("city_lat").alias("lat"),
                                      F.col("city_lon").alias("lon")), km, id_col="node")
    names = keyed.select("node", "city_name", "row_no")
    both = pairs.select(F.col("left").alias("node"), F.col("right").alias("other")).unionByName(
        pairs.select(F.col("right").alias("node"), F.col("left").alias("other")))
    other_names = names.select(F.col("node").alias("other"), F.col("city_name").alias("other_name"))
    return (both.join(other_names, "other").join(names, "node")
            .groupBy("city_name", "row_no").agg(F.min("other_name").alias("close_to")))


def city_distance_matrix(cities: DataFrame) -> DataFrame:
    """Great-circle distances between all ordered pairs of different city rows.

    Rows are numbered 1.. in the order of name, latitude, longitude.  The
    output is every pair by definition.
    """
    order = Window.orderBy("city_name", "city_lat", "city_lon", "city_timezone", "city_id")
    numbered = cities.withColumn("row", F.row_number().over(order))
    a = numbered.select(F.col("row").alias("from_row"), F.col("city_name").alias("from_city"),
                        F.col("city_lat").alias("lat1"), F.col("city_lon").alias("lon1"))
    b = numbered.select(F.col("row").alias("to_row"), F.col("city_name").alias("to_city"),
                        F.col("city_lat").alias("lat2"), F.col("city_lon").alias("lon2"))
    return (a.join(b, F.col("from_row") != F.col("to_row"))
            .select(F.col("from_row").cast("int"), F.col("to_row").cast("int"), "from_city",
                    "to_city", haversine_km("lat1", "lon1", "lat2", "lon2").alias("distance_km")))
