"""Dense clusters of message positions that may deserve a zone of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.functions.geo import unit_xyz_km
from placetrail.operators.graph import connected_components
from placetrail.operators.nearest import with_nearest_city
from placetrail.operators.positions import timed_messages
from placetrail.operators.spatial import expand_to_neighbours, grid_cells
from placetrail.sources.events import is_located

# Defaults: cube side, and what makes a cube dense.
HOTSPOT_CELL_KM = 1.0
HOTSPOT_MIN_MESSAGES = 20
HOTSPOT_MIN_USERS = 3


def message_hotspot_clusters(events: DataFrame, cities: DataFrame, cell_km: float = HOTSPOT_CELL_KM,
                             min_messages: int = HOTSPOT_MIN_MESSAGES,
                             min_users: int = HOTSPOT_MIN_USERS) -> DataFrame:
    """Clusters of dense cubes of located messages, with size, centre and nearest city.

    Message positions go into 3-D cubes of side ``cell_km`` (the same grid
    as the radius join, so poles and the antimeridian need no special
    case).  A cube is dense with at least ``min_messages`` messages from at
    least ``min_users`` users.  Dense cubes that touch (26-neighbourhood)
    form one cluster, found as connected components over cube adjacency.
    Each cluster reports its cubes, messages, distinct senders, the centre
    (mean of unit vectors, projected back to the sphere) and the nearest
    listed city with its distance, so clusters far from every city stand out.
    ``cluster_id`` is the smallest cube key of the cluster.
    """
    msgs = timed_messages(events).where(is_located())
    x, y, z = unit_xyz_km("lat", "lon")
    cells = grid_cells(msgs.select("user_id", "lat", "lon"), cell_km).withColumns(
        {"x": x, "y": y, "z": z})
    key = F.concat_ws(":", "cx", "cy", "cz")
    dense = (cells.groupBy("cx", "cy", "cz").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("users"),
        F.sum("x").alias("sx"), F.sum("y").alias("sy"), F.sum("z").alias("sz"))
        .where((F.col("messages") >= min_messages) & (F.col("users") >= min_users))
        .withColumn("cell", key))
    near = expand_to_neighbours(dense.select("cx", "cy", "cz", F.col("cell").alias("other")))
    edges = (dense.select("cx", "cy", "cz", "cell").join(near, ["cx", "cy", "cz"])
             .where(F.col("cell") < F.col("other"))
             .select(F.col("cell").alias("user_left"), F.col("other").alias("user_right")))
    labels = connected_components(edges).select(F.col("user_id").alias("cell"),
                                                F.col("component").alias("cluster_id"))
    tagged = dense.join(labels, "cell", "left").withColumn(
        "cluster_id", F.coalesce("cluster_id", "cell"))
    members = cells.withColumn("cell", key).join(tagged.select("cell", "cluster_id"), "cell")
    users = members.groupBy("cluster_id").agg(F.count_distinct("user_id").alias("users"))
    sums = tagged.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("messages").alias("messages"),
        F.sum("sx").alias("sx"), F.sum("sy").alias("sy"), F.sum("sz").alias("sz"))
    norm = F.sqrt(F.col("sx") ** 2 + F.col("sy") ** 2 + F.col("sz") ** 2)
    centre = sums.join(users, "cluster_id").withColumns({
        "lat": F.degrees(F.asin(F.col("sz") / norm)),
        "lon": F.degrees(F.atan2(F.col("sy"), F.col("sx")))})
    located = with_nearest_city(centre, cities)
    return located.select("cluster_id", F.col("cells").cast("bigint"), F.col("messages").cast("bigint"),
                          "users", F.col("lat").alias("centre_lat"), F.col("lon").alias("centre_lon"),
                          F.col("city_name").alias("nearest_city"),
                          F.col("distance_km").alias("city_distance_km"))
