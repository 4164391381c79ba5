"""Approximate statistics that stay cheap over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.sources.events import is_located
from placetrail.operators.social import subscriptions

# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000

# Sketch size for distinct counts: 2**12 registers, a standard error of about 1.6 %.
SKETCH_BITS = 12


def approx_city_distance_quantiles(enriched: DataFrame) -> DataFrame:
    """Quartiles and 90th percentile of event-to-centre distance per city."""
    q = F.percentile_approx("distance_km", [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    rows = enriched.where(is_located())
    return rows.groupBy("city_name").agg(F.count(F.lit(1)).alias("events"), q.alias("q")).select(
        "city_name", "events", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def approx_stay_length_quantiles(stays: DataFrame) -> DataFrame:
    """Median and 90th percentile of stay length per city."""
    q = F.percentile_approx("days", [0.5, 0.9], QUANTILE_ACCURACY)
    return stays.groupBy("city_name").agg(F.count(F.lit(1)).alias("stays"), q.alias("q")).select(
        "city_name", "stays", F.col("q")[0].cast("int").alias("p50_days"),
        F.col("q")[1].cast("int").alias("p90_days"))


def approx_shared_channel_pair_count(events: DataFrame) -> DataFrame:
    """Upper bound and estimate of distinct user pairs sharing a channel.

    ``pairs_upper`` sums ``n(n-1)/2`` over channels (exact).  ``pairs_est`` is
    half the sum of each user's number of distinct co-subscribers.  Every
    channel has one HyperLogLog sketch of its subscribers; a user's sketch is
    the union of those of their channels, so no pair is ever built.
    """
    subs = subscriptions(events)
    channels = subs.groupBy("channel_id").agg(F.count(F.lit(1)).alias("n"),
                                              F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("sketch"))
    partners = (subs.join(channels.select("channel_id", "sketch"), "channel_id").groupBy("user_id")
                .agg((F.hll_sketch_estimate(F.hll_union_agg("sketch")) - 1).alias("partners")))
    parts = channels.select(F.expr("n * (n - 1) div 2").alias("u"), F.lit(0).alias("p")).unionByName(
        partners.select(F.lit(0).cast("bigint").alias("u"), F.col("partners").alias("p")))
    return parts.agg(F.coalesce(F.sum("u"), F.lit(0)).cast("bigint").alias("pairs_upper"),
                     F.coalesce(F.round(F.sum("p") / 2), F.lit(0)).cast("bigint").alias("pairs_est"))
