"""Job entry points: each takes a session and the folder holding the input tables.

The folder holds ``geo_events.parquet``, ``geo_events_late.parquet`` and
``geo_cities.parquet``.  Jobs that write tables put them in a fresh folder
under the shared folder named by ``spark.checkpoint.dir`` and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrail.operators import (
    activity, approx, encounters, home_model, hotspots, link_model, moves, nearest, positions, quality, social, timeline)
from placetrail.operators import routes as route_model
from placetrail.operators.graph import connected_components
from placetrail.plans import backfill, erasure, marts, reports, store
from placetrail.session import run_folder, shared_dir, use_utc
from placetrail.sources import cities as city_source
from placetrail.sources import events as event_source
from placetrail.sources.schemas import RAW_FLAT_COLUMNS
from placetrail.sources.tables import read_table, replace_table, stored_once
from placetrail.streaming import jobs as streams
from placetrail.streaming.core import file_glob

EVENTS = "geo_events"
LATE_EVENTS = "geo_events_late"
CITIES = "geo_cities"

# Defaults of the time-window reports.
DEFAULT_CUTOFF = dt.datetime(2026, 4, 1)
DEFAULT_CHANGE_FROM = dt.datetime(2026, 3, 1)
DEFAULT_CHANGE_TO = dt.datetime(2026, 5, 1)
# The last days of the first six months of the feed.
DEFAULT_RUN_DATES = [dt.date(2026, month + 1, 1) - dt.timedelta(days=1) for month in range(1, 7)]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_events(spark: SparkSession, data_dir: str, name: str = EVENTS) -> DataFrame:
    use_utc(spark)
    return event_source.read_raw_events(spark, table_path(data_dir, name))


def flat_events(spark: SparkSession, data_dir: str, name: str = EVENTS) -> DataFrame:
    return event_source.flatten_events(raw_events(spark, data_dir, name))


def valid_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_source.load_cities(city_source.read_city_table(spark, table_path(data_dir, CITIES)))


def enriched_events(spark: SparkSession, data_dir: str, name: str = EVENTS) -> DataFrame:
    cities = valid_cities(spark, data_dir)
    return nearest.nearest_city(flat_events(spark, data_dir, name), cities)


def _run_time() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


# ---- sources -----------------------------------------------------------------

def read_raw_events(spark, data_dir):
    """Raw feed under the declared schema, payload fields as ``ev_`` columns."""
    return event_source.raw_event_columns(raw_events(spark, data_dir))


def flatten_events(spark, data_dir):
    """Flat typed events: actor id, UTC time, checked position."""
    return flat_events(spark, data_dir)


def parse_event_times(spark, data_dir):
    """Event-time text, its UTC value and whether it could be read."""
    return event_source.parse_event_times(raw_events(spark, data_dir))


def load_cities(spark, data_dir):
    """Validated, typed city list."""
    return valid_cities(spark, data_dir)


def sample_events(spark, data_dir, fraction: float = 1.0, seed: int = 42):
    """Reproducible Bernoulli sample of flat events."""
    use_utc(spark)
    return event_source.flatten_events(
        event_source.sample_raw_events(spark, table_path(data_dir, EVENTS), fraction, seed))


def import_city_file(spark, path: str):
    """Validated, typed city list from a delivered text file."""
    use_utc(spark)
    return city_source.load_cities(city_source.read_city_file(spark, path))


def dedupe_raw_events(spark, data_dir):
    """Raw feed without re-delivered copies."""
    return event_source.dedupe_raw_events(raw_events(spark, data_dir))


def city_dictionary_issues(spark, data_dir):
    """Problems of the city list that change zone results."""
    use_utc(spark)
    return city_source.city_dictionary_issues(
        city_source.read_city_table(spark, table_path(data_dir, CITIES)))


def city_distance_matrix(spark, data_dir):
    """Distances between all ordered pairs of city rows."""
    return city_source.city_distance_matrix(valid_cities(spark, data_dir))


# ---- quality -------------------------------------------------------------------

def event_quality_report(spark, data_dir):
    """Data-quality issues per load date."""
    return quality.event_quality_report(raw_events(spark, data_dir))


def quarantine_bad_events(spark, data_dir):
    """Split the feed into clean flat events and a quarantine with reasons; returns the quarantine."""
    flat_raw = event_source.raw_event_columns(raw_events(spark, data_dir))
    reasoned = quality.quarantine_reason(flat_raw)
    out = run_folder(spark, "quarantine")
    clean = quality.flat_events_of(reasoned.where(F.col("reason").isNull()).select(*RAW_FLAT_COLUMNS))
    replace_table(clean, f"{out}/clean")
    replace_table(reasoned.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return read_table(spark, f"{out}/quarantine")


def late_arrival_report(spark, data_dir):
    """How late rows reach the feed, per source and load date."""
    return quality.late_arrival_report(flat_events(spark, data_dir),
                                       flat_events(spark, data_dir, LATE_EVENTS))


# ---- enrichment and positions ------------------------------------------------------

def nearest_city(spark, data_dir):
    """Every event with its nearest city, zone and distance."""
    return enriched_events(spark, data_dir)


def latest_message(spark, data_dir):
    """Each user's newest timed message."""
    return positions.latest_message(flat_events(spark, data_dir))


def current_city(spark, data_dir):
    """Each user's city and zone from the newest located message."""
    return positions.current_city(enriched_events(spark, data_dir))


def daily_current_city(spark, data_dir):
    """Each user's city at the end of each day with a located message."""
    return positions.daily_current_city(enriched_events(spark, data_dir))


def current_city_history(spark, data_dir):
    """Periods of each user's current city."""
    return positions.current_city_history(enriched_events(spark, data_dir))


def inherit_message_position(spark, data_dir):
    """Non-message rows at the position of their user's latest message."""
    return positions.inherit_message_position(flat_events(spark, data_dir))


def event_local_times(spark, data_dir):
    """Each event's wall-clock time in its city's zone."""
    return timeline.event_local_times(enriched_events(spark, data_dir))


# ---- user timelines ----------------------------------------------------------------

def daily_presence(spark, data_dir):
    """Distinct (user, city, day) with last time and row count."""
    return timeline.daily_presence(enriched_events(spark, data_dir))


def city_stays(spark, data_dir):
    """Stays: runs of active days in one city."""
    return timeline.city_stays(timeline.daily_presence(enriched_events(spark, data_dir)))


def city_stays_by_local_day(spark, data_dir):
    """Stays counted in each city's own calendar days."""
    return timeline.city_stays(timeline.local_daily_presence(enriched_events(spark, data_dir)))


def home_city(spark, data_dir):
    """City of each user's most recent stay of at least 27 days."""
    stays = timeline.city_stays(timeline.daily_presence(enriched_events(spark, data_dir)))
    return timeline.home_city(stays)


def city_transitions(spark, data_dir):
    """Events at which users entered a different city."""
    return timeline.city_transitions(enriched_events(spark, data_dir))


def user_routes(spark, data_dir):
    """Each user's ordered list of cities entered."""
    return timeline.user_routes(timeline.city_transitions(enriched_events(spark, data_dir)))


def last_event_local_time(spark, data_dir):
    """Local time of each user's last located event."""
    return timeline.last_event_local_time(enriched_events(spark, data_dir))


def user_travel_distance(spark, data_dir):
    """Kilometres along each user's city route."""
    cities = valid_cities(spark, data_dir)
    enriched = nearest.with_nearest_city(flat_events(spark, data_dir), cities, keep_centre=True)
    return timeline.user_travel_distance(enriched)


def user_activity_summary(spark, data_dir):
    """Per-user activity profile."""
    return timeline.user_activity_summary(enriched_events(spark, data_dir))


def user_registrations(spark, data_dir):
    """Each user's first timed event and its zone."""
    zoned = activity.zoned_events(flat_events(spark, data_dir), valid_cities(spark, data_dir))
    return timeline.user_registrations(zoned)


def registration_retention(spark, data_dir):
    """Users still active by months since registration, per registration month and zone."""
    return timeline.registration_retention(user_registrations(spark, data_dir), flat_events(spark, data_dir))


def implausible_moves(spark, data_dir, min_km: float = 100, max_kmh: float = 1000):
    """Users who move faster than any traveller could."""
    return moves.implausible_moves(flat_events(spark, data_dir), min_km, max_kmh)


# ---- zones -------------------------------------------------------------------------

def _zoned(spark, data_dir):
    return activity.zoned_events(flat_events(spark, data_dir), valid_cities(spark, data_dir))


def zone_weekly_counts(spark, data_dir):
    """Weekly counts and registrations per zone."""
    return activity.zone_weekly_counts(_zoned(spark, data_dir)).select(
        "month", "week", "zone_id", "messages", "reactions", "subscriptions", "registrations")


def zone_monthly_counts(spark, data_dir):
    """Monthly counts and registrations per zone."""
    return activity.zone_monthly_counts(activity.zone_weekly_counts(_zoned(spark, data_dir)))


def zone_weekly_active_users(spark, data_dir):
    """Distinct active users and senders per zone and week."""
    return activity.zone_weekly_active_users(_zoned(spark, data_dir))


def approx_zone_monthly_distinct_users(spark, data_dir):
    """Estimated distinct users per zone and month."""
    return activity.approx_zone_monthly_distinct_users(_zoned(spark, data_dir))


def zone_local_daily_counts(spark, data_dir):
    """Counts per city and local calendar day."""
    return activity.zone_local_daily_counts(enriched_events(spark, data_dir))


def zone_local_hourly_activity(spark, data_dir):
    """Activity per city, local weekday and hour."""
    return activity.zone_local_hourly_activity(timeline.event_local_times(enriched_events(spark, data_dir)))


# ---- marts ---------------------------------------------------------------------------

def _sampled_events(spark, data_dir, fraction: float, seed: int) -> DataFrame:
    """Flat events, or a repeatable part of them for a trial run."""
    return sample_events(spark, data_dir, fraction, seed) if fraction < 1 else flat_events(spark, data_dir)


def user_geo_mart(spark, data_dir, out_dir: str | None = None, min_days: int = timeline.HOME_MIN_DAYS,
                  fraction: float = 1.0, seed: int = 42):
    """The user mart, written as Parquet and read back.

    It replaces the mart in ``out_dir``; without one it goes to a new folder.
    ``fraction`` below 1 builds it from a sample of the events.
    """
    enriched = nearest.nearest_city(_sampled_events(spark, data_dir, fraction, seed), valid_cities(spark, data_dir))
    out = f"{out_dir or run_folder(spark, 'marts')}/user"
    marts.write_user_mart(enriched, out, min_days)
    return read_table(spark, out).select(*marts.USER_MART_COLUMNS)


def zone_geo_mart(spark, data_dir, out_dir: str | None = None, fraction: float = 1.0, seed: int = 42):
    """The zone mart, written as Parquet and read back; parameters as in :func:`user_geo_mart`."""
    zoned = activity.zoned_events(_sampled_events(spark, data_dir, fraction, seed), valid_cities(spark, data_dir))
    out = f"{out_dir or run_folder(spark, 'marts')}/zone"
    marts.write_mart(activity.zone_mart_rows(activity.zone_weekly_counts(zoned)), out)
    return read_table(spark, out)


def friend_recommendation_mart(spark, data_dir, out_dir: str | None = None, km: float = marts.FRIEND_RADIUS_KM,
                               as_of: dt.datetime | None = None, fraction: float = 1.0, seed: int = 42):
    """The friend mart within ``km``, stamped ``as_of`` (now by default); other parameters as in :func:`user_geo_mart`."""
    mart = marts.friend_mart(_sampled_events(spark, data_dir, fraction, seed), valid_cities(spark, data_dir),
                             as_of or _run_time(), km)
    out = f"{out_dir or run_folder(spark, 'marts')}/friend"
    marts.write_mart(mart, out)
    return read_table(spark, out)


def refresh_geo_marts(spark, data_dir, out_dir: str | None = None, as_of: dt.datetime | None = None):
    """Daily rebuild of all three marts from one enrichment; row counts per mart."""
    use_utc(spark)
    work = out_dir or run_folder(spark, "refresh")
    return marts.refresh_marts(spark, table_path(data_dir, EVENTS), table_path(data_dir, CITIES),
                                work, as_of or _run_time())


def backfill_geo_marts(spark, data_dir, run_dates: list[dt.date] | None = None, out_dir: str | None = None,
                       min_days: int = timeline.HOME_MIN_DAYS, km: float = marts.FRIEND_RADIUS_KM):
    """All marts for past run dates, each in its own folder, and the cities' history across the runs."""
    cities, work = valid_cities(spark, data_dir), run_folder(spark, "backfill")
    return backfill.backfill_marts(flat_events(spark, data_dir), cities, run_dates or DEFAULT_RUN_DATES,
                                   out_dir or f"{work}/marts", f"{work}/enriched", min_days, km)


def erase_users(spark, data_dir, requests: DataFrame, work_dir: str | None = None, as_of: dt.datetime | None = None):
    """Store the feed and its marts, erase the requested users (user_id) from all of them; the remaining raw rows."""
    cities, work = valid_cities(spark, data_dir), work_dir or run_folder(spark, "erasure")
    store.replace_raw_store(f"{work}/events", read_raw_events(spark, data_dir))
    marts.rebuild_marts(flat_events(spark, data_dir), cities, f"{work}/marts", as_of or _run_time())
    erasure.erase_users(spark, f"{work}/events", f"{work}/marts", cities, requests, as_of or _run_time())
    return store.read_raw_store(spark, f"{work}/events")


def enriched_events_store(spark, data_dir, out_dir: str | None = None):
    """Enriched events written partitioned by event day, read back; replaces the table in ``out_dir``."""
    enriched = enriched_events(spark, data_dir)
    return store.write_enriched_store(enriched, f"{out_dir or run_folder(spark, 'store')}/enriched")


def merge_late_events(spark, data_dir):
    """Raw store after merging the late delivery into the main feed."""
    path = f"{run_folder(spark, 'raw-store')}/events"
    store.create_raw_store(spark, path, raw_events(spark, data_dir))
    store.merge_delivery(spark, path, raw_events(spark, data_dir, LATE_EVENTS))
    return store.read_raw_store(spark, path)


def user_mart_incremental_refresh(spark, data_dir):
    """Stored user mart updated for the users that the late delivery touches."""
    cities = valid_cities(spark, data_dir)
    work = run_folder(spark, "user-refresh")
    mart_path = f"{work}/user"
    main_enriched = nearest.nearest_city(flat_events(spark, data_dir), cities)
    marts.write_user_mart(main_enriched, mart_path)
    raw_path = f"{work}/raw"
    store.create_raw_store(spark, raw_path, raw_events(spark, data_dir))
    store.merge_delivery(spark, raw_path, raw_events(spark, data_dir, LATE_EVENTS))
    late_flat = flat_events(spark, data_dir, LATE_EVENTS)
    touched = late_flat.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    all_flat = quality.flat_events_of(store.read_raw_store(spark, raw_path))
    refreshed = store.refresh_touched_users(nearest.nearest_city(all_flat, cities), touched)
    updated = store.upsert_user_mart(read_table(spark, mart_path), refreshed, touched)
    marts.write_mart(updated, mart_path)
    return read_table(spark, mart_path).select(*marts.USER_MART_COLUMNS)


def friend_mart_after_late_events(spark, data_dir, out_dir: str | None = None, km: float = marts.FRIEND_RADIUS_KM,
                                  as_of: dt.datetime | None = None):
    """Friend mart replaced by that of the merged store; returns the suggestions added and withdrawn."""
    cities, work, now = valid_cities(spark, data_dir), run_folder(spark, "friend-refresh"), as_of or _run_time()
    out = f"{out_dir or work}/friend"
    marts.write_mart(marts.friend_mart(flat_events(spark, data_dir), cities, now, km), out)
    before = read_table(spark, out)
    merged = quality.flat_events_of(_merged_store(spark, data_dir, f"{work}/raw"))
    marts.write_mart(marts.friend_mart(merged, cities, now, km), out)
    return social.friend_mart_changes(before, read_table(spark, out))


def _merged_store(spark, data_dir, path: str) -> DataFrame:
    """The raw store of the feed with the late delivery merged in."""
    store.create_raw_store(spark, path, raw_events(spark, data_dir))
    store.merge_delivery(spark, path, raw_events(spark, data_dir, LATE_EVENTS))
    return store.read_raw_store(spark, path)


def zone_mart_after_late_events(spark, data_dir, out_dir: str | None = None):
    """Zone mart rebuilt over the merged, de-duplicated store; replaces the one in ``out_dir``."""
    cities = valid_cities(spark, data_dir)
    work = run_folder(spark, "zone-refresh")
    events = quality.flat_events_of(_merged_store(spark, data_dir, f"{work}/raw"))
    out = f"{out_dir or work}/zone"
    marts.write_mart(marts.zone_mart(events, cities), out)
    return read_table(spark, out)


def user_mart_as_of(spark, data_dir, cutoff: dt.datetime = DEFAULT_CUTOFF):
    """User mart as it stood at a past cut-off."""
    return reports.user_mart_as_of(enriched_events(spark, data_dir), cutoff)


# ---- reports over marts ----------------------------------------------------------------

def city_population_summary(spark, data_dir):
    """Residents, present users, residents away and visitors per city."""
    return reports.city_population_summary(marts.user_mart(marts.stored_mart_input(enriched_events(spark, data_dir))))


def travelers_away_from_home(spark, data_dir):
    """Users currently away from their home city."""
    enriched = marts.stored_mart_input(enriched_events(spark, data_dir))
    home = timeline.home_city(timeline.city_stays(timeline.daily_presence(enriched)))
    return reports.travelers_away_from_home(marts.user_mart(enriched), home,
                                            positions.current_city(enriched))


def city_stay_stats(spark, data_dir):
    """Stay counts and lengths per city."""
    return reports.city_stay_stats(timeline.city_stays(timeline.daily_presence(enriched_events(spark, data_dir))))


def top_travelers(spark, data_dir, k: int = 100):
    """Users with the longest routes."""
    return reports.top_travelers(timeline.city_transitions(enriched_events(spark, data_dir)), k)


def intercity_message_flows(spark, data_dir):
    """Messages per month between sender city and recipient's current city."""
    enriched = enriched_events(spark, data_dir)
    return reports.intercity_message_flows(enriched, positions.current_city(enriched))


def user_city_changes_between(spark, data_dir, t1: dt.datetime = DEFAULT_CHANGE_FROM,
                              t2: dt.datetime = DEFAULT_CHANGE_TO):
    """Users whose current city changed between two cut-offs."""
    return reports.user_city_changes_between(enriched_events(spark, data_dir), t1, t2)


# ---- approximate -----------------------------------------------------------------------

def approx_city_distance_quantiles(spark, data_dir):
    """Distance-to-centre quantiles per city."""
    return approx.approx_city_distance_quantiles(enriched_events(spark, data_dir))


def approx_stay_length_quantiles(spark, data_dir):
    """Stay-length quantiles per city."""
    return approx.approx_stay_length_quantiles(
        timeline.city_stays(timeline.daily_presence(enriched_events(spark, data_dir))))


def approx_shared_channel_pair_count(spark, data_dir):
    """Bound and estimate of distinct shared-channel pairs."""
    return approx.approx_shared_channel_pair_count(flat_events(spark, data_dir))


# ---- social ------------------------------------------------------------------------------

def shared_channel_pairs(spark, data_dir):
    """Pairs of users sharing a channel."""
    return social.shared_channel_pairs(flat_events(spark, data_dir))


def contact_pairs(spark, data_dir):
    """Pairs of users who exchanged a direct message."""
    return social.contact_pairs(flat_events(spark, data_dir))


def uncontacted_channel_pairs(spark, data_dir):
    """Shared-channel pairs that never talked."""
    return social.uncontacted_channel_pairs(flat_events(spark, data_dir))


def nearby_user_pairs(spark, data_dir, km: float = social.FRIEND_RADIUS_KM):
    """Pairs of users whose latest messages are within ``km``."""
    return social.nearby_user_pairs(flat_events(spark, data_dir), km)


def encounter_pairs(spark, data_dir, km: float = 0.1, minutes: float = 30):
    """Pairs of users who were at the same place at the same time."""
    return encounters.encounter_pairs(flat_events(spark, data_dir), km, minutes)


def shared_channel_counts_nearby(spark, data_dir):
    """Friend suggestions with distance and shared channel count."""
    c = social.friend_candidates(flat_events(spark, data_dir), valid_cities(spark, data_dir))
    return c.select("user_left", "user_right", "zone_id", "distance_km", "shared_channels")


def top_friend_suggestions(spark, data_dir, k: int = 5):
    """Best suggestions per user."""
    c = social.friend_candidates(flat_events(spark, data_dir), valid_cities(spark, data_dir))
    return social.top_friend_suggestions(c, k)


def friend_recommendation_counts(spark, data_dir):
    """Suggestions and receiving users per zone."""
    mart = marts.friend_mart(flat_events(spark, data_dir), valid_cities(spark, data_dir), _run_time())
    return social.friend_recommendation_counts(mart)


def channel_subscriber_counts(spark, data_dir):
    """Subscription rows, subscribers and potential pairs per channel."""
    return social.channel_subscriber_counts(flat_events(spark, data_dir))


def channel_city_audience(spark, data_dir):
    """Subscribers per channel and current city."""
    enriched = enriched_events(spark, data_dir)
    return social.channel_city_audience(enriched, positions.current_city(enriched))


def top_channels_per_city(spark, data_dir, k: int = 10):
    """Most followed channels among users currently in each city."""
    enriched = enriched_events(spark, data_dir)
    return social.top_channels_per_city(
        social.channel_city_audience(enriched, positions.current_city(enriched)), k)


def channel_suggestions(spark, data_dir, top: int = 5, min_contacts: int = 2):
    """Channels that a user's contacts follow and the user does not."""
    return social.channel_suggestions(flat_events(spark, data_dir), top, min_contacts)


def contact_degree(spark, data_dir):
    """Distinct recipients, senders and contacts per user."""
    return social.contact_degree(flat_events(spark, data_dir))


def contact_components(spark, data_dir):
    """Connected communities of the contact graph."""
    shared_dir(spark)
    return connected_components(social.contact_pairs(flat_events(spark, data_dir)))


def message_hotspot_clusters(spark, data_dir):
    """Dense clusters of message positions, with their nearest listed city."""
    shared_dir(spark)
    return hotspots.message_hotspot_clusters(flat_events(spark, data_dir), valid_cities(spark, data_dir))


def next_city_prediction(spark, data_dir):
    """Each user's likely next city, from all users' past city transitions."""
    return route_model.predict_next_city(timeline.city_transitions(enriched_events(spark, data_dir)))


def home_city_prediction(spark, data_dir):
    """Likely home of each user without a 27-day stay, learned from the users who have one."""
    shared_dir(spark)
    return home_model.predict_missing_homes(home_model.daily_activity(enriched_events(spark, data_dir)).checkpoint())


def friend_link_scores(spark, data_dir, since: dt.datetime = DEFAULT_CUTOFF):
    """Friend suggestions scored by how likely the two users are to get in contact."""
    shared_dir(spark)
    events = stored_once(flat_events(spark, data_dir).select(*link_model.EVENT_COLUMNS), "link-events")
    pairs = social.friend_candidates(events, valid_cities(spark, data_dir)).select(*link_model.PAIR).checkpoint()
    return link_model.score_pairs(pairs, events, since)


# ---- streaming -----------------------------------------------------------------------------

def _stream_folder(spark, name: str) -> tuple[str, str]:
    folder = run_folder(spark, name)
    return f"{folder}/table", f"{folder}/checkpoint"


def stream_enrich_events(spark, data_dir):
    """Streamed enrichment appended to a Parquet table partitioned by load date."""
    cities = valid_cities(spark, data_dir)
    sink, checkpoint = _stream_folder(spark, "stream-enrich")
    return streams.stream_enrich_events(spark, file_glob(table_path(data_dir, EVENTS)), cities, sink, checkpoint)


def stream_zone_daily_counts(spark, data_dir):
    """Running per-day, per-city counts over the event stream."""
    cities = valid_cities(spark, data_dir)
    table, checkpoint = _stream_folder(spark, "stream-zone-daily")
    return streams.stream_zone_daily_counts(spark, file_glob(table_path(data_dir, EVENTS)), cities, table,
                                            checkpoint)


def stream_latest_positions(spark, data_dir):
    """Each user's latest message kept current from the stream."""
    table, checkpoint = _stream_folder(spark, "stream-latest")
    use_utc(spark)
    return streams.stream_latest_positions(spark, file_glob(table_path(data_dir, EVENTS)), table, checkpoint)


def stream_user_registrations(spark, data_dir):
    """New users detected from the stream, corrected for late earlier events."""
    cities = valid_cities(spark, data_dir)
    table, checkpoint = _stream_folder(spark, "stream-registrations")
    return streams.stream_user_registrations(spark, file_glob(table_path(data_dir, EVENTS)), cities, table,
                                             checkpoint)


def stream_contact_pairs(spark, data_dir):
    """Pairs in contact, maintained from the stream."""
    table, checkpoint = _stream_folder(spark, "stream-contacts")
    use_utc(spark)
    return streams.stream_contact_pairs(spark, file_glob(table_path(data_dir, EVENTS)), table, checkpoint)


def stream_city_transitions(spark, data_dir):
    """Every user's travel route, kept current over the main feed and the late delivery."""
    cities = valid_cities(spark, data_dir)
    table, checkpoint = _stream_folder(spark, "stream-routes")
    sources = [file_glob(table_path(data_dir, EVENTS)), file_glob(table_path(data_dir, LATE_EVENTS))]
    return streams.stream_city_transitions(spark, sources, cities, table, checkpoint)


def stream_merge_deliveries(spark, data_dir):
    """Main feed and late delivery streamed into one store without repeats."""
    store_path, checkpoint = _stream_folder(spark, "stream-merge")
    use_utc(spark)
    sources = [file_glob(table_path(data_dir, EVENTS)), file_glob(table_path(data_dir, LATE_EVENTS))]
    return streams.stream_merge_deliveries(spark, sources, store_path, checkpoint)


def stream_quality_monitor(spark, data_dir):
    """Running data-quality counts per load date."""
    table, checkpoint = _stream_folder(spark, "stream-quality")
    use_utc(spark)
    return streams.stream_quality_monitor(spark, file_glob(table_path(data_dir, EVENTS)), table, checkpoint)
