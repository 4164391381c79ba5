"""Expected-result SQL (DuckDB dialect) stating what several queries return.

Each query's SQL sits in a ``.sql`` file beside the operator that computes
it, written in the plain, brute-force form (cross join and rank, channel
self-join, full window over each user) so that it checks the optimised
Spark plan independently.  The raw tables are expected as views named
``geo_events``, ``geo_events_late`` and ``geo_cities``; the shared
derived views below are prepended as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent

# Derived views in dependency order: name -> (sql file, substitutions).
_VIEWS = [
    ("flat_events", "sources/flat_events.sql", {"{events}": "geo_events"}),
    ("flat_late_events", "sources/flat_events.sql", {"{events}": "geo_events_late"}),
    ("cities", "sources/cities.sql", {}),
    ("enriched", "operators/nearest_city.sql", {}),
    ("zoned", "operators/zoned_events.sql", {}),
    ("weekly", "operators/zone_weekly_counts.sql", {}),
]

# Query name -> sql file holding its body.
QUERY_FILES = {
    "flatten_events": "sources/flatten_events.sql",
    "parse_event_times": "sources/parse_event_times.sql",
    "load_cities": "sources/load_cities.sql",
    "nearest_city": "operators/nearest_city.sql",
    "latest_message": "operators/latest_message.sql",
    "current_city": "operators/current_city.sql",
    "daily_current_city": "operators/daily_current_city.sql",
    "daily_presence": "operators/daily_presence.sql",
    "city_stays": "operators/city_stays.sql",
    "city_stays_by_local_day": "operators/city_stays_by_local_day.sql",
    "registration_retention": "operators/registration_retention.sql",
    "implausible_moves": "operators/implausible_moves.sql",
    "channel_suggestions": "operators/social_channel_suggestions.sql",
    "home_city": "operators/home_city.sql",
    "city_transitions": "operators/city_transitions.sql",
    "user_routes": "operators/user_routes.sql",
    "last_event_local_time": "operators/last_event_local_time.sql",
    "user_activity_summary": "operators/user_activity_summary.sql",
    "inherit_message_position": "operators/inherit_message_position.sql",
    "user_registrations": "operators/user_registrations.sql",
    "zone_weekly_counts": "operators/zone_weekly_counts.sql",
    "zone_monthly_counts": "operators/zone_monthly_counts.sql",
    "zone_weekly_active_users": "operators/zone_weekly_active_users.sql",
    "zone_local_daily_counts": "operators/zone_local_daily_counts.sql",
    "contact_pairs": "operators/social_contact_pairs.sql",
    "shared_channel_pairs": "operators/social_shared_channel_pairs.sql",
    "nearby_user_pairs": "operators/social_nearby_user_pairs.sql",
    "channel_subscriber_counts": "operators/social_channel_subscriber_counts.sql",
    "contact_degree": "operators/social_contact_degree.sql",
    "late_arrival_report": "operators/quality_late_arrival_report.sql",
    "event_quality_report": "operators/quality_event_quality_report.sql",
    "user_geo_mart": "plans/user_geo_mart.sql",
    "zone_geo_mart": "plans/zone_geo_mart.sql",
    "shared_channel_counts_nearby": "operators/social_friend_candidates.sql",
    "uncontacted_channel_pairs": "operators/social_uncontacted_channel_pairs.sql",
    "event_local_times": "operators/event_local_times.sql",
    "zone_local_hourly_activity": "operators/zone_local_hourly_activity.sql",
    "city_distance_matrix": "sources/city_distance_matrix.sql",
    "dedupe_raw_events": "sources/dedupe_raw_events.sql",
    "city_stay_stats": "plans/city_stay_stats.sql",
    "top_travelers": "plans/top_travelers.sql",
    "channel_city_audience": "operators/social_channel_city_audience.sql",
    "top_channels_per_city": "operators/social_top_channels_per_city.sql",
    "intercity_message_flows": "plans/intercity_message_flows.sql",
    "user_city_changes_between": "plans/user_city_changes_between.sql",
}


def _read(rel: str, subs: dict[str, str] | None = None) -> str:
    text = (_ROOT / rel).read_text()
    for key, value in (subs or {}).items():
        text = text.replace(key, value)
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def expected_sql(name: str) -> str:
    """Complete DuckDB query for ``name`` over the raw tables."""
    views = ",\n".join(f"{v} AS (\n{_read(f, s)}\n)" for v, f, s in _VIEWS)
    return f"WITH {views}\nSELECT * FROM (\n{_read(QUERY_FILES[name])}\n) AS q"


def all_expected_sql() -> dict[str, str]:
    """Expected-result SQL of every query that has one."""
    return {name: expected_sql(name) for name in QUERY_FILES}
