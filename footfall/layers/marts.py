"""The mart layer: views over the two entity tables.

Each mart is defined by a single Spark SQL query, so the catalog view used by BI tools and the DataFrame used
by jobs cannot drift apart.

The aggregate marts pre-aggregate events to one row per visit and group before joining the visit attributes.
This reduces a crawler's events to a few rows before any join. Because each visit has one user, distinct visit
and user counts come from staged aggregation, which avoids expanding rows for each distinct count.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Mart:
    """A query over `{events}` and `{visits}`, and the columns that it needs from them besides click_id."""

    name: str
    query: str
    event_columns: tuple[str, ...]
    visit_columns: tuple[str, ...] = ()

    def over(self, events: DataFrame, visits: DataFrame | None = None) -> DataFrame:
        return events.sparkSession.sql(self.query, events=events, visits=visits)


EVENT_FACTS = (
    "event_id",
    "event_ts",
    "event_date",
    "event_type",
    "click_id",
    "page_url",
    "page_url_path",
    "referer_url",
    "referer_medium",
    "utm_medium",
    "utm_source",
    "utm_content",
    "utm_campaign",
    "browser_name",
    "browser_language",
    "browser_user_agent",
)
VISIT_CONTEXT = (
    "user_domain_id",
    "user_custom_id",
    "device_type",
    "device_is_mobile",
    "os_name",
    "os_timezone",
    "geo_country",
    "geo_region_name",
    "geo_timezone",
    "geo_latitude",
    "geo_longitude",
    "ip_address",
)
ENRICHED_COLUMNS = (*EVENT_FACTS, *VISIT_CONTEXT, "dds_update_ts", "parse_errors")
TRAFFIC_GROUP = (
    "event_date",
    "geo_country",
    "device_type",
    "browser_name",
    "utm_source",
    "utm_medium",
)
CAMPAIGN = ("utm_source", "utm_medium", "utm_campaign")

# Events without a visit get a unique, non-matching join key to avoid null skew, and AQE splits skewed visits.
# Jobs use `Layers.enriched`, which salts hot keys up front and skips the join when no column needs it.
EVENTS_ENRICHED = Mart(
    "v_events_enriched",
    f"""
    SELECT {", ".join("event." + fact for fact in EVENT_FACTS)}, {", ".join(VISIT_CONTEXT)}, event.dds_update_ts,
           concat(event.ods_parse_errors, coalesce(visit.ods_parse_errors, array())) AS parse_errors
    FROM {{events}} AS event LEFT JOIN {{visits}} AS visit
    ON coalesce(event.click_id, 'none ' || event.event_id) = visit.click_id
    """,
    (*EVENT_FACTS, "dds_update_ts", "ods_parse_errors"),
    (*VISIT_CONTEXT, "ods_parse_errors"),
)

TRAFFIC = Mart(
    "v_daily_traffic",
    """
    WITH per_visit AS (
        SELECT click_id, event_date, browser_name, utm_source, utm_medium, count(*) AS events
        FROM {events}
        WHERE event_ts IS NOT NULL
        GROUP BY ALL
    ), per_user AS (
        SELECT user_domain_id, event_date, geo_country, device_type, browser_name, utm_source, utm_medium,
               sum(events) AS events, count(click_id) AS visits
        FROM per_visit LEFT JOIN {visits} USING (click_id)
        GROUP BY ALL
    )
    SELECT event_date, geo_country, device_type, browser_name, utm_source, utm_medium,
           sum(events) AS events, sum(visits) AS uniq_clicks, count(user_domain_id) AS uniq_users
    FROM per_user
    GROUP BY ALL
    """,
    ("event_ts", "event_date", "browser_name", "utm_source", "utm_medium"),
    ("user_domain_id", "geo_country", "device_type"),
)

PAGES = Mart(
    "v_top_pages_daily",
    """
    WITH per_visit AS (
        SELECT click_id, event_date, page_url_path, count(*) AS views
        FROM {events}
        WHERE event_type = 'pageview'
        GROUP BY ALL
    )
    SELECT event_date, page_url_path, sum(views) AS pageviews, count(click_id) AS uniq_clicks
    FROM per_visit
    GROUP BY ALL
    """,
    ("event_date", "event_type", "page_url_path"),
)

DQ_ERRORS = Mart(
    "v_dq_errors_daily",
    """
    WITH per_visit AS (
        SELECT click_id, event_date, ods_parse_errors AS event_marks, count(*) AS events
        FROM {events}
        GROUP BY ALL
    ), per_mark AS (
        SELECT event_date, events,
               explode(concat(event_marks, coalesce(ods_parse_errors, array()))) AS error_code
        FROM per_visit LEFT JOIN {visits} USING (click_id)
    )
    SELECT event_date, error_code, sum(events) AS rows_cnt
    FROM per_mark
    GROUP BY ALL
    """,
    ("event_date", "ods_parse_errors"),
    ("ods_parse_errors",),
)

# UTM tags come from the day's last event with a location, so the result is deterministic.
# A visit has one country and one device, so those arrays need no aggregation.
VISIT_DAYS = Mart(
    "v_session_overview",
    """
    WITH per_visit AS (
        SELECT click_id, event_date, min(event_ts) AS session_start, max(event_ts) AS session_end,
               count(*) AS events_count, sort_array(collect_set(page_url_path)) AS pages_visited,
               max(struct(event_ts, utm_source, utm_medium)) FILTER (WHERE utm_source IS NOT NULL) AS tagged
        FROM {events}
        WHERE click_id IS NOT NULL
        GROUP BY ALL
    )
    SELECT event_date, user_domain_id, click_id, session_start, session_end,
           floor(unix_seconds(session_end) / 60) - floor(unix_seconds(session_start) / 60)
               AS session_duration_min,
           events_count, pages_visited,
           array_compact(array(geo_country)) AS countries, array_compact(array(device_type)) AS devices,
           coalesce(tagged.utm_source, '') AS utm_source_last,
           coalesce(tagged.utm_medium, '') AS utm_medium_last
    FROM per_visit JOIN {visits} USING (click_id)
    WHERE user_domain_id IS NOT NULL
    """,
    ("event_ts", "event_date", "page_url_path", "utm_source", "utm_medium"),
    ("user_domain_id", "geo_country", "device_type"),
)

CAMPAIGNS = Mart(
    "v_utm_effectiveness",
    """
    WITH per_visit AS (
        SELECT click_id, event_date, utm_source, utm_medium, utm_campaign, count(*) AS events,
               count_if(event_type = 'pageview') AS views, count_if(event_type = 'purchase') AS orders,
               count_if(event_type = 'add_to_cart') AS carts
        FROM {events}
        WHERE coalesce(utm_source, utm_medium) IS NOT NULL
        GROUP BY ALL
    ), per_user AS (
        SELECT user_domain_id, event_date, utm_source, utm_medium, utm_campaign, count(click_id) AS visits,
               sum(events) AS events, sum(views) AS views, sum(orders) AS orders, sum(carts) AS carts
        FROM per_visit LEFT JOIN {visits} USING (click_id)
        GROUP BY ALL
    )
    SELECT event_date, utm_source, utm_medium, utm_campaign, sum(events) AS clicks,
           count(user_domain_id) AS uniq_users, sum(visits) AS uniq_sessions,
           sum(views) AS pageviews, sum(orders) AS purchases, sum(carts) AS add_to_carts
    FROM per_user
    GROUP BY ALL
    """,
    ("event_date", "event_type", *CAMPAIGN),
    ("user_domain_id",),
)

MARTS = (EVENTS_ENRICHED, TRAFFIC, PAGES, DQ_ERRORS, VISIT_DAYS, CAMPAIGNS)
