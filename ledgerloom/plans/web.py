"""Web and app event-feed reports.

Events can arrive twice; each report first keeps an event's earliest
delivery (``operators.first_delivery``).  Hours and days are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import utc_date, utc_hour
from ledgerloom.functions.money import ratio
from ledgerloom.functions.text import event_name
from ledgerloom.operators.clean import flatten_json, json_valid
from ledgerloom.operators.dedupe import first_delivery
from ledgerloom.operators.windows import number_rows
from ledgerloom.tables import read_table

# DuckDB statements: first deliveries and the unified event name.
EVENTS_CTE = """
WITH ev AS (
  SELECT * FROM site_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
evn AS (
  SELECT *, CASE replace(lower(trim(event_name)), '_', '')
      WHEN 'pageview' THEN 'page_view' WHEN 'search' THEN 'search'
      WHEN 'productview' THEN 'product_view' WHEN 'addtocart' THEN 'add_to_cart'
      WHEN 'checkout' THEN 'checkout' WHEN 'purchase' THEN 'purchase'
      WHEN 'login' THEN 'login' WHEN 'error' THEN 'error'
      ELSE lower(trim(event_name)) END AS name
  FROM ev)
"""


def events(spark: SparkSession, folder: str) -> DataFrame:
    return first_delivery(read_table(spark, folder, "site_events"))


def hourly_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events, sessions and buyers per UTC hour and unified event name."""
    e = events(spark, folder)
    return e.groupBy(utc_hour("event_time").alias("hour_start"),
                     event_name("event_name").alias("event_name")).agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("session_id").alias("n_sessions"),
        F.count_distinct("buyer_id").alias("n_buyers"))


HOURLY_EVENT_COUNTS_SQL = EVENTS_CTE + """
SELECT date_trunc('hour', event_time) AS hour_start, name AS event_name,
       CAST(count(*) AS BIGINT) AS n_events, CAST(count(DISTINCT session_id) AS BIGINT) AS n_sessions,
       CAST(count(DISTINCT buyer_id) AS BIGINT) AS n_buyers
FROM evn GROUP BY 1, 2
"""

FUNNEL_STEPS = [("n_viewed", "product_view"), ("n_cart", "add_to_cart"),
                ("n_checkout", "checkout"), ("n_purchase", "purchase")]


def web_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sessions and sessions reaching product view, cart, checkout and purchase.

    Events are first reduced to one row per (day, session) with a flag per
    step, then counted per day.
    """
    e = events(spark, folder).withColumn("name", event_name("event_name"))
    sessions = e.groupBy(utc_date("event_time").alias("day"), "session_id").agg(
        *[F.max((F.col("name") == step).cast("int")).alias(n) for n, step in FUNNEL_STEPS])
    days = sessions.groupBy("day").agg(F.count(F.lit(1)).alias("n_sessions"),
                                       *[F.sum(n).cast("long").alias(n) for n, _ in FUNNEL_STEPS])
    return days.select("day", "n_sessions", *[n for n, _ in FUNNEL_STEPS],
                       ratio("n_purchase", "n_sessions").alias("conversion"))


WEB_FUNNEL_DAILY_SQL = EVENTS_CTE + """
, s AS (SELECT CAST(event_time AS DATE) AS day, session_id,
          max(CASE WHEN name = 'product_view' THEN 1 ELSE 0 END) AS v,
          max(CASE WHEN name = 'add_to_cart' THEN 1 ELSE 0 END) AS c,
          max(CASE WHEN name = 'checkout' THEN 1 ELSE 0 END) AS k,
          max(CASE WHEN name = 'purchase' THEN 1 ELSE 0 END) AS p
        FROM evn GROUP BY 1, 2)
SELECT day, CAST(count(*) AS BIGINT) AS n_sessions, CAST(sum(v) AS BIGINT) AS n_viewed,
       CAST(sum(c) AS BIGINT) AS n_cart, CAST(sum(k) AS BIGINT) AS n_checkout,
       CAST(sum(p) AS BIGINT) AS n_purchase, CAST(sum(p) AS DOUBLE) / count(*) AS conversion
FROM s GROUP BY day
"""


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per web session: who, device, when, how long, events, pages, purchase."""
    e = events(spark, folder)
    g = e.groupBy("session_id").agg(
        F.max("buyer_id").alias("buyer_id"), F.max("device").alias("device"),
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("page").alias("n_pages"),
        F.max(F.lower(F.trim("event_name")) == "purchase").alias("purchased"))
    dur = (F.unix_micros("last_event") - F.unix_micros("first_event")) / 1e6
    return g.select("session_id", "buyer_id", "device", "first_event", "last_event",
                    dur.cast("double").alias("duration_s"), "n_events", "n_pages", "purchased")


SESSION_SUMMARY_SQL = EVENTS_CTE + """
SELECT session_id, max(buyer_id) AS buyer_id, max(device) AS device,
       min(event_time) AS first_event, max(event_time) AS last_event,
       CAST(epoch_us(max(event_time)) - epoch_us(min(event_time)) AS DOUBLE) / 1e6 AS duration_s,
       CAST(count(*) AS BIGINT) AS n_events, CAST(count(DISTINCT page) AS BIGINT) AS n_pages,
       bool_or(lower(trim(event_name)) = 'purchase') AS purchased
FROM ev GROUP BY session_id
"""


def event_payload_flat(spark: SparkSession, folder: str) -> DataFrame:
    """One row per purchased item of every web purchase event."""
    e = events(spark, folder).where(
        (F.lower(F.trim("event_name")) == "purchase") & json_valid("payload"))
    e = e.select("event_id", "payload",
                 F.get_json_object("payload", "$.order_ref").alias("order_ref"),
                 F.get_json_object("payload", "$.total").try_cast("decimal(12,2)").alias("total"))
    flat = flatten_json(e, "payload", "$.items",
                        {"product_id": ("product_id", "bigint"), "qty": ("qty", "int")})
    return flat.select("event_id", "order_ref", "total", "item_no", "product_id", "qty")


EVENT_PAYLOAD_FLAT_SQL = EVENTS_CTE + """
, p AS (SELECT event_id, payload, json_extract_string(payload, '$.order_ref') AS order_ref,
               TRY_CAST(json_extract_string(payload, '$.total') AS DECIMAL(12,2)) AS total,
               CASE WHEN json_type(payload, '$.items') = 'ARRAY'
                    THEN json_array_length(payload, '$.items') ELSE 0 END AS n
        FROM ev WHERE lower(trim(event_name)) = 'purchase' AND json_valid(payload)),
i AS (SELECT event_id, order_ref, total, CAST(g.i AS INTEGER) AS item_no,
             TRY_CAST(json_extract_string(payload, '$.items[' || (g.i - 1) || '].product_id') AS BIGINT) AS product_id,
             TRY_CAST(json_extract_string(payload, '$.items[' || (g.i - 1) || '].qty') AS INTEGER) AS qty
      FROM p, LATERAL (SELECT unnest(range(1, CAST(p.n AS BIGINT) + 1)) AS i) g WHERE p.n > 0)
SELECT * FROM i
UNION ALL
SELECT event_id, order_ref, total, CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS INTEGER)
FROM p WHERE n = 0
"""


def event_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Daily delivery lag of the feed: median, 95th percentile and worst, exactly.

    Percentiles are positions in the sorted lags of each day; the positions
    come from ``number_rows``, which sorts across partitions, so a busy day
    is never held by one task.
    """
    e = events(spark, folder)
    lag = ((F.unix_micros("received_at") - F.unix_micros("event_time")) / 1e6).cast("double")
    lags = e.select(utc_date("received_at").alias("day"), lag.alias("lag"))
    per_day = lags.groupBy("day").agg(F.count(F.lit(1)).alias("n_events"),
                                      F.max("lag").alias("max_lag_s"),
                                      F.count(F.when(F.col("lag") < 0, 1)).alias("n_negative"))
    ranked = number_rows(lags, ["day"], [F.col("lag").asc()], name="pos")
    j = ranked.join(per_day.select("day", "n_events"), "day")
    k50 = F.ceil(F.col("n_events") * 0.5)
    k95 = F.ceil(F.col("n_events") * 0.95)
    picks = j.where((F.col("pos") == k50) | (F.col("pos") == k95)).groupBy("day").agg(
        F.max(F.when(F.col("pos") == k50, F.col("lag"))).alias("p50_lag_s"),
        F.max(F.when(F.col("pos") == k95, F.col("lag"))).alias("p95_lag_s"))
    return per_day.join(picks, "day").select("day", "n_events", "p50_lag_s", "p95_lag_s",
                                             "max_lag_s", "n_negative")


EVENT_INGEST_LAG_SQL = EVENTS_CTE + """
, l AS (SELECT CAST(received_at AS DATE) AS day,
               CAST(epoch_us(received_at) - epoch_us(event_time) AS DOUBLE) / 1e6 AS lag FROM ev),
r AS (SELECT day, lag, row_number() OVER (PARTITION BY day ORDER BY lag) AS pos,
             count(*) OVER (PARTITION BY day) AS n FROM l)
SELECT day, CAST(max(n) AS BIGINT) AS n_events,
       max(lag) FILTER (WHERE pos = ceil(n * 0.5)) AS p50_lag_s,
       max(lag) FILTER (WHERE pos = ceil(n * 0.95)) AS p95_lag_s,
       max(lag) AS max_lag_s, CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS n_negative
FROM r GROUP BY day
"""


def typed_events(raw: DataFrame) -> DataFrame:
    """Event feed rows typed for the events table (one row per input row).

    The event name is unified; the payload is checked and its top-level
    product id (``product_id`` or ``productId``), quantity and price text
    are converted leniently; ``event_day`` is the UTC date of the event.
    """
    valid = json_valid("payload")

    def field(path, dtype):
        return F.when(valid, F.get_json_object("payload", path).try_cast(dtype))

    return raw.select(
        "event_id", "event_time", "received_at", utc_date("event_time").alias("event_day"),
        "session_id", "buyer_id", "device", event_name("event_name").alias("event_name"), "page",
        F.coalesce(field("$.product_id", "bigint"), field("$.productId", "bigint")).alias("product_id"),
        field("$.qty", "int").alias("qty"), field("$.price", "decimal(12,2)").alias("price"),
        valid.alias("payload_valid"))


EVENT_FEED_INGEST_SQL = EVENTS_CTE + """
SELECT event_id, event_time, received_at, CAST(event_time AS DATE) AS event_day, session_id,
       buyer_id, device, name AS event_name, page,
       CASE WHEN json_valid(payload) THEN coalesce(
            TRY_CAST(json_extract_string(payload, '$.product_id') AS BIGINT),
            TRY_CAST(json_extract_string(payload, '$.productId') AS BIGINT)) END AS product_id,
       CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract_string(payload, '$.qty') AS INTEGER) END AS qty,
       CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract_string(payload, '$.price') AS DECIMAL(12,2)) END AS price,
       coalesce(json_valid(payload), false) AS payload_valid
FROM evn
"""
