"""DuckDB SQL equivalents of the exact activity jobs, using explicit rows per user and day."""

from string import ascii_lowercase, ascii_uppercase

DAILY = """
daily AS (
    SELECT user_id, event_time::DATE AS day, date_trunc('month', event_time)::DATE AS month_start,
           count(*) AS hits, count(DISTINCT url) AS urls,
           (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS seconds,
           count(*) FILTER (received_at::DATE <= event_time::DATE) AS on_time
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)"""

_LAST_DAY = "(SELECT max(day) FROM daily)"


def date_spine(start_date: str, end_date: str) -> str:
    """Return a SQL expression generating one row per date in the inclusive range."""
    return f"unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY))::DATE"


def arrays_through(
    end_date: str, value_col: str = "hits", metric: str = "site_hits"
) -> str:
    """Return a query over ``daily`` for monthly arrays of ``value_col`` through ``end_date``."""
    return f"""
    SELECT user_id, slots.month_start, '{metric}' AS metric_name,
           list(coalesce({value_col}, 0)::DOUBLE ORDER BY day) AS metric_array
    FROM (
        SELECT user_id, month_start,
               {date_spine("month_start", f"least(last_day(month_start), {end_date})")} AS day
        FROM (SELECT DISTINCT user_id, month_start FROM daily WHERE day <= {end_date})
    ) AS slots
    LEFT JOIN daily USING (user_id, day)
    GROUP BY user_id, slots.month_start"""


USERS_CUMULATED_BACKFILL = f"""
WITH {DAILY}
SELECT user_id::VARCHAR AS user_id, list(day ORDER BY day DESC) AS dates_active, date
FROM (
    SELECT *, {date_spine("greatest(day, DATE '2023-01-01')", "DATE '2023-01-31'")} AS date FROM daily
)
GROUP BY user_id, date
"""

USERS_CUMULATED_DAILY_LOAD = (
    f"FROM ({USERS_CUMULATED_BACKFILL}) WHERE date = '2023-01-31'"
)

ARRAY_METRICS_BACKFILL = f"WITH {DAILY} {arrays_through(_LAST_DAY)}"

ARRAY_METRICS_DAILY_UPSERT = f"""WITH {DAILY} {arrays_through("DATE '2023-01-04'")}"""

ARRAY_METRICS_ADD_METRIC = f"""
WITH {DAILY}
{arrays_through("DATE '2023-01-31'")}
UNION ALL
{arrays_through("DATE '2023-01-31'", "urls", "distinct_urls")}
"""

ARRAY_METRICS_ADVANCE_ALL = f"""
WITH {DAILY}
{arrays_through("DATE '2023-01-18'")}
UNION ALL
{arrays_through("DATE '2023-01-18'", "urls", "distinct_urls")}
UNION ALL
{arrays_through("DATE '2023-01-18'", "seconds", "active_seconds")}
"""

DAILY_LOADS_RESUME = f"""
WITH {DAILY}, arrays AS ({arrays_through("DATE '2023-02-02'")}),
users AS (
    SELECT user_id, list(day ORDER BY day DESC) AS dates_active
    FROM daily WHERE day <= '2023-02-02' GROUP BY user_id
)
SELECT user_id::VARCHAR AS user_id, dates_active,
       january.metric_array AS january_hits, february.metric_array AS february_hits
FROM users
LEFT JOIN (FROM arrays WHERE month_start = '2023-01-01') AS january USING (user_id)
LEFT JOIN (FROM arrays WHERE month_start = '2023-02-01') AS february USING (user_id)
"""

LATE_EVENTS_RESTATEMENT = f"""
WITH {DAILY},
months AS (
    SELECT user_id, month_start, sum(on_time) AS timely, sum(hits - on_time)::BIGINT AS late_hits,
           coalesce(list(day ORDER BY day DESC) FILTER (on_time = 0), []) AS dates_added
    FROM daily WHERE day <= '2023-01-31'
    GROUP BY user_id, month_start
)
SELECT user_id, month_start, if(timely > 0, loaded.metric_array, NULL) AS old_array,
       rebuilt.metric_array AS new_array, late_hits, dates_added
FROM months
JOIN ({arrays_through("DATE '2023-01-31'", "on_time")}) AS loaded USING (user_id, month_start)
JOIN ({arrays_through("DATE '2023-01-31'")}) AS rebuilt USING (user_id, month_start)
WHERE late_hits > 0
"""

ACTIVITY_RECEIPTS_LOAD = f"""
WITH {DAILY},
arrays AS (
    ({arrays_through(_LAST_DAY)}) UNION ALL ({arrays_through(_LAST_DAY, "urls", "distinct_urls")})
),
lists AS (
    SELECT user_id, month_start, list(day ORDER BY day DESC) AS dates_active FROM daily GROUP BY ALL
)
SELECT user_id, month_start, metric_name, metric_array, dates_active
FROM arrays JOIN lists USING (user_id, month_start)
"""

USER_ACTIVITY_FLAGS = f"""
WITH {DAILY}
SELECT user_id::VARCHAR AS user_id,
       sum(if(age <= 30, pow(2, 31 - age), 0))::BIGINT AS activity_bitmap,
       lpad(bin(activity_bitmap), 32, '0') AS activity_bits,
       count_if(age <= 30)::INT AS days_active_month, count_if(age <= 6)::INT AS days_active_week,
       count_if(age = 0)::INT AS days_active_day, days_active_month > 0 AS dim_is_monthly_active,
       days_active_week > 0 AS dim_is_weekly_active, days_active_day > 0 AS dim_is_daily_active
FROM (SELECT user_id, DATE '2023-01-31' - day AS age FROM daily)
WHERE age >= 0
GROUP BY user_id
"""

USER_ACTIVITY_STREAKS = f"""
WITH {DAILY},
runs AS (
    SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days
    FROM (
        SELECT *, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS island
        FROM daily WHERE day <= '2023-01-31'
    )
    GROUP BY user_id, island
)
SELECT user_id::VARCHAR AS user_id, sum(days)::INT AS active_days, max(days) AS longest_streak,
       first(first_day ORDER BY days DESC, first_day) AS longest_streak_start,
       max(if(last_day = '2023-01-31', days, 0)) AS current_streak,
       (DATE '2023-01-31' - max(last_day))::INT AS days_since_last_active
FROM runs GROUP BY user_id
"""

ACTIVE_DAYS_HISTOGRAM = f"""
WITH flags AS ({USER_ACTIVITY_FLAGS}),
cells AS (
    SELECT span_days, unnest(range(span_days + 1))::INT AS days_active
    FROM (VALUES (7), (31)) AS spans(span_days)
)
SELECT span_days, days_active, count(user_id) AS users,
       count(user_id) / nullif((SELECT count(*) FROM flags), 0) AS share
FROM cells LEFT JOIN flags ON days_active = if(span_days = 7, days_active_week, days_active_month)
GROUP BY span_days, days_active
"""

ROLLING_ACTIVE_USERS = f"""
WITH {DAILY}
SELECT date, count(DISTINCT user_id) FILTER (day = date) AS daily_active,
       count(DISTINCT user_id) FILTER (day > date - 7) AS weekly_active,
       count(DISTINCT user_id) AS monthly_active,
       daily_active / nullif(monthly_active, 0) AS stickiness
FROM (SELECT {date_spine("min(day)", "max(day)")} AS date FROM daily)
LEFT JOIN daily ON day BETWEEN date - 30 AND date
GROUP BY date
"""

_PRESENCE = f"""{DAILY},
presence AS (
    SELECT user_id, first_day, day, hits IS NOT NULL AS active,
           lag(hits) OVER (PARTITION BY user_id ORDER BY day) IS NOT NULL AS was_active
    FROM (
        SELECT user_id, min(day) AS first_day, {date_spine("min(day)", _LAST_DAY)} AS day
        FROM daily GROUP BY user_id
    )
    LEFT JOIN daily USING (user_id, day)
)"""

USER_GROWTH_ACCOUNTING = f"""
WITH {_PRESENCE}
SELECT day AS date, count(*) FILTER (day = first_day) AS new_users,
       count(*) FILTER (active AND was_active) AS retained_users,
       count(*) FILTER (active AND NOT was_active AND day > first_day) AS resurrected_users,
       count(*) FILTER (NOT active AND was_active) AS churned_users,
       count(*) FILTER (NOT active AND NOT was_active) AS stale_users
FROM presence GROUP BY day
"""

USER_RETENTION_COHORTS = f"""
WITH {_PRESENCE}
SELECT first_day AS cohort_date, (day - first_day)::INT AS days_since, count(*) AS cohort_size,
       count(*) FILTER (active) AS active_users, active_users / cohort_size AS retention
FROM presence GROUP BY first_day, day
"""

ARRAY_METRICS_DAILY_TOTALS = f"""
WITH {DAILY}
SELECT 'site_hits' AS metric_name, day AS date, coalesce(sum(hits), 0)::DOUBLE AS value
FROM (
    SELECT {date_spine("month_start", f"least(last_day(month_start), {_LAST_DAY})")} AS day
    FROM (SELECT DISTINCT month_start FROM daily)
)
LEFT JOIN daily USING (day)
GROUP BY day
"""

ARRAY_LENGTH_AUDIT = f"""
SELECT month_start, len(metric_array)::INT AS array_length, count(*) AS row_count
FROM ({ARRAY_METRICS_DAILY_UPSERT}) GROUP BY ALL
"""

USER_MONTH_OVER_MONTH = f"""
WITH {DAILY},
months AS (
    SELECT user_id, month_start, sum(daily.hits)::BIGINT AS hits,
           first(day ORDER BY daily.hits DESC, day) AS peak_date, max(daily.hits) AS peak_hits
    FROM daily GROUP BY user_id, month_start
)
SELECT now.*, coalesce(earlier.hits, 0) AS previous_hits,
       now.hits / earlier.hits AS ratio_to_previous
FROM months AS now
LEFT JOIN months AS earlier
  ON earlier.user_id = now.user_id AND earlier.month_start + INTERVAL 1 MONTH = now.month_start
"""

EXPERIMENT_METRIC_READOUT = f"""
WITH {DAILY},
subjects AS (
    SELECT if(user_id::HUGEINT % 2 = 0, 'control', 'treatment') AS variant,
           sum(if(month_start = '2023-01-01', hits, 0))::BIGINT AS site_hits,
           count(*) FILTER (month_start = '2023-01-01') AS active_days,
           least(active_days, 1) AS returned
    FROM daily GROUP BY user_id HAVING min(day) < '2023-01-01'
),
results AS (
    SELECT metric_name, variant, count(*) AS users, avg(value) AS mean_value,
           stddev_samp(value) / sqrt(count(*)) AS standard_error
    FROM subjects UNPIVOT (value FOR metric_name IN (site_hits, active_days, returned))
    GROUP BY metric_name, variant
)
SELECT results.*, results.mean_value / nullif(control.mean_value, 0) AS ratio_to_control
FROM results LEFT JOIN (FROM results WHERE variant = 'control') AS control USING (metric_name)
"""

HOST_METRIC_ARRAYS = f"""
WITH counted AS (
    SELECT host, event_time::DATE AS day, count(*) AS hits, count(DISTINCT user_id) AS visitors
    FROM web_events WHERE event_time IS NOT NULL GROUP BY ALL
),
slots AS (
    SELECT host, month_start, {date_spine("month_start", "least(last_day(month_start), latest)")} AS date
    FROM (
        SELECT DISTINCT host, date_trunc('month', day)::DATE AS month_start,
               max(day) OVER () AS latest
        FROM counted
    )
)
SELECT slots.host, month_start, unnest(['site_hits', 'unique_visitors']) AS metric_name,
       unnest([list(coalesce(hits, 0)::DOUBLE ORDER BY date),
               list(coalesce(visitors, 0)::DOUBLE ORDER BY date)]) AS metric_array
FROM slots LEFT JOIN counted ON slots.host IS NOT DISTINCT FROM counted.host AND day = date
GROUP BY slots.host, month_start
"""

HIT_FACT_LOAD = f"""
SELECT user_id, event_time, host, url, referrer, event_time::DATE AS dim_event_date,
       translate(host, '{ascii_uppercase}', '{ascii_lowercase}') AS dim_host,
       regexp_extract(url, '^[^?#]*') AS dim_path,
       min(received_at) AS first_received_at, count(*) AS m_deliveries
FROM web_events WHERE event_time IS NOT NULL GROUP BY ALL
"""

USER_SESSIONS_LOAD = """
WITH flagged AS (
    SELECT user_id, event_time, url,
           (event_time <= lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                          + INTERVAL 30 MINUTE) IS NOT TRUE AS starts
    FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
    FROM flagged
)
SELECT user_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
       first(url ORDER BY event_time, url NULLS FIRST) AS entry_url,
       last(url ORDER BY event_time, url NULLS FIRST) AS exit_url, count(*) AS hits
FROM numbered GROUP BY user_id, session_no
"""

SIGNUP_FUNNEL = """
WITH entered AS (
    SELECT user_id, min(event_time) AS entry FROM web_events
    WHERE url = '/' AND user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id
),
signed_up AS (
    SELECT *, (SELECT min(event_time) FROM web_events AS hits
               WHERE hits.user_id = entered.user_id AND url = '/signup' AND event_time > entry
                 AND event_time <= entry + INTERVAL 168 HOUR) AS signup
    FROM entered
),
logged_in AS (
    SELECT *, (SELECT min(event_time) FROM web_events AS hits
               WHERE hits.user_id = signed_up.user_id AND url = '/login' AND event_time > signup
                 AND event_time <= entry + INTERVAL 168 HOUR) AS login
    FROM signed_up
)
SELECT entry::DATE AS entry_date, step_no, step_url, count(reached) AS users,
       count(reached) / count(*) AS conversion,
       avg(epoch_us(reached) - epoch_us(entry)) / 1e6 AS mean_seconds
FROM (
    SELECT entry, unnest([1, 2, 3]) AS step_no, unnest(['/', '/signup', '/login']) AS step_url,
           unnest([entry, signup, login]) AS reached
    FROM logged_in
)
GROUP BY ALL
"""

DAILY_GAP_REPAIR = f"""
WITH {DAILY},
stages(stage, skipped) AS (VALUES ('gaps', [DATE '2023-01-15', DATE '2023-01-18']), ('filled', [])),
calendar AS (SELECT *, {date_spine("DATE '2023-01-15'", "DATE '2023-01-19'")} AS date FROM stages)
SELECT stage, date, NOT list_contains(skipped, date) AS is_loaded,
       coalesce(sum(hits) FILTER (day = date), 0)::BIGINT AS site_hits,
       count(*) FILTER (day = date) AS active_users,
       if(is_loaded, count(DISTINCT user_id), NULL) AS snapshot_users,
       if(is_loaded, count(day), NULL) AS listed_dates
FROM calendar LEFT JOIN daily ON day <= date AND NOT list_contains(skipped, day)
GROUP BY stage, date, skipped
"""
