"""Reference SQL (DuckDB dialect) for the demand analyses, cancellation marts,
quality reports and source profiles, written from their definitions."""

from __future__ import annotations

from bookwise.plans.demand_sql import _BY_CATEGORY, _FILLED
from bookwise.plans.warehouse_sql import WAREHOUSE_CTES, blank, jtrim, pint

_W = WAREHOUSE_CTES + "," + _BY_CATEGORY

DEMAND_SERIES_AUDIT_SQL = _W + """
SELECT category, min(ds) AS first_day, max(ds) AS last_day,
  CAST(date_diff('day', min(ds), max(ds)) + 1 AS INTEGER) AS days_in_range,
  count(DISTINCT ds) AS days_with_data,
  date_diff('day', min(ds), max(ds)) + 1 - count(DISTINCT ds) AS missing_days,
  count(*) FILTER (WHERE y = 0) AS zero_days
FROM by_category GROUP BY category"""

MISSING_DEMAND_DATES_SQL = _W + """,
bounds AS (SELECT category, min(ds) AS lo, max(ds) AS hi FROM by_category GROUP BY 1),
cal AS (SELECT category, CAST(unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS ds
        FROM bounds)
SELECT c.category, c.ds FROM cal c ANTI JOIN by_category b USING (category, ds)"""

DESCRIBE_DAILY_DEMAND_SQL = _W + "," + _FILLED + """,
long AS (SELECT 'y' AS column_name, y AS v FROM filled UNION ALL
         SELECT 'marketing_spend', marketing_spend FROM filled UNION ALL
         SELECT 'visitors', visitors FROM filled)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY column_name"""

DEMAND_WEEKDAY_PROFILE_SQL = _W + "," + _FILLED + """
SELECT 'weekday' AS grouping, CAST(isodow(ds) - 1 AS INTEGER) AS value, avg(y) AS mean_y, count(*) AS days
FROM filled GROUP BY 2
UNION ALL
SELECT 'month', CAST(month(ds) AS INTEGER), avg(y), count(*) FROM filled GROUP BY 2"""

DEMAND_HOLDOUT_SPLIT_SQL = _W + "," + _FILLED + """
SELECT ds, y, CASE WHEN ds > (SELECT max(ds) FROM filled) - INTERVAL 30 DAY THEN 'test' ELSE 'train' END AS split
FROM filled"""

FORECAST_CV_CUTOFFS_SQL = _W + "," + _FILLED + """,
b AS (SELECT min(ds) AS m, max(ds) AS mx FROM filled),
cuts AS (SELECT CAST(mx - INTERVAL 30 DAY - INTERVAL 90 DAY * k AS DATE) AS cutoff, m
         FROM b, range(0, 10000) t(k)
         WHERE mx - INTERVAL 30 DAY - INTERVAL 90 DAY * k >= m + INTERVAL 365 DAY)
SELECT cutoff, (SELECT count(*) FROM filled f WHERE f.ds <= c.cutoff) AS train_rows,
  CAST(cutoff + INTERVAL 1 DAY AS DATE) AS horizon_start, CAST(cutoff + INTERVAL 30 DAY AS DATE) AS horizon_end
FROM cuts c"""

ELIGIBLE_CATEGORY_SERIES_SQL = WAREHOUSE_CTES + """,
byid AS (SELECT ds, category_id FROM fact_ds WHERE reservations > 0 GROUP BY ds, category_id)
SELECT category_id, count(DISTINCT ds) AS observed_days, min(ds) AS first_day, max(ds) AS last_day
FROM byid WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(DISTINCT ds) >= 60"""

_EVENTS = """,
events AS (
  SELECT r.status, CAST(f.price AS DOUBLE) AS price, e.event_date, c.category_name AS category,
    CASE WHEN lower(r.status) = 'cancelled' THEN 1 ELSE 0 END AS cancelled
  FROM fact f
  LEFT JOIN dim_reservation r USING (reservation_sk)
  LEFT JOIN dim_event e USING (event_sk)
  JOIN dim_category c USING (category_id)
  WHERE e.event_date IS NOT NULL),
monthly_raw AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, count(status)::DOUBLE AS total_reservations,
    sum(cancelled)::DOUBLE AS cancelled_count, avg(price) AS avg_price, stddev_samp(price) AS std_price,
    max(price) AS max_price, min(price) AS min_price
  FROM events GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM monthly_raw)::TIMESTAMP,
                                               (SELECT max(month) FROM monthly_raw)::TIMESTAMP,
                                               INTERVAL 1 MONTH)) AS DATE) AS month),
monthly AS (
  SELECT m.month, coalesce(total_reservations, 0) AS total_reservations,
    coalesce(cancelled_count, 0) AS cancelled_count, coalesce(avg_price, 0) AS avg_price,
    coalesce(std_price, 0) AS std_price, coalesce(max_price, 0) AS max_price, coalesce(min_price, 0) AS min_price
  FROM months m LEFT JOIN monthly_raw USING (month)),
features AS (
  SELECT *, coalesce(lag(cancellation_rate, 1) OVER (ORDER BY month), 0) AS cancel_rate_lag1,
    coalesce(lag(cancellation_rate, 2) OVER (ORDER BY month), 0) AS cancel_rate_lag2
  FROM (SELECT *, CASE WHEN total_reservations = 0 THEN 0 ELSE cancelled_count / total_reservations END
                    AS cancellation_rate,
          max_price - min_price AS price_range, CAST(month(month) AS INTEGER) AS month_num,
          CAST(quarter(month) AS INTEGER) AS quarter, CASE WHEN quarter(month) = 4 THEN 1 ELSE 0 END AS is_q4
        FROM monthly))"""

CANCELLATION_EVENTS_SQL = WAREHOUSE_CTES + _EVENTS + " SELECT * FROM events"
MONTHLY_CANCELLATIONS_SQL = WAREHOUSE_CTES + _EVENTS + " SELECT * FROM monthly"
CANCELLATION_FEATURES_SQL = WAREHOUSE_CTES + _EVENTS + " SELECT * FROM features"
CANCELLATION_RATE_BY_CATEGORY_SQL = WAREHOUSE_CTES + _EVENTS + """
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, category, avg(cancelled) AS actual_rate,
  count(*) AS rows
FROM events GROUP BY 1, 2"""
CANCELLATION_RATE_SUMMARY_SQL = WAREHOUSE_CTES + _EVENTS + """
SELECT min(month) AS first_month, max(month) AS last_month, count(*) AS months,
  avg(cancellation_rate) AS mean_rate, stddev_samp(cancellation_rate) AS std_rate,
  min(cancellation_rate) AS min_rate, quantile_cont(cancellation_rate, 0.25) AS q25,
  quantile_cont(cancellation_rate, 0.5) AS q50, quantile_cont(cancellation_rate, 0.75) AS q75,
  max(cancellation_rate) AS max_rate
FROM features"""

_BUCKETS = f"""
WITH first_res AS (SELECT * FROM reservations
  QUALIFY row_number() OVER (PARTITION BY id_reservation ORDER BY load_seq) = 1),
kept AS (SELECT * FROM first_res WHERE status IS NOT NULL),
svc AS (SELECT id_service, price FROM services
  QUALIFY row_number() OVER (PARTITION BY id_service ORDER BY load_seq DESC) = 1),
priced AS (SELECT k.id_reservation, k.status, k.load_seq, CAST({pint('s.price')} AS DOUBLE) AS price
  FROM kept k LEFT JOIN svc s USING (id_service)),
med AS (SELECT quantile_cont(price, 0.5) AS m FROM priced),
rows_ AS (SELECT p.*, coalesce(p.price, (SELECT m FROM med)) AS fprice,
  CASE WHEN lower(status) = 'cancelled' THEN 1 ELSE 0 END AS c,
  CASE WHEN status = 'confirmed' THEN 1 ELSE 0 END AS cf, CASE WHEN status = 'pending' THEN 1 ELSE 0 END AS pd,
  row_number() OVER (ORDER BY load_seq, id_reservation) - 1 AS idx FROM priced p),
sized AS (SELECT *, least(idx // greatest(1, (SELECT count(*) FROM rows_) // 48), 47) AS bucket FROM rows_),
agg AS (SELECT CAST(bucket AS INTEGER) AS bucket, count(*) AS total_reservations, sum(c) AS cancelled,
  sum(cf) AS confirmed, sum(pd) AS pending, avg(fprice) AS avg_price, stddev_samp(fprice) AS std_price,
  max(fprice) AS max_price, min(fprice) AS min_price FROM sized GROUP BY bucket),
feat AS (SELECT *, cancelled / total_reservations AS cancellation_rate,
  confirmed / total_reservations AS confirmation_rate, max_price - min_price AS price_range,
  CAST(bucket % 12 + 1 AS INTEGER) AS month_num, CAST((bucket % 12) // 3 + 1 AS INTEGER) AS quarter,
  CASE WHEN bucket % 12 + 1 >= 10 THEN 1 ELSE 0 END AS is_q4 FROM agg),
lagged AS (SELECT *, lag(cancellation_rate, 1) OVER (ORDER BY bucket) AS cancel_rate_lag1,
  lag(cancellation_rate, 2) OVER (ORDER BY bucket) AS cancel_rate_lag2 FROM feat),
buckets AS (SELECT * FROM lagged WHERE cancel_rate_lag1 IS NOT NULL AND cancel_rate_lag2 IS NOT NULL
  AND std_price IS NOT NULL)"""

CANCELLATION_BUCKETS_SQL = _BUCKETS + " SELECT * FROM buckets"

CANCELLATION_RATE_HISTOGRAM_SQL = _BUCKETS + """,
b AS (SELECT min(cancellation_rate) AS lo, max(cancellation_rate) AS hi FROM buckets),
binned AS (SELECT CASE WHEN b.hi = b.lo THEN 0
                       ELSE least(CAST(floor((cancellation_rate - b.lo) / ((b.hi - b.lo) / 15)) AS INTEGER), 14)
                  END AS bin FROM buckets, b),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(15))
SELECT g.bin, b.lo + g.bin * (b.hi - b.lo) / 15 AS lower,
  CASE WHEN g.bin = 14 THEN b.hi ELSE b.lo + (g.bin + 1) * (b.hi - b.lo) / 15 END AS upper,
  (SELECT count(*) FROM binned x WHERE x.bin = g.bin) AS rows
FROM grid g, b"""

STATUS_VALUE_COUNTS_SQL = """
SELECT status, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share,
  count(*) OVER () AS distinct_statuses
FROM reservations WHERE status IS NOT NULL GROUP BY status"""

PROVIDER_PERFORMANCE_SQL = f"""
WITH svc AS (SELECT id_service, id_provider FROM services
  QUALIFY row_number() OVER (PARTITION BY id_service ORDER BY load_seq DESC) = 1),
res AS (SELECT r.id_reservation, r.status, s.id_provider FROM
  (SELECT * FROM reservations QUALIFY row_number() OVER (PARTITION BY id_reservation ORDER BY load_seq DESC) = 1) r
  JOIN svc s USING (id_service)),
ev AS (SELECT id_reservation, {pint('rating')} AS rating FROM evaluations
  QUALIFY row_number() OVER (PARTITION BY id_evaluation ORDER BY load_seq DESC) = 1),
book AS (SELECT id_provider, count(*) AS bookings,
  avg(CASE WHEN lower(status) = 'cancelled' THEN 1.0 ELSE 0.0 END) AS cancelled_share FROM res GROUP BY 1),
rat AS (SELECT r.id_provider, avg(e.rating) AS avg_rating FROM ev e JOIN res r USING (id_reservation) GROUP BY 1),
comp AS (SELECT id_provider, count(DISTINCT id_complaint) AS complaints FROM complaints GROUP BY 1),
prov AS (SELECT DISTINCT id_provider FROM providers)
SELECT p.id_provider, coalesce(b.bookings, 0) AS bookings, b.cancelled_share, r.avg_rating,
  coalesce(c.complaints, 0) AS complaints
FROM prov p LEFT JOIN book b USING (id_provider) LEFT JOIN rat r USING (id_provider)
LEFT JOIN comp c USING (id_provider)"""

EVENT_TYPE_PROFILE_SQL = f"""
WITH e AS (SELECT * FROM event_plans QUALIFY row_number() OVER (PARTITION BY id_event ORDER BY load_seq DESC) = 1)
SELECT type, count(*) AS events, count(DISTINCT id_beneficiary) AS beneficiaries,
  avg({pint('budget')}) AS avg_budget,
  avg(CASE WHEN {blank('budget')} THEN 1.0 ELSE 0.0 END) AS missing_budget_share
FROM e GROUP BY type"""

ENCODE_EVENT_TYPES_SQL = """
SELECT type, CAST(row_number() OVER (ORDER BY type) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT coalesce(type, 'nan') AS type FROM event_plans)"""

LOAD_FACT_KEYS_V2_SQL = WAREHOUSE_CTES + """
SELECT r.load_seq, dr.reservation_sk, de.event_sk, ds.service_key FROM reservations r
JOIN dim_reservation dr ON dr.bk_reservation = r.id_reservation
JOIN dim_event de ON de.bk_event = r.id_event
JOIN dim_service ds ON ds.service_bkey = r.id_service"""

_TABLE_COLUMNS = {
    "reservations": ("id_reservation", "id_service", "id_event", "reservation_date", "status", "final_price",
                     "loaded_at", "load_seq"),
    "evaluations": ("id_evaluation", "id_reservation", "rating", "comment", "load_seq"),
    "event_plans": ("id_event", "title", "event_date", "budget", "type", "id_beneficiary", "load_seq"),
    "beneficiaries": ("id_beneficiary", "first_name", "last_name", "email", "phone", "load_seq"),
    "complaints": ("id_complaint", "description", "status", "id_beneficiary", "id_provider", "subject",
                   "load_seq"),
    "services": ("id_service", "price", "description", "id_provider", "id_subcategory", "title", "load_seq"),
    "providers": ("id_provider", "name", "service_type", "email", "phone", "city", "load_seq"),
    "competitors": ("brand_id", "bk_competitor", "brand_name", "rating_stars", "top_features",
                    "brand_description", "value_money", "starting_price", "functionality", "load_seq"),
    "categories": ("id_category", "category_name", "load_seq"),
    "subcategories": ("id_subcategory", "name", "id_category", "load_seq"),
    "marketing_months": ("id", "month", "marketing_spend", "new_beneficiaries", "load_seq"),
    "site_visits": ("id", "date", "visitors", "reservations", "load_seq"),
}


def _missing_sql() -> str:
    parts = []
    for t, cols in _TABLE_COLUMNS.items():
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS missing, "
                         f"round_even(100.0 * (count(*) - count({c})) / count(*), 2) AS pct FROM {t}")
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_REPORT_SQL = _missing_sql()


def _valid(c: str) -> str:
    iso = (f"(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') AND "
           f"coalesce(try_strptime({c}, '%Y-%m-%d %H:%M:%S'), try_strptime({c}, '%Y-%m-%d')) IS NOT NULL)")
    from bookwise.plans.warehouse_sql import jts
    return f"CASE WHEN {jts(c)} IS NOT NULL OR {iso} THEN 1 ELSE 0 END"


def _quality_sql() -> str:
    parts = []
    for t, cols in _TABLE_COLUMNS.items():
        src = [c for c in cols if c != "load_seq"]
        dcols = [c for c in src if "date" in c.lower() or "time" in c.lower()]
        filled = " + ".join(f"count({c})" for c in src)
        distinct = f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(src)} FROM {t}))"
        validity = ("100.0" if not dcols else
                    f"round_even(100.0 * ({' + '.join(f'sum({_valid(c)})' for c in dcols)}) / "
                    f"(count(*) * {len(dcols)}), 2)")
        parts.append(f"SELECT '{t}' AS table_name, round_even(100.0 * ({filled}) / (count(*) * {len(src)}), 2) "
                     f"AS completeness, round_even(100.0 * {distinct} / count(*), 2) AS uniqueness, "
                     f"{validity} AS validity FROM {t}")
    per = "\nUNION ALL\n".join(parts)
    return f"""
WITH s AS ({per}),
o AS (SELECT *, round_even((completeness + uniqueness + validity) / 3, 2) AS overall FROM s),
a AS (SELECT * FROM o UNION ALL
      SELECT 'ALL', NULL, NULL, NULL, round_even(avg(CAST(overall AS DECIMAL(10, 2))), 2)::DOUBLE FROM o)
SELECT *, overall >= 95 AS passed FROM a"""


QUALITY_REPORT_SQL = _quality_sql()

STANDARDIZE_COMPETITOR_FEATURES_SQL = f"""
WITH f AS (SELECT * FROM competitors
  QUALIFY row_number() OVER (PARTITION BY bk_competitor ORDER BY load_seq) = 1),
n AS (SELECT bk_competitor,
  {", ".join(f"CASE WHEN regexp_full_match({jtrim(c)}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({jtrim(c)} AS DOUBLE) END AS {c}" for c in ("starting_price", "rating_stars", "value_money", "functionality"))}
  FROM f),
st AS (SELECT {", ".join(f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}" for c in ("starting_price", "rating_stars", "value_money", "functionality"))} FROM n)
SELECT bk_competitor, {", ".join(f"({c} - m_{c}) / s_{c} AS z_{c}" for c in ("starting_price", "rating_stars", "value_money", "functionality"))}
FROM n, st"""

_FULL_NUMERIC = ["marketing_spend", "visitors", "new_beneficiaries", "avg_rating", "avg_price", "marketing_lag7",
                 "marketing_lag14", "marketing_roll14", "visitors_roll7", "visitors_roll14", "dow", "month",
                 "week_of_year", "is_weekend", "quarter", "y_lag7", "y_lag14", "y_roll7", "marketing_lag7_norm",
                 "marketing_roll14_norm", "visitors_roll7_norm"]


def _norm(c: str) -> str:
    return (f"({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER () + 1e-9) AS {c}_norm")


_FULL = WAREHOUSE_CTES + f""",
byid AS (SELECT ds, category_id, sum(reservations) AS y, sum(marketing_spend) AS m, sum(visitors) AS v,
  sum(new_beneficiaries) AS nb, avg(rating) AS ar, avg(final_price) AS ap
  FROM fact_ds WHERE reservations > 0 GROUP BY ds, category_id),
daily AS (SELECT ds, sum(y)::DOUBLE AS y, sum(m)::DOUBLE AS marketing_spend, sum(v)::DOUBLE AS visitors,
  sum(nb)::DOUBLE AS new_beneficiaries, avg(ar) AS avg_rating, avg(ap) AS avg_price FROM byid GROUP BY ds),
days AS (SELECT CAST(range AS DATE) AS ds FROM range(
  (SELECT min(ds) FROM daily)::TIMESTAMP, (SELECT max(ds) FROM daily)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY)),
dense AS (SELECT d.ds, coalesce(y, 0) AS y, coalesce(marketing_spend, 0) AS marketing_spend,
  coalesce(visitors, 0) AS visitors, coalesce(new_beneficiaries, 0) AS new_beneficiaries,
  coalesce(avg_rating, 0) AS avg_rating, coalesce(avg_price, 0) AS avg_price
  FROM days d LEFT JOIN daily USING (ds)),
feat AS (SELECT *,
  lag(marketing_spend, 7) OVER w AS marketing_lag7, lag(marketing_spend, 14) OVER w AS marketing_lag14,
  avg(marketing_spend) OVER (ORDER BY ds ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS marketing_roll14,
  avg(visitors) OVER (ORDER BY ds ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS visitors_roll7,
  avg(visitors) OVER (ORDER BY ds ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS visitors_roll14,
  CAST(isodow(ds) - 1 AS INTEGER) AS dow, CAST(month(ds) AS INTEGER) AS month,
  CAST(weekofyear(ds) AS INTEGER) AS week_of_year, CASE WHEN isodow(ds) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  CAST(quarter(ds) AS INTEGER) AS quarter, lag(y, 7) OVER w AS y_lag7, lag(y, 14) OVER w AS y_lag14,
  avg(y) OVER (ORDER BY ds ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS y_roll7,
  row_number() OVER w AS rn
  FROM dense WINDOW w AS (ORDER BY ds)),
normed AS (SELECT *, {_norm('marketing_lag7')}, {_norm('marketing_roll14')}, {_norm('visitors_roll7')} FROM feat),
full_features AS (SELECT ds, y, {", ".join(_FULL_NUMERIC)} FROM normed WHERE rn > 7)"""

DEMAND_FEATURES_FULL_SQL = _FULL + " SELECT * FROM full_features"


def _guarded_corr(a: str, b: str, same: bool = False) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    sa = f"stddev_samp(CASE WHEN {both} THEN {a} END)"
    sb = f"stddev_samp(CASE WHEN {both} THEN {b} END)"
    n = f"count(CASE WHEN {both} THEN 1 END)"
    r = "1.0" if same else f"corr(CASE WHEN {both} THEN {a} END, CASE WHEN {both} THEN {b} END)"
    return f"CASE WHEN {n} >= 2 AND {sa} > 0 AND {sb} > 0 THEN {r} END"


DEMAND_CORRELATIONS_SQL = _FULL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {_guarded_corr(c, 'y')} AS r, count(CASE WHEN {c} IS NOT NULL AND y IS NOT NULL "
    f"THEN 1 END) AS n FROM full_features" for c in _FULL_NUMERIC)

_MATRIX_COLS = ["total_reservations", "avg_price", "std_price", "price_range", "month_num", "quarter", "is_q4",
                "cancel_rate_lag1", "cancel_rate_lag2", "cancellation_rate"]

CANCELLATION_CORRELATION_MATRIX_SQL = _BUCKETS + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, {_guarded_corr(a, b, a == b)} AS r FROM buckets"
    for a in _MATRIX_COLS for b in _MATRIX_COLS)
