"""Reference SQL (DuckDB dialect) for the reports on bookings."""

from __future__ import annotations

from bookwise.plans.warehouse_sql import jday, jtrim, last_row


def whole(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({jtrim(x)}, '[+-]?[0-9]+') THEN TRY_CAST({jtrim(x)} AS BIGINT) END)"


BOOKINGS = f"""
WITH r AS (SELECT *, coalesce(lower(status) = 'cancelled', false) AS gone, coalesce({whole('final_price')}, 0) AS paid
           FROM ({last_row('reservations', 'id_reservation')})),
     s AS ({last_row('services', 'id_service')}),
     e AS (SELECT *, {jday('event_date')} AS day FROM ({last_row('event_plans', 'id_event')}))
"""

CANCELLATION_RATE_BY_PROVIDER_SQL = BOOKINGS + """,
m AS (SELECT id_provider, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS bookings, count(*) FILTER (gone) AS cancelled
      FROM r JOIN s USING (id_service) JOIN e USING (id_event) WHERE day IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, cancelled / bookings AS cancelled_share, lag(cancelled / bookings) OVER (PARTITION BY id_provider ORDER BY month) AS previous_share FROM m)
SELECT *, coalesce(cancelled_share > previous_share, false) AS rising FROM p
"""

REVENUE_BY_CATEGORY_MONTH_SQL = BOOKINGS + f""",
c AS (SELECT id_category, category_name FROM categories WHERE category_name IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id_category ORDER BY load_seq) = 1),
m AS (SELECT CAST(date_trunc('month', {jday('reservation_date')}) AS DATE) AS month, category_name AS category, count(*) AS bookings,
             coalesce(sum(paid) FILTER (NOT gone), 0) AS revenue, coalesce(sum(paid) FILTER (gone), 0) AS lost_revenue
      FROM r LEFT JOIN s USING (id_service) LEFT JOIN ({last_row('subcategories', 'id_subcategory')}) u USING (id_subcategory)
      LEFT JOIN c USING (id_category) GROUP BY 1, 2)
SELECT m.*, m.revenue - b.revenue AS revenue_change FROM m
LEFT JOIN m b ON b.category IS NOT DISTINCT FROM m.category AND b.month = m.month - INTERVAL 1 MONTH
"""

MARKETING_RETURN_BY_MONTH_SQL = BOOKINGS + f""",
k AS (SELECT CAST(month || '-01' AS DATE) AS month, max(coalesce({whole('marketing_spend')}, 0)) AS marketing_spend,
             max(coalesce({whole('new_beneficiaries')}, 0)) AS new_beneficiaries FROM marketing_months GROUP BY 1),
b AS (SELECT date_trunc('month', {jday('reservation_date')}) AS month, count(*) AS n, sum(paid) AS paid FROM r WHERE NOT gone GROUP BY 1)
SELECT k.*, coalesce(n, 0) AS bookings, coalesce(paid, 0) AS revenue, coalesce(paid, 0) / nullif(marketing_spend, 0) AS return_on_spend,
       marketing_spend / nullif(new_beneficiaries, 0) AS cost_per_beneficiary
FROM k LEFT JOIN b ON k.month = b.month
"""

BENEFICIARY_PROFILE_SQL = BOOKINGS + f""",
f AS (SELECT id_beneficiary, type FROM e WHERE type IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY id_beneficiary ORDER BY count(*) DESC, type) = 1),
p AS (SELECT id_beneficiary, count(*) AS events, sum({whole('budget')}) AS total_budget, max(day) AS last_event FROM e GROUP BY 1),
b AS (SELECT id_beneficiary, count(*) AS bookings, avg(gone::INT) AS cancelled_share, coalesce(sum(paid) FILTER (NOT gone), 0) AS spent
      FROM r JOIN e USING (id_event) GROUP BY 1)
SELECT id_beneficiary, coalesce(events, 0) AS events, type AS favourite_type, total_budget, last_event,
       coalesce(bookings, 0) AS bookings, cancelled_share, coalesce(spent, 0) AS spent
FROM (SELECT DISTINCT id_beneficiary FROM beneficiaries) LEFT JOIN p USING (id_beneficiary) LEFT JOIN f USING (id_beneficiary)
LEFT JOIN b USING (id_beneficiary)
"""

SEASONAL_DEMAND_SQL = BOOKINGS + f""",
w AS (SELECT CAST(event_date AS DATE) AS day, lower(trim(season)) AS season, lower(trim(weather_description)) AS weather
      FROM ({last_row('seasons', 'event_date')}))
SELECT season, weather, count(DISTINCT e.day) AS event_days, count(DISTINCT e.id_event) AS events, count(r.id_reservation) AS bookings,
       avg(r.gone::INT) AS cancelled_share, coalesce(sum(paid) FILTER (NOT gone), 0) AS revenue
FROM e JOIN w ON e.day = w.day LEFT JOIN r ON r.id_event = e.id_event GROUP BY 1, 2
"""

SUBCATEGORIES_BOOKED_TOGETHER_SQL = BOOKINGS + """,
b AS (SELECT DISTINCT id_event, id_subcategory FROM r JOIN s USING (id_service) WHERE NOT gone AND id_subcategory IS NOT NULL),
n AS (SELECT id_subcategory, count(*) AS n FROM b GROUP BY 1)
SELECT x.id_subcategory, y.id_subcategory AS other_subcategory, count(*) AS events_both, any_value(n.n) AS events_first,
       count(*) / any_value(n.n) AS confidence,
       (count(*) / any_value(n.n)) / (any_value(o.n) / (SELECT count(DISTINCT id_event) FROM b)) AS lift
FROM b x JOIN b y ON x.id_event = y.id_event AND x.id_subcategory <> y.id_subcategory
JOIN n ON n.id_subcategory = x.id_subcategory JOIN n o ON o.id_subcategory = y.id_subcategory GROUP BY 1, 2
"""
