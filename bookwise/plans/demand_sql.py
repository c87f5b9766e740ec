"""Reference SQL (DuckDB dialect) for the demand marts, over the warehouse CTEs."""

from __future__ import annotations

from bookwise.plans.warehouse_sql import WAREHOUSE_CTES

_BY_CATEGORY = """
by_category AS (
  SELECT f.ds, c.category_name AS category, sum(f.reservations) AS y,
    sum(f.marketing_spend) AS marketing_spend, sum(f.visitors) AS visitors
  FROM fact_ds f JOIN dim_category c USING (category_id) GROUP BY 1, 2)"""

_FILLED = """
daily AS (SELECT ds, sum(y)::DOUBLE AS y, sum(marketing_spend)::DOUBLE AS marketing_spend,
  sum(visitors)::DOUBLE AS visitors FROM by_category GROUP BY 1),
days AS (SELECT CAST(range AS DATE) AS ds FROM range(
  (SELECT min(ds) FROM daily)::TIMESTAMP, (SELECT max(ds) FROM daily)::TIMESTAMP + INTERVAL 1 DAY,
  INTERVAL 1 DAY)),
filled AS (SELECT d.ds, coalesce(y, 0) AS y, coalesce(marketing_spend, 0) AS marketing_spend,
  coalesce(visitors, 0) AS visitors FROM days d LEFT JOIN daily USING (ds))"""

DAILY_DEMAND_SQL = WAREHOUSE_CTES + """
SELECT ds, sum(reservations) AS y, sum(marketing_spend) AS marketing_spend, sum(visitors) AS visitors
FROM fact_ds GROUP BY ds"""

DAILY_DEMAND_BY_CATEGORY_SQL = WAREHOUSE_CTES + "," + _BY_CATEGORY + " SELECT * FROM by_category"

DAILY_DEMAND_BY_CATEGORY_ID_SQL = WAREHOUSE_CTES + """
SELECT ds, category_id, sum(reservations) AS y, sum(marketing_spend) AS marketing_spend,
  sum(visitors) AS visitors, sum(new_beneficiaries) AS new_beneficiaries,
  avg(rating) AS avg_rating, avg(final_price) AS avg_price
FROM fact_ds WHERE reservations > 0 GROUP BY ds, category_id"""

DAILY_DEMAND_FILLED_SQL = WAREHOUSE_CTES + "," + _BY_CATEGORY + "," + _FILLED + " SELECT * FROM filled"

DEMAND_FEATURES_COMPACT_SQL = WAREHOUSE_CTES + "," + _BY_CATEGORY + "," + _FILLED + """
SELECT ds, y, marketing_spend, visitors,
  coalesce(lag(marketing_spend, 7) OVER (ORDER BY ds), 0) AS marketing_lag7,
  avg(visitors) OVER (ORDER BY ds ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS visitors_roll7,
  CASE WHEN isodow(ds) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM filled"""

CATEGORY_DEMAND_FEATURES_SQL = WAREHOUSE_CTES + "," + _BY_CATEGORY + """,
bounds AS (SELECT category, min(ds) AS lo, max(ds) AS hi FROM by_category GROUP BY 1),
cat_days AS (SELECT category, CAST(unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS ds
  FROM bounds),
dense AS (SELECT d.category, d.ds, coalesce(b.y, 0) AS y, coalesce(b.marketing_spend, 0) AS marketing_spend,
  coalesce(b.visitors, 0) AS visitors FROM cat_days d LEFT JOIN by_category b USING (category, ds))
SELECT category, ds, y, marketing_spend, visitors,
  coalesce(lag(marketing_spend, 7) OVER (PARTITION BY category ORDER BY ds), 0) AS marketing_lag7,
  avg(visitors) OVER (PARTITION BY category ORDER BY ds ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS visitors_roll7,
  CASE WHEN isodow(ds) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM dense"""
