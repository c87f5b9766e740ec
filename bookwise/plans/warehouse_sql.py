"""Reference SQL (DuckDB dialect) for the warehouse tables.

Written independently of the DataFrame code, as a plain statement of what
each table holds; the tests run it over the same Parquet tables and compare.
``WAREHOUSE_CTES`` defines every dimension and the fact as common table
expressions; the per-table statements select from them.
"""

from __future__ import annotations

# Java Date.toString() text: weekday, month, day, time, zone word, year.
JAVA_DATE_RE = r"^[\x00-\x20]*[A-Za-z]{3}[\x00-\x20]+([A-Za-z]{3})[\x00-\x20]+([0-9]{1,2})[\x00-\x20]+([0-9]{1,2}:[0-9]{2}:[0-9]{2})[\x00-\x20]+[^\x00-\x20]+[\x00-\x20]+([0-9]{4})[\x00-\x20]*$"


def jts(x: str) -> str:
    """Java date text to TIMESTAMP (NULL when it does not parse)."""
    p = JAVA_DATE_RE
    return (f"try_strptime(regexp_extract({x}, '{p}', 1) || ' ' || lpad(regexp_extract({x}, '{p}', 2), 2, '0')"
            f" || ' ' || lpad(regexp_extract({x}, '{p}', 3), 8, '0') || ' ' || regexp_extract({x}, '{p}', 4),"
            f" '%b %d %H:%M:%S %Y')")


def jday(x: str) -> str:
    return f"CAST({jts(x)} AS DATE)"


def jtrim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def blank(x: str) -> str:
    return f"({x} IS NULL OR regexp_full_match({x}, '[\\x00-\\x20]*'))"


def pint(x: str) -> str:
    t = jtrim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def pint0(x: str) -> str:
    return f"(CASE WHEN {blank(x)} THEN 0 ELSE {pint(x)} END)"


def last_row(table: str, key: str) -> str:
    return (f"SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY load_seq DESC) = 1")


def first_row(table: str, key: str) -> str:
    return (f"SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY load_seq) = 1")


WAREHOUSE_CTES = f"""
WITH
ben_last AS ({last_row('beneficiaries', 'id_beneficiary')}),
ben_first AS (SELECT id_beneficiary, min(load_seq) AS fs FROM beneficiaries GROUP BY 1),
dim_beneficiary AS (
  SELECT row_number() OVER (ORDER BY f.fs) AS SK_beneficiary, l.id_beneficiary,
    CASE WHEN {blank('l.first_name')} THEN 'Unknown' ELSE l.first_name END AS first_name,
    CASE WHEN {blank('l.last_name')} THEN 'Unknown' ELSE l.last_name END AS last_name,
    CASE WHEN {blank('l.email')} THEN 'Unknown' ELSE l.email END AS email,
    CASE WHEN {blank('l.phone')} THEN 'Unknown' ELSE l.phone END AS phone
  FROM ben_last l JOIN ben_first f USING (id_beneficiary)),
prov_last AS ({last_row('providers', 'id_provider')}),
prov_first AS (SELECT id_provider, min(load_seq) AS fs FROM providers GROUP BY 1),
dim_provider AS (
  SELECT row_number() OVER (ORDER BY f.fs) AS sk_provider, l.id_provider AS bk_provider,
    l.name AS name_provider, l.service_type, coalesce(l.email, 'unknown') AS email, l.phone, l.city
  FROM prov_last l JOIN prov_first f USING (id_provider)),
cat_kept AS (SELECT * FROM categories WHERE id_category IS NOT NULL AND category_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_category ORDER BY load_seq) = 1),
sub_kept AS (SELECT * FROM subcategories
  WHERE id_subcategory IS NOT NULL AND name IS NOT NULL AND id_category IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_subcategory, id_category ORDER BY load_seq) = 1),
sub_lastcat AS (SELECT id_category, name FROM sub_kept
  QUALIFY row_number() OVER (PARTITION BY id_category ORDER BY load_seq DESC) = 1),
dim_category AS (
  SELECT row_number() OVER (ORDER BY c.load_seq) AS category_id, c.id_category AS category_bkey,
    c.category_name, s.name AS subcategory_name
  FROM cat_kept c LEFT JOIN sub_lastcat s USING (id_category)),
svc_last AS ({last_row('services', 'id_service')}),
svc_first AS ({first_row('services', 'id_service')}),
dim_service AS (
  SELECT row_number() OVER (ORDER BY f.load_seq) AS service_key, l.id_service AS service_bkey,
    f.title, l.description
  FROM svc_last l JOIN svc_first f USING (id_service)),
ep_last AS ({last_row('event_plans', 'id_event')}),
ep_first AS (SELECT id_event, min(load_seq) AS fs FROM event_plans GROUP BY 1),
dim_event AS (
  SELECT row_number() OVER (ORDER BY f.fs) AS event_sk, l.id_event AS bk_event, l.title,
    {jts('l.event_date')} AS event_date, l.type
  FROM ep_last l JOIN ep_first f USING (id_event)),
res_first AS ({first_row('reservations', 'id_reservation')}),
dim_reservation AS (
  SELECT row_number() OVER (ORDER BY load_seq) AS reservation_sk, id_reservation AS bk_reservation, status
  FROM res_first WHERE status IS NOT NULL),
eval_last AS ({last_row('evaluations', 'id_evaluation')}),
eval_first AS (SELECT id_evaluation, min(load_seq) AS fs FROM evaluations GROUP BY 1),
dim_evaluation AS (
  SELECT row_number() OVER (ORDER BY f.fs) AS SK_evaluation, l.id_evaluation, l.comment
  FROM eval_last l JOIN eval_first f USING (id_evaluation)),
comp_first AS ({first_row('complaints', 'id_complaint')}),
dim_complaint AS (
  SELECT row_number() OVER (ORDER BY load_seq) AS id_complaint, id_complaint AS bk_complaint,
    coalesce(subject, 'unknown') AS subject, description, status
  FROM comp_first),
compet_first AS (SELECT * FROM competitors WHERE bk_competitor IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY bk_competitor ORDER BY load_seq) = 1),
dim_competitor AS (
  SELECT row_number() OVER (ORDER BY load_seq) AS sk_competitor, bk_competitor, brand_name,
    top_features, brand_description
  FROM compet_first),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS date, strftime(d, '%Y-%m') AS month,
    year(d) AS year, quarter(d) AS quarter, CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS semester,
    dayname(d) AS day
  FROM (SELECT CAST(range AS DATE) AS d
        FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2022-01-01' + INTERVAL 1826 DAY, INTERVAL 1 DAY))),
ev_by_res AS ({last_row('evaluations', 'id_reservation')}),
sub_last AS ({last_row('subcategories', 'id_subcategory')}),
comp_by_ben AS ({last_row('complaints', 'id_beneficiary')}),
visits_by_day AS (
  SELECT {jday('date')} AS day, visitors, reservations FROM site_visits
  QUALIFY row_number() OVER (PARTITION BY {jday('date')} ORDER BY load_seq DESC) = 1),
fact_rows AS (
  SELECT dr.reservation_sk, ds.service_key, de.event_sk, dp.sk_provider, dc.category_id,
    dev.SK_evaluation AS sk_evaluation, db.SK_beneficiary AS sk_beneficiary, dco.id_complaint,
    d1.date_id AS reservation_date_fk, d2.date_id AS date_event_fk,
    {pint0('e.budget')} AS budget, {pint0('s.price')} AS price, {pint0('ev.rating')} AS rating,
    {pint0('r.final_price')} AS final_price, {pint0('sv.visitors')} AS visitors,
    {pint0('sv.reservations')} AS reservations, {pint0('m.marketing_spend')} AS marketing_spend,
    {pint0('m.new_beneficiaries')} AS new_beneficiaries
  FROM reservations r
  JOIN dim_reservation dr ON dr.bk_reservation = r.id_reservation
  JOIN dim_service ds ON ds.service_bkey = r.id_service
  JOIN dim_event de ON de.bk_event = r.id_event
  JOIN ep_last e ON e.id_event = r.id_event
  JOIN svc_last s ON s.id_service = r.id_service
  JOIN dim_provider dp ON dp.bk_provider = s.id_provider
  LEFT JOIN sub_last sc ON sc.id_subcategory IS NOT DISTINCT FROM s.id_subcategory
  LEFT JOIN dim_category dc ON dc.category_bkey IS NOT DISTINCT FROM sc.id_category
  JOIN ev_by_res ev ON ev.id_reservation = r.id_reservation
  JOIN dim_evaluation dev ON dev.id_evaluation = ev.id_evaluation
  JOIN dim_beneficiary db ON db.id_beneficiary = e.id_beneficiary
  JOIN comp_by_ben c ON c.id_beneficiary = e.id_beneficiary
  JOIN dim_complaint dco ON dco.bk_complaint = c.id_complaint
  JOIN dim_date d1 ON d1.date = {jday('r.reservation_date')}
  JOIN dim_date d2 ON d2.date = {jday('e.event_date')}
  JOIN visits_by_day sv ON sv.day = {jday('e.event_date')}
  JOIN marketing_months m ON {jtrim('m.month')} = strftime({jday('r.reservation_date')}, '%Y-%m')),
fact AS (
  SELECT reservation_sk, service_key, event_sk, sk_provider, category_id, sk_evaluation, sk_beneficiary,
    id_complaint, reservation_date_fk, date_event_fk, max(budget) AS budget, max(price) AS price,
    max(rating) AS rating, max(final_price) AS final_price, max(visitors) AS visitors,
    max(reservations) AS reservations, max(marketing_spend) AS marketing_spend,
    max(new_beneficiaries) AS new_beneficiaries
  FROM fact_rows GROUP BY ALL),
fact_ds AS (
  SELECT *, make_date(reservation_date_fk // 10000, (reservation_date_fk // 100) % 100,
                      reservation_date_fk % 100) AS ds
  FROM fact WHERE reservation_date_fk IS NOT NULL)
"""


def select_from(cte: str) -> str:
    return WAREHOUSE_CTES + f"SELECT * FROM {cte}"


FACT_RESERVATIONS_SQL = select_from("fact")
DIM_SQL = {name: select_from(name) for name in (
    "dim_beneficiary", "dim_provider", "dim_category", "dim_service", "dim_event", "dim_reservation",
    "dim_evaluation", "dim_complaint", "dim_competitor", "dim_date")}
