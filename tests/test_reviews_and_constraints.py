"""Review and season jobs, and constraint checks, on rows made for the test."""

import datetime

from pyspark.sql import functions as F

from bookwise.plans import dimensions as dims
from bookwise.plans import quality, reviews
from bookwise.plans.warehouse import FACT_KEYS, Warehouse


def test_violations_of_each_kind_are_counted(spark):
    tables = {}
    for name, (sk, bk) in quality.DIM_KEYS.items():
        columns = [sk] if sk == bk else [sk, bk]
        tables[name] = spark.createDataFrame([(k,) * len(columns) for k in (1, 2, 3)], ", ".join(f"{c} bigint" for c in columns))
    tables["dim_event"] = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (None, 4)], "event_sk bigint, bk_event bigint")
    rows = [[1] * 10, [2] * 10, [9] + [1] * 9, [1] * 4 + [None] + [1] * 5, [1] * 9 + [20990101]]
    fact = spark.createDataFrame(rows, ", ".join(f"{k} bigint" for k in FACT_KEYS))
    found = {(r.table_name, r.column_name, r.kind): r.violations for r in quality.check_constraints(tables, fact).collect()}
    assert {k: n for k, n in found.items() if n} == {
        ("dim_event", "event_sk", "not_null"): 1, ("dim_event", "bk_event", "unique"): 3, ("fact_reservations", "category_id", "not_null"): 1,
        ("fact_reservations", "reservation_sk", "foreign_key"): 1, ("fact_reservations", "date_event_fk", "foreign_key"): 1}
    assert len(found) == 2 * 19 + 2 * len(FACT_KEYS)


def test_review_rows_are_cleaned(spark):
    rows = [("1", "ann", '"Great"', " ", 1), ("1", "ann", "Later", "text", 2), ("2", None, None, "fine", 3), (None, "x", "x", "x", 4)]
    sheet = spark.createDataFrame(rows, "bk_reviews string, username string, title string, description string, load_seq long")
    found = {r.bk_reviews: (r.username, r.title, r.description) for r in dims.review_rows(sheet).collect()}
    assert found == {"1": ("ann", "Great", "Unknown"), "2": (None, "Unknown", "fine")}


def test_missing_titles_take_the_most_frequent(spark):
    titles = ["Good", "Bad", "Bad", "Good", None, ""]
    sheet = spark.createDataFrame([(str(k), t, k) for k, t in enumerate(titles)], "bk_reviews string, title string, load_seq long")
    found = {r.bk_reviews: (r.title, r.imputed) for r in reviews.review_title_mode(sheet).collect()}
    assert found == {str(k): (t if t is not None else "Bad", t is None) for k, t in enumerate(titles)}


def test_chained_regressions_recover_a_planted_line(spark):
    rows = spark.range(60).select("id", F.col("id").cast("double").alias("x"), (3.0 * F.col("id") + 7).alias("truth"))
    rows = rows.withColumn("y", F.when(F.col("id") % 7 != 0, F.col("truth"))).withColumn("x", F.when(F.col("id") != 10, F.col("x")))
    found = reviews.chained_imputation(rows.drop("truth"), "id", ["x", "y"], rounds=30, tol=1e-9).join(rows.select("id", "truth"), "id").collect()
    assert all(abs(r.y - r.truth) < 0.5 for r in found) and sum(r._m_y for r in found) == 9
    assert abs(next(r.x for r in found if r.id == 10) - 10) < 0.5


def test_a_day_has_the_season_that_arrived_last(spark):
    rows = [(1, 5, "2024-03-01", "Winter", 9), (2, 6, "2024-03-01", "Spring", 3), (3, 7, "2024-03-02", "Spring", 1)]
    season = spark.createDataFrame(rows, "sk_saison long, idSaison long, event_date string, saison string, load_seq long")
    found = {r._e_day: r.sk_saison for r in reviews.season_of_day(season).collect()}
    assert found == {datetime.date(2024, 3, 1): 1, datetime.date(2024, 3, 2): 3}
    parsed = dims.season_rows(season.drop("sk_saison").withColumn("weather_description", F.lit(None).cast("string"))).collect()
    assert {r.idSaison: r.event_date.date() for r in parsed}[5] == datetime.date(2024, 3, 1)


def test_bookings_of_the_seasonal_fact_move_once_for_each_side(spark, data_root):
    wh = Warehouse(spark, f"{data_root}/sf0.001")
    season = spark.createDataFrame([(1, "2024-03-01", 1)], "sk_saison long, event_date string, load_seq long")
    plan = reviews.build_fact_seasonal(wh.src, wh.dimensions(), season)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    start = lambda line: len(line) - len(line.lstrip(" :+-"))
    scan = next(k for k, line in enumerate(plan) if "Relation" in line and "final_price#" in line and "id_service#" in line)
    above, depth = 0, start(plan[scan])
    for line in reversed(plan[:scan]):
        if start(line) < depth:
            above, depth = above + ("Join" in line), start(line)
    assert above == 4  # services, events, evaluations and the reservation's own key
