"""Held-out accuracy of the model-based imputers on the services and events sheets."""

from pyspark.sql import functions as F

from compare import data_dir

from bookwise.plans import imputation as im
from bookwise.sources.tables import Sources


def _split(df, key, seed):
    held = df.where(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(5)) == 0)
    return df.join(held.select(key), key, "left_anti"), held


def test_title_classifier_held_out_accuracy(spark):
    rows = im.service_inputs(Sources(spark, data_dir("sf0.1")).services)
    titled = rows.where(F.col("title").isNotNull() & F.col("description").isNotNull())
    train, held = _split(titled, "id_service", 7)
    model = im.fit_title_classifier(train)
    pred = im.predict_titles(model, held)
    acc = pred.select(F.avg((F.col("_pred_title") == F.col("title")).cast("double"))).first()[0]
    assert acc >= 0.9
    labels = set(model.stages[0].labels)
    assert {r[0] for r in pred.select("_pred_title").distinct().collect()} <= labels


def test_price_forest_beats_median_and_stays_in_range(spark):
    rows = im.service_inputs(Sources(spark, data_dir("sf0.01")).services)
    priced = rows.where(F.col("price").isNotNull())
    train, held = _split(priced, "id_service", 11)
    med = train.agg(F.percentile("price", 0.5)).first()[0]
    pred = im.predict_prices(im.fit_price_forest(train), held)
    mae = pred.select(F.avg(F.abs(F.col("prediction") - F.col("price")))).first()[0]
    base = held.select(F.avg(F.abs(F.lit(med) - F.col("price")))).first()[0]
    assert mae < base
    lo, hi = train.agg(F.min("price"), F.max("price")).first()
    plo, phi = pred.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo - 1e-6 <= plo and phi <= hi + 1e-6


def test_budget_forest_beats_mean(spark):
    ev = im.event_inputs(Sources(spark, data_dir("sf0.01")).event_plans)
    mask = F.pmod(F.xxhash64(F.lit(13), "id_event"), F.lit(5)) == 0
    masked = ev.withColumn("truth", F.col("budget")).withColumn(
        "budget", F.when(mask, F.lit(None)).otherwise(F.col("budget")))
    imp = im.iterative_forest(masked.drop("truth"), "id_event", ["budget", "type_code", "month"], rounded=("budget",))
    j = imp.join(masked.select("id_event", "truth", mask.alias("m")), "id_event") \
        .where(F.col("m") & F.col("truth").isNotNull())
    mean = masked.where(~mask).agg(F.avg("budget")).first()[0]
    mae = j.select(F.avg(F.abs(F.col("budget") - F.col("truth")))).first()[0]
    base = j.select(F.avg(F.abs(F.lit(mean) - F.col("truth")))).first()[0]
    assert mae < base
    observed = ev.where(F.col("budget").isNotNull())
    kept = imp.join(observed.select("id_event", F.col("budget").alias("b0")), "id_event") \
        .where(~F.col("_m_budget"))
    assert kept.where(F.col("budget") != F.col("b0")).count() == 0


def test_forest_keeps_many_event_types_apart(spark):
    code = F.col("id") % 100
    budget = F.pmod(F.xxhash64(code), F.lit(1000)).cast("double")  # each type has its own budget, unrelated to its neighbours'
    rows = spark.range(800).select("id", code.cast("double").alias("type_code"), budget.alias("truth"))
    rows = rows.withColumn("budget", F.when(F.col("id") >= 100, F.col("truth")))
    imp = im.iterative_forest(rows.drop("truth"), "id", ["budget", "type_code"], trees=5, max_rounds=1)
    error = imp.join(rows.select("id", "truth"), "id").where("_m_budget").select(F.avg(F.abs(F.col("budget") - F.col("truth")))).first()[0]
    assert error < 5
