import math

from compare import data_dir

from bookwise.operators import metrics
from bookwise.plans.warehouse import FACT_COLUMNS, Warehouse
from bookwise.sources import schemas


def test_metric_fixture(spark):
    df = spark.createDataFrame([(10.0, 5.0), (0.0, 5.0), (10.0, 10.0)], "y double, yhat double")
    r = df.agg(metrics.mape_nonzero(), metrics.wape_accuracy(), *metrics.volume_scores(), metrics.mae(),
               metrics.rmse(), metrics.r2()).first()
    assert math.isclose(r.mape, 25.0) and math.isclose(r.accuracy, 50.0)
    assert math.isclose(r.volume_accuracy, 100.0) and math.isclose(r.volume_mape, 0.0)
    assert math.isclose(r.mae, 10 / 3) and math.isclose(r.rmse, math.sqrt(50 / 3))


def test_zero_actuals(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0)], "y double, yhat double")
    r = df.agg(metrics.mape_nonzero(), metrics.wape_accuracy(), *metrics.volume_scores(), metrics.r2()).first()
    assert (r.mape, r.accuracy, r.volume_accuracy, r.volume_mape, r.r2) == (0.0, 100.0, 100.0, 0.0, 1.0)
    assert metrics.trend_vs_last_month(0.0, 5.0) == 0.0 and metrics.trend_vs_last_month(10.0, 12.0) == 20.0


def test_fact_plan_has_no_cartesian_product_or_python(spark):
    fact = Warehouse(spark, data_dir("sf0.001")).fact()
    plan = fact._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert tuple(fact.columns) == FACT_COLUMNS


def test_create_warehouse(spark, tmp_path):
    root = str(tmp_path / "wh")
    created = schemas.create_warehouse(spark, root)
    assert "fact_reservations" in created and "staging/reservations" in created
    assert schemas.create_warehouse(spark, root) == []
    assert spark.read.parquet(f"{root}/fact_reservations").columns == list(FACT_COLUMNS)


def test_scans_read_only_needed_columns(spark):
    import re

    from bookwise.plans import profiles
    plan = profiles.run_status_value_counts(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", plan) == ["struct<status:string>"]
    fact_plan = Warehouse(spark, data_dir("sf0.001")).fact()._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", fact_plan)
    assert schemas and all("comment" not in s and "description" not in s for s in schemas)
