"""The warehouse and demand marts against their reference SQL, run by DuckDB
over the same Parquet tables."""

import pytest

from compare import assert_same, data_dir, duck

from bookwise.plans import demand, demand_sql, warehouse, warehouse_sql
from bookwise.plans.warehouse import Warehouse

CASES = [
    ("daily_demand", demand.run_daily_demand, demand_sql.DAILY_DEMAND_SQL),
    ("daily_demand_by_category", demand.run_daily_demand_by_category, demand_sql.DAILY_DEMAND_BY_CATEGORY_SQL),
    ("daily_demand_by_category_id", demand.run_daily_demand_by_category_id,
     demand_sql.DAILY_DEMAND_BY_CATEGORY_ID_SQL),
    ("daily_demand_filled", demand.run_daily_demand_filled, demand_sql.DAILY_DEMAND_FILLED_SQL),
    ("demand_features_compact", demand.run_demand_features_compact, demand_sql.DEMAND_FEATURES_COMPACT_SQL),
    ("category_demand_features", demand.run_category_demand_features, demand_sql.CATEGORY_DEMAND_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_demand_marts_match_sql(spark, name, job, sql):
    src = data_dir("sf0.001")
    assert_same(job(spark, src), duck(src, sql))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_fact_and_dimensions_match_sql(spark, sf):
    src = data_dir(sf)
    wh = Warehouse(spark, src)
    assert_same(wh.fact(), duck(src, warehouse_sql.FACT_RESERVATIONS_SQL))
    for name in ("dim_beneficiary", "dim_provider", "dim_category", "dim_service", "dim_event",
                 "dim_reservation", "dim_evaluation", "dim_complaint", "dim_competitor"):
        assert_same(getattr(wh, name)(), duck(src, warehouse_sql.DIM_SQL[name]))


def test_persisted_load_is_idempotent(spark):
    src = data_dir("sf0.001")
    first = sorted(tuple(r) for r in warehouse.run_load_dim_beneficiary(spark, src).collect())
    second = sorted(tuple(r) for r in warehouse.run_load_dim_beneficiary(spark, src).collect())
    assert first == second
    assert [r[0] for r in first] == list(range(1, len(first) + 1))


def test_fact_never_fans_out(spark):
    src = data_dir("sf0.001")
    fact = Warehouse(spark, src).fact()
    assert fact.count() == fact.select(*warehouse.FACT_KEYS).distinct().count()
