"""Demand analyses, cancellation marts, quality reports and profiles against
their reference SQL, including the table copy with nulls and repeated keys."""

import pytest

from compare import assert_same, data_dir, duck

from bookwise.plans import (analysis_sql, cancellation, demand_analysis, imputation, profiles, quality,
                            warehouse)
from bookwise.plans.warehouse import Warehouse

CASES = {
    "demand_series_audit": demand_analysis.run_demand_series_audit,
    "missing_demand_dates": demand_analysis.run_missing_demand_dates,
    "describe_daily_demand": demand_analysis.run_describe_daily_demand,
    "demand_weekday_profile": demand_analysis.run_demand_weekday_profile,
    "demand_holdout_split": demand_analysis.run_demand_holdout_split,
    "eligible_category_series": demand_analysis.run_eligible_category_series,
    "cancellation_events": cancellation.run_cancellation_events,
    "cancellation_features": cancellation.run_cancellation_features,
    "cancellation_rate_by_category": cancellation.run_cancellation_rate_by_category,
    "cancellation_rate_summary": cancellation.run_cancellation_rate_summary,
    "cancellation_buckets": cancellation.run_cancellation_buckets,
    "cancellation_rate_histogram": cancellation.run_cancellation_rate_histogram,
    "status_value_counts": profiles.run_status_value_counts,
    "provider_performance": profiles.run_provider_performance,
    "event_type_profile": profiles.run_event_type_profile,
    "encode_event_types": profiles.run_encode_event_types,
    "missing_value_report": quality.run_missing_value_report,
    "quality_report": quality.run_quality_report,
    "standardize_competitor_features": imputation.run_standardize_competitor_features,
    "cancellation_correlation_matrix": cancellation.run_cancellation_correlation_matrix,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, name):
    src = data_dir("sf0.001")
    assert_same(CASES[name](spark, src), duck(src, getattr(analysis_sql, name.upper() + "_SQL")))


@pytest.mark.parametrize("name", ["cancellation_buckets", "provider_performance", "quality_report",
                                  "status_value_counts", "event_type_profile"])
def test_odd_rows(spark, name):
    src = data_dir("odd")
    assert_same(CASES[name](spark, src), duck(src, getattr(analysis_sql, name.upper() + "_SQL")))


def test_full_features_and_correlations(spark):
    from bookwise.plans import demand
    src = data_dir("sf0.001")
    assert_same(demand.run_demand_features_full(spark, src), duck(src, analysis_sql.DEMAND_FEATURES_FULL_SQL))
    assert_same(demand_analysis.run_demand_correlations(spark, src), duck(src, analysis_sql.DEMAND_CORRELATIONS_SQL))


def test_fact_keys_v2(spark):
    src = data_dir("sf0.001")
    wh = Warehouse(spark, src)
    rows = warehouse.fact_keys_v2(wh.src, {"reservation": wh.dim_reservation(), "event": wh.dim_event(),
                                           "service": wh.dim_service()})
    assert_same(rows, duck(src, analysis_sql.LOAD_FACT_KEYS_V2_SQL))
