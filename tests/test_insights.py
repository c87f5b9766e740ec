"""Reports on bookings against their reference SQL, odd rows included."""

import pytest

from compare import assert_same, data_dir, duck

from bookwise.plans import insights, insights_sql

NAMES = ["beneficiary_profile", "cancellation_rate_by_provider", "marketing_return_by_month", "revenue_by_category_month",
         "seasonal_demand", "subcategories_booked_together"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_same_as_sql(spark, name, scale):
    src = data_dir(scale)
    assert_same(getattr(insights, f"run_{name}")(spark, src), duck(src, getattr(insights_sql, f"{name.upper()}_SQL")))
