"""Reports on the landing data and the star schema."""

from starload.reports.branches import branch_cohort_retention, branch_revenue_pareto
from starload.reports.car_models import model_affinity, unit_price_outliers
from starload.reports.categories import (
    category_market_share,
    category_price_index,
    star_revenue_cube,
)
from starload.reports.dealers import (
    dealer_monthly_growth,
    dealer_rolling_revenue,
    top_models_per_dealer,
)
from starload.reports.units import (
    branch_quarter_pivot,
    units_by_year_branch,
    units_report_maintenance,
)

__all__ = [
    "branch_cohort_retention",
    "branch_quarter_pivot",
    "branch_revenue_pareto",
    "category_market_share",
    "category_price_index",
    "dealer_monthly_growth",
    "dealer_rolling_revenue",
    "model_affinity",
    "star_revenue_cube",
    "top_models_per_dealer",
    "unit_price_outliers",
    "units_by_year_branch",
    "units_report_maintenance",
]
