"""Jobs that fit models to the sales data: prices, demand, and dealer and branch behaviour."""

from starload.models.dealers import (
    dealer_model_recommendations,
    dealer_peers,
    dealer_segments,
)
from starload.models.demand import category_demand_forecast
from starload.models.dormancy import branch_dormancy_risk
from starload.models.prices import (
    dealer_price_effects,
    model_price_trend,
    unit_price_model,
)

__all__ = [
    "branch_dormancy_risk",
    "category_demand_forecast",
    "dealer_model_recommendations",
    "dealer_peers",
    "dealer_price_effects",
    "dealer_segments",
    "model_price_trend",
    "unit_price_model",
]
