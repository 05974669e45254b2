"""Jobs that compute approximate results from data sketches."""

from starload.sketches.prefilter import approx_merge_prefilter
from starload.sketches.summaries import (
    approx_active_branches,
    approx_heavy_keys,
    approx_price_quantiles,
)

__all__ = [
    "approx_active_branches",
    "approx_heavy_keys",
    "approx_merge_prefilter",
    "approx_price_quantiles",
]
