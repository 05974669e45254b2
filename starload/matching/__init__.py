"""Entity resolution and clustering jobs for dealers and branches."""

from starload.matching.duplicates import (
    dealer_identity_clusters,
    near_duplicate_dealers,
)
from starload.matching.golden_record import dealer_golden_record
from starload.matching.networks import dealer_networks

__all__ = [
    "dealer_golden_record",
    "dealer_identity_clusters",
    "dealer_networks",
    "near_duplicate_dealers",
]
