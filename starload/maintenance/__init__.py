"""Jobs that repair, publish and export the gold tables."""

from starload.maintenance.closing import fact_period_close
from starload.maintenance.compaction import fact_compaction
from starload.maintenance.extracts import star_flat_export, star_sample
from starload.maintenance.recovery import fact_key_recovery
from starload.maintenance.releases import gold_atomic_publish
from starload.maintenance.repair import (
    dim_model_add_attribute,
    fact_duplicate_cleanup,
    gold_key_repair,
)
from starload.maintenance.withdrawal import batch_withdrawal

__all__ = [
    "batch_withdrawal",
    "dim_model_add_attribute",
    "fact_compaction",
    "fact_duplicate_cleanup",
    "fact_key_recovery",
    "fact_period_close",
    "gold_atomic_publish",
    "gold_key_repair",
    "star_flat_export",
    "star_sample",
]
