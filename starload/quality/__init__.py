"""Data quality jobs for the landing data and the gold tables."""

from starload.quality.batches import batch_control_totals
from starload.quality.calendar import calendar_feed_audit
from starload.quality.conflicts import (
    date_id_consistency,
    fact_grain_conflicts,
    member_id_variants,
    member_name_conflicts,
)
from starload.quality.gold import (
    gold_integrity_audit,
    landing_gold_reconciliation,
    star_lookup_fanout,
)
from starload.quality.landing import (
    landing_profile,
    landing_validation,
    late_arrival_report,
)

__all__ = [
    "batch_control_totals",
    "calendar_feed_audit",
    "date_id_consistency",
    "fact_grain_conflicts",
    "gold_integrity_audit",
    "landing_gold_reconciliation",
    "landing_profile",
    "landing_validation",
    "late_arrival_report",
    "member_id_variants",
    "member_name_conflicts",
    "star_lookup_fanout",
]
