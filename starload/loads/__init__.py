"""Jobs that load the silver layer, the dimensions and the fact table."""

from starload.loads.adoption import warehouse_adoption
from starload.loads.backfill import late_member_backfill
from starload.loads.dimensions import (
    dense_key_allocation,
    dim_branch_first_load,
    dim_branch_upsert,
    dim_date_first_load,
    dim_date_upsert,
    dim_dealer_first_load,
    dim_dealer_upsert,
    dim_model_first_load,
    dim_model_upsert,
    dimension_merge_changes,
    member_classification,
)
from starload.loads.facts import (
    fact_first_load,
    fact_merge_changes,
    fact_partition_upsert,
    fact_upsert,
)
from starload.loads.history import dealer_name_history
from starload.loads.orders import shared_dimension_load
from starload.loads.runs import (
    csv_to_gold_load,
    orders_star_load,
    warehouse_calendar_load,
    warehouse_first_load,
    warehouse_incremental_load,
    warehouse_restart,
)
from starload.loads.silver import (
    silver_incremental_append,
    silver_refresh,
    units_cast_to_text,
)
from starload.loads.tasks import warehouse_task_run

__all__ = [
    "csv_to_gold_load",
    "dealer_name_history",
    "dense_key_allocation",
    "dim_branch_first_load",
    "dim_branch_upsert",
    "dim_date_first_load",
    "dim_date_upsert",
    "dim_dealer_first_load",
    "dim_dealer_upsert",
    "dim_model_first_load",
    "dim_model_upsert",
    "dimension_merge_changes",
    "fact_first_load",
    "fact_merge_changes",
    "fact_partition_upsert",
    "fact_upsert",
    "late_member_backfill",
    "member_classification",
    "orders_star_load",
    "shared_dimension_load",
    "silver_incremental_append",
    "silver_refresh",
    "units_cast_to_text",
    "warehouse_adoption",
    "warehouse_calendar_load",
    "warehouse_first_load",
    "warehouse_incremental_load",
    "warehouse_restart",
    "warehouse_task_run",
]
