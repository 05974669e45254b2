"""Load star schemas with Spark, from landing through silver to dimension and fact tables."""

from starload.operators.dimension import Dimension, Feed
from starload.operators.merge import upsert
from starload.operators.silver import Cast, Prefix, Ratio
from starload.plans.constellation import Constellation, Fact, Role
from starload.plans.star import KeyRanges, Months, Star, StarTables
from starload.plans.warehouse import Warehouse
from starload.session import build_session
from starload.sources.store import CompetingLoadError, TableStore

__all__ = [
    "Cast",
    "CompetingLoadError",
    "Constellation",
    "Dimension",
    "Fact",
    "Feed",
    "KeyRanges",
    "Months",
    "Prefix",
    "Ratio",
    "Role",
    "Star",
    "StarTables",
    "TableStore",
    "Warehouse",
    "build_session",
    "upsert",
]
