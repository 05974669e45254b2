"""Closed periods, whose facts are archived and whose late-arriving rows are quarantined."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.dimension import Dimension
from starload.operators.increments import find_new_rows
from starload.operators.joins import lookup
from starload.plans.star import Star, StarTables
from starload.runtime import materialize
from starload.sources.store import TableStore

CLOSED_KEYS = "closed_keys"
LATE_ARRIVALS = "set_aside"

_CLOSURE = "closure"


def archive_table(star: Star) -> str:
    """Return the name of the append-only table that holds facts from closed periods."""
    return f"{star.fact_table}_archive"


def record_closure(
    gold: TableStore,
    tables: StarTables,
    dimension: Dimension,
    attribute: str,
    cutoff: date,
) -> DataFrame:
    """Permanently close members whose date `attribute` is before `cutoff`; return their keys."""
    if cutoff.isoformat() < gold.marks.get(_CLOSURE, {}).get("before", ""):
        raise ValueError(
            f"the time before {gold.marks[_CLOSURE]['before']} cannot be opened again"
        )
    with gold.publishing():
        closure = {
            "dimension": dimension.name,
            "attribute": attribute,
            "before": str(cutoff),
        }
        gold.marks[_CLOSURE] = closure
        gold.write(CLOSED_KEYS, _closed_keys(gold, tables))
        return gold.read(CLOSED_KEYS)


def quarantine_closed_period_rows(
    gold: TableStore, tables: StarTables, silver: DataFrame
) -> DataFrame:
    """Quarantine the rows of `silver` that fall in a closed period and return the remaining rows.

    Duplicates within `silver` are preserved, but rows quarantined by an earlier load are skipped.
    """
    if _CLOSURE not in gold.marks:
        return silver
    star = tables.star
    closed_keys_df = materialize(_closed_keys(gold, tables))
    dimension = star.dimension(gold.marks[_CLOSURE]["dimension"])
    keyed_df = tables.with_keys(silver, dimension)
    late_df = lookup(keyed_df, closed_keys_df, [dimension.key], "semi").select(
        *star.flat_columns, *star.recency
    )
    if LATE_ARRIVALS in gold:
        late_df = find_new_rows(
            materialize(late_df), gold.read(LATE_ARRIVALS), F.col(dimension.business_id)
        )
    gold.append(LATE_ARRIVALS, tables.with_keys(materialize(late_df)))
    return lookup(keyed_df, closed_keys_df, [dimension.key], "anti").drop(dimension.key)


def _closed_keys(gold: TableStore, tables: StarTables) -> DataFrame:
    """Return all closed keys. A key stays closed even if its date is later corrected."""
    closure = gold.marks[_CLOSURE]
    dimension = tables.star.dimension(closure["dimension"])
    is_before_cutoff = F.col(closure["attribute"]) < date.fromisoformat(
        closure["before"]
    )
    keys_df = tables.members(dimension).filter(is_before_cutoff).select(dimension.key)
    return keys_df.union(gold.read_like(CLOSED_KEYS, keys_df)).distinct()
