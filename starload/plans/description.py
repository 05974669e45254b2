"""Parse JSON star schema definitions, so that new schemas can be loaded without writing code."""

import json

from starload.operators.dimension import Dimension, Feed
from starload.operators.silver import Cast, Prefix, Ratio
from starload.plans.star import Star

_DERIVATIONS = {"prefix": Prefix, "ratio": Ratio, "cast": Cast}


def star_from_json(json_text: str) -> Star:
    """Parse a `Star` from a JSON object whose keys match the `Star` field names.

    Derivations and the partitioning also take a `kind`. The partitioning names its `dimension`.
    """
    fields = json.loads(json_text, object_hook=_lists_to_tuples)
    dimensions = tuple(
        _parse_dimension(**entry) for entry in fields.pop("dimensions", ())
    )
    derivations = tuple(
        _build_by_kind(_DERIVATIONS, **entry) for entry in fields.pop("derivations", ())
    )
    layout = fields.pop("partitioning", None)
    return Star(dimensions=dimensions, derivations=derivations, **fields).with_layout(
        layout
    )


def _parse_dimension(feed: dict | None = None, **fields: object) -> Dimension:
    return Dimension(feed=feed and Feed(**feed), **fields)


def _lists_to_tuples(members: dict) -> dict:
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in members.items()
    }


def _build_by_kind(
    registry: dict[str, type], kind: str | None = None, **fields: object
) -> object:
    if kind not in registry:
        raise ValueError(f"kind must be one of {', '.join(registry)}, not {kind!r}")
    return registry[kind](**fields)
