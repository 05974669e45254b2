"""Streaming jobs.

Each job has two entry points: a function that takes a stream and returns a writer that can be
started with any trigger, and a `stream_*` wrapper that replays a stored table through it.
"""

from starload.streaming.corrections import stream_sale_corrections
from starload.streaming.gold import stream_dimension_upsert, stream_star_load
from starload.streaming.monitors import (
    stream_category_windows,
    stream_units_report,
    stream_unknown_members,
)
from starload.streaming.returns import stream_return_matching
from starload.streaming.sessions import stream_upload_sessions

__all__ = [
    "stream_category_windows",
    "stream_dimension_upsert",
    "stream_return_matching",
    "stream_sale_corrections",
    "stream_star_load",
    "stream_units_report",
    "stream_unknown_members",
    "stream_upload_sessions",
]
