"""Jobs that ingest incremental sales CSV files into the landing layer."""

from starload.ingest.gate import csv_strict_gate
from starload.ingest.landing import (
    csv_header_drift_landing,
    csv_landing,
    csv_quarantine,
)

__all__ = [
    "csv_header_drift_landing",
    "csv_landing",
    "csv_quarantine",
    "csv_strict_gate",
]
