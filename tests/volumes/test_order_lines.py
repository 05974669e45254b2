"""Tests that order lines are shuffled before name columns are added."""

from starload.plans import order_lines
from tests.odd_tables import write_edge_case_tables


def test_order_lines_are_shuffled_without_customer_name(huge, tmp_path, monkeypatch):
    def lookup_spy(df, *args, **kwargs):
        input_columns.update(df.columns)
        return original_lookup(df, *args, **kwargs)

    original_lookup = order_lines.lookup
    input_columns = set()
    monkeypatch.setattr(order_lines, "lookup", lookup_spy)
    assert (
        "customer_name"
        in order_lines.read_order_lines(huge, write_edge_case_tables(tmp_path)).columns
    )
    assert "revenue" in input_columns and "customer_name" not in input_columns
