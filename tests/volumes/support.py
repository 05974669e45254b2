"""Test helpers for measuring the input row counts of steps that shuffle."""

from types import ModuleType

import pytest
from pyspark.sql import DataFrame, SparkSession


def spy_on_input_row_counts(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType, func_name: str
) -> list[list]:
    """Patch a function and return a list that records each call's positional DataFrame row counts."""
    original_func = getattr(module, func_name)
    row_counts = []

    def spy(*args, **kwargs):
        row_counts.append([arg.count() for arg in args if isinstance(arg, DataFrame)])
        return original_func(*args, **kwargs)

    monkeypatch.setattr(module, func_name, spy)
    return row_counts


def spy_on_first_arguments(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType, func_name: str
) -> list:
    """Patch a function and return a list that records each call's first argument."""
    original_func = getattr(module, func_name)
    first_args = []

    def spy(first_arg, *args, **kwargs):
        first_args.append(first_arg)
        return original_func(first_arg, *args, **kwargs)

    monkeypatch.setattr(module, func_name, spy)
    return first_args


def create_session_with_settings(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a separate Spark session with the given config overrides."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
