"""Serialization of task code for executors that don't have this package installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors can run its functions without importing it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
