"""Sending the library's per-group Python code to executors with the task."""

from __future__ import annotations

import sys
from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(*modules: ModuleType) -> None:
    """Pickle functions of these modules by value, so workers need not import them."""
    for m in modules:
        cloudpickle.register_pickle_by_value(m)


ship_by_value(sys.modules[__name__])
