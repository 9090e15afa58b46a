"""Make Python helpers available on executors that do not have this package installed."""

from __future__ import annotations

import sys
import types

_shipped: set[str] = set()


def ship_by_value(module: types.ModuleType | str) -> None:
    """Pickle a module's functions by value when Spark sends them to Python workers.

    Only modules whose functions run inside tasks (Arrow batch helpers) are
    shipped this way; they import nothing from this package at module level.
    """
    name = module if isinstance(module, str) else module.__name__
    if name in _shipped:
        return
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[name])
    _shipped.add(name)
