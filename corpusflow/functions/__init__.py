"""Column helpers and the small per-row Python helpers used inside tasks.

Modules whose functions run inside Spark tasks are pickled by value, so
executors need no installed copy of this package.
"""

from __future__ import annotations

import importlib

_TASK_MODULES = ("corpusflow.functions.pyfacts", "corpusflow.functions.linediff",
                 "corpusflow.operators.facts", "corpusflow.sources.scan",
                 "corpusflow.functions.minhash", "corpusflow.functions.pynames",
                 "corpusflow.functions.pyapi")
_shipped = False


def ship_task_modules() -> None:
    global _shipped
    if _shipped:
        return
    from pyspark import cloudpickle
    for name in _TASK_MODULES:
        try:
            module = importlib.import_module(name)
        except ImportError:
            continue
        cloudpickle.register_pickle_by_value(module)
    _shipped = True
