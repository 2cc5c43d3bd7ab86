"""Reuse of large column expressions within one Spark application.

Building a wide expression tree costs one JVM round trip per node. Expressions
that do not depend on arguments are built once per SparkContext and reused by
every query; a new SparkContext gets fresh ones.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext

_CACHE: dict[tuple, object] = {}


def per_context(fn):
    """Cache ``fn()``'s result for the active SparkContext."""

    @functools.wraps(fn)
    def wrapper(*args):
        sc = SparkContext._active_spark_context
        key = (fn.__module__, fn.__qualname__, id(sc), sc.applicationId if sc else None, args)
        if key not in _CACHE:
            _CACHE[key] = fn(*args)
        return _CACHE[key]

    return wrapper
