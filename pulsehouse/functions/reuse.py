"""Memoization of large column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext

Parameters = ParamSpec("Parameters")
Built = TypeVar("Built")


def built_once(build: Callable[Parameters, Built]) -> Callable[Parameters, Built]:
    """Memoize a function that builds column expressions from hashable arguments.

    Every expression node takes several JVM calls to build, which adds up to seconds for deeply nested
    expressions and would be repeated in each micro-batch. Columns are immutable and not bound to a DataFrame,
    so they can be shared for the lifetime of their SparkContext.
    """

    @lru_cache(maxsize=64)
    def cached_build(_: SparkContext, *args, **kwargs) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Parameters.args, **kwargs: Parameters.kwargs) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
