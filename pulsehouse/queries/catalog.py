"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pulsehouse.queries import (
    activity,
    facts,
    mood,
    quality,
    questionnaire,
    sleep,
    streams,
    study,
    surroundings,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        facts,
        warehouse,
        questionnaire,
        streams,
        quality,
        sleep,
        activity,
        mood,
        study,
        surroundings,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
