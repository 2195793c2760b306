"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import (
    analysing,
    auditing,
    converting,
    exporting,
    reading,
    storing,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every plan module function whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: member
        for module in (
            reading,
            storing,
            converting,
            exporting,
            auditing,
            analysing,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
