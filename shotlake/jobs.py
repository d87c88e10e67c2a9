"""Job registry, keyed by name. A job is a public function in a job module that takes ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shotlake.plans import (
    audits,
    build,
    court,
    efficiency,
    ingest,
    learning,
    maintenance,
    page,
    previews,
    publish,
    trends,
)
from shotlake.streaming import corrections, feeds, searches, shots

BATCH_MODULES = (
    ingest,
    build,
    maintenance,
    publish,
    page,
    audits,
    trends,
    efficiency,
    court,
    previews,
    learning,
)
STREAMING_MODULES = (shots, corrections, feeds, searches)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*BATCH_MODULES, *STREAMING_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
