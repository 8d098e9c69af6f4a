"""Registry of predefined queries by name. Each takes a SparkSession and an input or warehouse directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.behaviour import queries as behaviour
from footfall.dashboard import queries as dashboard
from footfall.layers import queries as layers
from footfall.monitoring import queries as monitoring
from footfall.plans import queries as plans
from footfall.quality import queries as quality
from footfall.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (layers, quality, dashboard, behaviour, monitoring, plans, streaming)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
