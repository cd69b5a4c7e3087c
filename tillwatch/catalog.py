"""Query catalog. Each query takes a SparkSession and a snapshot directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.audit import queries as audit
from tillwatch.plans.casework import queries as casework
from tillwatch.plans.learning import queries as learning
from tillwatch.plans.ledger import queries as ledger
from tillwatch.plans.messaging import queries as messaging
from tillwatch.plans.monitoring import queries as monitoring
from tillwatch.plans.risk import queries as risk
from tillwatch.plans.serving import queries as serving
from tillwatch.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    streaming,
    risk,
    ledger,
    messaging,
    serving,
    audit,
    casework,
    monitoring,
    learning,
)

# Every public function defined in a ``queries`` module, keyed by function name.
QUERIES: dict[str, Query] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def describe_query(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
