"""Registry of named queries, keyed by function name."""

import inspect

from pulsemart.queries import (
    audience,
    live,
    logs,
    mart,
    messaging,
    monitoring,
    reports,
    retention,
)

QUERIES = {
    name: function
    for module in (
        audience,
        live,
        logs,
        mart,
        messaging,
        monitoring,
        reports,
        retention,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
