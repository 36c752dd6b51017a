"""Registry of all queries, keyed by name."""

import inspect

from company_sync.queries import (
    audits,
    backlog,
    drills,
    ledger,
    models,
    orders,
    runs,
    stock,
    streams,
    traceability,
    transfer,
    validation,
)

MODULES = (
    audits,
    backlog,
    drills,
    ledger,
    models,
    orders,
    runs,
    stock,
    streams,
    traceability,
    transfer,
    validation,
)

QUERIES = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
