"""Registry of the predefined queries, keyed by name."""

import inspect

from celltally.queries import (
    customers,
    estimates,
    explore,
    lines,
    loading,
    network,
    streams,
    upkeep,
)

MODULES = (lines, loading, upkeep, network, customers, explore, streams, estimates)

QUERIES = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
