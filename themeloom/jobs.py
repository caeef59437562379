"""Registry of batch and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from themeloom.plans import (
    catalog,
    constituents,
    event_log,
    factors,
    feed,
    heat,
    index,
    membership,
    models,
    network,
    performance,
    portfolios,
    refresh,
    returns,
    signals,
    snapshots,
)
from themeloom.streaming import feed as feed_streams
from themeloom.streaming import heat as heat_streams
from themeloom.streaming import membership as membership_streams
from themeloom.streaming import returns as return_streams

_MODULES = (
    *(refresh, feed, catalog, event_log, membership, snapshots),
    *(
        returns,
        index,
        constituents,
        performance,
        portfolios,
        factors,
        heat,
        signals,
        network,
        models,
    ),
    *(feed_streams, membership_streams, heat_streams, return_streams),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
