"""Registry of batch and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from accessgov.plans import (
    audit,
    departments,
    insights,
    intake,
    maintenance,
    people,
    products,
    publishing,
    reviews,
    streams,
    tickets,
)
from accessgov.streaming.job import FeedJob


def _collect_public_functions(*modules) -> dict[str, Callable]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


BATCH_JOBS: dict[str, Callable[..., DataFrame]] = _collect_public_functions(
    audit,
    departments,
    publishing,
    intake,
    products,
    maintenance,
    tickets,
    reviews,
    people,
    insights,
)
STREAM_JOBS: dict[str, Callable[..., FeedJob]] = _collect_public_functions(streams)
