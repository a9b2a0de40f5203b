"""Finding by name the ready-made queries, each a function of a session and a folder of source tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareline.ingest import queries as ingest
from fareline.learning import queries as learning
from fareline.models import queries as models
from fareline.network import queries as network
from fareline.plans import queries as plans
from fareline.quality import queries as quality
from fareline.reports import queries as reports
from fareline.sketches import queries as sketches


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's ``queries`` module."""
    return {
        name: function
        for module in (
            ingest,
            models,
            plans,
            reports,
            quality,
            sketches,
            network,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
