"""Registry of jobs and queries by name. Each takes a Spark session and an input location, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from leadline.documents import queries as documents
from leadline.history import queries as history
from leadline.lateness import queries as lateness
from leadline.models import queries as models
from leadline.plans import (
    backfill,
    daily_run,
    days_late,
    ingestion,
    publishing,
    timeline_run,
    workflow_trial,
)
from leadline.quality import queries as quality
from leadline.report import queries as report
from leadline.streaming import queries as streaming
from leadline.timeline import queries as timeline
from leadline.trackers import queries as trackers
from leadline.warehouse import queries as warehouse

_JOB_MODULES = (
    daily_run,
    backfill,
    ingestion,
    timeline_run,
    days_late,
    publishing,
    workflow_trial,
)
_QUERY_MODULES = (
    warehouse,
    trackers,
    report,
    timeline,
    lateness,
    history,
    quality,
    documents,
    streaming,
    models,
)
_SOURCES = ("data_dir", "catalog", "sheet_dir")

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_JOB_MODULES, *_QUERY_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2]
    in (["spark", source] for source in _SOURCES)
}
