"""Registry of runnable jobs, keyed by name.

A job is a public function in one of the modules below that takes ``(spark, data_dir)``, has
defaults for all other parameters and returns a DataFrame. Jobs are registered automatically.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse.analysis import queries as analysis
from tallyhouse.measures import queries as measures
from tallyhouse.plans import build, load, new_months, publish, refresh, updates
from tallyhouse.quality import log
from tallyhouse.quality import queries as quality
from tallyhouse.report import queries as report
from tallyhouse.streaming import category_revenue, order_status, seller_scores
from tallyhouse.studies import queries as studies

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in the given modules, in definition order."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job(inspect.signature(function))
    }


def _is_job(signature: inspect.Signature) -> bool:
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame


JOB_GROUPS = {
    "Loading and building": discover_jobs(load, build),
    "Publishing": discover_jobs(refresh, publish),
    "Keeping current": discover_jobs(
        updates, new_months, order_status, category_revenue, seller_scores
    ),
    "Business questions": discover_jobs(analysis),
    "Measures under saved slicer settings": discover_jobs(measures),
    "Report visuals and summaries": discover_jobs(report),
    "Data quality": discover_jobs(log, quality),
    "Studies": discover_jobs(studies),
}

JOBS = {name: job for group in JOB_GROUPS.values() for name, job in group.items()}
