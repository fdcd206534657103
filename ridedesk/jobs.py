"""Registry of jobs by name, used by the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ridedesk import streaming
from ridedesk.plans import (
    end_to_end,
    experiment,
    finance,
    loading,
    maintenance,
    marts,
    models,
    operations,
    preparation,
    quality,
    root_cause,
)

JOB_MODULES = (
    end_to_end,
    loading,
    quality,
    operations,
    finance,
    root_cause,
    marts,
    maintenance,
    experiment,
    preparation,
    models,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
