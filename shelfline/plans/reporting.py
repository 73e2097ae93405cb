"""Side metrics of a job, reported next to its result rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation

log = logging.getLogger("shelfline")


class JobMetrics:
    """Metrics of one job run: fixed values, plus observations that fill in once an
    action has run on the observed DataFrame."""

    def __init__(self, values: Mapping[str, object] | None = None, observation: Observation | None = None):
        self._values = dict(values or {})
        self._observation = observation

    def get(self) -> dict[str, object]:
        """All metrics; blocks until the observed action (if any) has completed."""
        out = dict(self._values)
        if self._observation is not None:
            out.update(self._observation.get)
        return out


def attach_metrics(df: DataFrame, metrics: JobMetrics) -> DataFrame:
    """Return ``df`` carrying ``metrics`` as its ``job_metrics`` attribute."""
    df.job_metrics = metrics
    return df


def report(job: str, values: Mapping[str, object]) -> None:
    log.info("%s metrics: %s", job, dict(values))
