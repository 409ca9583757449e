"""Warnings computed by the query itself.

A job that must warn about its own result (no match, a data-quality flag,
low scores) would otherwise need a second action, which computes the whole
job twice. ``warn_on`` attaches the checks as Spark observed metrics instead:
they are gathered while the caller's own action runs, and a waiting daemon
thread logs the warnings as soon as that action finishes.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation

log = logging.getLogger("lapak")


def warn_on(df: DataFrame, checks: Mapping[str, tuple[Column, str]]) -> DataFrame:
    """Return ``df`` observed with boolean ``checks`` (name -> (aggregate
    condition, message)); each message is logged when its condition holds
    after the first action on the returned DataFrame."""
    observation = Observation(f"lapak_{uuid.uuid4().hex[:8]}")
    observed = df.observe(observation, *[cond.alias(name) for name, (cond, _) in checks.items()])

    def report() -> None:
        values = observation.get
        for name, (_, message) in checks.items():
            if values.get(name):
                log.warning(message)

    threading.Thread(target=report, name=f"{observation._name}-warnings", daemon=True).start()
    return observed
