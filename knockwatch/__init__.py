"""Threat analytics for SSH login logs on Apache Spark."""

import sys

from pyspark import cloudpickle

from knockwatch.session import build_session
from knockwatch.settings import AlertRule

# Pickle task helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["AlertRule", "build_session"]
