"""Spark jobs that turn advertising logs into samples, profiles, features, models and model reports."""

import sys

from pyspark import cloudpickle

from adloom.days import ALL_DAYS, DayRange
from adloom.session import build_session

__all__ = ["ALL_DAYS", "DayRange", "build_session"]

# Pickle the few functions that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
