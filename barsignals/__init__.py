"""Compute trading signals from price bars with Spark."""

import sys

from pyspark import cloudpickle

from barsignals.functions.scores import Rule, standard_rules
from barsignals.functions.signals import Signal
from barsignals.jobs.requests import Request, run_request
from barsignals.jobs.workspace import Workspace
from barsignals.operators.analysis import STANDARD, Analysis
from barsignals.schema import SchemaError
from barsignals.sinks.table import Layout
from barsignals.sources.dataset import Dataset

__all__ = [
    "STANDARD",
    "Analysis",
    "Dataset",
    "Layout",
    "Request",
    "Rule",
    "SchemaError",
    "Signal",
    "Workspace",
    "run_request",
    "standard_rules",
]

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
