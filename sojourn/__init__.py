"""Dwell-time analytics for process sensor data on Apache Spark.

``report_from_files`` and ``report_from_readings`` run the job end to end. ``classify_frames`` evaluates
rules on one-second frames provided by the caller.
"""

import sys

from pyspark import cloudpickle

from sojourn.operators.alignment import Alignment
from sojourn.operators.catalog import TagPolicy
from sojourn.operators.classify import classify_frames
from sojourn.operators.totals import summarise_dwell
from sojourn.plans.landing import LandingZone
from sojourn.plans.publishing import ResultTables
from sojourn.rules import Category, Rule, RuleFileError, route_by_plant, usable_rules
from sojourn.session import build_session
from sojourn.sources.database import Database, TableSource
from sojourn.sources.metadata import Metadata
from sojourn.sources.raw_data import RawTree
from sojourn.sources.tables import PlantTables
from sojourn.sources.time_formats import TimeFormats
from sojourn.storage import TaskFolder

# Pickle the few executor-side functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Alignment",
    "Category",
    "Database",
    "LandingZone",
    "Metadata",
    "PlantTables",
    "RawTree",
    "ResultTables",
    "Rule",
    "RuleFileError",
    "TableSource",
    "TagPolicy",
    "TaskFolder",
    "TimeFormats",
    "build_session",
    "classify_frames",
    "route_by_plant",
    "summarise_dwell",
    "usable_rules",
]
