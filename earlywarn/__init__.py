"""Early warning of incidents in metric time series, on Apache Spark."""

import sys

from pyspark import cloudpickle

from earlywarn.config import FeatureSpec, LabelRule, Settings, TreeParams
from earlywarn.timeline import Timeline

__all__ = ["FeatureSpec", "LabelRule", "Settings", "Timeline", "TreeParams"]

# Pickle the few functions that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
