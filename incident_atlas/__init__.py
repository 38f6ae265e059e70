"""Clean, encode, cluster and profile incident records on Apache Spark."""

import sys

from pyspark import cloudpickle

from incident_atlas.clustering.assignment import assign_nearest
from incident_atlas.clustering.centroids import Centroids
from incident_atlas.clustering.lloyd import StopRule, draw_start, kmeans
from incident_atlas.operators.features import FEATURES, featurize
from incident_atlas.operators.parsing import MalformedLineError, parse_incidents
from incident_atlas.plans.clustering_job import ONE_PASS, JobSettings, cluster_incidents
from incident_atlas.sources.text_files import read_lines

__all__ = [
    "FEATURES",
    "ONE_PASS",
    "Centroids",
    "JobSettings",
    "MalformedLineError",
    "StopRule",
    "assign_nearest",
    "cluster_incidents",
    "draw_start",
    "featurize",
    "kmeans",
    "parse_incidents",
    "read_lines",
]

# Serialize the NumPy helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
