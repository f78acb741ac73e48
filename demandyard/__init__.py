"""A demand warehouse for consumer goods on Spark: loading, quality checks, measures and dashboard datasets."""

from demandyard.analytics.dashboard import Click, Dashboard
from demandyard.jobs.nightly import run_nightly_load
from demandyard.jobs.runs import Load
from demandyard.measures.catalog import MEASURES
from demandyard.measures.evaluation import evaluate_measures
from demandyard.operators.slicers import Period, Slicers
from demandyard.operators.star import Star
from demandyard.session import build_session
from demandyard.sources.extract import read_star
from demandyard.sources.warehouse import Warehouse

__all__ = [
    "MEASURES",
    "Click",
    "Dashboard",
    "Load",
    "Period",
    "Slicers",
    "Star",
    "Warehouse",
    "build_session",
    "evaluate_measures",
    "read_star",
    "run_nightly_load",
]
