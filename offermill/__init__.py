"""Build training data, reports and models from offer impression (print), tap and payment logs."""

from offermill.logs import EventLogs, MissingColumnError, canonical_log
from offermill.operators.history import Feature, add_history
from offermill.operators.labels import label_clicks
from offermill.plans.build import publish_release, run_build
from offermill.plans.dataset import build_dataset
from offermill.session import build_session
from offermill.sources.readers import LogPaths, read_dataset, read_logs
from offermill.windows import Windows

__all__ = [
    "EventLogs",
    "Feature",
    "LogPaths",
    "MissingColumnError",
    "Windows",
    "add_history",
    "build_dataset",
    "build_session",
    "canonical_log",
    "label_clicks",
    "publish_release",
    "read_dataset",
    "read_logs",
    "run_build",
]
