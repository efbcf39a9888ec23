"""Turn raw plant sensor exports into clean, aligned feature tables on Spark."""

from plantseries.errors import DataError, MissingStageInput, NotConverged
from plantseries.settings import DEFAULTS, STANDARD_COLUMNS, Mill, Settings

__all__ = [
    "DEFAULTS",
    "STANDARD_COLUMNS",
    "DataError",
    "Mill",
    "MissingStageInput",
    "NotConverged",
    "Settings",
]
