"""Disease surveillance and forecasting on Spark, from raw file ingestion to weekly time series and forecasts."""

from episeries.functions.weeks import Week
from episeries.session import build_session

__all__ = ["Week", "build_session"]
__version__ = "0.1.0"
