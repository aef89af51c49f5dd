"""Order analytics on Apache Spark: cleaning, summaries, cohorts, forecasts and table updates."""

__version__ = "0.1.0"
