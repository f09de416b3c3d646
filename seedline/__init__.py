"""Season statistics, seed reports and outcome models for knockout tournaments, on Apache Spark."""

__version__ = "0.1.0"
