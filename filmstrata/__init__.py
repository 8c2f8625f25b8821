"""Film catalogue analytics on Spark: raw API responses to Bronze, Silver and Gold tables."""

__version__ = "0.1.0"
