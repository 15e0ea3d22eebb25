"""Reports, text models and streaming jobs for product reviews, built on Apache Spark."""

__version__ = "0.1.0"
