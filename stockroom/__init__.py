"""Load, validate and report on supply-chain records with Spark."""

__version__ = "0.1.0"
