"""A dimensional warehouse for container shipping, built from Spark DataFrames."""

__version__ = "0.1.0"
