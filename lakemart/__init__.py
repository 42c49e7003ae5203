"""A Bronze, Silver and Gold lake for marketplace data, built on Spark DataFrames."""

__version__ = "0.1.0"
