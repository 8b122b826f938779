"""A PySpark marketplace sales warehouse that builds a validated star schema from raw exports."""

__version__ = "0.1.0"
