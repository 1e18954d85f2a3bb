"""A Spark data warehouse for car-rental companies that share their yards."""

__version__ = "0.1.0"
