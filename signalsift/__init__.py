"""Binary classification of particle collisions on Spark: ingest, train, tune, score and report."""

__version__ = "0.1.0"
