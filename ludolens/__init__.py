"""PySpark pipelines for collecting, normalising and analysing a game store's catalogue and market."""

__version__ = "0.1.0"
