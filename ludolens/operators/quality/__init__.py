"""Data quality: catalogue profiling, integrity checks and record validation."""
