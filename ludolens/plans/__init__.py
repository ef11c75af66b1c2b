"""The jobs. Each takes a session and the folder of input tables, and returns its result as a DataFrame.

A job that writes also takes an ``output_dir`` for its warehouse. Without one it starts a new warehouse in the
shared folder, so only runs that name the same ``output_dir`` build on each other.

Beside each module, ``<module>_sql`` states the results again in DuckDB SQL for the tests.
"""

# The moment that jobs take for "now" unless told another; results never depend on the clock.
DEFAULT_AS_OF = "2025-07-01T00:00:00+00:00"
