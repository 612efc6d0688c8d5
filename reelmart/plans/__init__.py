"""Job functions that take a session and input folder and connect sources, transformations and sinks.

Jobs that write data accept an `output` folder, defaulting to a scratch folder that lasts for the
lifetime of the application. Each job module has a companion `*_sql` module with equivalent
DuckDB queries, which the tests use as a reference implementation.
"""
