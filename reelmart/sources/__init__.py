"""Sources and sinks: input tables, stored tables, API pages and CSV files."""
