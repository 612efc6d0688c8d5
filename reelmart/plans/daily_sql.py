"""DuckDB SQL for the daily run summary."""

from reelmart.plans.ingest_sql import EXPORTS
from reelmart.plans.warehouse_sql import (
    QUALITY_REPORT,
    RELATION_ROW_COUNTS,
    union_with_ctes,
)

RAW_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}', 'raw', count(*) FROM {name}" for name in EXPORTS
)

DAILY_SUMMARY = union_with_ctes(
    EXPORTS,
    f"""
    SELECT table_name, layer, sizes.n_rows, count(*) FILTER (NOT passed) AS failed_checks
    FROM (SELECT table_name, layer, n_rows FROM ({RELATION_ROW_COUNTS}) UNION ALL {RAW_ROW_COUNTS}) AS sizes
    LEFT JOIN ({QUALITY_REPORT}) USING (table_name)
    GROUP BY ALL
    """,
)
