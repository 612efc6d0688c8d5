"""DuckDB SQL for the result of a CSV export round trip."""


def csv_round_trip_sql(source: str) -> str:
    """Return SQL equivalent to cleaning a relation, exporting it to CSV and reading it back."""
    whitespace_pattern = r"[\pZ\t-\r\x1c-\x1f\x{85}]+"
    cleaned_expr = f"trim(regexp_replace(COLUMNS(*)::VARCHAR, '{whitespace_pattern}', ' ', 'g'), ' ')"
    return f"SELECT nullif(nullif({cleaned_expr}, 'nan'), '') FROM {source}"


CLEAN_COMMENTS = csv_round_trip_sql("video_comments")
