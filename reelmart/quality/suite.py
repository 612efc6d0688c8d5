"""Data quality check definitions. To extend them, pass `(*SUITE, Check(...))` as the checks."""

import json
from dataclasses import dataclass

from reelmart.functions.sentiment import SENTIMENTS
from reelmart.functions.videos import DURATION_BUCKETS, VIDEO_TYPES

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"
ACCEPTED_VALUES = "accepted_values"
ACCEPTED_RANGE = "accepted_range"
UNIQUE_COMBINATION = "unique_combination"
KINDS = (
    NOT_NULL,
    UNIQUE,
    RELATIONSHIPS,
    ACCEPTED_VALUES,
    ACCEPTED_RANGE,
    UNIQUE_COMBINATION,
)

MAX_COMMENT_LENGTH = 10_000


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column, or comma-separated columns for `unique_combination`.

    `values` applies to `accepted_values`, the inclusive `low` and `high` to `accepted_range`, and
    `parent` to `relationships`. `parent_column` is needed only if it differs from `column`.
    """

    table: str
    kind: str
    column: str
    values: tuple = ()
    low: float | None = None
    high: float | None = None
    parent: str | None = None
    parent_column: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(
                f"Unknown kind of check {self.kind!r}; expected one of {KINDS}"
            )
        has_required_args = {
            RELATIONSHIPS: self.parent is not None,
            ACCEPTED_VALUES: bool(self.values),
            ACCEPTED_RANGE: (self.low, self.high) != (None, None),
        }
        if not has_required_args.get(self.kind, True):
            raise ValueError(
                f"The {self.kind} check on {self.table} has nothing to compare with"
            )


def checks_from_json(text: str) -> tuple[Check, ...]:
    """Parse checks from a JSON array of objects with the fields of `Check`."""
    return tuple(Check(**fields) for fields in json.loads(text))


def _required(table: str, *columns: str) -> list[Check]:
    return [Check(table, NOT_NULL, column) for column in columns]


def _key(table: str, column: str) -> list[Check]:
    return [Check(table, UNIQUE, column), *_required(table, column)]


BRONZE_CHECKS = (
    *_key("video_comments", "comment_id"),
    *_required("video_comments", "video_id", "comment_text"),
    *_key("bronze_channels", "channel_id"),
    *_key("bronze_playlists", "playlist_id"),
    Check("bronze_playlists", RELATIONSHIPS, "channel_id", parent="bronze_channels"),
    *_key("bronze_playlist_items", "playlist_item_id"),
    Check(
        "bronze_playlist_items", RELATIONSHIPS, "playlist_id", parent="bronze_playlists"
    ),
    *_key("bronze_video_stats", "video_id"),
)

SILVER_CHECKS = (
    *_key("silver_channels", "channel_id"),
    *_key("silver_playlists", "playlist_id"),
    Check("silver_playlists", RELATIONSHIPS, "channel_id", parent="silver_channels"),
    *_required("silver_videos", "video_id"),
    Check("silver_videos", RELATIONSHIPS, "playlist_id", parent="silver_playlists"),
    *_key("silver_comments", "comment_id"),
    *_required("silver_comments", "video_id"),
    Check("silver_comments", ACCEPTED_VALUES, "sentiment", values=SENTIMENTS),
    Check(
        "silver_comments",
        ACCEPTED_RANGE,
        "comment_length",
        low=1,
        high=MAX_COMMENT_LENGTH,
    ),
)

GOLD_CHECKS = (
    *_key("channel_overview", "channel_id"),
    *_required(
        "channel_overview",
        "subscriber_count",
        "channel_view_count",
        "channel_video_count",
    ),
    *_key("video_rankings", "video_id"),
    *_required("video_rankings", "view_count", "like_count", "comment_count"),
    Check("video_rankings", RELATIONSHIPS, "video_id", parent="silver_videos"),
    *_required("content_mix", "video_type", "videos_count"),
    Check("content_mix", UNIQUE_COMBINATION, "video_type"),
    Check("content_mix", ACCEPTED_VALUES, "video_type", values=VIDEO_TYPES),
    *_key("duration_distribution", "duration_bucket"),
    *_required("duration_distribution", "videos_count"),
    Check(
        "duration_distribution",
        ACCEPTED_VALUES,
        "duration_bucket",
        values=DURATION_BUCKETS,
    ),
    *_required("upload_heatmap", "published_dow", "published_hour", "videos_count"),
    Check("upload_heatmap", UNIQUE_COMBINATION, "published_dow,published_hour"),
    Check("upload_heatmap", ACCEPTED_VALUES, "published_dow", values=tuple(range(7))),
    Check("upload_heatmap", ACCEPTED_VALUES, "published_hour", values=tuple(range(24))),
    *_required("playlist_performance", "playlist_id"),
    Check(
        "playlist_performance", RELATIONSHIPS, "playlist_id", parent="silver_playlists"
    ),
    Check(
        "playlist_performance",
        RELATIONSHIPS,
        "top_video_id",
        parent="silver_videos",
        parent_column="video_id",
    ),
    Check("comment_sentiment", ACCEPTED_VALUES, "sentiment", values=SENTIMENTS),
    *_required("comment_timeline", "comment_date"),
    *_required("top_commented_videos", "video_id"),
    Check("top_commented_videos", ACCEPTED_RANGE, "total_comments", low=1),
    *_required("top_commenters", "author_name"),
    Check("top_commenters", ACCEPTED_RANGE, "total_comments", low=2),
)

LAYER_CHECKS = {"bronze": BRONZE_CHECKS, "silver": SILVER_CHECKS, "gold": GOLD_CHECKS}
SUITE = (*BRONZE_CHECKS, *SILVER_CHECKS, *GOLD_CHECKS)
