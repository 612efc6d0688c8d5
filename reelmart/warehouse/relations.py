"""The nineteen relations of the warehouse and what each is built from."""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.dates import utc_wall_time
from reelmart.layers import bronze, comment_marts, silver, video_marts
from reelmart.operators.lineage import materialize
from reelmart.session import run_concurrently
from reelmart.sources.files import FileSystem
from reelmart.sources.inputs import (
    LayoutError,
    conform_to_schema,
    missing_columns,
    open_input,
)
from reelmart.sources.schemas import RAW_TABLES

VIEW, TABLE = "view", "table"
BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
LAYERS = (BRONZE, SILVER, GOLD)
NARROW_ITEMS = "playlist_items"
WIDE_ITEMS = "playlist_items_wide"


@dataclass(frozen=True)
class Run:
    """What a refresh is given. `items_table` names the playlist items, in either layout."""

    source: str
    run_time: datetime
    items_table: str

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        source: str,
        run_time: datetime,
        items_table: str = NARROW_ITEMS,
    ) -> "Run":
        """A run that equals every other one with this folder and time, however they are spelt."""
        folder = str(source)
        return cls(
            FileSystem(spark, folder).absolute(folder),
            utc_wall_time(run_time),
            items_table,
        )

    def to_record(self) -> dict:
        """The run as it is recorded with each relation."""
        return {**asdict(self), "run_time": self.run_time.isoformat()}

    @classmethod
    def from_record(cls, record: dict) -> "Run":
        """The run that was recorded with a relation."""
        return cls(**{**record, "run_time": datetime.fromisoformat(record["run_time"])})


class Upstream:
    """What a relation may be built from: its run's raw tables and, by name, other relations."""

    def __init__(
        self, spark: SparkSession, run: Run, published: Callable[[str], DataFrame]
    ):
        self.spark = spark
        self.run = run
        self._published = published
        self._videos_lock = Lock()
        self._totals_lock = Lock()
        self._raw_lock = Lock()
        self._raw: dict[str, DataFrame] = {}
        self._videos: DataFrame | None = None
        self._totals: DataFrame | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self._published(name)

    @property
    def raw(self) -> dict[str, DataFrame]:
        """The five raw tables by the name of their layout. Any that fits none is refused."""
        with self._raw_lock:
            if not self._raw:
                self._raw = dict(
                    run_concurrently(
                        self.spark, (partial(self._open, name) for name in RAW_TABLES)
                    )
                )
            return self._raw

    @property
    def wide(self) -> bool:
        """Whether the published playlist items have the ten-column layout."""
        return "channel_id" in self["bronze_playlist_items"].columns

    @property
    def videos(self) -> DataFrame:
        """One row per video, computed once for all the marts that need it."""
        with self._videos_lock:
            if self._videos is None:
                items, stats = self["bronze_playlist_items"], self["bronze_video_stats"]
                if not self.wide:
                    items = silver.with_channel(items, self["bronze_playlists"])
                self._videos = materialize(
                    silver.build_listed_videos(items, stats, self.run.run_time)
                )
            return self._videos

    @property
    def comment_totals(self) -> DataFrame:
        """The daily totals of the comments, computed once for the marts that roll them up."""
        with self._totals_lock:
            if self._totals is None:
                stored = materialize(
                    comment_marts.compute_daily_totals(self["silver_comments"])
                )
                # Four rows per calendar day, however many comments: no shuffle is worth it.
                self._totals = stored.coalesce(1)
            return self._totals

    def _open(self, name: str) -> tuple[str, DataFrame]:
        if name != NARROW_ITEMS:
            return name, conform_to_schema(
                open_input(self.spark, self.run.source, name), name
            )
        items = open_input(self.spark, self.run.source, self.run.items_table)
        for layout in (NARROW_ITEMS, WIDE_ITEMS):
            if not missing_columns(items, layout):
                return layout, conform_to_schema(items, layout)
        raise LayoutError(
            f"Table {self.run.items_table} fits neither item layout: {items.columns}"
        )


@dataclass(frozen=True)
class Relation:
    """A table is stored. A view is only recorded, and evaluated whenever it is read."""

    name: str
    layer: str
    kind: str
    build: Callable[[Upstream], DataFrame]


RELATIONS: dict[str, Relation] = {}


def get_layer_relations(layer: str) -> list[Relation]:
    """A layer's relations. They depend only on lower layers, never on each other."""
    return [declared for declared in RELATIONS.values() if declared.layer == layer]


def relation(layer: str, kind: str) -> Callable:
    """Declare the decorated function as the relation of its name."""

    def declare(
        build: Callable[[Upstream], DataFrame],
    ) -> Callable[[Upstream], DataFrame]:
        RELATIONS[build.__name__] = Relation(build.__name__, layer, kind, build)
        return build

    return declare


@relation(BRONZE, VIEW)
def bronze_channels(up: Upstream) -> DataFrame:
    return bronze.bronze_channels(up.raw["channels"])


@relation(BRONZE, VIEW)
def bronze_playlists(up: Upstream) -> DataFrame:
    return bronze.bronze_playlists(up.raw["playlists"])


@relation(BRONZE, VIEW)
def bronze_playlist_items(up: Upstream) -> DataFrame:
    if WIDE_ITEMS in up.raw:
        return bronze.build_bronze_playlist_items_wide(up.raw[WIDE_ITEMS])
    return bronze.bronze_playlist_items(up.raw[NARROW_ITEMS])


@relation(BRONZE, VIEW)
def bronze_video_stats(up: Upstream) -> DataFrame:
    return bronze.bronze_video_stats(up.raw["video_stats"])


@relation(BRONZE, TABLE)
def bronze_comments(up: Upstream) -> DataFrame:
    return bronze.bronze_comments(up.raw["video_comments"])


@relation(SILVER, VIEW)
def silver_channels(up: Upstream) -> DataFrame:
    return up["bronze_channels"]


@relation(SILVER, VIEW)
def silver_playlists(up: Upstream) -> DataFrame:
    return silver.silver_playlists(up["bronze_playlists"], up["bronze_channels"])


@relation(SILVER, VIEW)
def silver_videos(up: Upstream) -> DataFrame:
    items = up["bronze_playlist_items"]
    stats = up["bronze_video_stats"]
    if up.wide:
        return silver.build_silver_videos_wide(items, stats, up.run.run_time)
    return silver.silver_videos(items, up["bronze_playlists"], stats, up.run.run_time)


@relation(SILVER, TABLE)
def silver_comments(up: Upstream) -> DataFrame:
    return silver.silver_comments(up["bronze_comments"])


@relation(GOLD, TABLE)
def channel_overview(up: Upstream) -> DataFrame:
    return video_marts.build_channel_overview(up["silver_channels"], up.videos)


@relation(GOLD, TABLE)
def video_rankings(up: Upstream) -> DataFrame:
    return video_marts.build_video_rankings(up.videos, fill_counts=not up.wide)


@relation(GOLD, TABLE)
def content_mix(up: Upstream) -> DataFrame:
    return video_marts.content_mix(up.videos)


@relation(GOLD, TABLE)
def duration_distribution(up: Upstream) -> DataFrame:
    return video_marts.build_duration_distribution(up.videos)


@relation(GOLD, TABLE)
def upload_heatmap(up: Upstream) -> DataFrame:
    return video_marts.upload_heatmap(up.videos)


@relation(GOLD, TABLE)
def playlist_performance(up: Upstream) -> DataFrame:
    return video_marts.build_playlist_performance(
        up["silver_playlists"], up["silver_videos"]
    )


@relation(GOLD, TABLE)
def comment_sentiment(up: Upstream) -> DataFrame:
    return comment_marts.comment_sentiment(up["silver_comments"], up.comment_totals)


@relation(GOLD, TABLE)
def comment_timeline(up: Upstream) -> DataFrame:
    return comment_marts.comment_timeline(up["silver_comments"], up.comment_totals)


@relation(GOLD, TABLE)
def top_commented_videos(up: Upstream) -> DataFrame:
    return comment_marts.top_commented_videos(up.videos, up["silver_comments"])


@relation(GOLD, TABLE)
def top_commenters(up: Upstream) -> DataFrame:
    return comment_marts.build_top_commenters(up["silver_comments"])
