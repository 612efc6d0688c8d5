"""Random input tables covering the edge cases their schemas allow.

All data is synthetic, and much of it is deliberately malformed. IDs have low cardinality, so ties,
duplicates, conflicts and orphaned foreign keys are common. The keys are also skewed: two videos
appear in most playlists, and a few authors write a large share of the comments.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.inputs import make_api_page

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    " ",
    "unknown",
    "2024-02-30T10:00:00Z",
    "2024-12-01",
    "2024-12-01T24:00:00",
]
EDGE_CASE_COUNTS = [
    None,
    "",
    " ",
    "n/a",
    "1,200",
    "12.5",
    "-2.5",
    "1e3",
    " 7 ",
    "3000000000",
    "1e30",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "nan",
    " nan ",
    "NaN",
    "null",
    "  ",
    "\t\n",
    '"',
    "\\",
    '\\"',
    '""',
    ",",
]
WORDS = [
    *(
        "love",
        "BAD",
        "whatever",
        "ĐỈNH",
        "tệ",
        "te\u0323\u0302",
        "❤️",
        "👍🏽",
        "👎",
        "🥰",
        "12:34",
    ),
    *(
        "２０",
        "@a1",
        "@A2",
        "@a3.",
        "@",
        "a\u00a0b",
        "a\u200bb",
        "x\r\ny",
        "\x0b",
        "\x1c",
        "\u2028",
    ),
    *('say "hi"', "c:\\", "ไทย", "the", "song", "bài", "\x85", "#", "\ufeff", "İ"),
]
DURATIONS = [
    None,
    "",
    "P0D",
    "PT59S",
    "PT1M",
    "PT5M",
    "PT15M",
    "PT59M59S",
    "P1DT2H",
    "PT1.5S",
    "x",
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    "{}",
    '{"items": 3}',
    '{"items": []} x',
]
START_TIME = datetime(2024, 12, 20)


class RandomRowGenerator(Random):
    """Generates random field values and rows for the input tables."""

    def id(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{self.randrange(cardinality)}"

    def video_id(self) -> str:
        return self.id(self.choice("vvvV"), 2 if self.random() < 0.35 else 50)

    def moment(self) -> datetime:
        days = self.choice([0, 0, 0, 0, 5, 5, 6, 11, 12, 13, -40, -80])
        minutes = self.randrange(0, 240, 15)
        return START_TIME + timedelta(
            days, minutes=minutes, microseconds=self.choice([0, 0, 1])
        )

    def time(self) -> str | None:
        if self.random() < 0.1:
            return self.choice(EDGE_CASE_TIMESTAMPS)
        naive_timestamp = self.moment().isoformat(self.choice("T "))
        return naive_timestamp + self.choice(["Z", "+00:00", "-07:00", ""])

    def count(self) -> str | None:
        return (
            self.choice(EDGE_CASE_COUNTS)
            if self.random() < 0.25
            else str(self.randrange(4))
        )

    def text(self) -> str | None:
        if self.random() < 0.2:
            return self.choice(EDGE_CASE_TEXTS)
        return " ".join(self.choices(WORDS, k=self.randint(1, 4)))

    def maybe(self, value):
        return None if self.random() < 0.12 else value

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def channel(self, index: int) -> dict:
        counts = {
            name: self.count()
            for name in ("subscribercount", "viewcount", "videocount")
        }
        return dict(
            counts, channel_id=f"c{index}", title=self.text(), publishedat=self.time()
        )

    def playlist(self) -> dict:
        return {
            "playlist_id": self.id("p", 70),
            "playlist_title": self.text(),
            "published_at": self.time(),
            "channel_id": self.id("c", 45),
            "item_count": self.count(),
        }

    def item(self) -> dict:
        return {
            "id": self.id("i", 400),
            "playlist_id": self.id("p", 75),
            "video_id": self.video_id(),
            "videopublishedat": self.time(),
            "position": self.count(),
            "publishedat": self.time(),
        }

    def wide_item(self) -> dict:
        return {
            "playlistitem_id": self.maybe(self.id("i", 200)),
            "playlist_id": self.maybe(self.id("p", 75)),
            "video_id": self.maybe(self.video_id()),
            "video_title": self.text(),
            "added_to_playlist_at": self.time(),
            "video_published_at": self.time(),
            "position_in_playlist": self.count(),
            "channel_id": self.maybe(self.id("c", 45)),
        }

    def video(self, video_id: str) -> dict:
        return {
            "video_id": video_id,
            "video_title": self.maybe(self.text()),
            "video_desc": self.text(),
            "video_published_at": self.time(),
            "duration_iso8601": self.choice(DURATIONS),
            **{
                name: self.count()
                for name in ("view_count", "like_count", "comment_count")
            },
            "live_scheduled_start": self.time() if self.random() < 0.2 else None,
        }

    def comment(self) -> dict:
        author = self.id("a", 4 if self.random() < 0.4 else 150)
        return {
            "comment_id": self.id(f"m-{author}-" if self.random() < 0.8 else "m", 40),
            "video_id": self.video_id(),
            "author_name": self.maybe(
                self.choice([f"@{author}"] * 8 + [f"@{author.upper()}", ""])
            ),
            "author_channel_id": self.maybe(self.choice([author] * 15 + [""])),
            "comment_text": self.text(),
            "like_count": self.count(),
            "published_at": self.time(),
            "updated_at": self.time(),
            "reply_count": self.count(),
        }

    def loads(self, base_rows: list[dict], varying_column: str) -> list[dict]:
        load_times = [
            START_TIME + timedelta(days, minutes=90) for days in (-30, 0, 5, 6, 20)
        ]
        return [
            {
                **row,
                "loaded_at": ts,
                **({varying_column: self.count()} if self.random() < 0.4 else {}),
            }
            for ts in [*load_times, START_TIME]
            for row in base_rows
            if self.random() < 0.75
        ]

    def reading(self) -> dict:
        video_id = self.video_id()
        snapshot_at = self.moment()
        return {
            "history_id": f"{video_id}_{snapshot_at:%Y%m%d_%H%M%S}",
            "video_id": video_id,
            "view_count": self.choice([0, 999, 1000, 5000, 10_000, 250_000, 10**10]),
            "like_count": self.randrange(3),
            "comment_count": self.randrange(3),
            "snapshot_at": snapshot_at,
        }

    def crawl(self) -> dict:
        entity_type = self.choice(["videos", "comments"])
        channel_id = self.id("c", 25)
        crawled_at = self.moment()
        return {
            "crawl_id": f"{entity_type}_{channel_id}_{crawled_at:%Y%m%d_%H0000}",
            "entity_type": entity_type,
            "entity_id": channel_id,
            "last_crawl_at": crawled_at + timedelta(self.choice([0, 0, 1])),
            "items_crawled": self.randrange(9),
            "status": self.choice(["SUCCESS", "FAILED", "success"]),
            "updated_at": crawled_at,
        }

    def api_item(self, endpoint: str):
        if self.random() < 0.08:
            return self.choice([None, 3, "text", [], {"id": "v1", "snippet": "text"}])
        number = self.choice([self.count(), self.randrange(9), 2.0, 2**63, True])
        comment_snippet = {
            "authorDisplayName": self.id("@a", 6),
            "authorChannelId": self.maybe({"value": "a1"}),
            "textDisplay": self.text(),
            "likeCount": number,
            "publishedAt": self.time(),
        }
        return {
            "id": self.maybe(
                self.video_id() if endpoint == "videos" else self.id("p", 12)
            ),
            "unknown": [{"id": "nested"}],
            "snippet": {
                "title": self.text(),
                "publishedAt": self.time(),
                "position": number,
                "totalReplyCount": self.count(),
                "topLevelComment": self.maybe(
                    {"id": self.id("m", 300), "snippet": self.maybe(comment_snippet)}
                ),
            },
            "contentDetails": {
                "videoId": self.maybe(self.video_id()),
                "duration": "PT2M",
            },
            "statistics": self.maybe({"viewCount": number, "likeCount": self.count()}),
        }

    def api_page(self, page_id: int) -> dict:
        endpoint, prefix = self.choice(
            [
                ("channels", "c"),
                ("playlists", "c"),
                ("playlist_items", "p"),
                ("videos", "v"),
            ]
            + [("comment_threads", "v"), ("captions", "v")]
        )
        body = json.dumps(
            {
                "items": [
                    self.api_item(endpoint) for _ in range(self.choice([0, 2, 5, 80]))
                ],
                "nextPageToken": self.choice([None, "", "next", "next", "next"]),
                "error": self.choice([None] * 9 + [{"code": 403}]),
            },
            indent=self.choice([None, 1]),
            ensure_ascii=self.random() < 0.5,
        )
        if self.random() < 0.25:
            body = self.choice(
                [*MALFORMED_BODIES, body[:-1], body[:60], '{"error": {"code": 500}}']
            )
        return make_api_page(
            page_id,
            endpoint,
            self.id(prefix, 8),
            body,
            self.randint(1, 3),
            self.id("c", 4),
        )


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table except the CSV files."""
    generator = RandomRowGenerator(seed)
    playlists = [generator.playlist() for _ in range(90)]
    videos = [
        generator.video(f"{prefix}{n}")
        for prefix in "vV"
        for n in range(58)
        if n % 7 < 6
    ]
    comments = [generator.comment() for _ in range(900)]
    comments[0]["comment_text"] = "long " * 2500 + "love"
    return {
        "channels": [generator.channel(index) for index in range(5, 50)],
        "playlists": generator.with_copies(playlists),
        "playlist_items": generator.with_copies([generator.item() for _ in range(260)]),
        "playlist_items_wide": generator.with_copies(
            [generator.wide_item() for _ in range(150)]
        ),
        "video_stats": videos,
        "video_comments": generator.with_copies(comments),
        "video_loads": generator.with_copies(
            generator.loads([*videos[5:], generator.video("gone")], "view_count")
        ),
        "playlist_loads": generator.with_copies(
            generator.loads(playlists[5:], "item_count")
        ),
        "video_history": generator.with_copies(
            [generator.reading() for _ in range(900)]
        ),
        "crawl_metadata": generator.with_copies(
            [generator.crawl() for _ in range(400)]
        ),
        "api_pages": [
            generator.api_page(page_id)
            for page_id in generator.sample(range(1000), 220)
        ],
    }
