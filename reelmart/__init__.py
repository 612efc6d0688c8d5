"""Analytics for video channels, their playlists and their comments, on Apache Spark."""

__version__ = "0.1.0"
