"""Reports that supplement the ten marts, implemented as DataFrame transformations.

Throughout this package, `comments` is the silver comment table, `stats` is the bronze video
statistics table, and `channel_videos` holds the distinct (channel, listed video) pairs.
"""
