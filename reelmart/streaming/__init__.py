"""Tables updated incrementally with Structured Streaming.

Comments can arrive months late and must still be counted, so no stream uses a watermark. The final
content of every table is independent of arrival order, batch boundaries and restarts.
"""
