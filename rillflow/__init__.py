"""rillflow: Spark jobs for text, order and terminal-connection message streams.

The same DataFrame transforms serve tables and Structured Streaming queries:
raw messages become typed records, tokens are counted per arrival batch and
over sliding windows, order totals are kept per product, and online/offline
terminal log records are paired into sessions with per-terminal statistics.
"""

__version__ = "0.1.0"
