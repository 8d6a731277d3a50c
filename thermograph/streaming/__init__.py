"""Structured Streaming versions of the city cleaning and the indicator unpivot.

Both read new files of a landing folder as they arrive and keep their progress in a checkpoint
folder, so a stopped query resumes where it stopped. Their sinks are idempotent per micro-batch
(a replayed batch rewrites exactly what it wrote before), which together with the checkpoint gives
each input row exactly one effect.
"""
from thermograph.streaming.indicators import (
    read_indicator_long_tables,
    start_indicator_long_stream,
    stream_indicator_long,
)

__all__ = [
    "read_indicator_long_tables",
    "start_indicator_long_stream",
    "stream_indicator_long",
]
