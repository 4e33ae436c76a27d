"""Incremental appends with Structured Streaming."""

from cartlake.streaming.runner import MissingCheckpointError, append_stream, guard_checkpoint

__all__ = ["MissingCheckpointError", "append_stream", "guard_checkpoint"]
