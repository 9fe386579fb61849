"""Structured Streaming jobs.

Each job takes a streaming DataFrame and one directory for both its output and its checkpoint.
Restarting a job with the same directory resumes from the checkpoint. Extra keyword arguments,
such as ``availableNow=True``, are passed to ``DataStreamWriter.trigger``.
"""
