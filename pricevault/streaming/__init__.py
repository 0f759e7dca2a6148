"""Structured Streaming jobs that update stored tables as files arrive.

Each job takes a streaming DataFrame and a store path, and returns a writer for the caller to set a
trigger on and start. Progress is checkpointed under the same path, so restarting a job with that
path neither loses nor duplicates rows. No job uses a watermark, so late data is never dropped.
"""
