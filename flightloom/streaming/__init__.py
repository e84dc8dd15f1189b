"""Structured Streaming jobs that update warehouse tables as files arrive.

No job uses a watermark, so late-arriving corrections are always applied. All sinks are idempotent on batch replay,
so a stream can be stopped at any point and restarted from its checkpoint.
"""
