"""Structured Streaming jobs that update warehouse tables as files arrive.

Each ``*_writer`` takes a streaming DataFrame and a warehouse and returns a configured writer, so
the caller chooses the source and the trigger. Each ``stream_*`` job replays a raw input through
its writer and returns the resulting table.

The streams use Spark's state store to avoid re-reading their target tables. For streams that accept
arbitrarily late data, the table is the sole source of truth, so losing a checkpoint does not drop
or duplicate rows.
"""
