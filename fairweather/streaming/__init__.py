"""Structured Streaming jobs that incrementally update warehouse tables.

Backfills can arrive years late, so no watermark could safely finalize a day. The streams are therefore stateless:
each micro-batch is reduced independently and merged into a stored table. A job processes the available data and
exits, and the next run resumes from its checkpoint. The document jobs share their tables with the batch rebuild,
so the two can run in either order.
"""
