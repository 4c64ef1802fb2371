"""Structured Streaming jobs that keep warehouse tables up to date.

Events can arrive weeks late and must not be dropped, so no watermark could safely evict state.
Streaming state is therefore stored in tables in the target folder rather than on the executors.
Each micro-batch is either idempotent or committed atomically with its batch ID, so a restart
neither loses nor double-counts rows.
"""
