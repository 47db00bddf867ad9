"""Incremental jobs. Each processes the data that arrived since its last run, updates its tables and exits.

Arbitrarily late data is accepted, so state cannot be evicted with a watermark. It is instead kept in
partitioned tables, where it uses storage rather than executor memory. Every merge is independent
of arrival order and batch boundaries, and replaying a batch after a restart is idempotent.
"""
