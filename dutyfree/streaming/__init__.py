"""Structured Streaming jobs. Each `start_` function returns its running query.

Every job needs its own checkpoint folder and resumes from it with exactly-once semantics. Jobs that
must count arbitrarily late events cannot use a watermark. To avoid an unbounded state store, they keep
their totals in time-partitioned tables, where a micro-batch touches only the dates it contains. When
any key can recur at any time, as in deduplication and profiles, the state is kept on disk and looked
up by key.
"""
