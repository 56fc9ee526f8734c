"""Structured Streaming jobs that update results incrementally as rows arrive.

Arbitrarily late rows are still counted, so no job uses a watermark. Per-project and per-term totals
are kept in Spark's state store. Per-page and per-period aggregates grow without bound, so they are
kept in day-partitioned tables to which each batch appends only its own rows.
"""
