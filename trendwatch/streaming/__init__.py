"""Structured Streaming jobs over the report topic and the landing zone.

Every sink is exactly-once across restarts: micro-batch outputs are written
to a partition (or version) named by the batch id, so a batch that is redone
after a failure replaces what it wrote before instead of adding to it.
"""
