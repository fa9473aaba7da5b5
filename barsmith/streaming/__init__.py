"""Streaming jobs whose output is independent of batch boundaries and arrival order.

Late rows are included and duplicates are dropped regardless of age, which a watermark cannot
guarantee. State is therefore kept in tables rather than in Spark's state store: a ledger of
deduplicated input rows, and result tables in which each micro-batch upserts only the affected keys.
"""
