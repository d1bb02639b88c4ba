"""Structured Streaming jobs and the stores they write.

KPI totals are kept as per-micro-batch deltas rather than as streaming state:
late records need no state at all, a replayed batch replaces its own delta,
and readers add the deltas up.
"""
