"""Restartable Structured Streaming jobs that reuse the operators, models and rules of the batch plans.

Each job takes a streaming DataFrame and a `StreamConfig`. It checkpoints to `<path>/progress` and keeps
its output in `<path>/table` or in the state store, so restarting it on the same path resumes without
losing or duplicating rows. No job uses a watermark, so late data is never dropped.
"""
