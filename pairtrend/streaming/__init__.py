"""Structured Streaming jobs.

Event time follows a per-message clock: a window closes as soon as a message
passing the job's filters arrives with an event time at least the window end
plus the tolerated disorder, and any later message is left out of that window
only.  Spark's own watermark advances between micro-batches, so it would
accept or drop different messages depending on how arrivals are batched.
These jobs instead compute, inside each micro-batch, the clock every message
saw on arrival (the largest earlier event time, carried across batches in
checkpointed state), so results do not depend on batch boundaries.
"""
