"""Structured Streaming jobs that update their results incrementally as rows arrive.

No job uses a watermark, because late data must never be dropped: each converges to exactly the result
of its batch counterpart, regardless of micro-batch boundaries or restarts.
"""
