"""Streaming jobs. Each call processes the files that arrived since the previous call and then returns.

No job sets a watermark, because late rows must not be dropped. Results are independent of row order
and micro-batch boundaries.
"""
