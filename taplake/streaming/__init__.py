"""Structured Streaming jobs for the data lake.

Each job stores its checkpoint and tables in one directory. ``start`` takes the input streams and
returns the running query, and ``read`` returns the stored result. No job uses a watermark, because
snapshots can arrive days late and must still be processed. Results are independent of arrival order,
micro-batch boundaries and restarts.
"""
