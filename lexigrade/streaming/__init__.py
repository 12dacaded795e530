"""Structured Streaming jobs that update tables incrementally as input arrives.

Each job writes to one output directory, which also holds its checkpoint. A job restarted on the same directory
resumes from that checkpoint, and replaying a batch after a failure is idempotent.
"""
