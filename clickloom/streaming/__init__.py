"""Structured Streaming jobs whose results are independent of batch boundaries and restarts.

Each job stores its outputs and checkpoint under one ``folder`` and resumes when restarted with the
same folder. Without a trigger ``interval``, it processes all available data and then stops.
"""
