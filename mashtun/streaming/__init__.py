"""Structured Streaming versions of the jobs.

None of them uses a watermark, so late data is never dropped, and results do not depend on batching, arrival
order or restarts. Each takes `every`: a trigger interval such as "1 minute", or None to process all available
data and stop.
"""
