"""Structured Streaming jobs over record folders and message logs.

Every job returns the running ``StreamingQuery``.  Pass
``trigger="available_now"`` to drain what is present and stop (bounded runs,
back-fills, tests) or a processing-time interval such as ``"30 seconds"`` for
a continuous job.  Progress lives in the checkpoint folder, so a restarted
job neither re-reads committed input nor re-emits committed output.
"""
