"""Equity-listing analytics on Spark.

Turns a company listing file and a daily price file into monthly records,
growth rankings and sector reports; audits the raw inputs; and moves monthly
records through JSON-lines folders and keyed message logs, in batch or with
Structured Streaming.  Every transform is a ``DataFrame -> DataFrame``
function built from Spark's own operators.
"""
