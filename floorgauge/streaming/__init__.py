"""Structured Streaming jobs that keep warehouse tables up to date as log files arrive.

Manually recorded entries can arrive months late and must not be dropped, so the jobs use no
watermark and each micro-batch corrects earlier results. State is kept in warehouse tables rather
than Spark's state store, and a batch reads and writes only the data affected by its keys.
"""
