"""Streaming jobs. Each reads an input directory and incrementally updates a stored table.

No job sets a watermark, so late purchases are always counted and duplicates are detected no matter
how late they arrive. Rerun a job with the same output directory to process new files, or pass a
``TriggerConfig`` with an interval to keep it running.
"""
