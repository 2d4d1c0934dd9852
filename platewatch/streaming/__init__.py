"""Structured Streaming jobs that read a feed's Parquet files from a landing directory.

Each job processes the files added since its last run and then exits, so it can run under any scheduler.
Its checkpoint and table share one output directory. No job uses a watermark, so late data is never dropped.
"""
