"""Structured Streaming jobs: archives and ledger lines processed as they land.

Each job keeps its progress in a checkpoint below its output folder, runs with an
``availableNow`` trigger (process what has arrived, then stop) and can be restarted
any number of times without reading a processed file again or counting a line twice.
"""
