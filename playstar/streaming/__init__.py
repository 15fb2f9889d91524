"""Structured Streaming jobs: file-by-file staging, running counts and incremental dimensions.

Every job here reads a file source with a checkpoint, so each landed file is
taken exactly once across stops and restarts, and runs with
``trigger(availableNow=True)``: it processes what has arrived and stops, which
suits an hourly schedule as well as a continuous one.
"""
