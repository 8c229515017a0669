"""Structured Streaming versions of ingestion, dictionaries, running aggregates and scoring.

Every stream keeps its progress in a checkpoint folder and writes its sink so that a micro
batch replayed after a failure replaces, rather than repeats, its earlier output: file sinks
commit through their metadata log, and ``foreachBatch`` sinks write each batch to its own
``batch=<id>`` folder with overwrite.
"""
