"""Continuous versions of the load with Structured Streaming.

Every sink goes through ``foreachBatch`` and writes a micro-batch's rows
under that micro-batch's id, replacing what a replayed micro-batch wrote
before, so a restart from the checkpoint neither loses nor repeats rows.
"""
