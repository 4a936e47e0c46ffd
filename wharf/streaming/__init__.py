"""Incremental loads and stateful stream jobs (Structured Streaming).

File sources track which staged files each query has read in its checkpoint,
so a restart resumes where it stopped and a rerun with no new file adds
nothing.  Micro-batch outputs are written per batch id and overwritten if a
batch is replayed after a failure, which makes the sinks exactly-once.
"""
