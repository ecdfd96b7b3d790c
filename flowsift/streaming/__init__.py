"""Structured Streaming jobs over file sources.

Each job processes all available data and returns its result; with ``follow`` it keeps running on a trigger interval.
Progress is checkpointed in ``output_dir``, so a job restarted with the same folder resumes where it stopped.
"""
