"""Continuous forms of the jobs, as Structured Streaming queries.

Each ``*_stream`` function turns a streaming DataFrame of raw rows into a
streaming result; each ``run_*`` function starts the query with its sinks,
a checkpoint under the session's checkpoint folder, and returns the handle.
Re-running with the same checkpoint resumes where the last run stopped.
"""
