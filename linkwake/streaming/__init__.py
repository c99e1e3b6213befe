"""Streaming jobs.

Each job is a function (spark, data_dir, out_dir=None, options=...) that processes the available input, writes its
checkpoints and tables to `out_dir` and returns the stored result. Rerunning with the same `out_dir` resumes from the
last checkpoint.
"""
