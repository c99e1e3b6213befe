"""Batch jobs.

Each job is a function (spark, data_dir) that reads input tables, combines operators and returns a DataFrame. Jobs that
write output also take `out_dir`, which defaults to a new folder under the cluster's shared folder.
"""
