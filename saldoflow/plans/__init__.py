"""Predefined pipelines (plans) that run on a directory of input tables.

Every plan is a function of `(spark, data_dir)` that returns a DataFrame. `data_dir` contains the
tables loaded by `saldoflow.sources.dataset` and is treated as read-only. Plans that write data use
a new directory under `spark.checkpoint.dir`; call the jobs directly to retain their output.
"""
