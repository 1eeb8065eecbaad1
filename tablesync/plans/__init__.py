"""Batch jobs: each reads its inputs, applies operators and writes its tables.

A job takes ``(spark, data_dir)`` and returns its result. Jobs that write also take ``output``,
the folder for their tables. Reusing a folder resumes the previous run and processes new input.
If ``output`` is omitted, a new folder is created under ``spark.checkpoint.dir``.
"""
