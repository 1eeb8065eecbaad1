"""DataFrame-to-DataFrame transformations.

Most are lazy. Those that detect hot keys, iterate, or reuse an intermediate result run Spark jobs
eagerly and store their intermediate results under ``spark.checkpoint.dir``.
"""
