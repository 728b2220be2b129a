"""Ready-to-run jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` contains the tables defined in ``marketweave.sources.tables``. Jobs that write data
also accept an ``output`` folder, which defaults to a new scratch folder. Streaming jobs replay
the stored history, resuming any unfinished replay found in ``output``.
"""
