"""Named queries and whole jobs.  Each query takes ``(spark, data_dir, ...)``."""
