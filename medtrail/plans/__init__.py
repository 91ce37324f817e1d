"""Whole jobs over a folder of tables: one function per job, ``(spark, data_dir, ...) -> DataFrame``."""
