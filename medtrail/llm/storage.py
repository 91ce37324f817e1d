"""Intermediate tables of a job in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from medtrail.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a new Parquet table under ``spark.checkpoint.dir`` and read back.

    Like a checkpoint it cuts lineage and survives lost executors. Unlike one it lets
    later reads skip columns, and Spark knows its size: a join broadcasts the table
    only when it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles
    otherwise. The folder may be emptied once the job's result has been used.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
