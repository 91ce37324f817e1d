"""Declared schemas of the input tables."""

from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_description", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("value", T.DoubleType()),
])

MORTALITY_SCHEMA = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("death_date", T.DateType()),
    T.StructField("label", T.IntegerType()),
])

FEATURE_MAP_SCHEMA = T.StructType([
    T.StructField("feature_id", T.IntegerType()),
    T.StructField("feature", T.StringType()),
])

SPARSE_PAIR = T.StructType([
    T.StructField("feature_id", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

SPARSE_ROW = T.ArrayType(SPARSE_PAIR)

WEIGHT_SCHEMA = T.StructType([
    T.StructField("model_id", T.IntegerType()),
    T.StructField("feature_id", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
])

DATE_FORMAT = "yyyy-MM-dd"
