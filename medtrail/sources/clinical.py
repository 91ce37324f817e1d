"""Loaders from raw clinical extracts to the three phenotyping views.

The raw tables are wide exports whose columns are picked by position, as the
extract layouts fix them. Member ids are lower-cased so that 'MBR...' and
'mbr...' are one patient; names and codes are lower-cased but not trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medtrail.functions.expressions import parse_zoned_timestamp

# Zero-based column positions in the raw extracts.
MEDICATION_COLUMNS = {"patient": 1, "time": 11, "medicine": 3}
LAB_COLUMNS = {"patient": 1, "time": 8, "test_name": 11, "value": 14}


def _at(df: DataFrame, position: int):
    return F.col(f"`{df.columns[position]}`")


# Plain or scientific notation; words such as NaN and suffixes such as 5d are not numbers.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def load_medications(raw: DataFrame) -> DataFrame:
    """(patient_id, order_time, medicine) from raw medication orders."""
    return raw.select(
        F.lower(_at(raw, MEDICATION_COLUMNS["patient"])).alias("patient_id"),
        parse_zoned_timestamp(_at(raw, MEDICATION_COLUMNS["time"])).alias("order_time"),
        F.lower(_at(raw, MEDICATION_COLUMNS["medicine"])).alias("medicine"),
    )


def load_lab_results(raw: DataFrame) -> DataFrame:
    """(patient_id, result_time, test_name, value) from raw lab results.

    Rows with a null or empty result are dropped; thousands commas are
    removed, and text that is still not a number gives a null value.
    """
    result = _at(raw, LAB_COLUMNS["value"])
    number = F.regexp_replace(result, ",", "")
    return (raw.filter(result.isNotNull() & (result != ""))
            .select(
                F.lower(_at(raw, LAB_COLUMNS["patient"])).alias("patient_id"),
                parse_zoned_timestamp(_at(raw, LAB_COLUMNS["time"])).alias("result_time"),
                F.lower(_at(raw, LAB_COLUMNS["test_name"])).alias("test_name"),
                F.when(number.rlike(NUMBER_PATTERN), number.try_cast("double")).alias("value"),
            ))


def load_diagnostics(encounters: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """(patient_id, event_time, code): every encounter with each of its codes.

    An encounter without a code keeps one row with a null code, so its
    patient stays in the population; codes of unknown encounters drop out.
    """
    enc = encounters.select(
        F.col("encounter_id"),
        F.lower("member_id").alias("patient_id"),
        parse_zoned_timestamp("encounter_datetime").alias("event_time"),
    )
    dx = diagnoses.select("encounter_id", F.lower("code").alias("code"))
    return enc.join(dx, "encounter_id", "left").select("patient_id", "event_time", "code")
