"""Outcome figures that may be published: no identifiers and no small groups of patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priorsight.functions.exprs import APPROVED, DENIED, month_start
from priorsight.operators.joins import left_join_dim
from priorsight.operators.staging import procedure_attributes

#: The smallest number of patients that a published figure may stand for.
MIN_PATIENTS = 11


def public_outcomes(requests: DataFrame, procedures: DataFrame, min_patients: int = MIN_PATIENTS) -> DataFrame:
    """Approved and denied current requests per payer, submission month and procedure specialty.

    A count that stands for fewer than ``min_patients`` distinct patients is
    NULL; a true 0 stays.  There are no totals, from which a hidden count could
    be worked out.  Requests without a patient id count for no patient.
    """
    specialty = procedure_attributes(procedures).select("procedure_code", F.col("specialty").alias("procedure_specialty"))
    decided = requests.where(F.col("status").isin(APPROVED, DENIED)).withColumn("submission_month", month_start("submitted_at"))
    group = ["payer_id", "submission_month", "procedure_specialty"]
    # Counting per patient first spreads a large group over many tasks.
    patients = left_join_dim(decided, specialty, "procedure_code").groupBy(*group, "status", "patient_id").agg(F.count("*").alias("n"))

    def published(status: str) -> F.Column:
        mine = F.col("status") == status
        requests_n = F.coalesce(F.sum(F.when(mine, F.col("n"))), F.lit(0))
        patients_n = F.count(F.when(mine, F.col("patient_id")))
        return F.when((requests_n == 0) | (patients_n >= min_patients), requests_n).alias(status)

    return patients.groupBy(*group).agg(published(APPROVED), published(DENIED))
