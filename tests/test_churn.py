"""Churn scores of patients."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ferrule.operators import churn


def test_history_is_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def practice(patient):
        computed.add(1)
        return patient % 3

    start = dt.date(2025, 1, 1)  # made-up visits; patients with an even id stop coming after half a year
    visits = [(p, start + dt.timedelta(days=d + p % 7), "GP") for p in range(60) for d in range(0, 180 if p % 2 == 0 else 360, 30)]
    enc = spark.createDataFrame(visits, "patient_id long, encounter_date date, encounter_type_code string")
    enc = enc.withColumns({"practice_id": practice("patient_id"), "cost": F.lit("10.00").cast("decimal(12,2)")})
    risk = {r.patient_id: r.churn_probability for r in churn.churn_risk(enc).collect()}
    assert computed.value == len(visits)
    assert len(risk) == 60 and min(risk[p] for p in range(0, 60, 2)) > max(risk[p] for p in range(1, 60, 2))
