"""Monthly activity from stored days, against the trend computed from all encounters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ferrule.operators import reporting
from ferrule.plans import activity, encounters
from ferrule.session import run_folder

SCHEMA = "encounter_date date, patient_id long, practice_id int, clinician_id int, cost decimal(12,2)"


def test_a_corrected_day_replaces_its_ids(spark):
    def day(month, number, *patients):  # made-up encounters
        return [(dt.date(2025, month, number), patient, 1, patient % 2, Decimal(10)) for patient in patients]

    store = run_folder(spark, "activity-test")
    january, february = day(1, 1, 1, 2, 2, 40_000) + day(1, 31, 2, 0, -5), day(2, 1, 1)
    activity.store_days(spark.createDataFrame(january + february, SCHEMA), store)
    corrected = day(1, 31, 2, 3_000_000_000)
    for _ in range(2):
        activity.store_days(spark.createDataFrame(corrected, SCHEMA), store)
    want = reporting.monthly_executive_trend(spark.createDataFrame(january[:4] + corrected + february, SCHEMA))
    got = activity.monthly_trend(spark, store)
    assert got.dtypes == want.dtypes and sorted(got.collect()) == sorted(want.collect())
    assert [r.patients for r in sorted(got.collect())] == [4, 1]


def test_trend_of_stored_days_is_that_of_all_encounters(spark, small):
    got, want = activity.monthly_trend_refresh(spark, small), encounters.monthly_executive_trend(spark, small)
    assert sorted(got.collect()) == sorted(want.collect())
