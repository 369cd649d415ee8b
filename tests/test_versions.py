"""Versions of encounters that later files changed."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ferrule.operators import ingest
from ferrule.plans import encounters

SCHEMA = (
    "encounter_id long, patient_id long, practice_id int, encounter_date date, encounter_type_code string, clinician_id int, "
    "file_order_date date, source_file_name string, line_number int, diagnosis_code string, cost decimal(12,2)"
)


def test_versions_start_where_a_value_changes(spark):
    day = [dt.date(2025, 1, d) for d in range(1, 8)]

    def line(key, date, name, number, diagnosis, cost):
        return (key, 1, 1, day[0], "GP", 1, day[date], name, number, diagnosis, Decimal(cost))

    valid = spark.createDataFrame([  # made-up lines
        line(1, 1, "a", 5, "X", 1), line(1, 1, "a", 9, "Y", 1), line(1, 2, "b", 1, "X", 1), line(1, 3, "c", 1, None, 1),
        line(1, 4, "d", 1, None, 1), line(1, 4, "e", 1, "X", 1), line(1, 6, "f", 1, "x", 1), line(2, 2, "b", 2, None, 3),
    ], SCHEMA)
    got = [(r.encounter_id, r.version, r.diagnosis_code, r.source_file_name, r.valid_from, r.valid_to)
           for r in ingest.version_history(valid).orderBy("encounter_id", "version").collect()]
    assert got == [
        (1, 1, "X", "a", day[1], day[3]), (1, 2, None, "c", day[3], day[4]), (1, 3, "X", "e", day[4], day[6]),
        (1, 4, "x", "f", day[6], None), (2, 1, None, "b", day[2], None),
    ]


def test_newest_versions_are_the_curated_table(spark, small):
    columns = [*ingest.BUSINESS_KEY, "diagnosis_code", "cost"]
    newest = encounters.encounter_version_history(spark, small).filter("valid_to IS NULL").select(columns)
    table = encounters.curated(spark, small).select(columns)
    assert newest.exceptAll(table).count() == table.exceptAll(newest).count() == 0 < newest.count()
