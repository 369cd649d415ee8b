"""Validation, quarantine, per-file deduplication, cross-file upsert and load logging."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from ferrule.functions.text import strip_edges
from ferrule.operators import ingest, quality, reporting

TYPES = [("GPC", "General Practitioner Visit", True), ("NRS", "Nurse Appointment", True), ("HVS", "Home Visit", False)]
FEED_SCHEMA = ("source_file_name string, line_number int, encounter_id string, patient_id string, practice_id string, "
               "encounter_date string, encounter_type_code string, clinician_id string, diagnosis_code string, "
               "cost string, source_file_date string")


def types(spark):
    return spark.createDataFrame(TYPES, "encounter_type_code string, encounter_type_name string, is_active boolean")


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


F1 = "patient_encounter_F01_20250301.csv"
F2 = "patient_encounter_F01_20250302.csv"

# Made-up feed lines: three good rows, an exact copy of the third, a blank patient and an unparseable date.
SIX = [
    (F1, 2, "1", "10", "301", "2025-03-01", "GPC", "9001", "J06", "45.00", "2025-03-01"),
    (F1, 3, "2", "11", "302", "2025-03-01", "NRS", "9002", "", "30.00", "2025-03-01"),
    (F1, 4, "3", "12", "303", "2025-02-28", "gpc ", "9003", " E11 ", "25.00", "2025-03-01"),
    (F1, 5, "3", "12", "303", "2025-02-28", "gpc ", "9003", " E11 ", "25.00", "2025-03-01"),
    (F1, 6, "4", "", "301", "2025-03-01", "GPC", "9001", "J06", "10.00", "2025-03-01"),
    (F1, 7, "5", "13", "301", "2025-02-30", "GPC", "9001", "J06", "10.00", "2025-03-01"),
]


def test_six_row_load(spark):
    raw = feed(spark, SIX)
    q = {r.line_number: r.error_reason for r in ingest.quarantine(raw, types(spark)).collect()}
    assert q == {6: "Invalid patient_id", 7: "Invalid encounter_date"}
    cur = ingest.curate(raw, types(spark)).collect()
    assert len(cur) == 3
    assert sum(r.cost for r in cur) == decimal.Decimal("100.00")
    by_id = {r.encounter_id: r for r in cur}
    assert by_id[3].encounter_type_code == "GPC" and by_id[3].diagnosis_code == "E11"
    assert by_id[2].diagnosis_code is None
    log = {r.step_name: r for r in ingest.load_log(raw, types(spark)).collect()}
    assert log["Load raw CSV"].rows_processed == 6
    assert log["Validate and deduplicate"].rows_rejected == 2
    assert (log["Upsert curated table"].rows_processed, log["Upsert curated table"].rows_inserted,
            log["Upsert curated table"].rows_updated) == (3, 3, 0)


def test_same_rows_in_later_file_update(spark):
    later = [(F2,) + r[1:] for r in SIX]
    raw = feed(spark, SIX + later)
    log = {(r.source_file_name, r.step_name): r for r in ingest.load_log(raw, types(spark)).collect()}
    up = log[(F2, "Upsert curated table")]
    assert (up.rows_inserted, up.rows_updated) == (0, 3)
    cur = ingest.curate(raw, types(spark)).collect()
    assert len(cur) == 3
    assert all(r.source_file_name == F2 for r in cur)
    assert all(r.created_datetime == dt.datetime(2025, 3, 2, 1) for r in cur)
    assert all(r.updated_datetime == dt.datetime(2025, 3, 3, 1) for r in cur)


def test_every_reason_in_order(spark):
    base = ["9", "20", "301", "2025-03-01", "GPC", "9001", "J06", "12.50", "2025-03-01"]

    def line(n, **over):
        vals = list(base)
        for k, v in over.items():
            vals[ingest.RAW_FIELDS.index(k)] = v
        return (F1, n, *vals)

    # Made-up broken values, one or two faults per line.
    rows = [
        line(2, encounter_id="n/a"), line(3, patient_id="P123"), line(4, practice_id="99999999999"),
        line(5, encounter_date="2025/03/14"), line(6, encounter_type_code="  "),
        line(7, encounter_type_code="XRAY"), line(8, clinician_id="1.5e3"), line(9, cost="12,50"),
        line(10, cost="-12.00"), line(11, source_file_date="2025-03"), line(12, encounter_date="2025-03-02"),
        line(13, encounter_id="", cost="free"), line(14, cost="12.345", source_file_date="2025-03-01\r"),
        line(15, encounter_type_code=" hvs"), line(16, diagnosis_code=None, cost=None),
    ]
    q = {r.line_number: r.error_reason for r in ingest.quarantine(feed(spark, rows), types(spark)).collect()}
    assert q == {
        2: "Invalid encounter_id", 3: "Invalid patient_id", 4: "Invalid practice_id", 5: "Invalid encounter_date",
        6: "Missing encounter_type_code", 7: "Unknown encounter_type_code", 8: "Invalid clinician_id",
        9: "Invalid cost", 10: "Negative cost not allowed", 11: "Invalid source_file_date",
        12: "Encounter date after source file date", 13: "Invalid encounter_id", 16: "Invalid cost",
    }
    cur = {r.encounter_type_code: r for r in ingest.curate(feed(spark, rows), types(spark)).collect()}
    assert cur["GPC"].cost == decimal.Decimal("12.35")
    assert cur["HVS"].encounter_type_name == "Home Visit"


def test_merge_is_order_independent(spark):
    raw1, raw2 = feed(spark, SIX), feed(spark, [(F2,) + r[1:9] + ("99.99", r[10]) for r in SIX])
    t = types(spark)
    one = ingest.curate(raw1.unionByName(raw2), t)
    a = ingest.merge_into(ingest.curate(raw1, t), ingest.curate(raw2, t))
    b = ingest.merge_into(ingest.curate(raw2, t), ingest.curate(raw1, t))
    cols = ingest.CURATED_COLUMNS
    assert sorted(one.select(*cols).collect()) == sorted(a.select(*cols).collect()) == sorted(b.select(*cols).collect())
    assert {r.cost for r in a.collect()} == {decimal.Decimal("99.99")}


def test_pending_files(spark):
    raw = feed(spark, SIX + [(F2,) + r[1:] for r in SIX])
    att = spark.createDataFrame(
        [(1, F1, "FAILED", dt.datetime(2025, 3, 2, 1)), (2, F1, "SUCCESS", dt.datetime(2025, 3, 2, 2)),
         (3, F2, "FAILED", dt.datetime(2025, 3, 3, 1)), (4, "other.csv", "SUCCESS", dt.datetime(2025, 3, 3, 1))],
        "attempt_id long, source_file_name string, load_status string, start_datetime timestamp_ntz",
    )
    rows = ingest.pending_files(raw.select("source_file_name"), att).collect()
    assert [(r.source_file_name, r.line_count, r.attempt_count, r.last_status) for r in rows] == [(F2, 6, 1, "FAILED")]
    assert rows[0].file_date == dt.date(2025, 3, 2)



def test_lines_are_sorted_only_where_those_of_a_key_meet(spark, capsys):
    capsys.readouterr()
    ingest.fold_files(ingest.conform(feed(spark, SIX), types(spark))).explain()
    folded, sent, lines = capsys.readouterr().out.partition("Exchange hashpartitioning")
    assert sent and "Aggregate" in folded and "Aggregate" not in lines and "Sort" not in lines


def test_keys_of_several_lines_are_known_from_the_fold(spark):
    valid = ingest.conform(feed(spark, SIX + SIX[:1] + [(F2,) + r[1:] for r in SIX]), types(spark))
    folded = ingest.fold_files(valid, count_lines=True)
    want = quality.duplicate_key_groups(valid).collect()
    assert want and sorted(quality.repeated_keys(folded).collect()) == sorted(want)


def test_edges_are_stripped_as_a_whole(spark):
    texts = ["a b", " a", "a\t", "\r\n a \t", "", "  ", None, "é ", "\x0ba"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strip_edges(F.col("t"))).collect()
    assert [r[0] for r in rows] == [t if t is None else t.strip(" \t\r\n") for t in texts]


def test_daily_figures_do_not_copy_encounters(spark, capsys):
    enc = ingest.fold_files(ingest.conform(feed(spark, SIX), types(spark)), tasks=7)
    capsys.readouterr()
    reporting.daily_kpis(enc).explain()
    plan = capsys.readouterr().out
    assert "Expand" not in plan and ", 7)" in plan
