"""Encounter feed ingest: validate, quarantine, type, deduplicate and fold files into the curated table.

A feed line is the nine CSV fields of one daily file as text, plus the file
name and the line number.  Every line is either quarantined with the first
failing reason or valid.  Valid lines are typed; within one file only the
first line per business key counts; files are applied in order of the date in
their name, then name, and a later file overwrites the value columns of a key
that an earlier file inserted.

The fold over files is expressed as one aggregation on the business key: the
winning line of a key is the one with the greatest (file date, file name,
-line number).  That is a single shuffle on a high-cardinality key, so a
feed that sends a large share of all lines spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrule.functions.text import blank_to_null, strip_edges

RAW_FIELDS = [
    "encounter_id",
    "patient_id",
    "practice_id",
    "encounter_date",
    "encounter_type_code",
    "clinician_id",
    "diagnosis_code",
    "cost",
    "source_file_date",
]

BUSINESS_KEY = [
    "encounter_id",
    "patient_id",
    "practice_id",
    "encounter_date",
    "encounter_type_code",
    "clinician_id",
]

CURATED_COLUMNS = BUSINESS_KEY[:5] + [
    "encounter_type_name",
    "clinician_id",
    "diagnosis_code",
    "cost",
    "source_file_date",
    "source_file_name",
    "created_datetime",
    "updated_datetime",
]

_ID_PATTERN = r"^[+-]?[0-9]+$"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_COST_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def file_date_of(name: Column) -> Column:
    """The yyyyMMdd date embedded in a feed file name (null if absent)."""
    digits = F.regexp_extract(name, r"_([0-9]{8})\.[A-Za-z]+$", 1)
    iso = F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2))
    return iso.try_cast("date")


def scheduled_load_time(file_date: Column) -> Column:
    """Load time of a file: the daily load runs at 01:00 on the day after the file date."""
    return F.date_add(file_date, 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(1))


def _parse_id(text: Column, bits: int) -> Column:
    cast = "bigint" if bits == 64 else "int"
    return F.when(text.rlike(_ID_PATTERN), text.try_cast(cast))


def _parse_date(text: Column) -> Column:
    # The pattern pins the yyyy-MM-dd shape, so a plain cast (which also
    # rejects impossible days such as Feb 30) parses it without a formatter.
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def _parse_cost(text: Column) -> Column:
    """The cost as sent; null if it is no number or too large for the curated table once rounded."""
    exact = text.try_cast("decimal(38,10)")
    fits = F.round(exact, 2).try_cast("decimal(12,2)").isNotNull()
    return F.when(text.rlike(_COST_PATTERN) & fits, exact)


def validate(raw: DataFrame, encounter_types: DataFrame) -> DataFrame:
    """Raw lines with typed fields and ``error_reason`` (null for a valid line).

    ``encounter_types`` is a fixed dimension of a handful of rows, so it is
    broadcast; every other column stays as read.
    """
    codes = F.broadcast(
        encounter_types.select(
            F.col("encounter_type_code").alias("_type_code"),
            F.col("encounter_type_name").alias("_type_name"),
        )
    )
    t = {c: strip_edges(F.col(c)) for c in RAW_FIELDS}
    df = raw.select(
        "*",
        _parse_id(t["encounter_id"], 64).alias("_encounter_id"),
        _parse_id(t["patient_id"], 64).alias("_patient_id"),
        _parse_id(t["practice_id"], 32).alias("_practice_id"),
        _parse_date(t["encounter_date"]).alias("_encounter_date"),
        F.upper(t["encounter_type_code"]).alias("_code"),
        _parse_id(t["clinician_id"], 32).alias("_clinician_id"),
        blank_to_null(F.col("diagnosis_code")).alias("_diagnosis"),
        _parse_cost(t["cost"]).alias("_cost"),
        _parse_date(t["source_file_date"]).alias("_file_date"),
    )
    df = df.join(codes, df["_code"] == codes["_type_code"], "left")
    reason = (
        F.when(F.col("_encounter_id").isNull(), "Invalid encounter_id")
        .when(F.col("_patient_id").isNull(), "Invalid patient_id")
        .when(F.col("_practice_id").isNull(), "Invalid practice_id")
        .when(F.col("_encounter_date").isNull(), "Invalid encounter_date")
        .when(F.coalesce(F.length("_code"), F.lit(0)) == 0, "Missing encounter_type_code")
        .when(F.col("_type_code").isNull(), "Unknown encounter_type_code")
        .when(F.col("_clinician_id").isNull(), "Invalid clinician_id")
        .when(F.col("_cost").isNull(), "Invalid cost")
        .when(F.col("_cost") < 0, "Negative cost not allowed")
        .when(F.col("_file_date").isNull(), "Invalid source_file_date")
        .when(F.col("_encounter_date") > F.col("_file_date"), "Encounter date after source file date")
    )
    return df.withColumn("error_reason", reason)


def quarantine(raw: DataFrame, encounter_types: DataFrame) -> DataFrame:
    """Lines failing validation, raw text unchanged, with the first failing reason."""
    checked = validate(raw, encounter_types)
    return checked.filter(F.col("error_reason").isNotNull()).select(
        "source_file_name", "line_number", *RAW_FIELDS, "error_reason"
    )


def conform(raw: DataFrame, encounter_types: DataFrame) -> DataFrame:
    """Valid lines typed: ids, dates, upper-case code with its name, diagnosis, cost."""
    checked = validate(raw, encounter_types)
    return checked.filter(F.col("error_reason").isNull()).select(
        F.col("_encounter_id").alias("encounter_id"),
        F.col("_patient_id").alias("patient_id"),
        F.col("_practice_id").alias("practice_id"),
        F.col("_encounter_date").alias("encounter_date"),
        F.col("_code").alias("encounter_type_code"),
        F.col("_type_name").alias("encounter_type_name"),
        F.col("_clinician_id").alias("clinician_id"),
        F.col("_diagnosis").alias("diagnosis_code"),
        F.round("_cost", 2).cast("decimal(12,2)").alias("cost"),
        F.col("_file_date").alias("source_file_date"),
        "source_file_name",
        "line_number",
        file_date_of(F.col("source_file_name")).alias("file_order_date"),
    )


def _file_order(prefix: str = "") -> Column:
    return F.struct(F.col(f"{prefix}file_order_date"), F.col(f"{prefix}source_file_name"))


def fold_files(valid: DataFrame, load_time=scheduled_load_time, count_lines: bool = False, tasks: int | None = None) -> DataFrame:
    """Apply typed lines file by file into an empty table, as one aggregation on the key.

    Within a file the lowest line number per key wins; across files the later
    file (date in name, then name) overwrites the value columns.  Rows are
    never deleted, so every key seen once is kept.  ``created_datetime`` is
    the load time of the first file carrying the key, ``updated_datetime`` that
    of the last.

    Few lines share a key, so the lines are sent to their keys' tasks as they are:
    grouping those of each task before would sort nearly all of them for nothing.
    With ``count_lines``, column ``lines`` says how many lines carry the key.
    ``tasks`` is the number of tasks that share the keys, if not the session's.
    """
    order = F.struct(F.col("file_order_date"), F.col("source_file_name"), -F.col("line_number"))
    values = F.struct(
        "encounter_type_name", "diagnosis_code", "cost", "source_file_date", "source_file_name"
    )
    agg = valid.repartition(*([tasks] if tasks else []), *BUSINESS_KEY).groupBy(*BUSINESS_KEY).agg(
        F.max_by(values, order).alias("_v"),
        F.min(F.col("file_order_date")).alias("_first_date"),
        F.max(F.col("file_order_date")).alias("_last_date"),
        F.count(F.lit(1)).alias("lines"),
    )
    return agg.select(
        *BUSINESS_KEY[:5],
        F.col("_v.encounter_type_name").alias("encounter_type_name"),
        "clinician_id",
        F.col("_v.diagnosis_code").alias("diagnosis_code"),
        F.col("_v.cost").alias("cost"),
        F.col("_v.source_file_date").alias("source_file_date"),
        F.col("_v.source_file_name").alias("source_file_name"),
        load_time(F.col("_first_date")).alias("created_datetime"),
        load_time(F.col("_last_date")).alias("updated_datetime"),
        *(["lines"] if count_lines else []),
    )


def version_history(valid: DataFrame) -> DataFrame:
    """Every version of each encounter, with the dates of the files that started and ended it.

    A file starts a new version if its diagnosis or cost differs from the one before
    (a null equals a null), also if it goes back to an earlier value.  Of a file's
    lines for a key the first counts.  The newest version has no ``valid_to``.
    """
    value = F.struct("diagnosis_code", "cost")
    files = valid.groupBy(*BUSINESS_KEY, "file_order_date", "source_file_name").agg(F.min_by(value, "line_number").alias("_v"))
    in_order = Window.partitionBy(*BUSINESS_KEY).orderBy("file_order_date", "source_file_name")
    started = files.withColumn("_before", F.lag("_v").over(in_order)).filter(~F.col("_v").eqNullSafe(F.col("_before")))
    return started.select(
        *BUSINESS_KEY, F.row_number().over(in_order).alias("version"), "_v.diagnosis_code", "_v.cost", "source_file_name",
        F.col("file_order_date").alias("valid_from"), F.lead("file_order_date").over(in_order).alias("valid_to"),
    )


def merge_into(existing: DataFrame, batch: DataFrame, load_time=scheduled_load_time) -> DataFrame:
    """Upsert a folded batch into an existing curated table, as one aggregation on the key.

    Each row's values come from its source file, and the file later in
    (date in name, name) order wins, whichever was loaded first; the creation
    time is that of the earliest file carrying the key.  So the merge is
    associative and commutative: loading files in one batch, in several
    batches or in a different arrival order gives the same table.  A file that
    is loaded again brings its own corrections.  Rows are never deleted.
    """
    keep = [c for c in CURATED_COLUMNS if c not in BUSINESS_KEY]
    both = existing.select(*BUSINESS_KEY, *keep, F.lit(False).alias("_loaded_now")).unionByName(
        batch.select(*BUSINESS_KEY, *keep, F.lit(True).alias("_loaded_now"))
    )
    order = F.struct(file_date_of(F.col("source_file_name")), F.col("source_file_name"), F.col("_loaded_now"))
    values = F.struct("encounter_type_name", "diagnosis_code", "cost", "source_file_date", "source_file_name",
                      "updated_datetime")
    agg = both.repartition(*BUSINESS_KEY).groupBy(*BUSINESS_KEY).agg(
        F.max_by(values, order).alias("_v"),
        F.min("created_datetime").alias("created_datetime"),
    )
    return agg.select(
        *BUSINESS_KEY[:5],
        F.col("_v.encounter_type_name").alias("encounter_type_name"),
        "clinician_id",
        F.col("_v.diagnosis_code").alias("diagnosis_code"),
        F.col("_v.cost").alias("cost"),
        F.col("_v.source_file_date").alias("source_file_date"),
        F.col("_v.source_file_name").alias("source_file_name"),
        "created_datetime",
        F.col("_v.updated_datetime").alias("updated_datetime"),
    )


def apply_corrections(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert the folded lines of files sent again, corrected, under their first names.

    A corrected line replaces the values of its key whichever file wrote them
    before, and keeps the key's creation time.  Keys missing from a corrected
    file stay.
    """
    values = [c for c in CURATED_COLUMNS if c not in (*BUSINESS_KEY, "created_datetime")]
    both = existing.withColumn("_corrected", F.lit(False)).unionByName(batch.withColumn("_corrected", F.lit(True)))
    merged = both.repartition(*BUSINESS_KEY).groupBy(*BUSINESS_KEY).agg(
        F.max_by(F.struct(*values), "_corrected").alias("_v"),
        F.min_by("created_datetime", "_corrected").alias("created_datetime"),
    )
    return merged.select(*BUSINESS_KEY, "_v.*", "created_datetime").select(*CURATED_COLUMNS)


def correction_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per encounter date that corrections touched: encounters added and changed, and cost before and after.

    An encounter has changed if its diagnosis or cost differs; another source
    file alone is no change.
    """
    old = before.select(*BUSINESS_KEY, F.struct("diagnosis_code", "cost").alias("_old"))
    both = after.join(old, BUSINESS_KEY, "left")
    same = F.col("diagnosis_code").eqNullSafe(F.col("_old.diagnosis_code")) & F.col("cost").eqNullSafe(F.col("_old.cost"))

    def total(cost: str) -> Column:
        return F.coalesce(F.sum(cost), F.lit(0)).cast("decimal(18,2)")

    days = both.groupBy("encounter_date").agg(
        F.count_if(F.col("_old").isNull()).alias("added_encounters"),
        F.count_if(F.col("_old").isNotNull() & ~same).alias("changed_encounters"),
        F.count(F.lit(1)).alias("encounters_after"),
        total("_old.cost").alias("cost_before"),
        total("cost").alias("cost_after"),
    )
    return days.filter((F.col("added_encounters") > 0) | (F.col("changed_encounters") > 0))


def curate(raw: DataFrame, encounter_types: DataFrame) -> DataFrame:
    """The curated encounter table built from every feed file into an empty table."""
    return fold_files(conform(raw, encounter_types))


def load_log(raw: DataFrame, encounter_types: DataFrame, prior_keys: DataFrame | None = None) -> DataFrame:
    """The run log of loading raw lines (``log_of_judged``)."""
    return log_of_judged(raw, quarantine(raw, encounter_types), conform(raw, encounter_types), prior_keys)


def log_of_judged(raw: DataFrame, rejected: DataFrame, valid: DataFrame, prior_keys: DataFrame | None = None) -> DataFrame:
    """Four run-log rows per file: raw, validate, upsert and completion counts.

    ``rejected`` and ``valid`` are the results of ``quarantine`` and ``conform`` for
    the ``raw`` lines; if they have been stored, no line is checked again.

    A key counts as inserted in the first file that carries it (and not in
    ``prior_keys``, the keys already in the target before the run), and as
    updated in every later file.  Copies of a key within a file are dropped,
    not rejected.
    """
    fault = F.lit(True).alias("_fault")
    judged = raw.select("source_file_name", F.lit(False).alias("_fault")).unionByName(rejected.select("source_file_name", fault))
    per_file = judged.groupBy("source_file_name").agg(F.count_if(~F.col("_fault")).alias("lines"), F.count_if("_fault").alias("rejected"))
    pairs = valid.select(*BUSINESS_KEY, "file_order_date", "source_file_name").distinct()
    first = F.min(_file_order()).over(_key_window())
    pairs = pairs.withColumn("_first", first)
    is_first = (F.col("_first.file_order_date").eqNullSafe(F.col("file_order_date"))) & (
        F.col("_first.source_file_name") == F.col("source_file_name")
    )
    if prior_keys is not None:
        known = prior_keys.select(*BUSINESS_KEY).distinct().withColumn("_known", F.lit(True))
        pairs = pairs.join(known, BUSINESS_KEY, "left")
        is_first = is_first & F.col("_known").isNull()
    upserts = pairs.groupBy("source_file_name").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(is_first).alias("inserted"),
    )
    f = per_file.join(upserts, "source_file_name", "left").select(
        "source_file_name",
        "lines",
        "rejected",
        F.coalesce("kept", F.lit(0)).alias("kept"),
        F.coalesce("inserted", F.lit(0)).alias("inserted"),
    ).withColumn("updated", F.col("kept") - F.col("inserted"))
    null = F.lit(None).cast("bigint")
    names = ["step_name", "rows_processed", "rows_inserted", "rows_updated", "rows_rejected"]

    def step(*cols):
        return F.struct(*[c.alias(n) for c, n in zip(cols, names)])

    steps = F.array(
        step(F.lit("Load raw CSV"), F.col("lines"), null, null, null),
        step(F.lit("Validate and deduplicate"), F.col("lines"), null, null, F.col("rejected")),
        step(F.lit("Upsert curated table"), F.col("kept"), F.col("inserted"), F.col("updated"), null),
        step(F.lit("ETL complete"), F.col("lines"), F.col("inserted"), F.col("updated"), F.col("rejected")),
    )
    return f.select("source_file_name", F.inline(steps)).select(
        "source_file_name",
        "step_name",
        F.lit("SUCCESS").alias("status"),
        F.col("rows_processed").cast("bigint"),
        F.col("rows_inserted").cast("bigint"),
        F.col("rows_updated").cast("bigint"),
        F.col("rows_rejected").cast("bigint"),
    )


def _key_window():
    from pyspark.sql import Window

    return Window.partitionBy(*BUSINESS_KEY)


def pending_files(feed: DataFrame, attempts: DataFrame) -> DataFrame:
    """Feed files without a SUCCESS attempt, with size and attempt history.

    The attempt log is small next to the feed (one row per attempt), and the
    per-file summaries on both sides are one row per file, so the final join is
    between two file-grain frames.
    """
    files = feed.groupBy("source_file_name").agg(F.count(F.lit(1)).alias("line_count"))
    hist = attempts.groupBy("source_file_name").agg(
        F.count(F.lit(1)).alias("attempt_count"),
        F.max_by("load_status", F.struct("start_datetime", "attempt_id")).alias("last_status"),
        F.max(F.when(F.col("load_status") == "SUCCESS", F.lit(True))).alias("_loaded"),
    )
    out = files.join(hist, "source_file_name", "left").filter(F.col("_loaded").isNull())
    return out.select(
        "source_file_name",
        file_date_of(F.col("source_file_name")).alias("file_date"),
        "line_count",
        F.coalesce("attempt_count", F.lit(0)).cast("bigint").alias("attempt_count"),
        "last_status",
    )


def successful_files(attempts: DataFrame) -> DataFrame:
    """File names with at least one SUCCESS attempt."""
    return attempts.filter(F.col("load_status") == "SUCCESS").select("source_file_name").distinct()
