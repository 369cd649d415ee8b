"""Data-quality rules over the curated encounter table, checked for all dates in one plan.

Each rule returns rows of the common result shape (rule_code, metric_date,
dimension_1, metric_value, baseline_value, threshold_min, threshold_max,
status, rows_affected, message_text).  History lookbacks are calendar days
before the metric date, expressed as range windows over the one-row-per-date
(or per date and type) aggregates, so no date rescans the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.functions.numeric import d4, ratio
from ferrule.operators.common import grouped, with_texts
from ferrule.operators.ingest import BUSINESS_KEY

RESULT_COLUMNS = [
    "rule_code",
    "metric_date",
    "dimension_1",
    "metric_value",
    "baseline_value",
    "threshold_min",
    "threshold_max",
    "status",
    "rows_affected",
    "message_text",
]

# Rule catalogue: code, what the rule finds, category, severity, active by default.
RULE_CATALOGUE = [
    ("VOL_DAILY_TOTAL", "Day with far more or fewer encounters than the weeks before", "Volume", "CRITICAL", True),
    ("COMP_DIAGNOSIS_NULL", "Day with many encounters that lack a diagnosis", "Completeness", "WARN", True),
    ("DUP_BUSINESS_KEY", "Encounter delivered more than once", "Uniqueness", "CRITICAL", True),
    ("REF_PRACTICE", "Encounter at a practice that is not registered", "Referential", "CRITICAL", True),
    ("REF_ENCOUNTER_TYPE", "Encounter of a type that is not registered", "Referential", "CRITICAL", True),
    ("DIST_ENCOUNTER_TYPE", "Encounter type with another share of the day than before", "Distribution", "WARN", True),
    ("OUTLIER_COST", "Encounter far dearer than those of the month before", "Outlier", "WARN", True),
    ("VOL_PRACTICE_MINIMUM", "Active practice with too few encounters on a day", "Volume", "WARN", False),
]

DEC = "decimal(18,4)"


def rule_catalogue(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        RULE_CATALOGUE, "rule_code string, rule_name string, rule_category string, severity string, is_active boolean"
    )


def _result(df: DataFrame, **cols: Column) -> DataFrame:
    defaults = {c: F.lit(None) for c in RESULT_COLUMNS}
    defaults.update(cols)
    types = {
        "rule_code": "string", "metric_date": "date", "dimension_1": "string", "metric_value": DEC,
        "baseline_value": DEC, "threshold_min": DEC, "threshold_max": DEC, "status": "string",
        "rows_affected": "bigint", "message_text": "string",
    }
    return df.select(*[defaults[c].cast(types[c]).alias(c) for c in RESULT_COLUMNS])


def _day_number(d: Column) -> Column:
    return F.unix_date(d)


def daily_metrics(enc: DataFrame) -> DataFrame:
    """One metric row per encounter date: volume, distinct entities, cost statistics, diagnosis gaps."""
    figures = [
        F.count(F.lit(1)).alias("total_records"),
        F.sum("cost").alias("_total"),
        F.min("cost").alias("_min"),
        F.max("cost").alias("_max"),
        F.count_if(F.coalesce(F.length(F.trim("diagnosis_code")), F.lit(0)) == 0).alias("null_diagnosis_count"),
    ]
    entities = {f"{c}_id": f"distinct_{c}s" for c in ("patient", "practice", "clinician")}
    g = grouped(enc, ["encounter_date"], figures, entities)
    return with_texts(g, enc, ["encounter_date"], "source_file_name").select(
        F.col("encounter_date").alias("metric_date"),
        F.col("source_file_name").alias("max_source_file_name"),
        "total_records",
        "distinct_patients",
        "distinct_practices",
        "distinct_clinicians",
        ratio(F.col("_total"), F.col("total_records"), 4).alias("avg_cost"),
        F.col("_min").cast(DEC).alias("min_cost"),
        F.col("_max").cast(DEC).alias("max_cost"),
        F.col("_total").cast(DEC).alias("total_cost"),
        "null_diagnosis_count",
        ratio(F.col("null_diagnosis_count"), F.col("total_records"), 4).alias("null_diagnosis_rate"),
    )


def merge_daily(history: DataFrame, fresh: DataFrame, date: str = "metric_date") -> DataFrame:
    """Upsert fresh rows into a history: all rows of a date that has fresh ones give way to them."""
    kept = history.join(fresh.select(date).distinct(), date, "left_anti")
    return kept.unionByName(fresh)


def volume_anomaly(metrics: DataFrame, lookback: int = 14, min_history: int = 7, k: int = 2) -> DataFrame:
    """Volume outside mean +/- k sd of the previous ``lookback`` calendar days fails."""
    w = Window.orderBy(_day_number(F.col("metric_date"))).rangeBetween(-lookback, -1)
    m = metrics.select(
        "metric_date",
        "total_records",
        d4(F.avg("total_records").over(w)).alias("_base"),
        F.coalesce(d4(F.stddev_samp("total_records").over(w)), F.lit(0).cast(DEC)).alias("_sd"),
        F.count("total_records").over(w).alias("_hist"),
    )
    enough = F.col("_hist") >= min_history
    lo = F.col("_base") - k * F.col("_sd")
    hi = F.col("_base") + k * F.col("_sd")
    v = F.col("total_records")
    ok = (v >= lo) & (v <= hi)
    status = F.when(~enough, "INFO").when(ok, "PASS").otherwise("FAIL")
    return _result(
        m,
        rule_code=F.lit("VOL_DAILY_TOTAL"),
        metric_date=F.col("metric_date"),
        metric_value=v,
        baseline_value=F.col("_base"),
        threshold_min=F.when(enough, lo),
        threshold_max=F.when(enough, hi),
        status=status,
        rows_affected=F.when(enough & ~ok, v).otherwise(0),
        message_text=F.format_string(
            "Daily volume %d against baseline %s over %d history days", v, F.col("_base").cast("string"), F.col("_hist")
        ),
    )


def completeness(metrics: DataFrame, max_rate: float = 0.10) -> DataFrame:
    """Warn where the share of encounters without a diagnosis exceeds ``max_rate``."""
    rate = F.col("null_diagnosis_rate")
    limit = F.lit(max_rate).cast(DEC)
    return _result(
        metrics,
        rule_code=F.lit("COMP_DIAGNOSIS_NULL"),
        metric_date=F.col("metric_date"),
        metric_value=rate,
        threshold_max=limit,
        status=F.when(rate <= limit, "PASS").otherwise("WARN"),
        rows_affected=F.col("null_diagnosis_count"),
        message_text=F.format_string("Null diagnosis rate %s", rate.cast("string")),
    )


def duplicate_key_groups(valid: DataFrame) -> DataFrame:
    """Business keys carried by more than one valid line, with the line count."""
    by_key = valid.select(*BUSINESS_KEY).repartition(*BUSINESS_KEY)  # few share one, so grouping within tasks first saves nothing
    return repeated_keys(by_key.groupBy(*BUSINESS_KEY).agg(F.count(F.lit(1)).alias("lines")))


def repeated_keys(counted: DataFrame) -> DataFrame:
    """The result of ``duplicate_key_groups`` from encounters with their number of ``lines``."""
    return counted.filter(F.col("lines") > 1).select(*BUSINESS_KEY, "lines")


def duplicate_keys(valid: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Per date of the valid lines: business keys delivered more than once; any fails the date.

    ``groups`` is the result of ``duplicate_key_groups``, if it has been stored.
    """
    dates = valid.select(F.col("encounter_date").alias("metric_date")).distinct()
    groups = duplicate_key_groups(valid) if groups is None else groups
    dup = groups.groupBy(F.col("encounter_date").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    d = dates.join(dup, "metric_date", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    return _result(
        d,
        rule_code=F.lit("DUP_BUSINESS_KEY"),
        metric_date=F.col("metric_date"),
        metric_value=F.col("_n"),
        threshold_min=F.lit(0),
        threshold_max=F.lit(0),
        status=F.when(F.col("_n") > 0, "FAIL").otherwise("PASS"),
        rows_affected=F.col("_n"),
        message_text=F.format_string("%d business keys delivered more than once", F.col("_n")),
    )


def _orphan_flags(enc: DataFrame, practices: DataFrame, encounter_types: DataFrame) -> DataFrame:
    """Curated rows flagged when their practice or type has no dimension row (dimensions are fixed and small)."""
    p = F.broadcast(practices.select(F.col("practice_id").alias("_pid")).distinct())
    t = F.broadcast(encounter_types.select(F.col("encounter_type_code").alias("_tcode")).distinct())
    e = enc.join(p, enc["practice_id"] == p["_pid"], "left").join(t, F.col("encounter_type_code") == t["_tcode"], "left")
    return e.withColumn("_bad_practice", F.col("_pid").isNull()).withColumn("_bad_type", F.col("_tcode").isNull())


def orphans(enc: DataFrame, practices: DataFrame, encounter_types: DataFrame) -> DataFrame:
    """Per date, REF_PRACTICE and REF_ENCOUNTER_TYPE counts of curated rows without a dimension row."""
    f = _orphan_flags(enc, practices, encounter_types)
    g = f.groupBy(F.col("encounter_date").alias("metric_date")).agg(
        F.count_if("_bad_practice").alias("REF_PRACTICE"), F.count_if("_bad_type").alias("REF_ENCOUNTER_TYPE")
    )
    long = g.select("metric_date", F.inline(F.array(
        F.struct(F.lit("REF_PRACTICE").alias("rule_code"), F.col("REF_PRACTICE").alias("_n")),
        F.struct(F.lit("REF_ENCOUNTER_TYPE").alias("rule_code"), F.col("REF_ENCOUNTER_TYPE").alias("_n")),
    )))
    return _result(
        long,
        rule_code=F.col("rule_code"),
        metric_date=F.col("metric_date"),
        metric_value=F.col("_n"),
        threshold_min=F.lit(0),
        threshold_max=F.lit(0),
        status=F.when(F.col("_n") > 0, "FAIL").otherwise("PASS"),
        rows_affected=F.col("_n"),
        message_text=F.format_string("%d rows without a dimension match", F.col("_n")),
    )


def daily_types(enc: DataFrame) -> DataFrame:
    """Encounters per date and type."""
    return enc.groupBy("encounter_date", "encounter_type_code").agg(F.count(F.lit(1)).alias("encounters"))


def distribution_drift(types: DataFrame, lookback: int = 14, min_history: int = 7, max_diff: float = 0.15) -> DataFrame:
    """Warn when a type's share of the day moves more than ``max_diff`` from its mean share on prior days.

    ``types`` is the result of ``daily_types``.
    """
    g = types.withColumnRenamed("encounters", "_n")
    day = Window.partitionBy("encounter_date")
    g = g.withColumn("_share", ratio(F.col("_n"), F.sum("_n").over(day), 4))
    w = Window.partitionBy("encounter_type_code").orderBy(_day_number(F.col("encounter_date"))).rangeBetween(
        -lookback, -1
    )
    g = g.withColumn("_base", d4(F.avg("_share").over(w))).withColumn("_hist", F.count("_share").over(w))
    enough = F.col("_hist") >= min_history
    limit = F.lit(max_diff).cast(DEC)
    ok = F.abs(F.col("_share") - F.col("_base")) <= limit
    status = F.when(~enough, "INFO").when(ok, "PASS").otherwise("WARN")
    return _result(
        g,
        rule_code=F.lit("DIST_ENCOUNTER_TYPE"),
        metric_date=F.col("encounter_date"),
        dimension_1=F.col("encounter_type_code"),
        metric_value=F.col("_share"),
        baseline_value=F.when(enough, F.col("_base")),
        threshold_max=limit,
        status=status,
        rows_affected=F.when(enough & ~ok, F.col("_n")).otherwise(0),
        message_text=F.format_string("Share %s of type %s", F.col("_share").cast("string"), F.col("encounter_type_code")),
    )


def daily_costs(enc: DataFrame) -> DataFrame:
    """Per date: number of encounters, exact sum of their costs and of the squares."""
    c = F.col("cost").cast("decimal(12,2)")
    return enc.groupBy("encounter_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(c).alias("_s"), F.sum(c * c).alias("_ss")
    )


def cost_thresholds(daily: DataFrame, lookback: int = 30, min_rows: int = 10, k: int = 3) -> DataFrame:
    """Per date, the outlier threshold mean + k sd over all rows of the previous ``lookback`` days.

    ``daily`` is the result of ``daily_costs``; running sums over its range window
    give the history's mean and sample variance.
    """
    w = Window.orderBy(_day_number(F.col("encounter_date"))).rangeBetween(-lookback, -1)
    h = daily.select(
        "encounter_date",
        F.sum("_n").over(w).alias("hn"),
        F.sum("_s").over(w).alias("hs"),
        F.sum("_ss").over(w).alias("hss"),
    )
    n = F.col("hn").cast("decimal(20,0)")
    mean = F.col("hs") / n
    var = (n * F.col("hss") - F.col("hs") * F.col("hs")) / (n * (n - 1))
    sd = F.sqrt(F.greatest(var, F.lit(0)).cast("double"))
    t = F.when(F.col("hn") >= min_rows, d4(mean.cast("double") + k * sd))
    return h.select("encounter_date", "hn", d4(mean).alias("history_mean"), t.alias("threshold"))


def cost_outlier_rows(enc: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Encounter rows costing more than their date's threshold."""
    th = thresholds.filter(F.col("threshold").isNotNull()).select("encounter_date", "threshold", "history_mean")
    return enc.join(F.broadcast(th), "encounter_date").filter(  # one row per calendar day
        F.col("cost") > F.col("threshold")
    )


def cost_outliers(enc: DataFrame, th: DataFrame) -> DataFrame:
    """Per date of ``th`` (``cost_thresholds``): rows above the threshold; WARN if any."""
    flagged = cost_outlier_rows(enc, th).groupBy("encounter_date").agg(
        F.count(F.lit(1)).alias("_flagged"), F.max("cost").alias("_max_cost")
    )
    d = th.join(flagged, "encounter_date", "left").withColumn("_flagged", F.coalesce("_flagged", F.lit(0)))
    hit = F.col("_flagged") > 0
    return _result(
        d,
        rule_code=F.lit("OUTLIER_COST"),
        metric_date=F.col("encounter_date"),
        metric_value=F.col("_max_cost"),
        baseline_value=F.when(hit, F.col("history_mean")),
        threshold_max=F.when(hit, F.col("threshold")),
        status=F.when(hit, "WARN").otherwise("PASS"),
        rows_affected=F.col("_flagged"),
        message_text=F.format_string("%d encounters above the cost threshold", F.col("_flagged")),
    )


def minimum_volume(enc: DataFrame, practices: DataFrame, minimum: int = 1) -> DataFrame:
    """Warn for each active practice and encounter date with fewer than ``minimum`` encounters.

    The candidates are the encounter dates crossed with the active practices:
    two dimension-sized sets, the practice side broadcast.
    """
    dates = enc.select(F.col("encounter_date").alias("metric_date")).distinct()
    active = F.broadcast(practices.filter(F.col("is_active")).select("practice_id").distinct())
    counts = enc.groupBy(F.col("encounter_date").alias("metric_date"), "practice_id").agg(F.count(F.lit(1)).alias("_n"))
    cand = dates.crossJoin(active).join(counts, ["metric_date", "practice_id"], "left")
    cand = cand.withColumn("_n", F.coalesce("_n", F.lit(0))).filter(F.col("_n") < minimum)
    out = _result(
        cand,
        rule_code=F.lit("VOL_PRACTICE_MINIMUM"),
        metric_date=F.col("metric_date"),
        dimension_1=F.col("practice_id").cast("string"),
        metric_value=F.col("_n"),
        threshold_min=F.lit(minimum),
        status=F.lit("WARN"),
        rows_affected=F.lit(0),
        message_text=F.format_string("Practice %d recorded %d encounters", F.col("practice_id"), F.col("_n")),
    )
    return out


def rule_results(checks: list[DataFrame], catalogue: DataFrame) -> DataFrame:
    """Stack check outputs of active rules with their catalogue name, category and severity."""
    stacked = checks[0]
    for c in checks[1:]:
        stacked = stacked.unionByName(c)
    cat = F.broadcast(catalogue.filter(F.col("is_active")).drop("is_active"))
    return stacked.join(cat, "rule_code").select(
        "rule_code", "rule_name", "rule_category", "severity", *RESULT_COLUMNS[1:]
    )


def issue_details(dups: DataFrame, enc: DataFrame, practices: DataFrame, encounter_types: DataFrame,
                  thresholds: DataFrame) -> DataFrame:
    """One row per offending encounter behind the duplicate, orphan and cost-outlier rules.

    ``dups`` is the result of ``duplicate_key_groups``; each of a group's lines gets a row.
    """
    key = [F.col(c) for c in BUSINESS_KEY]
    dup_rows = dups.withColumn("_line", F.explode(F.sequence(F.lit(1), F.col("lines")))).select(
        F.lit("DUP_BUSINESS_KEY").alias("rule_code"),
        F.lit("DUPLICATE_BUSINESS_KEY").alias("issue_type"),
        F.col("encounter_date").alias("metric_date"),
        *key,
        F.col("lines").cast("string").alias("issue_value"),
    )
    limits = F.broadcast(thresholds.select("encounter_date", "threshold"))  # one row per calendar day
    judged = _orphan_flags(enc, practices, encounter_types).join(limits, "encounter_date", "left")

    def issue(fault: Column, rule: str, kind: str, value: Column) -> Column:
        return F.when(fault, F.struct(F.lit(rule).alias("rule_code"), F.lit(kind).alias("issue_type"), value.cast("string").alias("value")))

    dear = F.col("cost") > F.col("threshold")
    issues = F.array(
        issue(F.col("_bad_practice"), "REF_PRACTICE", "UNKNOWN_PRACTICE", F.col("practice_id")),
        issue(F.col("_bad_type"), "REF_ENCOUNTER_TYPE", "UNKNOWN_ENCOUNTER_TYPE", F.col("encounter_type_code")),
        issue(dear, "OUTLIER_COST", "HIGH_COST_OUTLIER", F.col("cost").cast("decimal(12,2)")),
    )
    at_fault = judged.filter(F.col("_bad_practice") | F.col("_bad_type") | dear)
    found = at_fault.select("encounter_date", *key, F.explode(F.array_compact(issues)).alias("_issue"))
    return dup_rows.union(found.select("_issue.rule_code", "_issue.issue_type", "encounter_date", *key, "_issue.value"))


def run_summary(results: DataFrame, metrics: DataFrame) -> DataFrame:
    """One quality run row per date: checks run, failed and warned, and the day's latest file (from ``daily_metrics``)."""
    files = metrics.select("metric_date", F.col("max_source_file_name").alias("source_file_name"))
    r = results.groupBy("metric_date").agg(
        F.count(F.lit(1)).alias("checks_run"),
        F.count_if(F.col("status") == "FAIL").alias("checks_failed"),
        F.count_if(F.col("status") == "WARN").alias("checks_warned"),
    )
    return r.join(files, "metric_date", "left").select(
        "metric_date", "source_file_name", F.lit("SUCCESS").alias("run_status"), "checks_run", "checks_failed",
        "checks_warned",
    )
