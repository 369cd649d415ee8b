"""Subscription plan histories and churn.

A history row is (customer_id, plan_id, start_date, history_seq); history
order is start date, then ``history_seq``.  Plans: 0 trial, 1 basic monthly,
2 pro monthly, 3 pro annual, 4 churn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrule.functions.numeric import half_up, int_div

TRIAL, BASIC, PRO, ANNUAL, CHURN = 0, 1, 2, 3, 4
# What a plan costs each time it is charged, and the months between charges; other plans are free.
PRICES = {BASIC: ("9.90", 1), PRO: ("19.90", 1), ANNUAL: ("199.00", 12)}
TRIAL_DAYS = 7
PLAN_NAMES = ("trial", "basic monthly", "pro monthly", "pro annual", "churn")


def _ordered(subs: DataFrame) -> Window:
    return Window.partitionBy("customer_id").orderBy("start_date", "history_seq")


def churn_summary(subs: DataFrame) -> DataFrame:
    """Customers, churned customers and percent, and customers churning right after the trial."""
    nxt = F.lead("plan_id").over(_ordered(subs))
    s = subs.withColumn("_next", nxt)
    per = s.groupBy("customer_id").agg(
        F.max(F.col("plan_id") == CHURN).alias("_churned"),
        F.max((F.col("plan_id") == TRIAL) & (F.col("_next") == CHURN)).alias("_after_trial"),
    )
    g = per.agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("_churned").alias("churned"),
        F.count_if("_after_trial").alias("churned_after_trial"),
    )
    return g.select(
        "customers", "churned", int_div(F.col("churned") * 100, F.col("customers")).cast("bigint").alias("churn_pct"),
        "churned_after_trial",
        int_div(F.col("churned_after_trial") * 100, F.col("customers")).cast("bigint").alias("after_trial_pct"),
    )


def post_trial_plans(subs: DataFrame) -> DataFrame:
    """The plan customers move to right after the trial, with truncated percent of all customers."""
    s = subs.withColumn("_next", F.lead("plan_id").over(_ordered(subs)))
    moves = s.filter((F.col("plan_id") == TRIAL) & F.col("_next").isNotNull())
    total = subs.agg(F.countDistinct("customer_id").alias("_all"))
    g = moves.groupBy(F.col("_next").alias("plan_id")).agg(F.countDistinct("customer_id").alias("customers"))
    return g.crossJoin(F.broadcast(total)).select(
        F.col("plan_id").cast("int"), "customers", int_div(F.col("customers") * 100, F.col("_all")).cast("bigint").alias("pct")
    )


def plan_mix_as_of(subs: DataFrame, as_of: str) -> DataFrame:
    """Each customer's current plan at a date, counted per plan with percent of all customers."""
    cur = subs.filter(F.col("start_date") <= F.lit(as_of).cast("date")).groupBy("customer_id").agg(
        F.max_by("plan_id", F.struct("start_date", "history_seq")).alias("plan_id")
    )
    total = subs.agg(F.countDistinct("customer_id").alias("_all"))
    g = cur.groupBy("plan_id").agg(F.count(F.lit(1)).alias("customers"))
    return g.crossJoin(F.broadcast(total)).select(
        F.col("plan_id").cast("int"), "customers",
        half_up(F.col("customers") * 100 / F.col("_all"), 1, 10).alias("pct"),
    )


def days_to_annual_histogram(subs: DataFrame) -> DataFrame:
    """Days from trial start to each annual-plan start, in thirty-day buckets (360 and over last)."""
    trial = subs.filter(F.col("plan_id") == TRIAL).groupBy("customer_id").agg(F.min("start_date").alias("_t"))
    annual = subs.filter(F.col("plan_id") == ANNUAL).select("customer_id", "start_date")
    d = annual.join(trial, "customer_id").withColumn("days", F.datediff("start_date", "_t"))
    bucket = F.when(F.col("days") >= 360, 13).otherwise(F.floor(F.col("days") / 30) + 1).cast("int")
    d = d.withColumn("bucket", bucket)
    g = d.groupBy("bucket").agg(F.count(F.lit(1)).alias("customers"), F.avg("days").alias("_avg"))
    lo = (F.col("bucket") - 1) * 30
    label = F.when(F.col("bucket") == 13, F.lit("360+ days")).otherwise(
        F.concat(lo.cast("string"), F.lit("-"), (lo + 30).cast("string"), F.lit(" days"))
    )
    return g.select("bucket", label.alias("bucket_label"), "customers",
                    F.round(F.col("_avg"), 0).cast("bigint").alias("avg_days"))


def downgrades(subs: DataFrame, before: str, from_plan: int = PRO, to_plan: int = BASIC) -> DataFrame:
    """History rows of ``from_plan`` started before a date and immediately followed by ``to_plan``."""
    s = subs.withColumn("_next", F.lead("plan_id").over(_ordered(subs)))
    hit = (F.col("plan_id") == from_plan) & (F.col("start_date") < F.lit(before).cast("date")) & (F.col("_next") == to_plan)
    return s.agg(F.count_if(hit).alias("downgrades"))


def annual_upgrades(subs: DataFrame, by: str) -> DataFrame:
    """Customers on the annual plan by a date, and mean days from trial to every annual start."""
    trial = subs.filter(F.col("plan_id") == TRIAL).groupBy("customer_id").agg(F.min("start_date").alias("_trial"))
    annual = subs.filter(F.col("plan_id") == ANNUAL).join(trial, "customer_id", "left")
    return annual.agg(
        F.countDistinct(F.when(F.col("start_date") <= F.lit(by).cast("date"), F.col("customer_id"))).alias("upgraded_customers"),
        F.count(F.lit(1)).alias("annual_starts"),
        F.round(F.avg(F.datediff("start_date", "_trial"))).cast("bigint").alias("avg_days"),
    )


def plan_start_counts(subs: DataFrame, after: str) -> DataFrame:
    """Trial starts by month of the year, and starts of each plan after a date."""
    plan = F.element_at(F.array(*map(F.lit, PLAN_NAMES)), F.col("plan_id").cast("int") + 1)

    def group(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("breakdown"), value.cast("string").alias("group_value"))

    month = F.when(F.col("plan_id") == TRIAL, group("trial_month", F.month("start_date")))
    late = F.when(F.col("start_date") > F.lit(after).cast("date"), group("after_date", plan))
    groups = F.filter(F.array(month, late), lambda g: g.isNotNull())
    return subs.select(F.inline(groups)).groupBy("breakdown", "group_value").agg(F.count(F.lit(1)).alias("starts"))


def charges(subs: DataFrame, through: str) -> DataFrame:
    """Every charge up to a date: a plan is charged on its first day and then each month or year while in force.

    A plan ends the day before the customer's next one starts.  A trial that is still in
    force after its free days goes on as the pro monthly plan.  In months too short for
    the day of the first charge, the last day counts.
    """
    after_last = F.date_add(F.lit(through).cast("date"), 1)
    ends = F.least(F.coalesce(F.lead("start_date").over(_ordered(subs)), after_last), after_last)
    trial = F.col("plan_id") == TRIAL
    plans = subs.select(
        "customer_id", ends.alias("_end"), F.when(trial, PRO).otherwise(F.col("plan_id")).cast("int").alias("plan_id"),
        F.when(trial, F.date_add("start_date", TRIAL_DAYS)).otherwise(F.col("start_date")).alias("_from"),
    ).filter(F.col("_from") < F.col("_end"))
    price = F.create_map(*[F.lit(x) for plan, (amount, _) in PRICES.items() for x in (plan, amount)])
    every = F.create_map(*[F.lit(x) for plan, (_, months) in PRICES.items() for x in (plan, months)])
    months = (F.year("_end") - F.year("_from")) * 12 + F.month("_end") - F.month("_from")
    dates = F.transform(F.sequence(F.lit(0), months, every[F.col("plan_id")]), lambda n: F.add_months("_from", n))
    paid = plans.filter(F.col("plan_id").isin(*PRICES)).select(
        "customer_id", F.explode(F.filter(dates, lambda d: d < F.col("_end"))).alias("payment_date"), "plan_id",
        price[F.col("plan_id")].cast("decimal(10,2)").alias("amount"),
    )
    return paid
