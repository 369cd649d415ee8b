"""The billing run: charges are stored once, however often a run is repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.operators import subscriptions
from ferrule.plans import storage

TABLE = "charges"
CHARGE_SCHEMA = "customer_id bigint, payment_date date, plan_id int, amount decimal(10,2)"


def _stored(spark: SparkSession, store: str) -> DataFrame:
    path = storage.table_path(store, TABLE)
    # with a schema, a folder in which no run has finished reads as an empty table
    return spark.read.schema(CHARGE_SCHEMA).parquet(path) if storage.exists(spark, path) else spark.createDataFrame([], CHARGE_SCHEMA)


def bill(subs: DataFrame, store: str, through: str) -> None:
    """Store all charges up to a date that no run has stored; a customer is charged once a day at most.

    Repeating a stopped run adds what is missing.  What was charged stays as it is if the plan
    history changes later.
    """
    due = subscriptions.charges(subs, through).select("customer_id", "payment_date", "plan_id", "amount")
    done = _stored(subs.sparkSession, store).select("customer_id", "payment_date")
    storage.append(due.join(done, ["customer_id", "payment_date"], "left_anti"), store, TABLE)


def payments(spark: SparkSession, store: str) -> DataFrame:
    """The stored charges, numbered for each customer by date."""
    number = F.row_number().over(Window.partitionBy("customer_id").orderBy("payment_date")).alias("payment_number")
    return _stored(spark, store).select("customer_id", number, "payment_date", "plan_id", "amount")
