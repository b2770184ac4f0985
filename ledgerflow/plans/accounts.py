"""Payments seen together with the states of the accounts that they move money between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.as_of import version_in_force, versions_near
from ledgerflow.plans.reconcile import transaction_records
from ledgerflow.session import work_dir
from ledgerflow.sources import sinks
from ledgerflow.sources.records import account_versions
from ledgerflow.sources.topics import ACCOUNT_TOPIC, distinct_records, read_topic

NEAR_MS = 120_000


def _transactions(decoded: DataFrame) -> DataFrame:
    return decoded.where("error IS NULL AND NOT is_tombstone")


def _versions(decoded: DataFrame) -> DataFrame:
    usable = decoded.where("error IS NULL AND key IS NOT NULL")
    return usable.select("key", F.unix_millis("timestamp").alias("ts_ms"), "partition", "offset", "status")


def _by_account(transactions: DataFrame, roles: dict[str, str]) -> DataFrame:
    """One row per transaction and role, keyed by the account in that role; null accounts are left out."""
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(c).alias("account")) for r, c in roles.items()]))
    return (
        transactions.select("partition", "offset", F.col("key").alias("record_key"), F.unix_millis("timestamp").alias("ts_ms"), each.alias("_a"))
        .where("_a.account IS NOT NULL")
        .select(F.col("_a.account").alias("key"), "ts_ms", "partition", "offset", "record_key", F.col("_a.role").alias("role"))
    )


def transactions_with_account_state(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Every transaction with the status that its payer's and payee's accounts had at that moment.

    Both topics are decoded once into ``dest``; records that cannot be decoded go to its ``quarantine``.  ``from_since`` and
    ``to_since`` tell since when a state was in force; a deleted account has a null status.
    """
    dest = dest or work_dir(spark, "account-state")
    payments = sinks.materialize(spark, distinct_records(transaction_records(spark, tables_dir)), f"{dest}/transactions")
    accounts = distinct_records(account_versions(read_topic(spark, tables_dir, ACCOUNT_TOPIC)))
    accounts = sinks.materialize(spark, accounts, f"{dest}/accounts")
    bad = [
        df.where("error IS NOT NULL").select(F.lit(t).alias("topic"), "partition", "offset", "key", "timestamp", F.col("error").alias("reason"))
        for t, df in (("transactions", payments), ("accounts", accounts))
    ]
    sinks.write_table(bad[0].unionByName(bad[1]), f"{dest}/quarantine")

    payments = _transactions(payments)
    events = _by_account(payments, {"from": "fromID", "to": "toID"}).drop("record_key")
    found = version_in_force(events, _versions(accounts), ["partition", "offset"]).where("version IS NOT NULL")
    states = found.groupBy("partition", "offset").agg(
        *[F.max(F.when(F.col("role") == r, F.col("version"))).alias(r) for r in ("from", "to")]
    )
    out = payments.join(states, ["partition", "offset"], "left")
    return out.select(
        "key", "partition", "offset", "timestamp",
        "fromID", F.col("from.status").alias("from_status"), F.timestamp_millis("from.ts_ms").alias("from_since"),
        "toID", F.col("to.status").alias("to_status"), F.timestamp_millis("to.ts_ms").alias("to_since"),
    )


def payments_near_account_change(spark: SparkSession, tables_dir: str, within_ms: int = NEAR_MS) -> DataFrame:
    """Payments close in time to a change of the paying or receiving account, a sign of a taken-over account."""
    payments = _transactions(distinct_records(transaction_records(spark, tables_dir)))
    accounts = distinct_records(account_versions(read_topic(spark, tables_dir, ACCOUNT_TOPIC)))
    near = versions_near(_by_account(payments, {"payer": "fromID", "payee": "toID"}), _versions(accounts), within_ms)
    return near.select(
        "partition", "offset", "role", F.col("record_key").alias("key"), F.timestamp_millis("ts_ms").alias("timestamp"),
        F.col("key").alias("account_id"), F.col("n_near").alias("n_changes"), "nearest_ms",
    )
