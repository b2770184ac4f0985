"""Jobs that follow single payments and their accounts across topics: event logs, payer habits, exposure, pseudonyms."""

from __future__ import annotations

import hashlib
import secrets as random_secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.plans.reconcile import card_records, latest_transactions, transaction_records
from ledgerflow.plans.status import status_topic
from ledgerflow.session import shared_root, work_dir
from ledgerflow.sources import sinks
from ledgerflow.sources.records import CARD_FIELDS, TRANSACTION_FIELDS, account_versions, decode_changelog, normalized_status
from ledgerflow.sources.topics import ACCOUNT_TOPIC, CARD_TOPIC, TRANSACTION_TOPIC, floor_ms, read_topic

HOUR_MS, DAY_MS, WEEK_MS = 3_600_000, 86_400_000, 604_800_000
SOURCES = ["transaction", "card", "status"]


def payment_event_log(spark: SparkSession, tables_dir: str, dest: str | None = None, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Everything that happened to each payment: transaction versions, card details and status updates, numbered in time order.

    Numbers are given within buckets of time and continued from the buckets before, so that a payment with very many
    records is not sorted by one task.
    """
    dest = dest or work_dir(spark, "payment-event-log")
    columns = ["partition", "offset", "timestamp", "value"]
    parts = [
        decode_changelog(read_topic(spark, tables_dir, topic), fields, keep_value=True)
        .where("key IS NOT NULL AND error IS NULL").select(F.col("key").alias("payment_id"), F.lit(i).alias("source_no"), *columns)
        for i, (topic, fields) in enumerate(((TRANSACTION_TOPIC, TRANSACTION_FIELDS), (CARD_TOPIC, CARD_FIELDS)))
    ]
    parts.append(status_topic(spark, tables_dir).where("valid").select("payment_id", F.lit(2).alias("source_no"), *columns))
    rows = reduce(DataFrame.unionByName, parts).withColumn("bucket", floor_ms(F.unix_millis("timestamp"), bucket_ms))
    # Copies of a record agree in all columns, so they meet in the shuffle that the numbering needs anyway.
    rows = rows.repartition("payment_id", "bucket").dropDuplicates(["payment_id", "bucket", "source_no", "partition", "offset"])
    inside = Window.partitionBy("payment_id", "bucket").orderBy("timestamp", "source_no", "partition", "offset")
    stored = sinks.materialize(spark, rows.withColumn("place", F.row_number().over(inside)), f"{dest}/records")
    earlier = Window.partitionBy("payment_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = stored.groupBy("payment_id", "bucket").agg(F.count("*").alias("n")).select(
        "payment_id", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    return stored.join(before, ["payment_id", "bucket"]).select(
        "payment_id", (F.col("before") + F.col("place")).alias("seq"),
        F.element_at(F.array(*map(F.lit, SOURCES)), F.col("source_no") + 1).alias("source"), *columns,
    )


def payment_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every payment, how often its payer paid in the past hour and day, to how many payees, and whether this payee is new.

    A payee counts from each payment until the next one to the same payee or the end of a day, so distinct payees are a running
    sum and no set is kept.  Each day of a payer is worked on alone, with the day before it.
    """
    columns = ["key", "fromID", "toID", "paymenttimeinMS"]
    p = latest_transactions(spark, tables_dir).where("fromID IS NOT NULL AND paymenttimeinMS > 0").select(*columns)
    t, day = F.col("paymenttimeinMS"), floor_ms(F.col("paymenttimeinMS"), DAY_MS)
    pair = Window.partitionBy("fromID", "toID").orderBy("paymenttimeinMS")
    p = p.select(
        F.struct(*columns).alias("payment"), "fromID", t.alias("t"), day.alias("day"), F.col("toID").isNotNull().cast("int").alias("payee"),
        F.least(F.lead(t).over(pair), t + DAY_MS).alias("until"), (F.min(t).over(pair) == t).alias("new_payee"),
    )
    mark = lambda at, paid, payee, payment: F.struct(at.alias("at"), paid.alias("paid"), payee.alias("payee"), payment.alias("payment"))
    none = F.lit(None).cast(p.schema["payment"].dataType)
    marks = p.select("fromID", "new_payee", "day", F.explode(F.array("day", F.col("day") + DAY_MS)).alias("of_day"), F.array(
        mark(F.col("t"), F.lit(1), F.col("payee"), F.col("payment")), mark(F.col("until"), F.lit(0), -F.col("payee"), none)
    ).alias("marks")).select("fromID", "new_payee", "day", "of_day", F.inline("marks"))
    order = Window.partitionBy("fromID", "of_day").orderBy("at")
    until = lambda c, ms: F.coalesce(F.sum(c).over(order.rangeBetween(Window.unboundedPreceding, -ms)), F.lit(0))
    counted = marks.select(
        "payment", "new_payee", (F.col("day") == F.col("of_day")).alias("own"),
        (until("paid", 0) - until("paid", HOUR_MS)).alias("n_1h"), (until("paid", 0) - until("paid", DAY_MS)).alias("n_24h"),
        until("payee", 0).alias("n_payees_24h"),
    )
    return counted.where("own AND payment IS NOT NULL").select(
        "payment.*", "n_1h", "n_24h", "n_payees_24h", F.when(F.col("payment.toID").isNotNull(), F.col("new_payee")).alias("new_payee")
    )


def blocked_account_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many payments lie between each account and the nearest blocked account, following the money.

    Each round pays on from the accounts found last.  Rounds end when no new account is reached.
    """
    shared_root(spark)  # makes sure a checkpoint folder is registered
    versions = account_versions(read_topic(spark, tables_dir, ACCOUNT_TOPIC)).where("key IS NOT NULL AND error IS NULL")
    newest = versions.groupBy("key").agg(
        F.max_by(F.struct("is_tombstone", "status"), F.struct("timestamp", "partition", "offset")).alias("now")
    )
    blocked = newest.where(~F.col("now.is_tombstone") & (normalized_status("now.status") == "BLOCKED"))
    pays = latest_transactions(spark, tables_dir).where("fromID <> toID").select("fromID", "toID").distinct().checkpoint()
    last = blocked.select(F.col("key").alias("account"), F.lit(0).alias("distance"), F.col("key").alias("nearest_blocked")).checkpoint()
    found = last
    while not last.isEmpty():
        reached = last.join(pays, F.col("account") == F.col("fromID")).groupBy(F.col("toID").alias("account")).agg(
            (F.min("distance") + 1).alias("distance"), F.min("nearest_blocked").alias("nearest_blocked")
        )
        last = reached.join(found, "account", "left_anti").checkpoint()
        found = found.unionByName(last)
    return found


def _returns(paid: DataFrame, circle: list[str], steps: int) -> DataFrame:
    """``paid`` with ``back``: time and key of the earliest payment that closes the circle begun by each payment, or null.

    ``circle`` names the accounts of a circle.  ``step`` numbers its sides from 0, and each side is paid later than the one before.
    """
    later = Window.partitionBy("period", *circle).orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, -1)
    paid = paid.withColumn("back", F.struct("t", "key"))
    for _ in range(steps - 1):
        best = [F.min(F.when(F.col("step") == i, F.col("back"))).over(later) for i in range(steps)]
        paid = paid.withColumn("back", F.element_at(F.array(*best), (F.col("step") + 1) % steps + 1))
    return paid


def payments_returning_to_payer(spark: SparkSession, tables_dir: str, max_ms: int = WEEK_MS, dest: str | None = None) -> DataFrame:
    """Payments whose money comes back to the payer within ``max_ms``, directly or through one other account.

    Time is cut into periods of ``max_ms``, each worked on with the one after it, so work grows with the number of periods.  Circles
    of three accounts are looked for from the account with the fewest partners, so an account that trades with very many others is not
    paired with itself: of its partners, only those with at least as many partners count.
    """
    dest = dest or work_dir(spark, "returning-payments")
    t = F.col("paymenttimeinMS")
    paid = latest_transactions(spark, tables_dir).where("fromID <> toID AND paymenttimeinMS > 0").select(
        "key", "fromID", "toID", t.alias("t"), floor_ms(t, max_ms).alias("own")
    )
    paid = sinks.materialize(spark, paid.withColumn("period", F.explode(F.array("own", F.col("own") - max_ms))), f"{dest}/payments")

    pairs = paid.select("period", "fromID", "toID").distinct()
    partners = pairs.select("period", F.explode(F.array("fromID", "toID")).alias("account")).groupBy("period", "account").agg(F.count("*").alias("n"))
    rank = partners.select("period", "account", F.struct("n", "account").alias("rank"))
    pairs = pairs.join(rank.withColumnsRenamed({"account": "fromID", "rank": "payer"}), ["period", "fromID"]).join(
        rank.withColumnsRenamed({"account": "toID", "rank": "payee"}), ["period", "toID"]
    )
    pairs = sinks.materialize(spark, pairs, f"{dest}/pairs")
    out = pairs.where("payer < payee").select("period", F.col("fromID").alias("a"), F.col("toID").alias("b"))
    back = pairs.where("payee < payer").select("period", F.col("toID").alias("a"), F.col("fromID").alias("c"))
    circles = out.join(back, ["period", "a"]).where("b <> c").join(
        pairs.select("period", F.col("fromID").alias("b"), F.col("toID").alias("c")), ["period", "b", "c"]
    )
    side = lambda step, payer, payee: F.struct(F.lit(step).alias("step"), F.col(payer).alias("fromID"), F.col(payee).alias("toID"))
    sides = circles.select("period", "a", "b", "c", F.inline(F.array(side(0, "a", "b"), side(1, "b", "c"), side(2, "c", "a"))))

    two = paid.withColumns({"a": F.least("fromID", "toID"), "b": F.greatest("fromID", "toID"), "step": (F.col("fromID") > F.col("toID")).cast("int")})
    direct = _returns(two, ["a", "b"], 2).withColumn("n_between", F.lit(0))
    through = _returns(sides.join(paid, ["period", "fromID", "toID"]), ["a", "b", "c"], 3).withColumn("n_between", F.lit(1))
    found = direct.unionByName(through, allowMissingColumns=True).where("period = own").where(F.col("back.t") - F.col("t") <= max_ms)
    first = found.groupBy("key", "n_between", "fromID", "toID", "t").agg(F.min("back").alias("back"))
    return first.select("key", "n_between", "fromID", "toID", (F.col("back.t") - F.col("t")).alias("return_ms"), F.col("back.key").alias("return_key"))


def keyed_token(text: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text as lower-case hex, from Spark's own functions; null stays null."""
    block = (secret if len(secret) <= 64 else hashlib.sha256(secret).digest()).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def pseudonymized_payment_topics(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Both join topics with payment, account and card numbers replaced by tokens that still join.

    Equal texts have equal tokens under one ``secret``; without it, tokens cannot be linked to texts, not even by trying all
    numbers.  By default each call draws a secret of its own and forgets it, so pass one to get the same tokens again.
    """
    key = (random_secrets.token_hex(32) if secret is None else secret).encode()
    names = {"key": "key", "paymentID": "payment", "fromID": "from", "toID": "to", "cardID": "card"}
    payments = transaction_records(spark, tables_dir).withColumns({"topic": F.lit("transaction"), "cardID": F.lit(None).cast("string")})
    cards = card_records(spark, tables_dir).withColumn("topic", F.lit("card"))
    plain = payments.unionByName(cards, allowMissingColumns=True).where("error IS NULL")
    return plain.dropDuplicates(["topic", "partition", "offset"]).select(
        "topic", "partition", "offset", "timestamp", "is_tombstone", "paymenttimeinMS",
        *(keyed_token(F.col(c), key).alias(f"{n}_token") for c, n in names.items()),
    )
