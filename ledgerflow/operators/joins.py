"""Parent/child joins and the merge of a joined pair into one payment record.

Both joins are full outer equi-joins on the record key; payload IDs are never
compared.  A *parent* is a transaction and a *child* its card details.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARENT_FIELDS = ["paymentID", "paymenttimeinMS", "fromID", "toID"]
CHILD_FIELDS = ["paymentID", "cardID"]

MERGED_COLUMNS = [
    "paymentID",
    "cardID",
    "paymenttimeinMS",
    "fromID",
    "toID",
    "creationTime",
    "parentPresent",
    "childPresent",
]


def creation_stamp(stamp_ms: int | None) -> Column:
    """Processing-time stamp in epoch ms, or a fixed value for repeatable runs."""
    if stamp_ms is None:
        return F.unix_millis(F.current_timestamp())
    return F.lit(stamp_ms).cast("bigint")


def merge_parent_child(parent: Column, child: Column, stamp_ms: int | None = None) -> list[Column]:
    """Merged payment columns from nullable parent and child structs.

    Matched rows take the parent's fields and the child's cardID.  A childless
    row has no cardID.  An orphan takes the child's paymentID and cardID, time
    0, no fromID, and the child's paymentID as toID (the join jobs' rule).
    """
    pp = parent.isNotNull()
    cp = child.isNotNull()
    return [
        F.when(pp, parent["paymentID"]).when(cp, child["paymentID"]).alias("paymentID"),
        F.when(cp, child["cardID"]).alias("cardID"),
        F.when(pp, parent["paymenttimeinMS"]).otherwise(F.lit(0)).cast("bigint").alias("paymenttimeinMS"),
        F.when(pp, parent["fromID"]).alias("fromID"),
        F.when(pp, parent["toID"]).when(cp, child["paymentID"]).alias("toID"),
        creation_stamp(stamp_ms).alias("creationTime"),
        pp.alias("parentPresent"),
        cp.alias("childPresent"),
    ]


def route(parent_present: Column, child_present: Column) -> Column:
    """Route of a joined row: matched, orphan (child only) or childless."""
    return (
        F.when(parent_present & child_present, F.lit("matched"))
        .when(child_present, F.lit("orphan"))
        .when(parent_present, F.lit("childless"))
    )


def age_band(t_ms: Column, as_of_ms: Column, timeout_ms: int) -> Column:
    """``as_of - 2T < t < as_of - T``, both strict: unmatched for longer than
    one timeout and less than two."""
    return (t_ms < as_of_ms - F.lit(timeout_ms)) & (t_ms > as_of_ms - F.lit(2 * timeout_ms))


def table_outer_join(parents: DataFrame, children: DataFrame, key: str = "key") -> DataFrame:
    """Full outer join of two current-value tables on the key.

    Inputs have ``key`` plus any columns; each side is packed into a struct
    (``p`` and ``c``) that is NULL when the side is absent.  Both inputs come
    from aggregates on the key, so the join reuses their partitioning.
    """
    p = parents.select(key, F.struct(*[c for c in parents.columns if c != key]).alias("p"))
    c = children.select(key, F.struct(*[x for x in children.columns if x != key]).alias("c"))
    return p.join(c, key, "full_outer")


def interval_outer_join(
    parents: DataFrame, children: DataFrame, within_ms: int, bucket_ms: int, key: str = "key", ts: str = "ts_ms"
) -> DataFrame:
    """Full outer join of two event sets on key and ``|t_child - t_parent| <= within_ms``.

    Output columns: ``key``, ``p`` and ``c`` (structs of each side's columns,
    NULL when absent): one row per matching pair, per parent without a match
    and per child without a match.

    Both sides pass once through one window in time order.  A parent gathers the children around it, and a child without a
    parent around it stands alone, so pairs and unmatched events come out together.  Time is cut into buckets, so that a hot key
    is spread over them; events near an edge are also seen, but not reported, by the next bucket.
    """
    if bucket_ms < within_ms:
        raise ValueError("bucket_ms must be at least within_ms")
    bucket = lambda t: F.floor(t / F.lit(bucket_ms)).cast("bigint")

    def side(df: DataFrame, name: str) -> DataFrame:
        t = F.col(ts)
        seen_in = F.sequence(bucket(t - within_ms), bucket(t + within_ms))
        return df.select(key, t.alias("_t"), F.struct(*df.columns).alias(name), F.explode(seen_in).alias("_bucket"))

    both = side(parents, "p").unionByName(side(children, "c"), allowMissingColumns=True)
    near = Window.partitionBy(key, "_bucket").orderBy("_t").rangeBetween(-within_ms, within_ms)
    is_parent = F.col("p").isNotNull()
    found = both.select(
        key, "p", "c", (F.col("_bucket") == bucket(F.col("_t"))).alias("_own"),
        F.collect_list("c").over(near).alias("_children"), F.count("p").over(near).alias("_parents"),
    ).where(F.col("_own") & (is_parent | (F.col("_parents") == 0)))
    return found.select(key, "p", F.explode_outer(F.when(is_parent, F.col("_children")).otherwise(F.array("c"))).alias("c"))
