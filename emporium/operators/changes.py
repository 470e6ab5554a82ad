"""Replication change feeds: latest versions, apply, diff and status history.

The latest version of each key is picked with ``max_by`` over ``synced_at``, an
aggregate Spark combines inside each task before shuffling, so a key with very
many versions never lands whole in one place; ties resolve to the deletion.  One
full outer join with the table then says, for each key, what its row was and what
it becomes; the updated table and the list of differences are both read off it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import clean_lower
from emporium.operators.sequences import ordered_scan
from emporium.schemas import ORDER_COLUMN_NAMES

ORDER_KEY = ("order_id",)


def latest_versions(changes: DataFrame, keys: tuple[str, ...] = ORDER_KEY) -> DataFrame:
    """One row per key: its version with the greatest ``synced_at``, a
    deletion winning ties; exact repeats are harmless.

    Remaining ties between different versions go to the greatest row
    content (nulls lowest), so the pick never depends on how the feed was
    split into files or batches."""
    cols = [c for c in changes.columns if c not in keys]
    rest = [c for c in cols if c not in ("synced_at", "is_deleted")]
    picked = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct("synced_at", "is_deleted", *rest)).alias("_v")
    )
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def _matched(old: DataFrame, new: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``keys``, ``before`` and ``version``: the rows of both tables as structs,
    null where a table lacks the key."""
    o = old.select(*keys, F.struct(*old.columns).alias("before"))
    n = new.select(*keys, F.struct(*new.columns).alias("version"))
    return o.join(n, list(keys), "full_outer")


def match_changes(target: DataFrame, changes: DataFrame, keys: tuple[str, ...] = ORDER_KEY) -> DataFrame:
    """For each key of a table or its change feed: the keys, its row ``before``
    and its row ``after`` the feed, as structs that are null where there is none."""
    matched = _matched(target, latest_versions(changes, keys), keys)
    version = F.struct(*[F.col(f"version.{c}").alias(c) for c in target.columns])
    after = F.when(F.col("version").isNull(), F.col("before")).when(~F.col("version.is_deleted"), version)
    return matched.select(*keys, "before", after.alias("after"))


def rows_after(matched: DataFrame) -> DataFrame:
    """The updated table."""
    return matched.where(F.col("after").isNotNull()).select("after.*")


def differing(matched: DataFrame) -> DataFrame:
    """The keys whose row changes; nulls compare equal, values exactly."""
    return matched.where(~F.col("before").eqNullSafe(F.col("after")))


def change_types(matched: DataFrame) -> DataFrame:
    """The keys whose row changes, with ``change_type`` insert, delete or update."""
    kind = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").otherwise("update")
    return differing(matched).withColumn("change_type", kind).drop("before", "after")


def apply_changes(target: DataFrame, changes: DataFrame, keys: tuple[str, ...] = ORDER_KEY) -> DataFrame:
    """The target with each changed key replaced by its latest version and
    deleted keys removed; keys absent from the feed keep their row.
    Applying the same feed twice gives the same rows."""
    return rows_after(match_changes(target, changes, keys))


def merge_versions(versions: DataFrame, changes: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The newest known version of every key: ``versions`` holds one for each key,
    deletions included, and ``changes`` any number.  A null ``synced_at`` is older
    than any other.  The result does not depend on the order in which changes are
    merged, and merging some of them again has no effect."""
    first = ("synced_at", "is_deleted")
    ranked = F.struct(*first, *[c for c in versions.columns if c not in (*first, *keys)])
    old = versions.select(*keys, ranked.alias("_old"))
    new = latest_versions(changes.select(*versions.columns), keys).select(*keys, ranked.alias("_new"))
    newest = old.join(new, list(keys), "full_outer").select(*keys, F.greatest("_old", "_new").alias("_v"))
    return newest.select(*keys, "_v.*").select(*versions.columns)


def apply_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    return apply_changes(orders.select(*ORDER_COLUMN_NAMES), changes)


def snapshot_diff(old: DataFrame, new: DataFrame, keys: tuple[str, ...] = ORDER_KEY) -> DataFrame:
    """``(keys..., change_type)`` for every key whose row differs between two
    tables with the same columns."""
    return change_types(_matched(old, new.select(*old.columns), keys).withColumnRenamed("version", "after"))


def order_status_history(orders: DataFrame, changes: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Versioned status history per order with validity intervals.

    The snapshot row is the first version (valid from null); each distinct
    feed row follows in ``synced_at`` order; consecutive versions with the
    same cleaned status and deletion flag merge into the earlier one.

    Versions are numbered with the range-partitioned ordered scan rather than
    a per-order window, and each kept version finds its successor by an
    equi-join on (order, position + 1), so an order with a huge number of
    versions is still spread over many tasks."""
    snapshot = orders.select(
        "order_id",
        clean_lower("order_status").alias("order_status"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(False).alias("is_deleted"),
    )
    feed = changes.select(
        "order_id",
        clean_lower("order_status").alias("order_status"),
        F.col("synced_at").alias("valid_from"),
        "is_deleted",
    ).dropDuplicates()
    versions = snapshot.unionByName(feed)
    order = ["valid_from", "is_deleted", "order_status"]
    scanned = ordered_scan(
        versions, "order_id", order, prev_cols=["order_status", "is_deleted"], num_partitions=num_partitions
    )
    same_as_previous = F.col("_prev_order_status").eqNullSafe(F.col("order_status")) & F.col(
        "_prev_is_deleted"
    ).eqNullSafe(F.col("is_deleted"))
    kept = scanned.where((F.col("_seq") == 1) | ~same_as_previous).select("order_id", *order)
    numbered = ordered_scan(kept, "order_id", order, num_partitions=num_partitions).select(
        "order_id", *order, F.col("_seq").alias("_n")
    )
    successors = numbered.select(
        F.col("order_id").alias("_s_order"), (F.col("_n") - 1).alias("_s_n"), F.col("valid_from").alias("valid_to"),
        F.lit(True).alias("_has_next"),
    )
    joined = numbered.join(
        successors, (numbered["order_id"] == successors["_s_order"]) & (numbered["_n"] == successors["_s_n"]), "left"
    )
    return joined.select(
        "order_id",
        "order_status",
        "valid_from",
        "valid_to",
        "is_deleted",
        F.col("_has_next").isNull().alias("is_current"),
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Review records loaded more than once for the same review and order."""
    content = F.struct(
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    )
    return (
        reviews.where(F.col("review_id").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("review_id", "order_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.count_distinct(content) == 1).alias("identical"),
            F.min("review_row_id").alias("first_row_id"),
        )
        .where(F.col("copies") > 1)
    )


def geolocation_dedup(geolocation: DataFrame) -> DataFrame:
    """Distinct cleaned readings with how often each was loaded."""
    cols = [
        "geolocation_zip_code_prefix",
        "geolocation_latitude",
        "geolocation_longitude",
        "geolocation_city",
        "geolocation_state",
    ]
    return geolocation.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
