"""Skew-resistant joins and repartitioning that spread hot keys across multiple tasks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from accessgov.sources.workspace import materialize

# A key with more rows than this is salted into buckets of about this size, capped by the available parallelism.
ROWS_PER_PIECE = 5_000
SALT_BUCKETS_PER_PARTITION = 4

# Caps the hot key list, which is broadcast. Any other key has under a ten-thousandth of the rows
# and is joined without salting.
MAX_HOT_KEYS = 10_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    *,
    repeated_keys: bool = False,
    costly: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to a ``lookup`` table that has few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise, hot keys are detected, their rows are salted,
    and only their lookup rows are replicated to each salt bucket. Set ``repeated_keys`` if the lookup table can have
    hot keys too, so that both sides are salted. Detecting hot keys takes an extra scan of the key column of ``rows``;
    set ``costly`` to materialize them first if they are expensive to compute.

    ``how`` is ``left`` or ``inner``, or, without ``repeated_keys``, ``left_semi`` or ``left_anti``. A null key
    matches nothing; for a composite key or a null-safe join, make the key a struct.
    """
    if fits_broadcast(lookup):
        return rows.join(lookup, key, how)
    if dict(rows.dtypes)[key] != dict(lookup.dtypes)[key]:
        # Hot keys are identified by their hash, which only matches on both sides if the data type does.
        common_type = rows.select(key).union(lookup.select(key)).schema[key].dataType
        rows, lookup = (
            df.withColumn(key, col(key).cast(common_type)) for df in (rows, lookup)
        )
    if how in ("inner", "left_semi"):
        rows = rows.filter(col(key).isNotNull())
    lookup = lookup.filter(col(key).isNotNull())
    if costly:
        rows = materialize(rows)
    if how != "inner" and fits_broadcast(rows):
        # Spark cannot broadcast the left side here, so prefilter to avoid shuffling the whole lookup for a few rows.
        lookup = lookup.join(rows.select(key).distinct(), key, "left_semi")

    join_keys = [key]
    if (hot := find_hot_keys(rows, key)) is not None:
        rows = _add_salt(rows, hot, key, "_row_piece")
        lookup = _replicate_per_salt(lookup, hot, key, "_row_piece").drop("_pieces")
        join_keys.append("_row_piece")
    if repeated_keys and (hot := find_hot_keys(lookup, key)) is not None:
        lookup = _add_salt(lookup, hot, key, "_table_piece").withColumn(
            "_matched", lit(True)
        )
        rows = _replicate_per_salt(rows, hot, key, "_table_piece")
        join_keys.append("_table_piece")
        # These keys exist in the lookup table, so a replica that hits an empty salt bucket is not an unmatched row.
        joined = rows.join(lookup, join_keys, how).filter(
            col("_matched") | col("_pieces").isNull()
        )
        return joined.drop("_matched", "_pieces", *join_keys[1:])
    return rows.join(lookup, join_keys, how).drop(*join_keys[1:])


def repartition_with_salt(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by a key, salting hot keys to spread them across multiple partitions."""
    rows = materialize(rows)
    if (hot := find_hot_keys(rows, key)) is None:
        return rows.repartition(_get_shuffle_partitions(rows), key)
    return (
        _add_salt(rows, hot, key, "_piece")
        .repartition(_get_shuffle_partitions(rows), key, "_piece")
        .drop("_piece")
    )


def with_totals(
    rows: DataFrame,
    key: str,
    hot: DataFrame | None,
    totals: Mapping[str, Column],
    *,
    costly: bool = False,
) -> DataFrame:
    """Add per-key aggregates to each row. The key must not be null.

    ``hot`` is the result of :func:`find_hot_keys` for these rows or a superset of them. Totals for hot keys are
    aggregated and broadcast; set ``costly`` to materialize the rows first. All other keys are small enough for a window.
    """

    def with_window_totals(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: total.over(Window.partitionBy(key))
                for name, total in totals.items()
            }
        )

    if hot is None:
        return with_window_totals(rows)
    flagged_df = _with_salt_bucket_count(
        materialize(rows) if costly else rows, hot, key
    )
    hot_df, regular_df = (
        flagged_df.filter(predicate("_pieces")).drop("_pieces")
        for predicate in (isnotnull, isnull)
    )
    hot_totals = hot_df.groupBy(key).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return with_window_totals(regular_df).unionByName(
        hot_df.join(broadcast(hot_totals), key)
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    rows: DataFrame, key: str, bucket_size: int | None = None
) -> DataFrame | None:
    """Return the hash and salt bucket count (``_pieces``) of each hot key, including null, or None if there are none."""
    max_buckets = SALT_BUCKETS_PER_PARTITION * _get_shuffle_partitions(rows)
    bucket_size = bucket_size or ROWS_PER_PIECE
    counts = (
        rows.groupBy(xxhash64(key).alias("_hot_key"))
        .count()
        .filter(col("count") > bucket_size)
    )
    bucket_count = least(ceil(col("count") / bucket_size), lit(max_buckets)).alias(
        "_pieces"
    )
    hot = materialize(
        counts.orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .select("_hot_key", bucket_count)
    )
    return None if hot.isEmpty() else hot


def _with_salt_bucket_count(rows: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    return rows.join(broadcast(hot), xxhash64(key) == col("_hot_key"), "left").drop(
        "_hot_key"
    )


def _add_salt(rows: DataFrame, hot: DataFrame, key: str, name: str) -> DataFrame:
    # The partition ID spreads out exact duplicates and, unlike a random number, is stable across task retries.
    hashable_columns = (
        column
        for column, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salt = xxhash64(spark_partition_id(), *hashable_columns)
    bucket = when(col("_pieces").isNotNull(), pmod(salt, col("_pieces"))).otherwise(0)
    return (
        _with_salt_bucket_count(rows, hot, key).withColumn(name, bucket).drop("_pieces")
    )


def _replicate_per_salt(
    rows: DataFrame, hot: DataFrame, key: str, name: str
) -> DataFrame:
    all_buckets = explode(sequence(lit(0), coalesce("_pieces", lit(1)) - 1))
    return _with_salt_bucket_count(rows, hot, key).withColumn(name, all_buckets)
