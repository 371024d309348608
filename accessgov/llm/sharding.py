"""Split a corpus into size-bounded shards with extendible hashing, using only built-in Spark functions.

A document's address is a hash of its id and text. A bucket holds the addresses that start with its prefix. A bucket
that exceeds the byte limit splits on the next bit, leaving all other buckets unchanged (Fagin et al., "Extendible
hashing", 1979). When a corpus grows, only documents in overflowing shards move. Because the address depends on the id,
neither a large source nor a large group of duplicate texts can overfill a shard.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    lpad,
    octet_length,
    row_number,
    rpad,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from accessgov.functions.numbers import total
from accessgov.llm.columns import pack_row, unpack_row
from accessgov.scale.joins import skew_join
from accessgov.sources.workspace import materialize, materialize_result

SHARD_BYTES = 16 << 20
# Approximate upper bound on the text bytes written per task, unless a single shard is larger.
BYTES_PER_WRITER = 128 << 20

ADDRESS_BITS = 60
# Number of consecutive address bits whose splits are decided in one pass over the document sizes.
BITS_PER_PASS = 12


def build_shard_directory(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return the ``depth``, ``prefix``, total ``bytes`` and ``largest`` text size of each non-empty bucket.

    A bucket stops splitting when it fits in ``shard_bytes`` or all its documents have the same address.
    """

    def split_oversized_buckets() -> DataFrame:
        pending = materialize(_with_hash_address(docs).drop("row"))
        leaf_buckets = []
        for min_depth in range(0, ADDRESS_BITS, BITS_PER_PASS):
            max_depth = min(min_depth + BITS_PER_PASS, ADDRESS_BITS)
            buckets = materialize(
                _split_buckets(pending, min_depth, max_depth, shard_bytes)
            )
            leaf_buckets.append(buckets.filter(~col("splits")).drop("splits"))
            oversized = buckets.filter(
                col("splits") & (col("depth") == max_depth)
            ).select("prefix")
            if oversized.isEmpty():
                break
            with_prefix = pending.withColumn("prefix", _address_prefix(max_depth))
            pending = materialize(
                skew_join(with_prefix, oversized, "prefix", "left_semi")
            )
        return reduce(DataFrame.unionByName, leaf_buckets)

    return materialize_result(docs.sparkSession, split_oversized_buckets)


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add each document's ``shard``, the shard's ``depth``, and ``bytes``, the UTF-8 size of its ``text``.

    A shard's name is ``h`` followed by its prefix bits, and its texts total at most ``shard_bytes``. The only
    exception is a single text over the limit, which gets its own shard. Rows with the same id and text share an address
    and cannot be split; if they overflow their bucket, they go to overflow pages named after the bucket plus a suffix.

    A null text counts as zero bytes and a null id is hashed like any other value. All rows and columns are preserved,
    except that existing columns with the three output names are replaced. Empty input gives an empty result.
    """
    return _assign_from_directory(
        docs, build_shard_directory(docs, shard_bytes), shard_bytes
    )


def write_shards(
    docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write each shard as one Parquet file in ``shard=NAME`` under a new directory and return the written documents.

    The rows match the output of :func:`assign_shards`. The task count grows with the corpus to keep task size bounded.
    """
    spark = docs.sparkSession
    directory = build_shard_directory(docs, shard_bytes)
    (corpus_bytes,) = directory.agg(total("bytes")).first()
    num_writers = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(corpus_bytes / BYTES_PER_WRITER),
    )
    sharded = _assign_from_directory(docs, directory, shard_bytes)
    sharded.repartitionById(
        num_writers, _writer_partition_id(col("shard"), num_writers)
    ).write.partitionBy("shard").parquet(path)
    return spark.read.schema(sharded.schema).parquet(path)


def _assign_from_directory(
    docs: DataFrame, directory: DataFrame, shard_bytes: int
) -> DataFrame:
    is_overflowing = (col("bytes") > shard_bytes) & (col("bytes") > col("largest"))
    bucket_count, overflow_count = directory.agg(
        count("*"), count_if(is_overflowing)
    ).first()

    # As in any extendible hash table, a shallow bucket fills all slots that start with its prefix. The few buckets
    # deeper than ``slot_bits`` share a slot, so that a single huge document cannot repeatedly double the table.
    slot_bits = bucket_count.bit_length() + 1
    first_address = call_function("shiftleft", "prefix", ADDRESS_BITS - col("depth"))
    last_address = (
        call_function("shiftleft", col("prefix") + 1, ADDRESS_BITS - col("depth")) - 1
    )
    slot_range = sequence(
        *(
            shiftright(bound, ADDRESS_BITS - slot_bits)
            for bound in (first_address, last_address)
        )
    )
    rows_per_page = when(
        is_overflowing, greatest(floor(shard_bytes / col("largest")), lit(1))
    )
    slots = directory.select(
        "depth",
        "prefix",
        rows_per_page.alias("page_rows"),
        explode(slot_range).alias("slot"),
    )

    with_slot = _with_hash_address(docs).withColumns(
        {"slot": _address_prefix(slot_bits), "origin": spark_partition_id()}
    )
    matched = skew_join(with_slot, materialize(slots), "slot", "inner").filter(
        _address_prefix(col("depth")) == col("prefix")
    )
    sharded = matched.withColumn(
        "shard", concat(lit("h"), lpad(F.bin("prefix"), col("depth"), lit("0")))
    )
    if overflow_count:
        # Fill pages per input partition so that no single task has to number all the rows of a bucket.
        row_index = (
            row_number().over(Window.partitionBy("shard", "origin").orderBy("bytes"))
            - 1
        )
        page_name = concat_ws(
            "-", "shard", "origin", floor(row_index / col("page_rows"))
        )
        overflow_rows = sharded.filter(col("page_rows").isNotNull()).withColumn(
            "shard", page_name
        )
        sharded = sharded.filter(col("page_rows").isNull()).unionByName(overflow_rows)
    return unpack_row(sharded, "shard", "depth", "bytes")


def _writer_partition_id(shard: Column, num_writers: int) -> Column:
    """Return the id of the partition that writes a shard. Equal address ranges balance the bytes across partitions.

    Overflow pages share one address, so they are hash-partitioned by name instead.
    """
    leading_bits = conv(rpad(substring(shard, 2, 32), 32, "0"), 2, 10).cast("bigint")
    return when(shard.contains("-"), F.hash(shard)).otherwise(
        shiftright(leading_bits * num_writers, 32).cast("int")
    )


def _with_hash_address(docs: DataFrame) -> DataFrame:
    address = shiftrightunsigned(xxhash64("doc_id", "text"), 64 - ADDRESS_BITS)
    return pack_row(
        docs,
        address=address,
        bytes=coalesce(octet_length("text"), lit(0)).cast("bigint"),
    )


def _address_prefix(depth: Column | int) -> Column:
    return call_function("shiftright", "address", ADDRESS_BITS - lit(depth))


def _split_buckets(
    pending: DataFrame, min_depth: int, max_depth: int, shard_bytes: int
) -> DataFrame:
    """Return the buckets at ``min_depth`` and their descendants down to ``max_depth``, each with a ``splits`` flag."""
    agg_fns = {
        "bytes": F.sum,
        "largest": F.max,
        "address": F.min,
        "last_address": F.max,
    }
    aggs = [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
    doc_stats = pending.withColumns(
        {"largest": col("bytes"), "last_address": col("address")}
    )
    deepest_buckets = doc_stats.groupBy(_address_prefix(max_depth)).agg(*aggs)
    with_depth = deepest_buckets.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    buckets = with_depth.groupBy(
        "depth", _address_prefix(col("depth")).alias("prefix")
    ).agg(*aggs)

    def should_split(stats: dict[str, Column]) -> Column:
        return (stats["bytes"] > shard_bytes) & (
            stats["address"] < stats["last_address"]
        )

    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_splits = should_split(
        {name: agg_fn(name).over(sibling_window) for name, agg_fn in agg_fns.items()}
    )
    flagged = buckets.withColumns(
        {
            "arises": parent_splits,
            "splits": should_split({name: col(name) for name in agg_fns}),
        }
    )
    reachable = flagged.filter(col("arises") | (col("depth") == min_depth))
    return reachable.select("depth", "prefix", "bytes", "largest", "splits")
