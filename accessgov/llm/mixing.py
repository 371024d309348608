"""Mix sources to target weights by upsampling and downsampling documents, using built-in Spark functions.

Tokens are summed per source, and each source gets a token target that determines its sampling rate. Each document is
emitted ``floor(rate)`` times, plus once more if its uniform hash falls below the fractional part of the rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    min_by,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from accessgov.functions.numbers import total
from accessgov.llm.columns import pack_row, uniform_hash, unpack_row
from accessgov.scale.joins import skew_join
from accessgov.scale.sequences import with_row_number
from accessgov.sources.workspace import materialize

# A token is a run of characters other than ASCII whitespace.
TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_doc_stats(docs_df: DataFrame) -> DataFrame:
    """Materialize the planning inputs: ``doc_id``, ``source``, ``size`` in tokens and the sampling key ``coin_key``."""
    token_count = coalesce(regexp_count("text", lit(TOKEN_PATTERN)), lit(0)).cast(
        "bigint"
    )
    return materialize(
        docs_df.select(
            "doc_id",
            "source",
            token_count.alias("size"),
            _sampling_key().alias("coin_key"),
        )
    )


def assign_cyclic_weights(stats_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    ranked_df = with_row_number(
        stats_df.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weights_array = array(*(lit(float(weight)) for weight in weights))
    return ranked_df.select(
        "source",
        weights_array[((col("place") - 1) % len(weights)).cast("int")].alias("weight"),
    )


def plan_mix(
    stats_df: DataFrame,
    weights_df: DataFrame,
    budget_share: float = 1.0,
    max_repeats: float = 3.0,
    seeds: Sequence[int] = range(32),
) -> DataFrame:
    """Compute the ``source_size``, token ``target``, sampling ``rate`` and sampling ``seed`` of each ``source``.

    The budget, ``budget_share`` of all tokens, is allocated in proportion to ``weight``. Each target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed until no target exceeds its cap. Null is
    treated as a regular source. A source with no weight or no tokens gets a target of 0.

    Each source uses the seed from ``seeds`` whose sampled token count is closest to its target, with ties going to
    the smallest seed. This matters for small sources, where a few long documents can skew the result. Pass a single
    seed to disable the search.
    """
    sizes_df = stats_df.groupBy(_null_safe_source_key()).agg(
        F.sum("size").alias("source_size")
    )
    positive_weights_df = (
        weights_df.filter(col("weight") > 0)
        .groupBy(_null_safe_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    sources_df = materialize(
        sizes_df.join(positive_weights_df, "source_key", "left").fillna(0, ["weight"])
    )

    token_cap = col("source_size") * float(max_repeats)
    target = least(
        col("weight") * _solve_tokens_per_weight(sources_df, token_cap, budget_share),
        token_cap,
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    rates_df = sources_df.select(
        "source_key", "source_size", target.alias("target"), rate.alias("rate")
    )

    trials_df = skew_join(
        stats_df.select(_null_safe_source_key(), "size", "coin_key"),
        rates_df,
        "source_key",
        "inner",
    )
    trials_df = trials_df.withColumn("seed", explode(array(*map(lit, seeds))))
    seed_totals_df = trials_df.groupBy(*rates_df.columns, "seed").agg(
        F.sum(col("size") * _num_copies()).alias("taken")
    )
    best_seed = min_by("seed", struct(F.abs(col("taken") - col("target")), "seed"))
    plan_df = seed_totals_df.groupBy(*rates_df.columns).agg(best_seed.alias("seed"))
    return materialize(
        plan_df.select("source_key.source", "source_size", "target", "rate", "seed")
    )


def with_copies(df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Join the plan to rows that have a ``source`` and a ``coin_key``, and add the number of ``copies`` to emit."""
    keyed_plan_df = plan_df.select(
        _null_safe_source_key(), *plan_df.drop("source").columns
    )
    joined_df = skew_join(
        df.withColumn("source_key", _null_safe_source_key()),
        keyed_plan_df,
        "source_key",
    ).drop("source_key")
    return joined_df.withColumn("copies", coalesce(_num_copies(), lit(0)))


def apply_mix(docs_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Deterministically resample documents according to the plan, leaving all columns unchanged.

    A null or empty text has no tokens but is still sampled at its source's rate. Long texts are not truncated. Rows
    with the same ID (possibly null) and text share a sampling key. Sources missing from the plan are dropped, and
    empty input produces empty output. Documents are shuffled only if the plan is too large to broadcast.
    """
    copies_df = with_copies(
        pack_row(docs_df, source=col("source"), coin_key=_sampling_key()), plan_df
    )
    return unpack_row(
        copies_df.withColumn("copy", explode(array_repeat(lit(True), "copies")))
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("source_key")


def _sampling_key() -> Column:
    return xxhash64("doc_id", "text")


def _num_copies() -> Column:
    base_copies = floor("rate")
    return (
        base_copies
        + (uniform_hash("seed", "coin_key") < col("rate") - base_copies).cast("int")
    ).cast("int")


def _solve_tokens_per_weight(
    sources_df: DataFrame, token_cap: Column, budget_share: float
) -> float:
    """Solve for the tokens per unit of weight by water-filling, redistributing the excess from capped sources."""
    tokens_per_weight = 0.0
    while True:
        is_capped = col("weight") * tokens_per_weight >= token_cap
        total_tokens, capped_tokens, uncapped_weight = sources_df.agg(
            total("source_size"),
            total(when(is_capped, token_cap)),
            total(when(~is_capped, col("weight"))),
        ).first()
        next_estimate = (
            (total_tokens * budget_share - capped_tokens) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_estimate <= tokens_per_weight:
            return tokens_per_weight
        tokens_per_weight = next_estimate
