"""Mix sources to target weights using only built-in Spark functions.

Each source's target is first filled with complete epochs. The remainder is a weighted sample without replacement
(Efraimidis and Spirakis, 2006): each document gets an exponentially distributed key divided by its quality, and
documents are selected in key order until they use up the remaining word budget. Only the keys and sizes are sorted.
The documents themselves are just compared with their source's cutoff key.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    spark_partition_id,
    struct,
    when,
)

from themeloom.llm.frames import (
    attach,
    range_offsets,
    stored,
    materialize_with_cleanup,
    uniform,
    unique_column_names,
    text_or_empty,
    with_tie_numbers,
    with_prefix_sum,
)
from themeloom.scaling.skew import hot_key_rows

# Adds a `weight` column to a DataFrame of (source, source_size, ...).
Weighting = Callable[[DataFrame], DataFrame]

_LEAST_QUALITY, _GREATEST_QUALITY = 1e-12, 1e12


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in `weights`, falling back to `default`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        entries = [
            struct(lit(name).cast("string"), lit(float(weight)))
            for name, weight in weights.items()
        ]
        lookup = array(*entries).cast("ARRAY<STRUCT<name: STRING, weight: DOUBLE>>")
        matched = get(
            F.filter(lookup, lambda entry: entry["name"].eqNullSafe(col("source"))), 0
        )
        return sources.withColumn(
            "weight", coalesce(matched["weight"], lit(float(default)))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `weights` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        order = col("source").asc_nulls_last()
        constant_key = col("range").isNull()
        one = lit(1)
        partitioned = stored(
            sources.repartitionByRange(order).withColumn("range", spark_partition_id())
        )
        offsets = range_offsets(partitioned.select(constant_key, "range", one))
        ranked = with_prefix_sum(
            partitioned, "rank", offsets, [constant_key, col("range")], [order], one
        )
        weight = array(*(lit(float(weight)) for weight in weights))[
            col("rank") % len(weights)
        ]
        return ranked.withColumn("weight", weight).drop("range", "rank")

    return add_weights


def count_words(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"\S+")).cast("long")


def symbol_quality(text: Column) -> Column:
    """Return a quality score that is 1 for plain prose and decreases with the frequency of ASCII symbol runs."""
    return 1 / (
        1
        + 100
        * regexp_count(text, lit(r"[!#$%&*+<=>@^_`|~]+"))
        / (octet_length(text) + 1)
    )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    total_share: float = 1.0,
    max_epochs: int = 2,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` in words, its `source_size`, its source's `target`, and its number of `copies`.

    A budget of `total_share` times the total word count is split across sources by weight. Each target is capped at
    `max_epochs` times the source size, and the excess is redistributed to the other sources by weight. Each source
    ends up within half a document of its target.

    Null text counts as zero words, and a null source is treated as a separate source. Documents with null, NaN or
    non-positive quality are sampled last. Sampling keys are hashes of ID, text and `seed`, so results are
    deterministic; duplicate rows share a key and are selected consecutively. Documents are never truncated. The
    four columns overwrite existing columns of the same name, and empty input produces empty output.
    """
    size = count_words(text_or_empty())
    quality = lit(1.0) if quality is None else nanvl(quality.cast("double"), lit(0.0))
    quality = least(greatest(quality, lit(_LEAST_QUALITY)), lit(_GREATEST_QUALITY))
    key = -log(uniform(col("doc_id"), col("text"), lit(seed))) / quality

    def plan_sources() -> DataFrame:
        keys = stored(
            docs.groupBy("source", key.alias("key"), size.alias("size")).agg(
                count("*").alias("n_rows")
            )
        )
        granularity = ceil(count("*") / hot_key_rows(docs.sparkSession)).alias(
            "fineness"
        )
        sources = keys.groupBy("source").agg(
            expr("sum(size * n_rows) AS source_size"), granularity
        )
        return _with_sample_cutoffs(
            _with_targets(stored(weighting(sources)), total_share, max_epochs), keys
        )

    sources = materialize_with_cleanup(plan_sources)
    key_col, epochs_col, cutoff_col, tie_col = unique_column_names(
        docs, "key", "epochs", "cut", "number"
    )
    source_plans = sources.withColumnsRenamed({"epochs": epochs_col, "cut": cutoff_col})
    keyed = attach(
        docs.withColumns({key_col: key, "size": size}), [col("source")], source_plans
    )
    if sources.filter("cut.number > 0").isEmpty():
        keyed = keyed.withColumn(tie_col, lit(0))
    else:
        is_at_cutoff = expr(
            f"{key_col} <=> {cutoff_col}.key AND size <=> {cutoff_col}.size"
        )
        keyed = with_tie_numbers(keyed, tie_col, col("source"), is_at_cutoff)
    is_sampled = expr(
        f"{cutoff_col} IS NULL OR struct({key_col} AS key, size, bigint({tie_col}) AS number) < {cutoff_col}"
    )
    return keyed.withColumn("copies", col(epochs_col) + is_sampled.cast("long")).drop(
        key_col, epochs_col, cutoff_col, tie_col
    )


def replicate_rows(plan: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Repeat each row the number of times given in `copies_col`, then drop that column."""
    (temp_col,) = unique_column_names(plan, "copy")
    return plan.withColumn(
        temp_col, explode(array_repeat(lit(0), col(copies_col).cast("int")))
    ).drop(temp_col, copies_col)


def _with_targets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until uncapped sources absorb the remainder."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * rate)
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        total, allocated, uncapped_weight, n_capped = (
            value or 0 for value in sources.agg(*sums, count_if(is_capped)).first()
        )
        if n_capped <= prev_n_capped:
            return sources.withColumn(
                "target", when(weight > 0, least(cap, weight * rate)).otherwise(0.0)
            )
        rate = (
            (total_share * total - allocated) / uncapped_weight
            if uncapped_weight
            else math.inf
        )
        prev_n_capped = n_capped


def _with_sample_cutoffs(sources: DataFrame, keys: DataFrame) -> DataFrame:
    """Add each source's number of complete `epochs` and its cutoff `cut`, the first row not sampled, if any.

    The cutoff row is identified by its key, its size, and its tie-breaking `number` among rows that share both.
    """
    sources = sources.withColumn(
        "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    budgets = sources.selectExpr(
        "source", "fineness", "target - epochs * source_size AS budget"
    )
    # For any quality distribution, a key range's expected share of a source is at most 1 / (e * 32 * fineness).
    range_cols = [col("source"), expr("floor(ln(key) * 32 * fineness)")]
    n_words = expr("size * n_rows")
    keys = attach(keys, [col("source")], budgets)
    offsets = range_offsets(keys.select(*range_cols, n_words))
    cumulative = with_prefix_sum(
        keys, "before", offsets, range_cols, [col("key"), col("size")], n_words
    )
    # A row is sampled if its midpoint falls within the budget.
    n_sampled = "IF(size > 0, greatest(ceil((budget - before) / size - 0.5), 0), IF(before < budget, n_rows, 0))"
    excluded = cumulative.withColumn("number", expr(n_sampled)).filter(
        "number < n_rows"
    )
    cutoffs = excluded.groupBy("source").agg(
        F.min(struct("key", "size", "number")).alias("cut")
    )
    return attach(
        sources.select("source", "source_size", "target", "epochs"),
        [col("source")],
        cutoffs,
    )
