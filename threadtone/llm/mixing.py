"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 1.4 times its size, every document gets one guaranteed copy. The remaining
0.4 is sampled without replacement: each document has an inclusion probability, and is ranked by
the odds of a uniform draw divided by the odds of that probability. A predetermined number of
top-ranked documents is selected.

The sample is stratified by document size, so fixing the document count nearly fixes the word
count. Draws are derived from document hashes, so results are deterministic under any partitioning.
Documents and sources are ranked across range partitions, and large sources are salted in joins.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from threadtone.llm.columns import (
    WHITESPACE,
    document_key,
    with_document_key,
    text_or_empty,
)
from threadtone.llm.partitioning import with_rank
from threadtone.llm.tables import write_staging_table
from threadtone.operators.joins import skew_join

# Sizes within a stratum differ by under 19%.
_STRATA_PER_DOUBLING = 4
# Priorities are rounded by up to 2% and clamped to 2^±40 to keep per-source cardinality low.
_PRIORITIES_PER_DOUBLING = 16
_MAX_DOUBLINGS = 40


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``share`` times the corpus's words, up to ``max_copies`` per document.

    Inclusion probabilities are proportional to ``priority``, an expression over the input such as a
    quality score. It defaults to the square root of the size, which reduces sampling variance for
    the documents that affect the total most. A document whose priority is null, NaN or not positive
    gets only its guaranteed copies.
    """

    share: float = 1.0
    max_copies: int = 3
    priority: Column | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.share < math.inf or self.max_copies < 0:
            raise ValueError(
                "The share and the most copies must be finite and not negative."
            )


def _source_join_key(col_name: str = "source") -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(col_name).cast("string").alias("name")).alias("source")


def _with_allocation_level(capacities: DataFrame, budget: Column) -> DataFrame:
    """Add the water-filling ``level`` at which min(level * weight, capacity) sums to the budget.

    Within a source, rows are taken in saturation order, and each computes the level assuming only
    the earlier rows are saturated. All are lower bounds and one is exact, so the maximum is used.
    """
    source_window = Window.partitionBy("source")
    reverse_saturation_window = source_window.orderBy(
        desc(col("capacity") / col("weight")), "weight"
    )
    unsaturated_window = reverse_saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    saturated_capacity = F.sum("capacity").over(source_window) - F.sum("capacity").over(
        unsaturated_window
    )
    candidate_levels = capacities.withColumn(
        "level",
        (budget - saturated_capacity) / F.sum("weight").over(unsaturated_window),
    )
    return candidate_levels.withColumn("level", F.max("level").over(source_window))


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = documents.select(col("source").cast("string")).distinct()
    ranked = with_rank(
        sources.withColumn("is_null", isnull("source")), [], ["is_null", "source"]
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    weight_index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select("source", get(weights, weight_index).alias("weight"))


def _with_size_and_priority(documents: DataFrame, priority: Column | None) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(f"[^{WHITESPACE}]+")).cast("long")
    custom_priority = lit(None) if priority is None else priority
    document_sizes = documents.select(
        document_key(),
        _source_join_key(),
        size.alias("size"),
        custom_priority.cast("double").alias("priority"),
    )
    raw_priority = sqrt("size") if priority is None else col("priority")
    log2_priority = greatest(
        least(log2(raw_priority), lit(_MAX_DOUBLINGS)), lit(-_MAX_DOUBLINGS)
    )
    rounded = F.pow(
        2.0,
        F.round(log2_priority * _PRIORITIES_PER_DOUBLING) / _PRIORITIES_PER_DOUBLING,
    )
    return document_sizes.withColumn(
        "priority", when((raw_priority > 0) & ~isnan(raw_priority), rounded)
    )


def _solve_words_per_weight(capacities: DataFrame, share: float) -> float:
    """Find the level at which min(level * weight, capacity) sums to ``share`` of the corpus size.

    Each iteration redistributes the remaining budget among unsaturated sources, until no more
    saturate. This is Newton's method, so a few aggregations replace a sort of the sources.
    """
    n_words, max_weight = capacities.agg(F.sum("source_size"), F.max("weight")).first()
    if not n_words or not max_weight:
        return 0.0
    # Decimal sums are order-independent, and scaling by a power of two adds no rounding error.
    scale = 2.0 ** math.floor(math.log2(max_weight))
    level = 0.0
    scaled_weight = (col("weight") / scale).cast("decimal(28, 27)")
    while True:
        is_saturated = col("capacity") <= level * col("weight")
        sums = F.sum(when(is_saturated, col("capacity"))), F.sum(
            when(~is_saturated, scaled_weight)
        )
        saturated_capacity, unsaturated_weight = (
            float(total or 0) for total in capacities.agg(*sums).first()
        )
        next_level = (
            (share * n_words - saturated_capacity) / unsaturated_weight / scale
            if unsaturated_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _compute_source_targets(
    document_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return ``source_size``, ``target`` and ``whole`` (guaranteed copies) for each ``source``."""
    valid_weights = weights.where((col("weight") > 0) & (col("weight") < float("inf")))
    weights = valid_weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_sizes = document_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    capacity = when(isnotnull("weight"), settings.max_copies * col("source_size"))
    capacities = source_sizes.join(weights, "source", "left").withColumn(
        "capacity", capacity.otherwise(0)
    )
    capacities = write_staging_table(capacities, "source-claims")
    level = _solve_words_per_weight(capacities, settings.share)
    target = least(level * col("weight"), col("capacity").cast("double"))
    guaranteed_copies = coalesce(floor(try_divide(target, "source_size")), lit(0))
    return capacities.select(
        "source",
        "source_size",
        target.alias("target"),
        guaranteed_copies.alias("whole"),
    )


def _build_source_plans(document_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``targets`` with the ``level`` that scales priorities to inclusion probabilities.

    The sample's expected word count then equals the target minus the words in guaranteed copies.
    """
    eligible = document_sizes.where(isnotnull("priority") & (col("size") > 0))
    capacities = eligible.groupBy("source", "priority").agg(
        F.sum("size").alias("capacity")
    )
    capacities = capacities.withColumn("weight", col("priority") * col("capacity"))
    remaining_words = greatest(
        col("target") - col("whole") * col("source_size"), lit(0.0)
    )
    with_levels = _with_allocation_level(
        targets.join(capacities, "source", "left"), remaining_words
    )
    return with_levels.select(*targets.columns, "level").distinct()


def _compute_sample_sizes(probabilities: DataFrame) -> DataFrame:
    """Compute ``n_drawn`` per source ``stratum`` as the rounded sum of its inclusion probabilities.

    Strata are processed from the longest documents to the shortest. Each is rounded up or down,
    whichever minimises the source's cumulative rounding error in words.
    """
    # Use decimals so the sums are order-independent.
    probability = col("chance").cast("decimal(13, 12)")
    size = col("size").cast("decimal(10, 0)")
    strata = probabilities.groupBy("source", "stratum").agg(
        F.sum(probability).cast("double").alias("n_expected"),
        F.sum(probability * size).cast("double").alias("words"),
    )

    def round_stratum(acc: Column, stratum: Column) -> Column:
        n_expected = stratum["n_expected"]
        target_words = acc["owed"] + stratum["words"]
        mean_size = coalesce(try_divide(stratum["words"], n_expected), lit(1.0))
        n_drawn = F.round(target_words / mean_size).cast("long")
        n_drawn = least(greatest(n_drawn, floor(n_expected)), ceil(n_expected))
        sample_sizes = array_append(acc["n_drawn"], n_drawn)
        return struct(
            (target_words - n_drawn * mean_size).alias("owed"),
            sample_sizes.alias("n_drawn"),
        )

    sorted_strata = sort_array(
        collect_list(struct("stratum", "n_expected", "words")), asc=False
    )
    initial_state = struct(
        lit(0.0).alias("owed"), array().cast("array<long>").alias("n_drawn")
    )
    rounded = (
        strata.groupBy("source")
        .agg(sorted_strata.alias("strata"))
        .select(
            "source",
            col("strata.stratum").alias("stratum"),
            aggregate("strata", initial_state, round_stratum)["n_drawn"].alias(
                "n_drawn"
            ),
        )
    )
    return rounded.select(inline(arrays_zip("stratum", "n_drawn")))


def pareto_key(draw: Column, probability: Column) -> Column:
    """Return the odds of a uniform ``draw`` over the inclusion odds; lowest keys are sampled."""
    odds_ratio = try_divide(draw * (1 - probability), (1 - draw) * probability)
    return coalesce(odds_ratio, lit(float("inf")))


def _with_copy_counts(
    documents: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    document_sizes = write_staging_table(
        _with_size_and_priority(documents, settings.priority), "document-sizes"
    )
    plans = write_staging_table(
        _build_source_plans(
            document_sizes, _compute_source_targets(document_sizes, weights, settings)
        ),
        "source-plans",
    )
    raw_probability = when(col("size") > 0, col("level") * col("priority"))
    size_class = floor(_STRATA_PER_DOUBLING * log2(col("size") + 1)).alias("size_class")
    probabilities = skew_join(
        document_sizes, plans, "source", left_keys=document_sizes
    ).withColumns(
        {
            "chance": least(coalesce(raw_probability, lit(0.0)), lit(1.0)),
            "stratum": struct("source.name", size_class),
        }
    )
    random_bits = shiftrightunsigned(xxhash64("document", lit(settings.seed)), 12)
    keyed = probabilities.withColumn(
        "key", pareto_key((random_bits + 0.5) / 2**52, col("chance"))
    )
    ranked = with_rank(
        keyed.drop("level", "priority"), ["stratum"], ["key", "document"]
    )
    is_sampled = col("rank") <= col("n_drawn")
    sample_sizes = write_staging_table(
        _compute_sample_sizes(probabilities), "sample-sizes"
    )
    with_sample_sizes = skew_join(
        ranked, sample_sizes, "stratum", left_keys=probabilities
    )
    return with_sample_sizes.withColumn(
        "copies", col("whole") + is_sampled.cast("long")
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``copies`` in the mix, and sampling details.

    Sizes count words separated by ASCII whitespace. Each ``source`` gets a ``target`` word count
    proportional to ``weights`` (``source``, ``weight``). It is capped at ``max_copies`` times the
    ``source_size``, and the excess is redistributed to other sources. ``chance`` is the probability
    of one copy beyond the guaranteed ones. A source's output deviates from its target by a rounding
    error of at most half its longest document, plus about 1/20 of the error of independent draws.

    A null text has size 0, and null is treated as a regular source. A source without a positive
    weight has target 0; one listed twice uses its higher weight. Null ids and duplicate rows are
    processed normally, and ties are broken by id. An empty input returns no rows.
    """
    return _with_copy_counts(documents, weights, settings).select(
        "document.doc_id",
        col("source.name").alias("source"),
        *("size", "source_size", "target", "chance", "copies"),
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each input row, unchanged, repeated according to its :func:`plan_mix` copy count."""
    join_keys = ["document", "source"]
    copy_counts = _with_copy_counts(documents, weights, settings).where(
        col("copies") > 0
    )
    copy_counts = copy_counts.groupBy(join_keys).agg(F.sum("copies").alias("copies"))
    rows = with_document_key(documents).withColumn(
        "source", _source_join_key("row.source")
    )
    deduplicated = rows.join(copy_counts, join_keys).dropDuplicates(join_keys)
    return deduplicated.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
