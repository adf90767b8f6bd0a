"""Estimate sentiment from a reproducible random sample of the candidate comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, pmod, try_divide, xxhash64

from threadtone.functions.logistic import FLAG_COLUMNS
from threadtone.operators.forum import (
    ScoredForum,
    filter_eligible_comments,
    flag_bodies,
)
from threadtone.operators.prefilter import build_key_prefilter
from threadtone.operators.versions import VERSION_KEY
from threadtone.runtime import materialize

_HASH_BUCKETS = 2**30


def sampled_shares(
    forum: ScoredForum, group_col: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Return exact ``n_comments``, ``n_sampled`` and sampled sentiment shares per ``group_col``.

    The duplicate candidates of one comment version form a stratum. Each stratum is sampled at
    ``fraction``, with the sample size rounded up or down by a hash of the version key. Every
    candidate therefore has an inclusion probability of exactly ``fraction``, and neither
    duplicates nor row order can bias the sample.

    Strata are counted without the comment bodies. A second scan scores the sampled versions
    without shuffling their bodies.
    """
    uniform = (
        pmod(xxhash64(lit(seed), *VERSION_KEY), lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    )

    def sample_size(stratum_size: Column | int) -> Column:
        return floor(stratum_size * fraction + uniform)

    comments = filter_eligible_comments(forum.comments)
    size = col("count") * col("copies")
    strata = forum.with_copies(
        comments.groupBy(*VERSION_KEY, "submission_id", group_col).count()
    )
    strata = materialize(
        strata.select(
            *VERSION_KEY,
            group_col,
            size.alias("n_comments"),
            sample_size(size).alias("n_sampled")
        )
    )
    sampled = strata.where(col("n_sampled") > 0)

    # Most sampled versions can be identified by their hash alone; only the rest need a key lookup.
    selected_by_hash = sample_size(1) > 0
    sample_filter = selected_by_hash | build_key_prefilter(
        sampled.where(~selected_by_hash).select(VERSION_KEY)
    )
    flags = flag_bodies(comments.where(sample_filter), forum.model)
    flags = flags.select(*VERSION_KEY, *FLAG_COLUMNS.values()).distinct()
    flagged = sampled.drop("n_comments").join(flags, VERSION_KEY)

    n_sampled = coalesce(F.sum("n_sampled"), lit(0))
    shares = [
        try_divide(F.sum(col("n_sampled") * col(flag)), n_sampled).alias(name)
        for name, flag in FLAG_COLUMNS.items()
    ]
    return (
        strata.select(group_col, "n_comments")
        .unionByName(flagged, allowMissingColumns=True)
        .groupBy(group_col)
        .agg(
            F.sum("n_comments").alias("n_comments"),
            n_sampled.alias("n_sampled"),
            *shares
        )
    )
