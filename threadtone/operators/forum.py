"""Join comments to their submissions, either row by row or as pre-aggregated counts.

A *candidate* is an eligible comment row (not a quote or possible sarcasm) joined to a row of its
submission; duplicates on either side fan out. Comments are scored before the join, so their
bodies are never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from threadtone.functions.comments import (
    DELETED_AUTHOR,
    in_own_voice,
    is_us_state,
    state_of,
    without_kind,
)
from threadtone.functions.dates import utc_day, utc_month
from threadtone.functions.logistic import FLAG_COLUMNS, flag
from threadtone.functions.text import normalize_text
from threadtone.operators.joins import skew_join
from threadtone.operators.models import Model

CANDIDATE_SCHEMA = (
    "id string, submission_id string, created_utc bigint, title string, state string, "
    "comment_score bigint, submission_score bigint, pos int, neg int"
)
CANDIDATE_COLUMNS = [column.split()[0] for column in CANDIDATE_SCHEMA.split(", ")]
FLAG_SUMS = {"n_pos": "pos", "n_neg": "neg"}
COUNT_COLUMNS = ("n_comments", *FLAG_SUMS)

# Grouping by these keys yields only a few rows, even for the largest thread.
_LOW_CARDINALITY_KEYS = {"day", "month", "state"}


def count_aggregates(sums: Mapping[str, str | Column] = FLAG_SUMS) -> list[Column]:
    """Return aggregate expressions for the row count ``n_comments`` and the named ``sums``."""
    sum_exprs = [F.sum(value).alias(name) for name, value in sums.items()]
    return [count("*").alias("n_comments"), *sum_exprs]


def sum_aggregates(columns: Sequence[str] = COUNT_COLUMNS) -> list[Column]:
    """Return aggregate expressions that sum each count column and preserve its name."""
    return [F.sum(name).alias(name) for name in columns]


def with_shares(totals: DataFrame) -> DataFrame:
    """Replace ``n_pos`` and ``n_neg`` with the proportions ``positive`` and ``negative``."""
    shares = {
        target: col(f"n_{flag_col}") / col("n_comments")
        for target, flag_col in FLAG_COLUMNS.items()
    }
    return totals.withColumns(shares).drop(*FLAG_SUMS)


def score_bodies(comments: DataFrame, model: Model) -> DataFrame:
    """Drop comments with a null body and add the model's log-odds to the rest."""
    return model.score(
        comments.where(col("body").isNotNull()), normalize_text(col("body"))
    )


def flag_bodies(comments: DataFrame, model: Model) -> DataFrame:
    """Apply :func:`score_bodies` and add the 0/1 flags ``pos`` and ``neg``; both may be 1."""
    flags = {
        flag_col: flag(name, model.thresholds[name])
        for name, flag_col in FLAG_COLUMNS.items()
    }
    return score_bodies(comments, model).withColumns(flags)


def with_comment_dimensions(comments: DataFrame) -> DataFrame:
    """Add ``submission_id``, ``state``, ``day``, ``month`` and ``comment_score`` to comments."""
    return comments.withColumns(
        {
            "submission_id": without_kind(col("link_id")),
            "state": state_of(col("author_flair_text")),
            "day": utc_day(col("created_utc")),
            "month": utc_month(col("created_utc")),
            "comment_score": col("score"),
        }
    )


def filter_eligible_comments(comments: DataFrame) -> DataFrame:
    """Filter out quotes and possible sarcasm, then apply :func:`with_comment_dimensions`."""
    return with_comment_dimensions(comments.where(in_own_voice(col("body"))))


@dataclass(frozen=True)
class Forum:
    """Comments and submissions. Any ``df`` passed to a method must derive from the comments."""

    comments: DataFrame
    submissions: DataFrame

    def where(self, condition: Column) -> Self:
        """Return a copy with comments filtered at the scan, so excluded rows are never scored."""
        return replace(self, comments=self.comments.where(condition))

    def from_states(self) -> Self:
        """Return a copy with only the comments whose author flair is a US state."""
        return self.where(is_us_state(col("author_flair_text")))

    def by_known_authors(self) -> Self:
        """Return a copy without the comments whose author is null or deleted."""
        return self.where(col("author") != DELETED_AUTHOR)

    def _submission_facts(self) -> DataFrame:
        select_exprs = ["id AS submission_id", "title", "score AS submission_score"]
        return self.submissions.selectExpr(*select_exprs)

    def _threads(self) -> DataFrame:
        """Select only the join key, so that hot key detection does not trigger scoring."""
        return self.comments.select(without_kind(col("link_id")).alias("submission_id"))

    def submission_copies(self, *group_cols: str) -> DataFrame:
        """Count submission rows as ``copies`` per ``submission_id`` and ``group_cols``."""
        grouped = self._submission_facts().groupBy("submission_id", *group_cols)
        return grouped.agg(count("*").alias("copies"))

    def pair(self, df: DataFrame) -> DataFrame:
        """Join to every matching submission row, adding ``title`` and ``submission_score``."""
        submissions = self._submission_facts()
        return skew_join(
            df,
            submissions,
            "submission_id",
            left_keys=self._threads(),
            right_keys=submissions,
        )

    def with_copies(self, df: DataFrame) -> DataFrame:
        """Add ``copies``, the number of matching submission rows, and drop unmatched rows."""
        return skew_join(
            df, self.submission_copies(), "submission_id", left_keys=self._threads()
        )

    def thread_counts(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        sums: Mapping[str, str | Column] = FLAG_SUMS,
    ) -> DataFrame:
        """Compute ``n_comments`` and ``sums`` per thread and ``group_cols``.

        Equivalent to aggregating :meth:`pair`, but both sides are pre-aggregated and their counts
        multiplied, so large threads and heavily duplicated submissions cause no join explosion.
        """
        submission_cols = [key for key in group_cols if key not in df.columns]
        comment_cols = [
            key for key in group_cols if key not in ("submission_id", *submission_cols)
        ]
        comment_counts = df.groupBy("submission_id", *comment_cols).agg(
            *count_aggregates(sums)
        )
        submission_counts = self.submission_copies(*submission_cols)
        joined = skew_join(
            comment_counts,
            submission_counts,
            "submission_id",
            left_keys=(
                None
                if _LOW_CARDINALITY_KEYS.issuperset(comment_cols)
                else self._threads()
            ),
            right_keys=submission_counts if submission_cols else None,
        )
        weighted_counts = [
            (col(name) * col("copies")).alias(name) for name in ("n_comments", *sums)
        ]
        return joined.select(*group_cols, *weighted_counts)

    def tally(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        sums: Mapping[str, str | Column] = FLAG_SUMS,
    ) -> DataFrame:
        """Roll up :meth:`thread_counts` to ``n_comments`` and ``sums`` per ``group_cols``."""
        return (
            self.thread_counts(df, group_cols, sums)
            .groupBy(*group_cols)
            .agg(*sum_aggregates(["n_comments", *sums]))
        )


@dataclass(frozen=True)
class ScoredForum(Forum):
    """A forum together with the model that flags its comments."""

    model: Model

    def flagged(self) -> DataFrame:
        """Return the eligible comments with their flags, before the join to submissions."""
        return flag_bodies(filter_eligible_comments(self.comments), self.model)

    def candidates(self) -> DataFrame:
        """Return one row per candidate with ``CANDIDATE_COLUMNS``, including its flags."""
        return self.pair(self.flagged()).select(*CANDIDATE_COLUMNS)

    def totals(self, *group_cols: str) -> DataFrame:
        """Count candidates and their flags per group: ``n_comments``, ``n_pos`` and ``n_neg``."""
        return self.tally(self.flagged(), group_cols)

    def shares(self, *group_cols: str) -> DataFrame:
        """Return ``n_comments`` and the proportions ``positive`` and ``negative`` per group."""
        return with_shares(self.totals(*group_cols))
