"""Retrain on a stream of manual labels while a second stream keeps scoring comments.

The two jobs run as separate queries and share only a model folder: one saves a new version
whenever it trains a better model, and the other checks for the latest version before each batch.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from functools import cached_property
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from threadtone.functions.labels import ALL_FOLDS, TARGETS, TEST_FOLD, assign_fold
from threadtone.operators.examples import build_labeled_examples
from threadtone.operators.forum import CANDIDATE_SCHEMA, count_aggregates, with_shares
from threadtone.operators.metrics import compute_auc_by_group, unpivot_predictions
from threadtone.operators.models import TermModel
from threadtone.operators.prefilter import build_key_prefilter
from threadtone.operators.training import Trainer, TrainingSettings, train
from threadtone.runtime import run_concurrently, create_inline_table, ensure_parallelism
from threadtone.sources.model_store import ModelFolder
from threadtone.streaming.job import StreamJob
from threadtone.streaming.sentiment import CommentJob

_CHANCE_AUC = 0.5


def compute_holdout_auc(model: TermModel, examples: DataFrame) -> float:
    """Return the mean holdout ROC AUC of both targets, treating an undefined AUC as 0.5."""
    predictions = model.score(examples.where(col("fold") == TEST_FOLD), col("cleaned"))
    auc_by_target = compute_auc_by_group(unpivot_predictions(predictions), ["target"])
    aucs = [auc_by_target.get((target,)) for target in TARGETS]
    return fmean(_CHANCE_AUC if auc is None else auc for auc in aucs)


class Retrainer(StreamJob):
    """Retrains on all labels after each batch and promotes the model if holdout AUC improves.

    The challenger and incumbent are evaluated on the current holdout set. The split depends only
    on the ID, so neither model has been trained on it. The first model is always promoted.
    """

    def __init__(
        self,
        folder: str,
        comments: DataFrame,
        model_folder: str,
        settings: TrainingSettings = TrainingSettings(),
    ):
        super().__init__(comments.sparkSession, folder)
        self.comments = comments
        self.settings = settings
        self.models = ModelFolder(self.spark, model_folder)
        self.examples = self.table(
            "examples",
            "id string, cleaned string, weight bigint, fold int, positive int, negative int",
        )
        self.decisions = self.table(
            "decisions",
            "label_batch bigint, n_examples bigint, auc double, incumbent_auc double, "
            "promoted boolean, model_version int",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.decisions.has_batch(batch_id):
            return
        fold = assign_fold(col("id"), self.settings.seed)
        labeled_comments = self.comments.where(
            build_key_prefilter(batch_df.selectExpr("comment_id AS id"))
        )
        self.examples.append(
            build_labeled_examples(batch_df, labeled_comments).withColumn("fold", fold),
            batch_id,
        )
        incumbent = self.models.load() if self.models.version else None
        decision = incumbent.notes.get("decision", {}) if incumbent else {}
        # A batch replayed after promotion reuses the decision saved in the model's metadata.
        if decision.get("label_batch") != batch_id:
            decision = self._challenge(incumbent, batch_id)
        row = [decision[name] for name in self.decisions.schema.names]
        self.decisions.append(
            create_inline_table(self.spark, [row], self.decisions.schema), batch_id
        )

    def _challenge(self, incumbent: TermModel | None, batch_id: int) -> dict:
        examples = ensure_parallelism(self.examples.read())
        trainer = Trainer(examples, self.settings)
        # Evaluation uses the holdout set, so cross-validation is only needed to tune the penalty.
        needs_tuning = len(self.settings.penalties) > 1
        challenger = train(trainer)[0] if needs_tuning else trainer.fit_targets()
        auc, incumbent_auc = run_concurrently(
            self.spark,
            lambda: compute_holdout_auc(challenger, examples),
            lambda: compute_holdout_auc(incumbent, examples) if incumbent else None,
        )
        promoted = incumbent is None or auc > incumbent_auc
        decision = {
            "label_batch": batch_id,
            "n_examples": trainer.count(ALL_FOLDS),
            "auc": auc,
            "incumbent_auc": incumbent_auc,
            "promoted": promoted,
            "model_version": self.models.version + 1 if promoted else None,
        }
        if promoted:
            promoted_model = replace(
                challenger, notes={**challenger.notes, "decision": decision}
            )
            self.models.save(promoted_model, overwrite=True)
        return decision

    def result(self) -> DataFrame:
        return self.decisions.read()


class HotSwapScorer(CommentJob):
    """Scores incoming candidates with the latest saved model and records the model version.

    The model folder must already contain a model when the job is created.
    """

    def __init__(self, folder: str, submissions: DataFrame, model_folder: str):
        self.models = ModelFolder(submissions.sparkSession, model_folder)
        super().__init__(folder, submissions, self.models.load())
        self.flags = self.table("flags", f"{CANDIDATE_SCHEMA}, model_version int")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.models.version != self.model.notes["version"]:
            self.model = self.models.load()
        version = lit(self.model.notes["version"])
        flagged_df = (
            self.forum(batch_df).candidates().withColumn("model_version", version)
        )
        self.flags.append(flagged_df, batch_id)

    def result(self) -> DataFrame:
        return self.flags.read()


def get_model_history(retrainer: Retrainer, scorer: HotSwapScorer) -> DataFrame:
    """Return each promotion decision with its model's candidate count and sentiment shares."""
    scoring_stats = with_shares(
        scorer.result().groupBy("model_version").agg(*count_aggregates())
    )
    decisions = retrainer.result()
    history = decisions.join(scoring_stats, "model_version", "left").fillna(
        {"n_comments": 0}
    )
    return history.select(*decisions.columns, "n_comments", *TARGETS)


class RetrainingPipeline:
    """A :class:`Retrainer` and a :class:`HotSwapScorer` that share one folder.

    ``archived_comments`` holds the comments that the labels refer to. To resume from the
    checkpoints, recreate the pipeline with the same folder and the same streams.
    """

    def __init__(
        self,
        folder: str,
        archived_comments: DataFrame,
        submissions: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
    ):
        self.folder = folder
        self.submissions = submissions
        self.retrainer = Retrainer(
            f"{folder}/retrainer", archived_comments, f"{folder}/model", settings
        )

    @cached_property
    def scorer(self) -> HotSwapScorer:
        """The scoring job. Requires a model trained on at least one batch of labels."""
        return HotSwapScorer(
            f"{self.folder}/scorer", self.submissions, f"{self.folder}/model"
        )

    def history(self) -> DataFrame:
        """Return the model history so far; see :func:`get_model_history`."""
        return get_model_history(self.retrainer, self.scorer)

    def catch_up(self, labels: DataFrame, comments: DataFrame) -> DataFrame:
        """Retrain on the available labels, score the comments, and return the model history."""
        self.retrainer.catch_up(labels)
        self.scorer.catch_up(comments)
        return self.history()

    @contextmanager
    def running(
        self, labels: DataFrame, comments: DataFrame, every: str
    ) -> Iterator[tuple[StreamingQuery, StreamingQuery]]:
        """Run the retraining and scoring queries concurrently until the context exits.

        Scoring starts once a model has been trained on the labels already available.
        """
        self.retrainer.catch_up(labels)
        with ExitStack() as stack:
            retraining_query = self.retrainer.start(labels, every)
            stack.callback(retraining_query.stop)
            scoring_query = self.scorer.start(comments, every)
            stack.callback(scoring_query.stop)
            yield retraining_query, scoring_query
