"""Model persistence: versioned training output and the archive's saved-model tables."""

import json
from collections.abc import Mapping
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by, struct, when

from threadtone.functions.labels import MAIN_SUBJECT, SUBJECTS
from threadtone.functions.logistic import FLAG_COLUMNS
from threadtone.operators.models import Classifier, Model, TableModel, TermModel
from threadtone.operators.vocabulary import MAX_TERMS, Vocabulary
from threadtone.runtime import unique_name
from threadtone.sources.commits import CommitLog
from threadtone.sources.files import Files
from threadtone.sources.tables import Archive

MAX_BROADCAST_WEIGHTS = 16 * MAX_TERMS


class MissingModelError(FileNotFoundError):
    """Raised when a model is missing or incomplete."""


class ModelFolder:
    """Versioned storage for a model's vocabulary, classifiers, thresholds and notes.

    Overwriting commits a new version, so readers always see either the old model or the new one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = Files(spark)
        self._log = CommitLog(spark, path)

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there is none."""
        return self._log.newest().version

    def save(self, model: TermModel, overwrite: bool = False) -> int:
        """Save ``model`` and return its version. Requires ``overwrite`` if the path exists."""
        self._files.refuse_existing(self.path, overwrite)
        base_commit = self._log.newest()
        terms_dir = unique_name("terms")
        model.weight_table(self.spark).coalesce(1).write.parquet(
            f"{self.path}/{terms_dir}"
        )
        classifiers = {
            name: asdict(classifier) for name, classifier in model.classifiers.items()
        }
        for metadata in classifiers.values():
            del metadata["weights"]
        record = {
            "terms": terms_dir,
            "n_terms": len(model.vocabulary),
            "max_n": model.vocabulary.max_n,
            "classifiers": classifiers,
            "thresholds": dict(model.thresholds),
            "notes": {**model.notes, "version": base_commit.version + 1},
        }
        return self._log.commit(base_commit, record).version

    def load(self) -> TermModel:
        """Load the latest version. Raise :class:`MissingModelError` if missing or incomplete."""
        record = self._log.newest().record
        if not record:
            raise MissingModelError(f"No complete model has been saved to {self.path}.")
        path = f"{self.path}/{record['terms']}"
        if not self._files.names(path):
            raise MissingModelError(
                f"The model in {self.path} is incomplete: {path} is missing."
            )
        weights = (
            self.spark.read.parquet(path)
            .limit(MAX_TERMS + 1)
            .toArrow()
            .sort_by("term_id")
        )
        if weights.num_rows != record["n_terms"]:
            raise MissingModelError(
                f"The model in {self.path} is incomplete: {path} lacks terms."
            )
        classifiers = {
            name: Classifier(
                metadata["intercept"],
                weights[name].to_numpy(),
                metadata["column_weights"],
                tuple(metadata["objective_history"]),
            )
            for name, metadata in record["classifiers"].items()
        }
        vocabulary = Vocabulary(weights["term"].combine_chunks(), record["max_n"])
        return TermModel(vocabulary, classifiers, record["thresholds"], record["notes"])


def _get_model_fingerprint(model: Model) -> dict:
    """Return a fingerprint of the parameters that determine a model's predictions."""
    return {
        "intercepts": dict(model.intercepts),
        "thresholds": dict(model.thresholds),
        "weighted_terms": model.digest(),
    }


def pin_model(spark: SparkSession, folder: str, model: Model) -> None:
    """Pin an output directory to its first model so predictions from different models never mix."""
    files = Files(spark)
    path = f"{folder}/_model.json"
    fingerprint = _get_model_fingerprint(model)
    if not files.exists(path):
        files.create_text(path, json.dumps(fingerprint))
    elif json.loads(files.read_text(path)) != fingerprint:
        raise FileExistsError(
            f"{folder} holds the flags of another model; use a new folder."
        )


def build_model_from_tables(
    models: Mapping[str, Row], terms: DataFrame, max_terms: int = MAX_TERMS
) -> Model:
    """Build a model with ``<prefix>positive`` and ``<prefix>negative`` classifiers per saved model.

    Combining saved models lets them score the text in a single pass. The weights are broadcast if
    they fit within the size limit, and joined otherwise.
    """
    intercepts, weight_cols = {}, []
    for prefix, row in models.items():
        for target, flag_col in FLAG_COLUMNS.items():
            intercepts[prefix + target] = row[f"{flag_col}_intercept"]
            weight = when(col("model_id") == row.model_id, col(f"{flag_col}_weight"))
            weight_cols.append(weight.otherwise(0.0).alias(prefix + target))
    is_selected_model = col("model_id").isin([row.model_id for row in models.values()])
    weights_df = terms.where(is_selected_model).select("term", *weight_cols)
    if len(models) > 1:
        weights_df = weights_df.groupBy("term").agg(
            *[F.sum(c).alias(c) for c in intercepts]
        )

    term_limit = min(max_terms, MAX_BROADCAST_WEIGHTS // len(intercepts))
    rows = weights_df.limit(term_limit + 1).toArrow().sort_by("term")
    if rows.num_rows > term_limit:
        return TableModel(weights_df, intercepts)
    classifiers = {
        name: Classifier(intercept, rows[name].to_numpy())
        for name, intercept in intercepts.items()
    }
    return TermModel(Vocabulary(rows["term"].combine_chunks()), classifiers)


def collect_saved_models(models_df: DataFrame) -> list[Row]:
    """Collect saved-model rows, oldest first. Raise :class:`MissingModelError` if empty."""
    rows = sorted(models_df.drop("saved_at").collect())
    if not rows:
        raise MissingModelError("The archive holds no saved model.")
    return rows


def _get_latest_model_row(archive: Archive) -> Row:
    return collect_saved_models(
        archive.table("saved_models").orderBy(desc("model_id")).limit(1)
    )[0]


def load_latest_model(archive: Archive) -> Model:
    """Load the saved model with the highest ``model_id`` from the archive."""
    return build_model_from_tables(
        {"": _get_latest_model_row(archive)}, archive.table("saved_model_terms")
    )


def load_latest_subject_models(archive: Archive) -> tuple[Model, list[str]]:
    """Combine the latest model for each subject and return the result with the list of subjects.

    Classifier names are prefixed with ``<subject>_``. The main subject's models come from
    ``saved_models`` and the rest from ``subject_models``. Subjects without a model are omitted.
    """
    other_models_df = archive.table("subject_models").where(
        col("subject") != MAIN_SUBJECT
    )
    models_df = archive.table("saved_models").withColumn("subject", lit(MAIN_SUBJECT))
    models_df = models_df.unionByName(other_models_df).where(
        col("subject").isin(*SUBJECTS)
    )
    latest = models_df.groupBy("subject").agg(
        max_by(struct("*"), "model_id").alias("newest")
    )
    # Model IDs are not unique across the two tables, so use the subject as the ID.
    rows_by_prefix, term_dfs = {}, []
    for row in collect_saved_models(latest.select("newest.*")):
        table_name = (
            "saved_model_terms"
            if row.subject == MAIN_SUBJECT
            else "subject_model_terms"
        )
        terms_df = archive.table(table_name).where(col("model_id") == row.model_id)
        term_dfs.append(terms_df.withColumn("model_id", lit(row.subject)))
        rows_by_prefix[f"{row.subject}_"] = Row(
            **row.asDict() | {"model_id": row.subject}
        )
    subjects = [row.subject for row in rows_by_prefix.values()]
    return (
        build_model_from_tables(rows_by_prefix, reduce(DataFrame.union, term_dfs)),
        subjects,
    )


def load_all_models(archive: Archive) -> tuple[Model, dict[int, str]]:
    """Return all saved models combined, with classifier prefixes by ``model_id``, oldest first."""
    model_rows = collect_saved_models(archive.table("saved_models"))
    rows_by_prefix = {f"model{index}_": row for index, row in enumerate(model_rows)}
    prefixes = {row.model_id: prefix for prefix, row in rows_by_prefix.items()}
    return (
        build_model_from_tables(rows_by_prefix, archive.table("saved_model_terms")),
        prefixes,
    )
