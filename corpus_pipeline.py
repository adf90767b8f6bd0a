"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory, and
preserves all input columns. Empty input produces empty output. See each stage and its operator
for how nulls and duplicate rows are handled.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from threadtone.llm.columns import in_fold
from threadtone.llm.decontamination import drop_contaminated
from threadtone.llm.language_id import drop_unidentified, learn_dictionaries
from threadtone.llm.line_dedup import drop_shared_lines
from threadtone.llm.mixing import assign_cyclic_weights, mix_sources
from threadtone.llm.queries import LANGUAGE_HOLDOUT, SOURCE_WEIGHT_CYCLE
from threadtone.llm.simhash_dedup import drop_near_duplicates
from threadtone.llm.tables import read_table, write_staging_table
from threadtone.runtime import ensure_parallelism
from threadtone.sources.files import Files


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or compress about equally well in two languages.

    The model is trained on the ``lang`` column; if every label is null, all rows are dropped.
    """
    model = learn_dictionaries(docs.where(~in_fold(*LANGUAGE_HOLDOUT)))
    return drop_unidentified(ensure_parallelism(docs), model)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines that appear in at least five documents.

    Each such line is kept only in the document with the highest ID. No rows are dropped.
    """
    return drop_shared_lines(ensure_parallelism(docs))


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID per SimHash cluster. Null and blank texts share a cluster."""
    return drop_near_duplicates(ensure_parallelism(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with at least 5% overlap with the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(
        ensure_parallelism(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source (including null) to its target weight, emitting each row 0-3 times."""
    return mix_sources(
        ensure_parallelism(docs), assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_shared_lines),
    ("simhash_dedup", keep_one_near_duplicate),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``.

    Each stage's output is written to the shared directory as Parquet and read back, so losing an
    executor only requires recomputing part of the current stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_staging_table(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Build and write the training mix. Cluster settings come from the standard Spark config."""
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    Files(spark).refuse_existing(args.output)
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
