"""Pipeline that turns raw documents into shuffled training shards.

Run it as ``spark-submit corpus_pipeline.py CORPUS OUTPUT``, where the folder ``CORPUS`` contains
``documents.parquet`` and ``benchmark.parquet``. Each stage consumes the previous stage's output,
and all but the last preserve the document schema. See each stage's operator for how it handles
nulls, duplicate rows and empty tables.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from girolake.lake.scratch import checkpoint_to_parquet, working_space
from girolake.llm.decontamination import decontaminate
from girolake.llm.jaccard import drop_near_duplicates
from girolake.llm.language import filter_by_language_score, train_language_models
from girolake.llm.mixing import apply_mix, plan_mix, assign_weights_round_robin
from girolake.llm.queries import SHARDS, SOURCE_WEIGHTS, read_table
from girolake.llm.sharding import assign_shards, write_shards
from girolake.session import create_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or do not clearly match a labelled language."""
    return filter_by_language_score(docs, train_language_models(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (five-word shingles, similarity 0.8)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, as text near a question may leak its answer."""
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), max_hit_share=0.0
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, with one row per copy."""
    return apply_mix(
        docs, plan_mix(docs, assign_weights_round_robin(docs, SOURCE_WEIGHTS))
    )


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``row_number``, ``shard`` and ``slot`` to each row, treating copies separately."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, checkpointing each result to Parquet."""
    docs = read_table(spark, sf_dir)
    with working_space(spark):
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            docs = checkpoint_to_parquet(
                stage(spark, docs, sf_dir), lasting=stage_number == len(STAGES)
            )
    return docs


def main() -> None:
    """Run the pipeline on a corpus and write its training shards."""
    parser = ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(create_session(), args.corpus), args.output)


if __name__ == "__main__":
    main()
