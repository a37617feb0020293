"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output documents, and the input table
directory. Every stage except the last preserves the input schema.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.language import fit_language_model, filter_by_language
from clicktide.llm.packing import pack_documents
from clicktide.llm.quality_model import fit_quality_model, filter_by_quality
from clicktide.llm.queries import is_held_out, read_table
from clicktide.llm.simhash import drop_near_duplicates
from clicktide.llm.substrings import deduplicate_substrings
from clicktide.scratch import ScratchSpace
from clicktide.session import get_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return filter_by_quality(docs, fit_quality_model(docs, labels))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no confident match to a labelled language."""
    return filter_by_language(docs, fit_language_model(docs.filter(~is_held_out())))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster. Drop rows with a null ID."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicate substring only in its earliest document and drop emptied documents."""
    return deduplicate_substrings(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to training sequences. Documents with no words are left unassigned."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("simhash_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in shared scratch storage."""
    scratch = ScratchSpace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
        scratch.keep_only(docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for each document's place in the sequences"
    )
    args = parser.parse_args(argv)
    run(get_session("corpus"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
