"""Predefined queries. Each takes a SparkSession and a folder of tables, and returns a DataFrame."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.bpe import round_trip
from clicktide.llm.language import fit_language_model, identify_language
from clicktide.llm.packing import pack_documents
from clicktide.llm.pivot_search import quantize, top_k
from clicktide.llm.quality_model import THRESHOLD, fit_quality_model, score_quality
from clicktide.llm.quality_rules import evaluate_quality_rules
from clicktide.llm.sharding import assign_shards
from clicktide.llm.simhash import find_near_duplicates
from clicktide.llm.substrings import cut_duplicate_spans
from clicktide.llm.text_signals import SIGNALS
from clicktide.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "byte_bpe_50k.json"
QUERY_PERIOD = 50
NEIGHBOURS = 5
SHARDS = 16

# Brute-force DuckDB equivalent of ``pivot_top_k``, for vectors of equal dimension.
BEST_INNER_PRODUCTS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % {QUERY_PERIOD} = 0
)
SELECT query_id, row_number() OVER best::INTEGER AS rank, vec_id, score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= {NEIGHBOURS}
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 25% of ids held out for testing. Their labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each document."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    vocabulary = Vocabulary.load(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    return round_trip(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and whether it is kept after boilerplate removal."""
    results = evaluate_quality_rules(read_table(spark, folder, "documents"))
    removal_counts = [
        F.size("removed_lines").cast("bigint").alias("n_removed_lines"),
        "n_removed_words",
    ]
    return results.select("doc_id", *SIGNALS, "base_failed", "kept", *removal_counts)


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is labelled high quality."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    held_out = is_held_out().alias("held_out")
    return score_quality(docs, model).select("doc_id", held_out, "score", predicted)


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into training sequences of 2,048 words and return each chunk's placement."""
    return pack_documents(read_table(spark, folder, "documents"))


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spans that occur in earlier documents and return per-document statistics."""
    size = F.octet_length(_text_or_empty()).cast("bigint")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", size.alias("n_bytes")
    )
    return cut_duplicate_spans(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def pivot_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 matches by inner product for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k(
        vectors.filter(F.col("vec_id") % QUERY_PERIOD == 0), vectors, NEIGHBOURS
    )


def range_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, keeping identical texts adjacent."""
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(_text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(_text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64(_text_or_empty()).alias("group"),
    )
    sharded = assign_shards(records, SHARDS, "size", "group").drop("group")
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(read_table(spark, folder, "documents")).withColumn(
        "fingerprint", hex_fingerprint
    )


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))
