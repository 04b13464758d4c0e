"""Predefined corpus queries. Each takes a session and a folder with `documents`, `labels` and `benchmark` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import (
    bpe,
    decontamination,
    exact_dedup,
    line_dedup,
    pii,
    quality,
    simhash,
    toxicity,
)
from farelake.llm.corpus import is_held_out, training_labels
from farelake.llm.token_counts import count_tokens
from farelake.llm.vocabulary import tokenizer_file

ENCODING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

# Spark redacts configs with "secret" in their name from its logs. The default key is public, so use it only for demos.
SURROGATE_KEY_SETTING = "spark.farelake.surrogate.secret"
DEMO_SURROGATE_KEY = "farelake trial key"

# DuckDB SQL equivalent of `exact_copies`.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each group as the one to keep."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, folder, "documents"), keep="largest"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and near-duplicate group (Hamming distance <= 3)."""
    return simhash.find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality, training on positive labels outside the held-out fold. Negative labels are not used."""
    trusted_ids = training_labels(
        read_table(spark, folder, "labels"), "quality"
    ).filter("label = 1")
    return _with_prediction(
        quality.score_quality(read_table(spark, folder, "documents"), trusted_ids),
        QUALITY_THRESHOLD,
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    round_trip_df = bpe.round_trip(
        read_table(spark, folder, "documents"), tokenizer_file(ENCODING_VOCABULARY)
    )
    return round_trip_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII in each document with surrogates, using the key configured in SURROGATE_KEY_SETTING."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY)
    return pii.pseudonymise(read_table(spark, folder, "documents"), key)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document toxicity, learning abusive terms from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit(
        docs, training_labels(read_table(spark, folder, "labels"), "toxic")
    )
    return _with_prediction(model.score(docs), TOXICITY_THRESHOLD)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and flag documents that exceed CONTEXT_TOKENS."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), tokenizer_file(COUNTING_VOCABULARY)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    return line_dedup.deduplicate_lines(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with the benchmark items it contains, either verbatim or edited."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
