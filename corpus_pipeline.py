"""Training corpus pipeline: toxicity filtering, line and near-duplicate removal, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve their input columns, regardless of name. Null text is treated as empty, long text is not truncated, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import bpe, decontamination, line_dedup, simhash, toxicity
from farelake.llm.corpus import training_labels
from farelake.llm.queries import ENCODING_VOCABULARY, TOXICITY_THRESHOLD, read_table
from farelake.llm.vocabulary import tokenizer_file
from farelake.session import Scratch, materialize


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit the toxicity model on the labelled subset of `docs`, then filter out toxic documents."""
    model = toxicity.fit(
        docs, training_labels(read_table(spark, sf_dir, "labels"), "toxic")
    )
    return model.drop_toxic(docs, TOXICITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines and update `n_chars`. All documents are retained, even those left empty."""
    deduped_df = line_dedup.drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document per SimHash cluster. Empty texts form one cluster, as do duplicate rows."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning `doc_id`, `token_ids`, the round-trip `decoded_text` and `n_tokens`."""
    encoded_df = bpe.round_trip(docs, tokenizer_file(ENCODING_VOCABULARY))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing intermediate results to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
