"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage consumes the output of the previous one. All stages except the last preserve their input columns, regardless
of column names. Texts are never truncated, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from themeloom.llm.bpe import Tokenizer
from themeloom.llm.frames import materialize_with_cleanup, unique_column_names
from themeloom.llm.jaccard import JaccardJoin
from themeloom.llm.jobs import LEAST_QUALITY, read_corpus_table, standard_mix
from themeloom.llm.mixing import replicate_rows
from themeloom.llm.quality import QualityClassifier
from themeloom.llm.repeats import PASSAGE_BYTES, RepeatFinder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and drop those it rejects, including all null or blank texts.

    Duplicate rows are kept or dropped together. A score exactly at the threshold is kept.
    """
    (score_col,) = unique_column_names(docs, "quality")
    return (
        QualityClassifier.fit(docs)
        .score(docs, into=score_col)
        .filter(col(score_col) >= LEAST_QUALITY)
        .drop(score_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each group of exact or near duplicates. Texts with no words match only duplicate rows."""
    return JaccardJoin().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that occur more than once and drop documents left blank. Null texts are kept.

    Every occurrence is removed, including the first one and those in duplicate rows.
    """
    cleaned_df = RepeatFinder(PASSAGE_BYTES).remove(docs)
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the standard mix. Null counts as its own source.

    Null or empty texts count as zero words. Duplicate rows get the same sampling key and are selected consecutively.
    """
    packed_df = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    return replicate_rows(standard_mix(packed_df)).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and token count of every row, including duplicates. Null or empty texts have no tokens."""
    encoded_df = Tokenizer(spark).encode(docs.select("doc_id", "source", "text"))
    return encoded_df.select(
        "doc_id",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in a data directory.

    Each stage's output is materialized in the shared directory and deleted once the next stage's output is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_with_cleanup(
            lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
