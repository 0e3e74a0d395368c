"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.llm.chunk_dedup import remove_repeated_passages
from cabtrail.llm.decontamination import find_leaks
from cabtrail.llm.language_model import InterpolatedModel
from cabtrail.llm.line_cleaning import assess_quality
from cabtrail.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from cabtrail.llm.packing import pack_with_neighbours
from cabtrail.llm.settings import get_tokenizer_path, get_surrogate_key
from cabtrail.llm.surrogates import replace_personal_data
from cabtrail.llm.toxicity import learn_toxicity, score_toxicity
from cabtrail.sources.tables import load_table

_FOLDS = 5


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % _FOLDS == fold


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = pack_with_neighbours(_texts(spark, data_dir), get_tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "score",
    )


def line_first_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and text with failing lines removed."""
    return assess_quality(_texts(spark, data_dir)).drop("text")


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values."""
    return replace_personal_data(_texts(spark, data_dir), get_surrogate_key(spark))


def chunk_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report the removed spans."""
    return remove_repeated_passages(_texts(spark, data_dir))


def fuzzy_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout's labels."""
    docs = _texts(spark, data_dir)
    is_held_out = _in_fold(0)
    model = learn_toxicity(
        docs, load_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, matching exactly or within a few edits."""
    benchmark = load_table(spark, data_dir, "benchmark")
    return find_leaks(_texts(spark, data_dir), benchmark).drop("text")


def interpolated_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood with a trigram model trained on all but a 20% holdout."""
    scores = InterpolatedModel(_texts(spark, data_dir), train=~_in_fold(1)).scores()
    return scores.withColumn("held_out", ~F.col("trained")).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% Jaccard threshold."""
    return find_near_duplicate_groups(
        _texts(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )
