"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py TABLES OUTPUT

``TABLES`` holds ``documents.parquet`` and ``benchmark.parquet``. Every stage is written as Parquet
and read back by the next, so executor loss never recomputes an earlier stage. A stage's tables are
deleted once the next is written, so a completed run leaves no copy of the raw text.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.llm.decontamination import drop_contaminated
from cabtrail.llm.line_cleaning import filter_by_quality
from cabtrail.llm.near_duplicates import drop_near_duplicates
from cabtrail.llm.packing import pack_with_neighbours
from cabtrail.llm.settings import get_tokenizer_path, get_surrogate_key
from cabtrail.llm.surrogates import replace_personal_data
from cabtrail.plans.scratch import stage_sequentially
from cabtrail.session import build_session
from cabtrail.sources.tables import load_table


def _refresh_char_counts(result: DataFrame, docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the updated text and keep only the columns of ``docs``."""
    updated = result.withColumn("n_chars", F.length("text").cast("long"))
    return updated.drop(*(name for name in updated.columns if name not in docs.columns))


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines, and documents that are short, repetitive or lose too much text.

    Null and empty texts are dropped. Other nulls, duplicate rows and extra columns are preserved.
    """
    return _refresh_char_counts(filter_by_quality(docs), docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per cluster, linking at 80% Jaccard similarity of five-word shingles.

    Identical rows are deduplicated. All texts without words are kept, as are extra columns.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. All other rows pass through unchanged."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values, preserving all rows, columns and nulls."""
    return _refresh_char_counts(
        replace_personal_data(docs, get_surrogate_key(spark)), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row with its lexical neighbours. Null or empty text becomes a single EOS token."""
    pieces = pack_with_neighbours(docs, get_tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


PIPELINE_STAGES = [
    ("quality_rules", clean_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequence pieces."""
    stages = [partial(stage, spark, sf_dir=sf_dir) for _, stage in PIPELINE_STAGES]
    return stage_sequentially(load_table(spark, sf_dir, "documents"), stages)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
