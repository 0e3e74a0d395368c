"""Spark and environment settings for the predefined queries and the corpus pipeline."""

import logging
import os

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Spark redacts settings with "secret" in their names from its logs.
SURROGATE_KEY_SETTING = "spark.cabtrail.surrogateSecret"
_TRIAL_SURROGATE_KEY = "a public key for trial runs"


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for generating PII surrogates.

    If it is unset, log a warning and fall back to a non-secret default suitable only for testing.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is unset, so anyone can reproduce the surrogates", SURROGATE_KEY_SETTING
        )
    return key or _TRIAL_SURROGATE_KEY


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
