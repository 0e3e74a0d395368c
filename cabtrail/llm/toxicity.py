"""Toxicity scoring by fuzzy matching against a lexicon learned from labels.

Training aggregates counts over all labelled documents and collects only the model to the driver:

1. Words that occur in toxic documents but not in clean ones become lexicon terms.
2. Every word in the labelled documents is matched against the terms. This identifies near matches
   that are benign words and estimates a confidence for each term's remaining misspellings.
3. Logistic regression maps a document's evidence, the sum of its hit weights, to a probability.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cabtrail.llm.abuse_scan import AbuseScanner, tokenize_batch
from cabtrail.llm.columns import (
    wrap_input_columns,
    null_to_empty,
    restore_input_columns,
)
from cabtrail.llm.minhash import CirculantMinHash, iter_shingle_sets
from cabtrail.llm.words import text_batches
from cabtrail.plans.frames import alias_columns
from cabtrail.plans.joins import stage_lookup_table
from cabtrail.plans.scratch import releasing_shuffles, stage, stage_with_metrics
from cabtrail.plans.workers import WorkerSingleton, shipped

# Common English insults that seed the lexicon and are kept unless the labels contradict them.
STARTER_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "moron",
)

_HITS_TYPE = pa.list_(
    pa.struct(
        {
            "position": pa.int32(),
            "word": pa.string(),
            "term": pa.string(),
            "edits": pa.int32(),
            "quoted": pa.bool_(),
            "weight": pa.float64(),
        }
    )
)
# Priors: the expected number of abusive words in a vocabulary, and the odds that a starter term,
# or a rare misspelling of any term, is abusive.
_EXPECTED_TERMS = 100
_STARTER_ODDS = 20.0
_MISSPELLING_ODDS = 4.0
# Fraction of the documents containing an abusive word that are labelled toxic.
_PURITY = 0.9
_MIN_WEIGHT = 0.1
_MAX_TERM_CHARS = 40
_MIN_BENIGN_DOCS = 3
_CURVE_STEPS = 100
# Two texts share an LSH bucket (``family``) with probability Jaccard ** _FAMILY_COORDINATES.
_SHINGLE_WORDS, _FAMILY_COORDINATES = 5, 12


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms with exact- and fuzzy-match weights, plus logistic calibration coefficients.

    Each hit is weighted by its context: the ``window`` words on either side of it.
    """

    terms: Mapping[str, tuple[float, float]] = field(
        default_factory=lambda: dict.fromkeys(STARTER_TERMS, (1.0, 0.8))
    )
    innocent: frozenset[str] = frozenset()
    window: int = 5
    intercept: float = -3.0
    slope: float = 6.0


def _build_scanner(df: DataFrame, model: ToxicityModel) -> WorkerSingleton:
    return WorkerSingleton(
        df.sparkSession, AbuseScanner, dict(model.terms), model.innocent, model.window
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add each document's ``hits``, their total weight as ``evidence``, and a ``score`` in [0, 1].

    Only ``text`` is read. Hits inside quotations or near words such as "said" are down-weighted,
    and hits near words such as "you" are up-weighted.

    Null or empty text has no hits and gets the minimum score. Texts are scanned in full regardless
    of length. A word equally close to several terms matches the lexicographically first. Rows are
    scored independently, so IDs may be null or duplicated, and empty input produces empty output.
    Other columns pass through, but output columns overwrite input columns of the same name.
    """
    scanner = _build_scanner(docs, model)

    def scan(texts: pa.Array) -> pa.Array:
        batches = text_batches([pa.record_batch([texts], ["text"])])
        hits_per_text = [
            hits for batch in batches for hits in scanner.get().hits(batch["text"])
        ]
        return pa.array(hits_per_text, _HITS_TYPE)

    hits = F.arrow_udf(shipped(scan), from_arrow_type(_HITS_TYPE))(
        null_to_empty("text")
    )
    evidence = F.aggregate("hits", F.lit(0.0), lambda acc, hit: acc + hit["weight"])
    scanned = wrap_input_columns(docs, hits.alias("hits")).withColumn(
        "evidence", evidence
    )
    score = 1 / (1 + F.exp(-model.intercept - model.slope * F.log1p("evidence")))
    return restore_input_columns(scanned, "hits", "evidence", score=score)


def _add_minhash_band(
    minhash: WorkerSingleton, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add one band of each text's MinHash signature as ``family``, to group near-duplicates."""
    for batch in text_batches(batches):
        bands = minhash.get().buckets(
            list(iter_shingle_sets(batch["text"], _SHINGLE_WORDS))
        )
        yield batch.append_column("family", pa.array(bands[:, 0]))


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep one text per LSH bucket and label, since near-duplicates are not independent samples."""
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    labelled = docs.select("doc_id", null_to_empty("text")).join(
        stage_lookup_table(doc_labels), "doc_id"
    )
    minhash = WorkerSingleton(
        docs.sparkSession, CirculantMinHash, 1, _FAMILY_COORDINATES, 0
    )
    bucketed = labelled.select("toxic", "text").mapInArrow(
        shipped(partial(_add_minhash_band, minhash)),
        "toxic boolean, text string, family long",
    )
    return (
        bucketed.groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("family")
    )


def _count_words_in_batch(batch: pa.RecordBatch) -> pa.Table:
    """Return each word's document frequency in the batch's ``toxic`` and ``clean`` texts."""
    words = tokenize_batch(batch["text"])
    toxic_counts, clean_counts = np.zeros((2, len(words.vocabulary)), np.int64)
    for label, (start, end) in zip(batch["toxic"].to_pylist(), pairwise(words.offsets)):
        # Fancy indexing increments a repeated index only once, so a word counts once per text.
        (toxic_counts if label else clean_counts)[words.ids[start:end]] += 1
    return pa.table(
        {"word": words.vocabulary, "toxic": toxic_counts, "clean": clean_counts}
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if partial_counts := [
            _count_words_in_batch(chunk) for chunk in text_batches([batch])
        ]:
            by_word = pa.concat_tables(partial_counts).group_by(
                "word", use_threads=False
            )
            totals = by_word.aggregate([("toxic", "sum"), ("clean", "sum")])
            yield from totals.rename_columns(["word", "toxic", "clean"]).to_batches()


def _abuse_probability(prior_odds: Column | float, toxic_rate: float) -> Column:
    """Return the posterior probability that a word is abusive, given its document frequencies."""
    purity = toxic_rate + _PURITY * (1 - toxic_rate)
    log_odds = (
        F.log(F.lit(prior_odds))
        + F.col("toxic") * math.log(purity / toxic_rate)
        + F.col("clean") * math.log(1 - _PURITY)
    )
    return 1 / (1 + F.exp(-log_odds))


def _collect_with_limit(df: DataFrame, limit: int | None, limit_name: str) -> list[Row]:
    """Collect all rows. If ``limit`` is set, count first and raise ``ValueError`` if exceeded."""
    if limit is not None and (count := df.count()) > limit:
        raise ValueError(
            f"the model needs {count} entries, but {limit_name} is {limit}"
        )
    return df.collect()


def _learn_terms(
    counts: DataFrame, vocab_size: int, toxic_rate: float, limit: int | None
) -> dict[str, float]:
    is_starter = F.col("word").isin(*STARTER_TERMS)
    prior_odds = F.when(is_starter, _STARTER_ODDS).otherwise(
        min(_EXPECTED_TERMS / max(vocab_size, 1), 0.01)
    )
    weighted = counts.withColumn("weight", _abuse_probability(prior_odds, toxic_rate))
    is_candidate = (F.col("weight") >= _MIN_WEIGHT) & (
        F.length("word") <= _MAX_TERM_CHARS
    )
    selected = weighted.where(is_starter | is_candidate).select("word", "weight")
    weights = dict.fromkeys(STARTER_TERMS, _STARTER_ODDS / (1 + _STARTER_ODDS))
    weights.update(
        map(tuple, sorted(_collect_with_limit(selected, limit, "max_terms")))
    )
    return {term: weight for term, weight in weights.items() if weight >= _MIN_WEIGHT}


def _learn_misspellings(
    counts: DataFrame,
    weights: Mapping[str, float],
    toxic_rate: float,
    limit: int | None,
) -> ToxicityModel:
    scanner = _build_scanner(counts, ToxicityModel(dict.fromkeys(weights, (1.0, 1.0))))

    def match_terms(words: pa.Array) -> pa.Array:
        matches = map(scanner.get().match, words.to_numpy(zero_copy_only=False))
        return pa.array([match and match[1] for match in matches], pa.string())

    term = F.arrow_udf(shipped(match_terms), "string").asNondeterministic()("word")
    fuzzy_matches = stage(counts.withColumn("term", term).where("term <> word"))
    is_benign = (F.col("clean") >= _MIN_BENIGN_DOCS) & (
        _abuse_probability(_MISSPELLING_ODDS, toxic_rate) < 0.5
    )
    benign_rows = _collect_with_limit(
        fuzzy_matches.where(is_benign).select("word"), limit, "max_innocent"
    )
    misspellings = fuzzy_matches.where(~is_benign).groupBy("term")
    misspellings = misspellings.agg(
        *alias_columns(toxic="sum(toxic)", clean="sum(clean)")
    )
    confidence = dict.fromkeys(weights, _MISSPELLING_ODDS / (1 + _MISSPELLING_ODDS))
    confidence.update(
        map(
            tuple,
            misspellings.select(
                "term", _abuse_probability(_MISSPELLING_ODDS, toxic_rate)
            ).collect(),
        )
    )
    return ToxicityModel(
        {term: (weight, weight * confidence[term]) for term, weight in weights.items()},
        frozenset(row.word for row in benign_rows),
    )


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the logistic coefficients to an evidence histogram, using the current ones as the prior."""
    evidence_bin = F.round(F.log1p("evidence") * _CURVE_STEPS).alias("step")
    histogram = (
        score_toxicity(examples, model).groupBy(evidence_bin, "toxic").count().collect()
    )
    bins, labels, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    features = np.column_stack([np.ones(len(bins)), bins / _CURVE_STEPS])
    prior = np.array([model.intercept, model.slope])

    def loss(coefs: np.ndarray) -> float:
        log_odds = features @ coefs
        log_loss = counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + sum((coefs - prior) ** 2) / 2

    coefs = prior
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        gradient = features.T @ (counts * (probs - labels)) + coefs - prior
        hessian = features.T * (counts * probs * (1 - probs)) @ features + np.eye(2)
        newton_step = np.linalg.solve(hessian, gradient)
        coefs = min(
            (coefs - newton_step / 2**halvings for halvings in range(20)), key=loss
        )
    return replace(model, intercept=float(coefs[0]), slope=max(float(coefs[1]), 0.0))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_terms: int | None = None,
    max_innocent: int | None = None,
) -> ToxicityModel:
    """Train a model on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

    The model keeps every term and every benign near match, and is broadcast in full. To bound
    memory use, set ``max_terms`` or ``max_innocent``; exceeding either raises ``ValueError``.

    Label rows with nulls are ignored, and conflicting labels resolve to toxic. Exact duplicate
    documents are always deduplicated, and near-duplicates may be. With no labels, the model falls
    back to the starter terms.
    """
    with releasing_shuffles(docs.sparkSession):
        examples, example_metrics = stage_with_metrics(
            _build_training_examples(docs, labels),
            all="count(*)",
            toxic="count_if(toxic)",
        )
        counts = examples.mapInArrow(
            shipped(_count_words), "word string, toxic long, clean long"
        )
        counts, vocab_metrics = stage_with_metrics(
            counts.groupBy("word").agg(
                *alias_columns(toxic="sum(toxic)", clean="sum(clean)")
            ),
            words="count(*)",
        )
    toxic_rate = (example_metrics["toxic"] + 1) / (example_metrics["all"] + 2)
    weights = _learn_terms(counts, vocab_metrics["words"], toxic_rate, max_terms)
    return _calibrate_model(
        _learn_misspellings(counts, weights, toxic_rate, max_innocent), examples
    )
