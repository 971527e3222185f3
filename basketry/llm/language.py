"""Language identification by sparse multinomial logistic regression on the TF-IDF of character n-grams.

Spark computes document frequencies over all labelled documents. The weights are fitted on a bounded sample using
follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al., 2013). Probabilities are calibrated by
temperature scaling on a holdout split of the sample.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from basketry.llm.arrays import concat_ranges, slice_texts
from basketry.llm.corpus import (
    add_text_columns,
    map_slices,
    sanitize_text,
    unique_column_name,
)
from basketry.llm.sparse import SPARSE_COLUMNS, SparseRows
from basketry.sources.scratch import store

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 17
# The model is shipped to every task and takes 0.5 MB per language.
MAX_LANGUAGES = 256

# Train on an excerpt of each of these lengths as well as the full text, so the model generalises to short texts.
_EXCERPT_CHARS = (12, 40, 160)
_CALIBRATION_STRIDE = 5
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling limits and FTRL hyperparameters.

    Each language is downsampled to about ``per_language`` texts, with at most ``sample_size`` in total. Full texts are
    selected round-robin across languages until the sum of their maximum distinct n-gram counts reaches
    ``sample_grams``. Each n-gram takes 8 bytes, so this bounds the sample's memory regardless of text length.
    """

    per_language: int = 1_000
    sample_size: int = 10_000
    sample_grams: int = 50_000_000
    steps: int = 600
    batch_size: int = 64
    learning_rate: float = 1.0
    l1: float = 0.02
    l2: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED_LANGUAGE, len(texts)), np.zeros(len(texts))
        probs = _softmax(
            _tf_idf(_count_ngrams(texts), self.idf).times(self.weights)
            / self.temperature
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = np.where(has_letter, probs.argmax(axis=0), len(self.languages))
        return pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(
            labels
        ), np.where(has_letter, probs.max(axis=0), 0.0)


def fit_language_model(
    documents: DataFrame,
    config: LanguageTrainingConfig | None = None,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Fit a model on the labelled rows that contain a letter. Return an empty model if there are none.

    Sampling is based on a hash of the text, so the model does not depend on ids, row order or partitioning.
    Duplicate rows all count towards the document frequencies but are deduplicated in the sample.
    """
    config = config or LanguageTrainingConfig()
    labelled = documents.select(
        sanitize_text(text_column).alias("text"),
        col(lang_column).cast("string").alias("lang"),
    )
    labelled = labelled.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample = _sample_training_data(labelled, config)
    languages = sorted(sample["lang"].unique().to_pylist())
    if not languages:
        return LanguageModel((), np.zeros(0), np.zeros((0, 0)), 1.0)

    idf = _inverse_document_frequencies(labelled)
    features = _tf_idf(SparseRows.from_arrow(sample), idf)
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    targets = np.eye(len(languages))[:, labels]
    index_in_language = concat_ranges(0, np.bincount(labels)) // (
        1 + len(_EXCERPT_CHARS)
    )
    is_holdout = (index_in_language + 1) % _CALIBRATION_STRIDE == 0
    weights = _fit_ftrl(features, targets, np.flatnonzero(~is_holdout), config)
    temperature = _fit_temperature(
        features.take(np.flatnonzero(is_holdout)).times(weights), targets[:, is_holdout]
    )
    return LanguageModel(tuple(languages), idf, weights, temperature)


def identify_language(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, replacing any existing columns of those names.

    Each row is classified independently on its full text. Text that is null or has no letters gets ``und`` with a
    score of 0, as does every text if the model is empty. Ties resolve to the language that sorts first.
    """
    return add_text_columns(
        documents,
        model.predict,
        "lang_pred string, score double",
        sanitize_text(text_column),
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows classified as one of ``languages`` (default: any) with at least ``min_score``."""
    lang_col = unique_column_name(documents, "lang_pred")
    score_col = unique_column_name(documents, "score")
    scored = add_text_columns(
        documents,
        model.predict,
        f"{lang_col} string, {score_col} double",
        sanitize_text(text_column),
    )
    allowed = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED_LANGUAGE
    ]
    return scored.where(
        col(lang_col).isin(allowed) & (col(score_col) >= min_score)
    ).drop(lang_col, score_col)


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count hashed character n-grams after lowercasing and collapsing each run of non-letters to one space."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    unique_codepoints = np.flatnonzero(np.bincount(codepoints))
    letter_lookup = np.zeros(unique_codepoints[-1] + 1, bool)
    letter_lookup[unique_codepoints] = [
        unicodedata.category(chr(cp))[0] in "LM" for cp in unique_codepoints
    ]
    is_letter = letter_lookup.take(codepoints)
    row_keys = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS, list(map(len, padded))
    )
    keep_mask = is_letter | np.append(
        True, is_letter[:-1] | (row_keys[1:] != row_keys[:-1])
    )
    codepoints = (codepoints * is_letter)[keep_mask] + 1
    row_keys = row_keys[keep_mask]

    keys = []
    hashes = np.zeros(len(codepoints) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ hashes >> 15)[:-1] + codepoints[offset:]) * _HASH_MULTIPLIER
        is_same_row = row_keys[offset:] == row_keys[: len(hashes)]
        keys.append((row_keys[offset:] | hashes >> 32 - FEATURE_BITS)[is_same_row])
    return SparseRows.counted(np.concatenate(keys), len(padded), FEATURE_BITS)


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    return counts._replace(
        values=counts.values * idf.take(counts.features)
    ).normalised()


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from per-partition counts. The slot after the last feature holds the document total."""
    n_features = 1 << FEATURE_BITS

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_features + 1, np.int64)
        for batch in batches:
            counts[n_features] += len(batch)
            for text_slice in slice_texts(batch["text"]):
                np.add.at(counts, _count_ngrams(batch["text"][text_slice]).features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_documents, "feature bigint, n bigint"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(totals["feature"].to_numpy(), totals["n"].to_numpy())
    return (1 + np.log((1 + counts[n_features]) / (1 + counts[:n_features]))).astype(
        np.float32
    )


def _sample_training_data(
    labelled: DataFrame, config: LanguageTrainingConfig
) -> pa.Table:
    """Return the language and n-gram counts of each sampled text followed by its excerpts, sorted by language."""
    hashed = labelled.withColumn("draw", xxhash64(lit(config.seed), "text"))
    max_ngrams = expr(
        f"least({MAX_NGRAM_LENGTH}L * (length(text) + 2), {1 << FEATURE_BITS}) AS most_grams"
    )
    distinct_hashes = store(hashed.select("lang", "draw", max_ngrams).distinct()).frame
    lang_counts = store(distinct_hashes.groupBy("lang").count())
    if lang_counts.rows > MAX_LANGUAGES:
        raise ValueError(f"the documents state more than {MAX_LANGUAGES} languages")
    # Hashes are uniformly distributed, so the rank within a language can be estimated without a sort.
    rank = expr("(draw / pow(2, 64) + 0.5) * count")
    ranked = distinct_hashes.join(broadcast(lang_counts.frame), "lang").where(
        rank <= config.per_language
    )
    candidates = ranked.orderBy(rank, "lang").limit(config.sample_size).toArrow()
    sampled_keys = labelled.sparkSession.createDataFrame(
        _sample_round_robin(candidates, config.sample_grams)
    )
    texts = hashed.join(broadcast(sampled_keys), ["lang", "draw"]).dropDuplicates(
        ["lang", "draw"]
    )
    excerpts = (
        f"substring(text, 1 + int(pmod(xxhash64(draw, {chars}), greatest(length(text) - {chars}, 1))), {chars})"
        for chars in _EXCERPT_CHARS
    )
    variants = texts.selectExpr(
        "lang",
        "draw",
        f"posexplode(array(text, {', '.join(excerpts)})) AS (variant, text)",
    )

    def featurise(batch: pa.RecordBatch) -> tuple:
        return (
            batch["lang"],
            batch["draw"],
            batch["variant"],
            *_count_ngrams(batch["text"]).to_arrow(),
        )

    sample = map_slices(
        variants, featurise, f"lang string, draw bigint, variant int, {SPARSE_COLUMNS}"
    ).toArrow()
    return sample.sort_by(
        [(column, "ascending") for column in ("lang", "draw", "variant")]
    )


def _sample_round_robin(candidates: pa.Table, ngram_budget: int) -> pa.Table:
    """Select (lang, draw) keys round-robin within the n-gram budget, always keeping at least one per language."""
    candidates = candidates.sort_by([("lang", "ascending"), ("draw", "ascending")])
    ranks = concat_ranges(
        0, pc.value_counts(candidates["lang"]).field("counts").to_numpy()
    )
    order = np.argsort(ranks, kind="stable")
    within_budget = (
        np.cumsum(candidates["most_grams"].to_numpy()[order]) <= ngram_budget
    )
    return candidates.take(order[within_budget | (ranks[order] == 0)]).select(
        ["lang", "draw"]
    )


def _fit_ftrl(
    features: SparseRows,
    targets: np.ndarray,
    train_indices: np.ndarray,
    config: LanguageTrainingConfig,
) -> np.ndarray:
    """Fit weights with FTRL-Proximal. A weight is exactly 0 while its accumulated gradient stays within ``l1``."""
    linear_accum, squared_accum = np.zeros(
        (2, len(targets), 1 << FEATURE_BITS), np.float32
    )

    def compute_weights(linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        thresholded = np.sign(linear) * np.maximum(np.abs(linear) - config.l1, 0)
        return -thresholded / (
            (0.1 + np.sqrt(squared)) / config.learning_rate + config.l2
        )

    order = np.random.default_rng(config.seed).permutation(train_indices)
    for batch_indices in np.resize(
        order, (config.steps, min(config.batch_size, len(order)))
    ):
        feature_ids, batch = features.take(batch_indices).compacted()
        linear, squared = linear_accum[:, feature_ids], squared_accum[:, feature_ids]
        weights = compute_weights(linear, squared)
        gradient = batch.transposed_times(
            _softmax(batch.times(weights)) - targets[:, batch_indices], len(feature_ids)
        )
        new_squared = squared + gradient**2
        linear_accum[:, feature_ids] = (
            linear
            + gradient
            - (np.sqrt(new_squared) - np.sqrt(squared)) / config.learning_rate * weights
        )
        squared_accum[:, feature_ids] = new_squared
    return compute_weights(linear_accum, squared_accum)


def _fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Find the temperature that minimises log loss.

    Label smoothing (one pseudo-example per language) stops it from approaching 0 when every prediction is correct.
    """
    n_languages, n_examples = targets.shape
    if not n_examples:
        return 1.0
    smoothed_targets = (targets * n_examples + 1) / (n_examples + n_languages)
    candidates = np.geomspace(1 / 16, 16, 81)
    losses = [
        -(smoothed_targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()
        for temperature in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=0)
