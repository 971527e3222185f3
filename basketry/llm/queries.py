"""Predefined queries built on the corpus operators. Each takes a SparkSession and a folder of Parquet tables.

The tables are documents (doc_id, text, lang, source, n_chars), labels (doc_id, quality), benchmark (item_id, text),
pages (page_id, url, html) and embeddings (vec_id, embedding). Results use hashes in place of full text to stay compact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr

from basketry.llm.decontamination import find_leaks
from basketry.llm.html_text import extract_main_text
from basketry.llm.language import fit_language_model, identify_language
from basketry.llm.mixing import plan_mix
from basketry.llm.near_dedup import find_near_duplicate_groups
from basketry.llm.neighbours import find_nearest_neighbours
from basketry.llm.pii import detect_pii
from basketry.llm.quality import fit_quality_model, score_quality
from basketry.llm.substring_dedup import remove_repeated_words
from basketry.llm.suffix_dedup import remove_repeated_bytes
from basketry.operators.joins import with_rank
from basketry.sources.tables import read_table


def is_held_out() -> Column:
    """Flag a deterministic 20% holdout set, excluded from classifier training and available for evaluation."""
    return expr("crc32(string(doc_id)) % 5 = 0")


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources, ordered by name with nulls last."""
    ranked_df = with_rank(sources, [asc_nulls_last("source")], "place")
    return ranked_df.withColumn("weight", expr("(place - 1) % 3 + 1"))


def repeated_byte_report(spark: SparkSession, folder: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents, and report counts and a hash of the remaining text."""
    deduplicated_df = remove_repeated_bytes(
        read_table(spark, folder, "documents"), min_length=50
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each HTML page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def pii_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts and a hash of each document's base PII spans, plus all its spans formatted as kind:start:end."""

    def format_spans(column: str) -> str:
        return f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pii_df = detect_pii(read_table(spark, folder, "documents"))
    pii_df = pii_df.selectExpr(
        "doc_id", "spans", "filter(spans, span -> span.base) AS base"
    )
    kinds = ("email", "ip", "card", "phone")
    count_exprs = (
        f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in kinds
    )
    hash_expr = f"sha2({format_spans('base')}, 256) AS base_sha256"
    return pii_df.selectExpr(
        "doc_id", *count_exprs, hash_expr, f"{format_spans('spans')} AS spans"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label, using a threshold of 0.3."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    scored_df = score_quality(
        documents,
        fit_quality_model(
            documents, labels.where(~is_held_out()), metadata=["n_chars"]
        ),
    )
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        expr("int(score >= 0.3D) AS predicted"),
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's contamination flag, number of leaked benchmark items and best alignment metrics."""
    documents = read_table(spark, folder, "documents")
    leaks = find_leaks(documents, read_table(spark, folder, "benchmark")).groupBy(
        "doc_id"
    )
    leaks = leaks.agg(
        expr("count(*) AS n_items"),
        expr("min(struct(-score, item_id, score, similarity)) AS best"),
    )
    return (
        documents.select("doc_id")
        .join(leaks, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "coalesce(best.score, 0) AS score",
            "coalesce(best.similarity, 0) AS similarity",
        )
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix with at most three copies each."""
    plan = plan_mix(
        read_table(spark, folder, "documents"),
        cycling_weights,
        total_share=1.0,
        max_copies=3,
    )
    return plan.drop("fingerprint")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4, min_percent=80
    )
    return groups.drop("n_rows")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    documents = read_table(spark, folder, "documents")
    predictions = identify_language(
        documents, fit_language_model(documents.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_word_report(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen 20-word sequences, and report counts and a hash of each document's remaining text."""
    deduplicated_df = remove_repeated_words(
        read_table(spark, folder, "documents"), window=20
    )
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings.where("vec_id % 20 = 0"), embeddings, k=20
    )
