"""Training corpus pipeline: language filtering, near-deduplication, decontamination, PII masking and source mixing.

Each stage takes the Spark session, the previous stage's output and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from basketry.llm.decontamination import drop_contaminated
from basketry.llm.language import fit_language_model, filter_by_language
from basketry.llm.mixing import apply_mix, plan_mix
from basketry.llm.near_dedup import drop_near_duplicates
from basketry.llm.pii import mask_pii
from basketry.llm.queries import cycling_weights
from basketry.sources.scratch import new_scratch_path, store_table, workspace
from basketry.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a probability below 0.65 for every known language.

    The model is trained on documents with a language label. If none are labelled, all documents are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs), min_score=0.65)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each group of near-duplicates to a single row with the lowest ID.

    Documents with no words are kept. Rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item.

    Documents with null or empty text are kept. Rows with a null ID are dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``, which is null for null text. No rows are dropped."""
    return mask_pii(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to weights 1, 2, 3, 1, ..., with up to three numbered copies of each row.

    Rows with no words or a null ID are dropped.
    """
    return apply_mix(
        docs, plan_mix(docs, cycling_weights, total_share=1.0, max_copies=3)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated_documents),
    ("pii", mask_documents),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents. Each output is materialized as Parquet, and only the final one is retained."""
    docs, (*upstream_stages, (final_name, final_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with workspace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir)).frame
        return store_table(
            final_stage(spark, docs, sf_dir), new_scratch_path(spark, final_name)
        ).frame
