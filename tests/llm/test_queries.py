"""Tests for the predefined queries and the corpus pipeline on the sample tables."""

import hashlib
import html
import re

import pytest

import corpus_pipeline
from basketry.llm import queries
from tests.compare import assert_rows, run_duckdb, collect_rows
from tests.llm import brute
from tests.llm.samples import CONFLICTING_COLUMNS, random_text

DOCUMENT_TABLE_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def folder(tables) -> str:
    return f"{tables}/sf0.001"


@pytest.fixture(scope="module")
def documents(folder) -> list[tuple]:
    return run_duckdb(folder, "SELECT doc_id, text FROM documents")[1]


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def find_contaminated_ids(folder: str) -> set[int]:
    matched_rows = run_duckdb(
        folder,
        "SELECT doc_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)",
    )[1]
    return {doc_id for (doc_id,) in matched_rows}


def test_deduplication_reports_match_brute_force(spark, folder, documents):
    byte_results = brute.without_repeated_bytes(documents, 50)
    word_results = brute.without_repeated_words(documents, 20)
    expected = [
        (*fields, len(spans), digest(deduplicated_bytes))
        for *fields, spans, deduplicated_bytes in byte_results
    ]
    assert_rows(queries.repeated_byte_report(spark, folder), expected)
    expected = [
        (*fields, digest(deduplicated_text.encode()))
        for *fields, _, deduplicated_text in word_results
    ]
    assert_rows(queries.repeated_word_report(spark, folder), expected)
    assert_rows(
        queries.near_duplicate_report(spark, folder),
        brute.near_duplicate_groups(documents, 4),
    )


def test_pii_report_matches_brute_force(spark, folder, documents):
    expected = []
    for doc_id, text in documents:
        spans = brute.base_spans(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        expected.append(
            (
                doc_id,
                *counts,
                digest(",".join(":".join(map(str, span)) for span in spans).encode()),
            )
        )
    assert_rows(queries.pii_report(spark, folder).drop("spans"), expected)


def test_page_text_report_matches_article_content(spark, folder):
    expected = []
    for page_id, url, page in run_duckdb(folder, "FROM pages")[1]:
        blocks = re.split(
            "</?(?:h1|p)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, block_texts))
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_text_report(spark, folder), expected)


@pytest.mark.parametrize(
    ("query", "column", "truth"),
    [
        (
            queries.predicted_languages,
            "lang_pred",
            "SELECT doc_id, lang FROM documents",
        ),
        (queries.quality_scores, "predicted", "SELECT doc_id, quality FROM labels"),
    ],
    ids=["language", "quality"],
)
def test_held_out_documents_are_classified_correctly(
    spark, tables, query, column, truth
):
    predictions = dict(
        collect_rows(
            query(spark, f"{tables}/sf0.01").where("held_out").select("doc_id", column)
        )
    )
    is_correct = [
        predictions[doc_id] == label
        for doc_id, label in run_duckdb(f"{tables}/sf0.01", truth)[1]
        if doc_id in predictions
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 50


def test_contamination_report_flags_exactly_the_documents_with_benchmark_items(
    spark, folder, documents
):
    contaminated_ids = find_contaminated_ids(folder)
    report_df = queries.contamination_report(spark, folder).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids
    assert_rows(
        report_df, [(doc_id, doc_id in contaminated_ids) for doc_id, _ in documents]
    )


def test_source_mix_approximately_preserves_corpus_size(spark, folder, documents):
    corpus_size, sampled_size = (
        queries.source_mix(spark, folder).selectExpr("sum(size)", "sum(taken)").first()
    )
    assert (
        corpus_size
        == sum(len(brute.words(text)) for _, text in documents)
        == pytest.approx(sampled_size, rel=0.02)
    )


def test_embedding_neighbours_recall_is_at_least_90_percent(spark, folder):
    exact_knn_sql = """
        SELECT q.vec_id, c.vec_id FROM embeddings q JOIN embeddings c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
        QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY -list_dot_product(q.embedding, c.embedding)) <= 20"""
    expected = set(run_duckdb(folder, exact_knn_sql)[1])
    actual = collect_rows(
        queries.embedding_neighbours(spark, folder).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) <= len(expected.intersection(actual)) / 0.9


def test_pipeline_applies_every_stage_and_handles_edge_case_rows(
    spark, corpus, frame, tmp_path
):
    item = random_text(1, 30)
    text = random_text(2, 100)
    clean_rows = [
        (doc_id, random_text(doc_id, 100), "aa", None, None) for doc_id in range(10, 20)
    ]
    rows = [
        *clean_rows,
        clean_rows[0],
        (1, f"{text} made.up@example.org", None, None, 0),
        (2, f"{text} ending", "aa", "copies", 0),
        (3, f"{random_text(3, 50_000)} {item}", "aa", "leaks", 0),
        *(
            (doc_id, junk_text, "aa", "junk", 0)
            for doc_id, junk_text in enumerate([None, "", "12 34"], 4)
        ),
        (None, random_text(4, 100), "aa", "no id", 0),
    ]
    corpus(rows, DOCUMENT_TABLE_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    frame([(0, item)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    retained_rows = [
        (1, f"{text} [EMAIL]", None, None),
        *(row[:4] for row in clean_rows),
    ]
    expected = [
        (*row, len(row[1]), *["mine"] * len(CONFLICTING_COLUMNS), 1)
        for row in retained_rows
    ]
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), expected)


def test_pipeline_returns_no_rows_for_empty_corpus(spark, frame, tmp_path):
    frame([], DOCUMENT_TABLE_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    frame([], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
