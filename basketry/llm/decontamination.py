"""Detect exact and edited copies of benchmark items in training documents using rare seeds and local alignment.

An item's n-gram is a seed if it is unlikely to occur by chance, given the corpus-wide frequencies of its words. Using
word frequencies rather than n-gram frequencies keeps an item detectable even if it has leaked a million times. Seeds
are the join key between passages and items, and word-level Smith-Waterman alignment verifies each candidate.

An instruction shared by many items identifies none of them, so matching it alone is not a leak. Other shared text, such
as a reading passage or a problem with many variants, is matched for every item that contains it, however many do.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    log,
    size,
    when,
    xxhash64,
)

from basketry.llm import arrays
from basketry.llm.alignment import MATCH, align
from basketry.llm.corpus import (
    select_id_and_text,
    map_slices,
    sanitize_text,
    wrap_documents,
)
from basketry.operators.joins import fanout_join, lookup_join
from basketry.sources.scratch import (
    Materialized,
    Workspace,
    checkpoint,
    store,
    workspace,
)

# Smoothing term added to the corpus word count, so that not every word looks frequent in a very small corpus.
_PRIOR_WORDS = 100_000
# Shared text of any length counts as a template if it makes up at most this fraction of each item.
_SMALL_SHARE = 0.25
_MATCH_SCHEMA = "id bigint, item_id bigint, score bigint, similarity double, start_word bigint, end_word bigint"


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for leak detection. A matching word scores 2, and a substitution, insertion or deletion costs 1.

    A passage is a leak if it reaches ``min_similarity`` of the item's maximum score, or the score of ``enough_words``
    matches. It must always reach the score of ``least_words`` matches, or match the whole item if that is shorter.

    Seeds are n-grams of ``seed_words`` words whose probability at any position, multiplied by the number of items that
    contain them, is at most ``max_seed_chance``. If a window of ``least_words`` words has no such seed, its rarest
    n-gram is used instead.

    A run of ``least_words`` words is a template if it appears in one of the ``instructions``. So is text shared by more
    than ``template_items`` items, if it is at most a quarter of each, or at most ``template_words`` words and
    ``template_share`` of each. For an item with a template, the non-template words must also contribute
    ``min_similarity`` of their maximum score, or the score of ``enough_words`` matches. They are also matched on their
    own if there are at least ``least_words`` of them. An item with only template words needs a similarity halfway
    between ``min_similarity`` and 1.
    """

    min_similarity: float = 0.5
    enough_words: int = 13
    least_words: int = 8
    seed_words: int = 3
    max_seed_chance: float = 1e-7
    template_items: int = 50
    template_words: int = 40
    template_share: float = 2 / 3
    instructions: tuple[str, ...] = ()

    def needed_scores(
        self, lengths: np.ndarray, non_template_counts: np.ndarray
    ) -> np.ndarray:
        min_words = np.minimum(
            np.clip(self.min_similarity * lengths, self.least_words, self.enough_words),
            lengths,
        )
        return MATCH * np.where(
            non_template_counts,
            min_words,
            np.maximum(min_words, (1 + self.min_similarity) / 2 * lengths),
        )

    def needed_gains(self, non_template_counts: np.ndarray) -> np.ndarray:
        return MATCH * np.minimum(
            self.min_similarity * non_template_counts, self.enough_words
        )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, item_id, score, similarity, start_word and end_word of the best match per document and item.

    ``benchmark`` has item_id and text, and may be of any size. Words are compared in lowercase without punctuation,
    and indexed from 0. Items with identical words are deduplicated to their smallest id, and items that are null or
    shorter than a seed never match. Ties go to the earliest match. Null texts are treated as empty, rows with a null
    id are dropped, rows with the same id count as one document, and other columns are ignored. If either input is
    empty, the result is empty.
    """
    criteria, texts = criteria or LeakCriteria(), select_id_and_text(
        documents, id_column, text_column
    )
    with workspace(documents.sparkSession) as ws:
        items = _with_templates(
            ws,
            ws.store(
                _prepare_benchmark_items(benchmark, criteria), words="sum(size(words))"
            ),
            criteria,
        )
        seeds = ws.store(_select_seeds(ws, items, texts, criteria))
        item_lookup = items.select("item", "item_id", "words", "template", "own_words")
        passages = lookup_join(
            _find_candidate_passages(ws, texts, seeds, criteria), item_lookup, ["item"]
        )
        passages_agg = expr(
            "collect_list(struct(item_id, words, template, own_words, start, end)) AS passages"
        )
        candidates = lookup_join(
            texts, ws.store(passages.groupBy("id").agg(passages_agg)), ["id"]
        )
        matches = map_slices(
            candidates, lambda batch: _align_candidates(batch, criteria), _MATCH_SCHEMA
        )
        best_match = expr(
            "min(struct(-score, start_word, end_word, score, similarity)) AS best"
        )
        leaks = matches.groupBy("id", "item_id").agg(best_match)
        leaks = leaks.select(
            "id",
            "item_id",
            "best.score",
            "best.similarity",
            "best.start_word",
            "best.end_word",
        )
        return checkpoint(leaks).withColumnRenamed("id", id_column)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows whose id is null or flagged by ``find_leaks``, and return the remaining rows unchanged."""
    leaks = find_leaks(documents, benchmark, criteria, id_column, text_column)
    contaminated_ids = store(leaks.select(col(id_column).alias("id")).distinct())
    return lookup_join(
        wrap_documents(documents, id_column), contaminated_ids, ["id"], "anti"
    ).select("document.*")


@dataclass(frozen=True)
class _BloomFilter:
    """A blocked Bloom filter of at most 16 MB that sets three bits in one 64-bit word per key.

    Exceeding its capacity only raises the false positive rate.
    """

    bits: np.ndarray

    @staticmethod
    def of(keys: DataFrame, num_keys: int) -> _BloomFilter:
        num_blocks = 1 << min(21, max(12, (4 * num_keys).bit_length()))
        keys_by_block = keys.toDF("key").groupBy(
            expr(f"shiftright(key, 18) & {num_blocks - 1} AS place")
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12)
        )
        blocks = keys_by_block.agg(expr(f"bit_or({mask_sql}) AS bits")).toArrow()
        bits = np.zeros(num_blocks, np.int64)
        bits[blocks["place"].to_numpy()] = blocks["bits"].to_numpy()
        return _BloomFilter(bits)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        masks = 1 << (keys & 63) | 1 << (keys >> 6 & 63) | 1 << (keys >> 12 & 63)
        return self.bits.take(keys >> 18 & len(self.bits) - 1) & masks == masks


def _tokenize_normalized(texts: pa.Array) -> arrays.TokenizedTexts:
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    is_word_byte = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    # UTF-8 prefixes and byte lengths of the symbols and spaces in the Latin-1, General Punctuation and CJK blocks.
    for prefix, length in ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3)):
        starts = np.flatnonzero(data == prefix[0])
        starts = starts[data[starts + len(prefix) - 1] == prefix[-1]]
        is_word_byte[starts[:, None] + np.arange(length)] = False
    return arrays.split_words(data, offsets, is_word_byte)


def _prepare_benchmark_items(benchmark: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Tokenize and deduplicate the benchmark items.

    Returns origin (a key), item_id, and the hashes of each word and of the n-gram and phrase that start at it.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> tuple:
        words = _tokenize_normalized(batch["text"])
        ngram_hashes = (
            np.where(words.room() >= n, words.grams(n), 0)
            for n in (criteria.seed_words, criteria.least_words)
        )
        hash_lists = (
            arrays.list_array(hashes.view(np.int64), words.offsets)
            for hashes in (words.hashes, *ngram_hashes)
        )
        return batch["item_id"], *hash_lists

    texts = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    items = map_slices(
        texts,
        tokenize_batch,
        "item_id bigint, words array<bigint>, grams array<bigint>, phrases array<bigint>",
    )
    items_by_content = items.where(size("words") >= criteria.seed_words).groupBy(
        "words", "grams", "phrases"
    )
    return items_by_content.agg(F.min("item_id").alias("item_id")).withColumn(
        "origin", xxhash64("words")
    )


def _with_templates(
    ws: Workspace, items: Materialized, criteria: LeakCriteria
) -> Materialized:
    """Add the columns item (a key), own_words (the non-template word count) and template.

    template holds the item's words with non-template words masked to 0, or is empty if the item has no template.
    A templated item with enough non-template words has the n-grams within its template masked, and gets a second row
    with the template stripped.
    """
    base_items = items.frame.drop("phrases").withColumn("item", col("origin"))
    default_columns = {
        "template": expr("cast(array() AS array<bigint>)"),
        "own_words": size("words"),
    }
    template_positions = _find_template_positions(ws, items, criteria)
    if template_positions is None:
        return items.bounding(base_items.withColumns(default_columns))

    non_template_pos = expr("array_except(sequence(0, size(words) - 1), covered)")
    template = expr(
        "transform(words, (word, place) -> if(array_contains(covered, place), word, 0L))"
    )
    templated = lookup_join(base_items, template_positions, ["origin"])
    templated = templated.withColumns(
        {
            "own": non_template_pos,
            "template": template,
            "own_words": size(non_template_pos),
        }
    )
    has_enough_words = f"own_words >= {criteria.least_words}"
    stripped = templated.where(has_enough_words).withColumns(
        {
            "item": xxhash64("origin"),
            "words": expr("transform(own, place -> words[place])"),
            "grams": expr("transform(own, place -> grams[place])"),
        }
    )
    should_mask = f"{has_enough_words} AND NOT array_contains(slice(template, place + 1, {criteria.seed_words}), 0L)"
    templated = templated.withColumn(
        "grams", expr(f"transform(grams, (gram, place) -> if({should_mask}, 0L, gram))")
    )
    untemplated = lookup_join(
        base_items, template_positions, ["origin"], "anti"
    ).unionByName(stripped.select(*base_items.columns))
    all_items = untemplated.withColumns(default_columns).unionByName(
        templated.drop("own", "covered")
    )
    return ws.store(all_items, words="sum(size(words))")


def _find_template_positions(
    ws: Workspace, items: Materialized, criteria: LeakCriteria
) -> Materialized | None:
    """Return origin and covered (template word positions) per templated item, or None if no template is possible."""
    phrases = _explode_phrases(items.frame)
    shared_phrases = ws.store(
        _count_items_per_key(phrases, "phrase").where(
            col("holders") > criteria.template_items
        )
    )
    if not shared_phrases.rows and not criteria.instructions:
        return None

    def build_positions_sql(condition: str) -> str:
        positions = f"if({condition}, sequence(place, place + {criteria.least_words - 1}), NULL)"
        return f"array_distinct(flatten(collect_list({positions})))"

    def build_size_check_sql(positions: str, max_fraction: float) -> str:
        return f"size({positions}) <= greatest({_SMALL_SHARE}D * length, least({criteria.template_words}, {max_fraction}D * length))"

    # An instruction occurs in more items than the passages that follow it, so measure its size without them.
    max_item_count = F.max("holders").over(Window.partitionBy("origin"))
    top_phrases = (
        lookup_join(phrases, shared_phrases, ["phrase"])
        .withColumn("most", max_item_count)
        .where("2 * holders > most")
    )
    size_check = expr(
        f"{build_size_check_sql(build_positions_sql('true'), criteria.template_share)} AS fits"
    )
    candidates = (
        top_phrases.groupBy("origin", "length")
        .agg(size_check, collect_set("phrase").alias("phrases"))
        .where("fits")
    )
    candidate_counts = _count_items_per_key(
        candidates.selectExpr("origin", "explode(phrases) AS phrase"), "phrase"
    )
    templates = candidate_counts.where(col("holders") > criteria.template_items).select(
        "phrase"
    )
    if criteria.instructions:
        texts = explode(lit(list(criteria.instructions))).alias("text")
        instructions = items.frame.sparkSession.range(1).select(
            col("id").alias("item_id"), texts
        )
        templates = templates.union(
            _explode_phrases(_prepare_benchmark_items(instructions, criteria)).select(
                "phrase"
            )
        ).distinct()
    templates = ws.store(templates.withColumn("is_template", lit(True)))

    # Add an item's other shared text to its template only if it also passes the size check and is at most half the item.
    flagged_phrases = lookup_join(
        lookup_join(phrases, shared_phrases, ["phrase"], "left"),
        templates,
        ["phrase"],
        "left",
    )
    template_sql = build_positions_sql("is_template")
    other_positions = expr(
        f"array_except({build_positions_sql('holders IS NOT NULL')}, {template_sql}) AS rest"
    )
    item_positions = flagged_phrases.groupBy("origin", "length").agg(
        expr(f"{template_sql} AS known"), other_positions
    )
    covered_sql = f"if({build_size_check_sql('rest', min(criteria.template_share, 0.5))}, concat(known, rest), known) AS covered"
    return ws.store(
        item_positions.selectExpr("origin", covered_sql).where("size(covered) > 0")
    )


def _explode_phrases(items: DataFrame) -> DataFrame:
    phrases = items.selectExpr(
        "origin", "size(words) AS length", "posexplode(phrases) AS (place, phrase)"
    )
    return phrases.where("phrase != 0")


def _count_items_per_key(df: DataFrame, key_column: str) -> DataFrame:
    return (
        df.select(key_column, "origin")
        .distinct()
        .groupBy(key_column)
        .agg(expr("count(*) AS holders"))
    )


def _count_words(texts: DataFrame, vocabulary: _BloomFilter) -> DataFrame:
    """Return corpus-wide word counts as (word, n). Out-of-vocabulary words are all counted under 0."""

    def count_batch(batch: pa.RecordBatch) -> tuple:
        hashes = _tokenize_normalized(batch["text"]).hashes.view(np.int64)
        return np.unique(hashes * vocabulary.passes(hashes), return_counts=True)

    return (
        map_slices(texts.select("text"), count_batch, "word bigint, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _select_seeds(
    ws: Workspace, items: Materialized, texts: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Return each seed's gram, item, length (of the item), and first_place and last_place (positions in the item)."""
    tokens = items.frame.selectExpr(
        "*",
        "size(words) AS length",
        "posexplode(arrays_zip(words, grams)) AS (place, at)",
    )
    tokens = tokens.selectExpr(
        "origin", "item", "length", "place", "at.words AS word", "at.grams AS gram"
    )
    vocabulary = _BloomFilter.of(tokens.select("word"), items.measures["words"])
    word_counts = ws.store(_count_words(texts, vocabulary), words="sum(n)")
    item_counts = ws.store(
        _count_items_per_key(tokens.where("gram != 0"), "gram").where("holders > 1")
    )
    tokens = lookup_join(
        lookup_join(tokens, word_counts, ["word"], "left"),
        item_counts,
        ["gram"],
        "left",
    )

    window = Window.partitionBy("item").orderBy("place")
    max_offset = max(criteria.least_words - criteria.seed_words, 0)
    word_log_prob = log((col("n") + 1) / (word_counts.measures["words"] + _PRIOR_WORDS))
    seed_log_prob = F.sum(word_log_prob).over(
        window.rowsBetween(0, criteria.seed_words - 1)
    ) + log("holders")
    is_window_start = expr(f"place = 0 OR place + {criteria.least_words} <= length")
    window_min = when(
        is_window_start, F.min("log_chance").over(window.rowsBetween(0, max_offset))
    )
    fallback_threshold = F.max("rarest_ahead").over(window.rowsBetween(-max_offset, 0))
    threshold = greatest(fallback_threshold, lit(math.log(criteria.max_seed_chance)))
    return (
        tokens.fillna({"n": 0, "holders": 1})
        .withColumn("log_chance", seed_log_prob)
        .where(f"place + {criteria.seed_words} <= length")
        .withColumn("log_chance", when(col("gram") != 0, col("log_chance")))
        .withColumn("rarest_ahead", window_min)
        .withColumn("is_seed", col("log_chance") <= threshold)
        .where("is_seed")
        .groupBy("gram", "item", "length")
        .agg(F.min("place").alias("first_place"), F.max("place").alias("last_place"))
    )


def _find_candidate_passages(
    ws: Workspace, texts: DataFrame, seeds: Materialized, criteria: LeakCriteria
) -> DataFrame:
    """Return the word range around each group of nearby seed hits as (id, item, start, end).

    Ranges are padded by half the item's length on each side to allow for edits.
    """
    seed_filter = _BloomFilter.of(seeds.frame.select("gram"), seeds.rows)
    ngram_size = criteria.seed_words

    def find_seed_hits(batch: pa.RecordBatch) -> tuple:
        words = _tokenize_normalized(batch["text"])
        ngram_hashes = words.grams(ngram_size).view(np.int64)
        hit_idx = np.flatnonzero(
            seed_filter.passes(ngram_hashes) & (words.room() >= ngram_size)
        )
        row_idx = np.searchsorted(words.offsets, hit_idx, "right") - 1
        return (
            batch["id"].take(row_idx),
            hit_idx - words.offsets[row_idx],
            ngram_hashes[hit_idx],
        )

    hits = ws.store(
        map_slices(texts, find_seed_hits, "id bigint, position bigint, gram bigint")
    ).frame
    position_bucket = expr("floor((position - first_place) / length)").alias("stretch")
    grouped_hits = fanout_join(hits, seeds, ["gram"]).groupBy(
        "id", "item", position_bucket
    )
    return grouped_hits.agg(
        expr("greatest(min(position - last_place - length div 2), 0) AS start"),
        expr("max(position - first_place + length + length div 2) AS end"),
    )


def _align_candidates(batch: pa.RecordBatch, criteria: LeakCriteria) -> list:
    words, passages = _tokenize_normalized(batch["text"]), batch["passages"].flatten()
    row_idx = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["passages"]).to_numpy()
    )
    bounds = np.column_stack(
        [passages.field(name).to_numpy() for name in ("start", "end")]
    )
    bounds = np.minimum(bounds, np.diff(words.offsets)[row_idx, None])
    nonempty_idx = np.flatnonzero(bounds[:, 0] < bounds[:, 1])
    passages, row_idx, bounds = (
        passages.take(nonempty_idx),
        row_idx[nonempty_idx],
        bounds[nonempty_idx],
    )

    item_words, item_offsets = arrays.flatten_lists(passages.field("words"))
    item_bounds = np.column_stack([item_offsets[:-1], item_offsets[1:]])
    lengths = np.diff(item_offsets)
    hashes = words.hashes.view(np.int64)
    flat_bounds = bounds + words.offsets[row_idx, None]
    scores, starts, ends = align(item_words, item_bounds, hashes, flat_bounds)
    non_template_counts = passages.field("own_words").to_numpy()
    is_leak = scores >= criteria.needed_scores(lengths, non_template_counts)

    # Align the template against the same matched span, so edits within it do not penalize the non-template words.
    if len(templated_idx := np.flatnonzero(is_leak & (non_template_counts < lengths))):
        templates, offsets = arrays.flatten_lists(
            passages.field("template").take(templated_idx)
        )
        match_bounds = (flat_bounds[:, :1] + np.column_stack([starts, ends]))[
            templated_idx
        ]
        template_scores, _, _ = align(
            templates,
            np.column_stack([offsets[:-1], offsets[1:]]),
            hashes,
            match_bounds,
        )
        is_leak[templated_idx] = scores[
            templated_idx
        ] - template_scores >= criteria.needed_gains(non_template_counts[templated_idx])

    ids = batch["id"].take(row_idx), passages.field("item_id")
    match_columns = (
        scores,
        scores / (MATCH * lengths),
        bounds[:, 0] + starts,
        bounds[:, 0] + ends,
    )
    leak_idx = np.flatnonzero(is_leak)
    return [column.take(leak_idx) for column in (*ids, *match_columns)]
