"""Groups of near-duplicate documents, by MinHash with tensored banding and verification on the full shingle sets.

No bucket is capped and none is expanded into its pairs. Documents with equal sets are merged first. Each of the rest
is then verified along with the pivot that it shares most buckets with, which settles nearly every bucket, however
large. The buckets that still hold several components are resolved exactly, in tiles of bounded size.

Keys and shingles grow with the corpus, so their tables are never broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, struct

from basketry.llm import arrays
from basketry.llm.corpus import (
    select_id_and_text,
    join_first_per_key,
    map_slices,
    wrap_documents,
)
from basketry.llm.shingles import (
    TensoredBanding,
    build_shingle_sets,
    find_spanning_edges,
)
from basketry.operators.components import find_connected_components
from basketry.operators.joins import lookup_join, salted_join
from basketry.sources.scratch import (
    Materialized,
    Workspace,
    checkpoint,
    store,
    workspace,
)

TILE_SIDE_SHINGLES = 500_000

# What a document weighs in a tile, so that tiles of very short documents are bounded in rows too.
_WEIGHT = "n_shingles + 100"
_DEFAULT_BANDING = TensoredBanding()


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    banding: TensoredBanding = _DEFAULT_BANDING,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The id, n_shingles, component_id, kept and n_rows of every document.

    A document is the set of its distinct shingles of ``shingle_words`` words, with A to Z in lower case; fewer words
    make one shingle. Two are linked if their intersection is at least ``min_percent`` of their union. component_id is
    the smallest id that links reach, and kept marks that document. A false link is never made; ``banding`` tells how
    unlikely it is that one is missed.

    A text that is null or has no words is linked with nothing. Rows without an id are left out and other columns are
    ignored. The n_rows rows that share an id are one document, with the largest of their sets. No rows give no rows.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be at least 1, and min_percent above 0 and at most 100"
        )
    texts = select_id_and_text(documents, id_column, text_column)
    with workspace(documents.sparkSession) as space:
        signed = space.store(_compute_signatures(texts, shingle_words, banding)).frame
        twins = (
            signed.where("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("id").alias("twin"), expr("count(*) AS n"))
        )
        merged = lookup_join(
            signed, space.store(twins.where("n > 1").drop("n")), ["digest"], "left"
        )
        merged = merged.withColumn("twin", coalesce("twin", "id"))

        members = _assign_lsh_buckets(
            space, merged.where("id = twin AND n_shingles > 0")
        )
        candidates = space.store(
            signed.select("id", "digest").join(members.select("id").distinct(), "id")
        )
        sets = space.store(
            _recompute_shingles(lookup_join(texts, candidates, ["id"]), shingle_words)
        )
        components = _DuplicateLinker(space, members, sets, min_percent).components()

        placed = lookup_join(
            merged, components.select("id AS twin", "component"), ["twin"], "left"
        )
        placed = placed.withColumn("component_id", coalesce("component", "twin"))
        result = placed.selectExpr(
            "id", "n_shingles", "component_id", "id = component_id AS kept", "n_rows"
        )
        return checkpoint(result).withColumnRenamed("id", id_column)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    banding: TensoredBanding = _DEFAULT_BANDING,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One whole row for each of the ``near_duplicate_groups``: that with the smallest id, then the longest text."""
    groups = find_near_duplicate_groups(
        documents, shingle_words, min_percent, banding, id_column, text_column
    )
    kept = store(groups.where("kept").select(col(id_column).alias("id"), "n_rows"))
    text = col("document")[text_column]
    longest_first = struct(length(text), text).desc()
    return join_first_per_key(
        wrap_documents(documents, id_column), kept, ["id"], longest_first
    ).select("document.*")


def _hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """128 bits that tell sets apart."""
    sums = np.column_stack(
        [
            arrays.reduce_rows(np.add, part, offsets)
            for part in (shingles, arrays.mix64(shingles))
        ]
    )
    return arrays.binary_array(
        sums.view(np.uint8).ravel(), 16 * np.arange(len(offsets))
    )


def _compute_signatures(
    texts: DataFrame, width: int, banding: TensoredBanding
) -> DataFrame:
    def sign(rows: pa.RecordBatch) -> tuple:
        shingles, offsets = build_shingle_sets(rows["text"], width)
        halves = banding.halves(shingles, offsets)
        listed = arrays.list_array(
            halves.ravel().view(np.int64), halves.shape[1] * np.arange(len(offsets))
        )
        return (
            rows["id"],
            np.diff(offsets),
            _hash_shingle_sets(shingles, offsets),
            listed,
        )

    signed = map_slices(
        texts, sign, "id bigint, n_shingles bigint, digest binary, halves array<bigint>"
    )
    largest = expr("max(struct(n_shingles, digest, halves)) AS largest")
    return (
        signed.groupBy("id")
        .agg(largest, expr("count(*) AS n_rows"))
        .select("id", "largest.*", "n_rows")
    )


def _recompute_shingles(texts: DataFrame, width: int) -> DataFrame:
    """The sets are made a second time for the few documents that need them, which is cheaper than storing all."""

    def listed(rows: pa.RecordBatch) -> tuple:
        shingles, offsets = build_shingle_sets(rows["text"], width)
        is_signed = pc.equal(_hash_shingle_sets(shingles, offsets), rows["digest"])
        return rows["id"].filter(is_signed), arrays.list_array(
            shingles.view(np.int64), offsets
        ).filter(is_signed)

    return map_slices(texts, listed, "id bigint, shingles array<bigint>")


def _assign_lsh_buckets(space: Workspace, signed: DataFrame) -> DataFrame:
    """bucket, id, n_shingles, pivot for the buckets of all tables that hold more than one document.

    A table key can be shared only if both its halves are, so most documents never form their keys. A bucket's pivot is
    its member with the most shared halves, which tends to be the text that the others were made from.
    """
    halves = signed.selectExpr("id", "n_shingles", "explode(halves) AS half")
    shared = space.store(
        halves.groupBy("half").count().where("count > 1").select("half")
    )
    sides = (
        expr(f"collect_list(half) FILTER (WHERE half & 1 = {side}) AS side_{side}")
        for side in (0, 1)
    )
    collections = (
        salted_join(halves, shared, ["half"], "semi")
        .groupBy("id", "n_shingles")
        .agg(*sides)
    )
    keyed = (
        space.store(collections.where("size(side_0) > 0 AND size(side_1) > 0"))
        .frame.selectExpr(
            "*", "size(side_0) * size(side_1) AS n_keys", "explode(side_0) AS left_half"
        )
        .selectExpr(
            "id", "n_shingles", "n_keys", "left_half", "explode(side_1) AS right_half"
        )
        .selectExpr(
            "xxhash64(left_half, right_half) AS bucket", "id", "n_shingles", "n_keys"
        )
    )
    # One number that orders by n_keys and names the document keeps this a hash aggregation.
    pivot = expr(
        "max(shiftleft(bigint(n_keys), 48) + shiftrightunsigned(xxhash64(id), 16)) AS pivot"
    )
    buckets = (
        keyed.groupBy("bucket")
        .agg(pivot, expr("count(*) AS n"))
        .where("n > 1")
        .drop("n")
    )
    members = salted_join(keyed, space.store(buckets), ["bucket"])
    is_pivot = "shiftleft(pivot, 16) = shiftleft(shiftrightunsigned(xxhash64(id), 16), 16) AS is_pivot"
    return space.store(
        members.selectExpr("bucket", "id", "n_shingles", "pivot", is_pivot)
    ).frame


@dataclass(frozen=True)
class _DuplicateLinker:
    space: Workspace
    members: DataFrame
    sets: Materialized
    percent: int

    def components(self) -> Materialized:
        """id, component for the linked documents, the component being the smallest id in it."""
        links = self.space.store(self._links_around_pivots())
        roots = find_connected_components(links)
        further = self.space.store(
            self._remaining_links(roots.select("item AS id", "root AS component"))
        )
        if further.rows:
            roots = find_connected_components(
                self.space.store(links.frame.union(further.frame))
            )
        smallest = roots.frame.groupBy("root").agg(F.min("item").alias("component"))
        labelled = lookup_join(roots.frame, roots.bounding(smallest), ["root"])
        return self.space.store(labelled.selectExpr("item AS id", "component"))

    def _links_around_pivots(self) -> DataFrame:
        met = self.members.groupBy("id", "n_shingles", "pivot", "is_pivot").count()
        closest = met.groupBy("id", "n_shingles", "is_pivot").agg(
            expr("max(struct(count, pivot)).pivot AS pivot")
        )
        groups = self.space.store(closest.selectExpr("*", "id AS component"))
        shapes = groups.frame.groupBy("pivot").agg(
            expr(f"sum({_WEIGHT}) AS weight"), expr("count(*) AS n")
        )
        shapes = groups.bounding(
            shapes.where("n > 1").selectExpr("pivot", "weight", "1 AS probing_weight")
        )
        return self._verify(
            lookup_join(groups.frame, shapes, ["pivot"]).withColumnRenamed(
                "is_pivot", "probing"
            )
        )

    def _remaining_links(self, known: Materialized) -> DataFrame:
        placed = _with_component(self.members, known)
        spread = placed.groupBy("bucket").agg(
            expr("min(component) < max(component) AS is_open")
        )
        still_open = self.space.store(spread.where("is_open").select("bucket"))
        groups = lookup_join(placed, still_open, ["bucket"], "semi").select(
            "pivot", "id", "n_shingles", "component"
        )
        groups = self.space.store(groups.distinct())
        viable = lookup_join(groups.frame, self._able_to_link(groups), ["id"], "semi")

        parts = viable.groupBy("pivot", "component").agg(
            expr(f"sum({_WEIGHT}) AS part")
        )
        shapes = parts.groupBy("pivot").agg(
            expr("sum(part) AS weight"),
            expr("sum(part) - max(part) AS probing_weight"),
            expr("max(struct(part, component)).component AS largest"),
        )
        shaped = lookup_join(
            viable, self.space.store(shapes.where("probing_weight > 0")), ["pivot"]
        )
        return self._verify(shaped.withColumn("probing", expr("component != largest")))

    def _able_to_link(self, groups: Materialized) -> Materialized:
        """A link needs that share of a document's shingles in other components. One common passage is not enough."""
        documents = groups.bounding(
            groups.frame.select("id", "component").distinct()
        ).tightened()
        shingles = lookup_join(self.sets.frame, documents, ["id"])
        shingles = shingles.selectExpr(
            "id", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
        )
        spread = shingles.groupBy("shingle").agg(
            expr("min(component) < max(component) AS crosses")
        )
        crossing = self.space.store(spread.where("crosses").select("shingle"))
        counts = (
            salted_join(shingles, crossing, ["shingle"], "semi")
            .groupBy("id", "size")
            .count()
        )
        return self.space.store(
            counts.where(f"100 * count >= {self.percent} * bigint(size)").select("id")
        )

    def _verify(self, groups: DataFrame) -> DataFrame:
        """Links (first, second) from tiles in which each probing member of a group meets each of its members.

        Few probing members are cheap to copy, so their group is cut into narrower tiles for more tasks.
        """
        percent = self.percent
        breadth = f"least(greatest(probing_weight, {TILE_SIDE_SHINGLES / 10}), {TILE_SIDE_SHINGLES})"
        sides = (
            expr(f"int(ceil(probing_weight / {TILE_SIDE_SHINGLES})) AS height"),
            expr(f"int(ceil(weight / {breadth})) AS width"),
        )
        own_column = "transform(sequence(0, height - 1), r -> bigint(r) * width + pmod(hash(id), width))"
        own_row = "transform(sequence(0, width - 1), c -> pmod(xxhash64(id), height) * width + c)"
        tile = f"explode(if(probing, array_union({own_column}, {own_row}), {own_column})) AS tile"
        dealt = salted_join(
            groups.select("pivot", "id", "component", "probing", *sides),
            self.sets,
            ["id"],
        )

        def link(members: pa.Table) -> pa.Table:
            members = members.sort_by("id")
            links = find_spanning_edges(
                *arrays.flatten_lists(members["shingles"]),
                members["component"].to_numpy(),
                percent,
            )
            return pa.table({"first": links[:, 0], "second": links[:, 1]})

        tiles = dealt.selectExpr("pivot", tile, "id", "component", "shingles").groupBy(
            "pivot", "tile"
        )
        return tiles.applyInArrow(link, "first bigint, second bigint")


def _with_component(rows: DataFrame, known: Materialized) -> DataFrame:
    return lookup_join(rows, known, ["id"], "left").withColumn(
        "component", coalesce("component", "id")
    )
