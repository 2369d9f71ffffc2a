"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets form an equivalence class, represented by its minimum id.
2. Classes that share a blocking key go in the block of the minimum id with that key, its leader.
3. In a block too large for one task, the central sets form a clique and skip comparison.
4. Blocks are split into chunks of bounded size. Each task joins a pair of chunks (a tile) using
   signature trees, unless both belong to the same clique.
5. Tasks emit link counts and a spanning forest instead of pairs, and the forests are merged.

Most documents share no blocking key, so their shingle sets are never shuffled.

If link counts are not needed, sets known to be connected can be treated as a clique. An oversized
block without a dense core is then first salted into small buckets, whose few links connect most of
the block.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm.cliques import find_clique_members
from assaylake.llm.columns import sanitize_text
from assaylake.llm.shingles import (
    SLOT_BITS,
    blocking_keys,
    shingle_sets,
    get_bitmap_indices,
)
from assaylake.llm.signature_trees import SignatureTrees, token_bitmaps
from assaylake.llm.texts import lengths_to_offsets, map_texts, slice_text_batches
from assaylake.operators.graphs import connected_components
from assaylake.operators.joins import broadcast_if_small, lookup_join
from assaylake.sources.scratch import Staged, materialize, stage

# The choice of common shingles affects how many sets are compared, never which pairs are found.
_COMMON_SHINGLES = 1 << 18
# Approximate chunk capacity, and the fixed overhead added for each set, both in shingles.
_CHUNK_SHINGLES = 1 << 19
_SHINGLES_PER_SET = 512
# With up to this many chunks outside a clique, joining them all is cheaper than salting first.
_FEW_CHUNKS = 4
_FOREST_SCHEMA = "source bigint, target bigint, links bigint"


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    chunk_shingles: int = _CHUNK_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each ``doc_id``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``, compared in integer arithmetic. A connected component is identified by its
    minimum id. A text with fewer than ``shingle_words`` words is a single shingle; a null, empty or
    blank text has no shingles and no links. Rows with the same id count as one document, using one
    of their texts, chosen deterministically. Rows with a null id and extra columns are ignored, and
    empty input returns no rows.

    If ``count_links`` is false, ``n_links`` is omitted. The components are the same, but a large
    cluster of loosely similar texts is found without an all-pairs comparison.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").dropna(subset="doc_id")

    profiles = materialize(_profile_shingle_sets(texts, shingle_words, ratio))
    dedup_aggs = F.max_by("n_shingles", "digest").alias("n_shingles"), F.max(
        "digest"
    ).alias("digest")
    documents = materialize(
        _group_exact_duplicates(profiles.groupBy("doc_id").agg(*dedup_aggs))
    )
    if profiles.count() > documents.count():
        # Deduplicate to avoid skew: all copies of a row would otherwise go to the same task.
        texts = texts.distinct()
    members = materialize(_build_block_memberships(profiles, documents, chunk_shingles))
    forest = materialize(
        _build_spanning_forest(texts, members, shingle_words, ratio, count_links)
    )
    result = lookup_join(
        documents, stage(_resolve_class_components(forest)), ["class_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "class_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate component, preserving all columns.

    If several rows share that id, the one whose text sorts last is kept. Rows with a null id and
    texts without words are also kept, since they have no links.
    """
    components = jaccard_components(docs, shingle_words, threshold, count_links=False)
    ids_to_drop = stage(
        components.where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduped = rows.join(broadcast_if_small(ids_to_drop), "doc_id", "left_anti")
    duplicate_ids = stage(
        rows.groupBy("doc_id").count().where("count > 1").select("doc_id").dropna()
    )
    if duplicate_ids.rows:
        ids = broadcast_if_small(duplicate_ids)
        max_text_row = F.max_by("row", sanitize_text("row.text")).alias("row")
        one_per_id = (
            deduped.join(ids, "doc_id", "left_semi").groupBy("doc_id").agg(max_text_row)
        )
        deduped = deduped.join(ids, "doc_id", "left_anti").unionByName(one_per_id)
    return deduped.select("row.*")


def _build_common_shingle_bitmap(texts: DataFrame, width: int) -> np.ndarray:
    """Build a fixed-size bitmap of the most frequent shingles across all documents."""

    def count_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles = np.concatenate(list(shingle_sets(batch["text"], width)))
            slots, counts = np.unique(
                get_bitmap_indices(shingles).astype(np.int32), return_counts=True
            )
            is_repeated = counts > 1
            yield pa.record_batch(
                {"slot": slots[is_repeated], "holders": counts[is_repeated]}
            )

    batch_counts = texts.select(sanitize_text().alias("text")).mapInArrow(
        count_repeats, "slot int, holders bigint"
    )
    totals = batch_counts.groupBy("slot").agg(F.sum("holders").alias("holders"))
    most_common = (
        totals.orderBy(F.desc("holders")).limit(_COMMON_SHINGLES).select("slot")
    )
    is_common = np.zeros(1 << SLOT_BITS, bool)
    is_common[most_common.toArrow()["slot"].to_numpy()] = True
    return is_common


def _profile_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute the size, digest and blocking keys of each row's shingle set."""
    is_common = texts.sparkSession.sparkContext.broadcast(
        _build_common_shingle_bitmap(texts, width)
    )

    def profile_batch(batch: pa.Array) -> pa.Array:
        sets = list(shingle_sets(batch, width))
        keys = [
            blocking_keys(shingles, is_common.value, threshold) for shingles in sets
        ]
        fields = {
            "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
            "digest": _compute_digests(sets),
            "keys": _to_list_array(keys),
        }
        return pa.StructArray.from_arrays(fields.values(), fields)

    schema = "struct<n_shingles bigint, digest binary, keys array<bigint>>"
    return texts.select("doc_id", map_texts(profile_batch, schema).alias("set")).select(
        "doc_id", "set.*"
    )


def _compute_digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
    )


def _to_list_array(hashes: list[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets([len(row_hashes) for row_hashes in hashes]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(hashes).view(np.int64))


def _group_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Add ``class_id`` (the minimum id with the same non-empty set) and ``copies`` (class size)."""
    by_digest = documents.where("n_shingles > 0").groupBy("digest")
    classes = by_digest.agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("copies")
    )
    joined = lookup_join(
        documents, stage(classes.where("copies > 1")), ["digest"], "left"
    )
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id")).fillna(
        {"copies": 1}
    )


def _build_block_memberships(
    profiles: DataFrame, documents: DataFrame, chunk_shingles: int
) -> DataFrame:
    """Return one row per class and ``leader`` of a shared key, with its ``load`` in chunks."""
    duplicate_ids = stage(documents.where("class_id != doc_id").select("doc_id"))
    representatives = profiles.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    keys = representatives.select("doc_id", F.explode("keys").alias("key"))
    id_bounds = F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    shared_keys = stage(
        keys.groupBy("key").agg(*id_bounds).where("leader < last").drop("last")
    )
    memberships = (
        lookup_join(keys, shared_keys, ["key"]).select("doc_id", "leader").distinct()
    )
    # Cap an oversized set's load at half a chunk, so that it is not replicated to many chunks.
    load = F.least(
        (F.col("n_shingles") + _SHINGLES_PER_SET) / chunk_shingles, F.lit(0.5)
    )
    enriched = memberships.join(documents, "doc_id")
    return enriched.select("doc_id", "digest", "copies", "leader", load.alias("load"))


def _build_spanning_forest(
    texts: DataFrame,
    members: DataFrame,
    width: int,
    threshold: Fraction,
    count_links: bool,
) -> DataFrame:
    """Return edges from a linked ``source`` class to a reachable one, with partial ``links`` counts.

    A class's partial counts sum to its total link count only if ``count_links`` is true.
    """

    def join_tiles(placed: DataFrame) -> DataFrame:
        tiles = _tiles(texts, placed, width).groupBy(
            "leader", "low_chunk", "high_chunk"
        )
        return tiles.applyInArrow(
            lambda tile: _join_tile(tile, threshold), _FOREST_SCHEMA
        )

    oversized_blocks = stage(
        members.groupBy("leader").agg(F.sum("load").alias("total")).where("total > 1")
    )
    if not oversized_blocks.rows:
        single_chunk_cols = {
            "clique": F.col("doc_id"),
            "chunk": F.lit(0),
            "chunks_to_meet": F.lit(1),
        }
        return join_tiles(members.withColumns(single_chunk_cols))
    cliques = _find_cliques(
        texts, lookup_join(members, oversized_blocks, ["leader"]), width, threshold
    )
    for iteration in count():
        placed = _assign_chunks(members, cliques)
        # The limit doubles each time, so a block that never connects is salted only a few times.
        skewed_members = placed.where(F.col("other_chunks") > _FEW_CHUNKS << iteration)
        if count_links or skewed_members.isEmpty():
            return join_tiles(placed).union(cliques.frame)
        known_edges = materialize(
            join_tiles(_scatter_members(skewed_members, iteration)).union(cliques.frame)
        )
        cliques = stage(_resolve_class_components(known_edges)).renamed(
            class_id="doc_id", component_id="clique"
        )


def _scatter_members(placed: DataFrame, seed: int) -> DataFrame:
    """Salt each block's members into single-chunk buckets, differently for each ``seed``."""
    num_buckets = F.col("main_chunks") + F.col("other_chunks")
    salt = F.pmod(F.xxhash64("doc_id", "leader", F.lit(seed)), num_buckets)
    return placed.withColumns(
        {
            "leader": F.xxhash64("leader", salt),
            "chunk": F.lit(0),
            "chunks_to_meet": F.lit(1),
        }
    )


def _find_cliques(
    texts: DataFrame, block_members: DataFrame, width: int, threshold: Fraction
) -> Staged:
    """Find the classes that are central to their largest oversized block.

    Returns ``doc_id``, ``clique`` (the clique's minimum id) and ``links`` within the clique.
    """
    largest_block = F.max_by("leader", F.struct("total", "leader")).alias("crowd")
    classes = stage(
        block_members.groupBy("doc_id", "digest", "copies").agg(largest_block)
    )
    members = find_clique_members(
        materialize(_with_shingles(texts, classes, width)), threshold
    )
    members = materialize(members.select("doc_id", "copies", "crowd").distinct())
    clique_aggs = F.min("doc_id").alias("clique"), F.sum("copies").alias("documents")
    labelled = lookup_join(
        members, stage(members.groupBy("crowd").agg(*clique_aggs)), ["crowd"]
    )
    links = (F.col("documents") - F.col("copies")).alias("links")
    return stage(labelled.select("doc_id", "clique", links).where("links > 0"))


def _assign_chunks(members: DataFrame, cliques: Staged) -> DataFrame:
    """Assign each member a ``clique``, a ``chunk`` and a ``chunks_to_meet`` count.

    A member is joined against chunks 0 to ``chunks_to_meet`` - 1. A block's largest clique occupies
    the last chunks, which are joined only against the chunks of the other members.
    """
    with_cliques = lookup_join(
        members, cliques.select("doc_id", "clique"), ["doc_id"], "left"
    )
    clique, load = F.col("clique"), F.col("load")
    clique_loads = with_cliques.groupBy("leader", "clique").agg(
        F.sum(load).alias("load")
    )
    main_clique = F.max(F.when(clique.isNotNull(), F.struct(load, clique)))
    main_load = F.coalesce(main_clique["load"], F.lit(0.0))
    blocks = clique_loads.groupBy("leader").agg(
        main_clique["clique"].alias("main"),
        F.ceil(main_load).alias("main_chunks"),
        F.ceil(F.sum(load) - main_load).alias("other_chunks"),
    )
    split_blocks = stage(blocks.where("main_chunks > 0 or other_chunks > 1"))
    with_counts = lookup_join(with_cliques, split_blocks, ["leader"], "left").fillna(
        {"main_chunks": 0, "other_chunks": 1}
    )

    n_main = F.col("main_chunks")
    n_other = F.col("other_chunks")
    id_hash = F.xxhash64("doc_id")
    in_main = clique == F.col("main")
    chunk = F.when(in_main, n_other + F.pmod(id_hash, n_main)).otherwise(
        F.pmod(id_hash, n_other)
    )
    return with_counts.withColumns(
        {
            "clique": F.coalesce(clique, "doc_id"),
            "chunk": chunk,
            "chunks_to_meet": F.when(in_main, n_other).otherwise(n_other + n_main),
        }
    ).where("chunks_to_meet > 0")


def _with_shingles(texts: DataFrame, classes: Staged, width: int) -> DataFrame:
    """Add ``shingles`` to ``classes``, recomputing them for those classes' texts only."""

    def shingle_batch(batch: pa.Array) -> pa.Array:
        sets = list(shingle_sets(batch, width))
        return pa.StructArray.from_arrays(
            [_compute_digests(sets), _to_list_array(sets)], ["digest", "shingles"]
        )

    return (
        texts.join(broadcast_if_small(classes), "doc_id")
        .withColumn(
            "set",
            map_texts(shingle_batch, "struct<digest binary, shingles array<bigint>>"),
        )
        .where(F.col("set.digest") == F.col("digest"))
        .select(*classes.frame.columns, "set.shingles")
    )


def _tiles(texts: DataFrame, placed: DataFrame, width: int) -> DataFrame:
    """Replicate each member's shingle set to every tile that needs it, in each of its blocks."""
    blocks = F.sort_array(F.collect_list(F.struct("leader", "chunk", "chunks_to_meet")))
    classes = placed.groupBy("doc_id", "digest", "copies", "clique").agg(
        blocks.alias("groups")
    )
    replicated = (
        _with_shingles(texts, stage(classes), width)
        .select("*", F.posexplode("groups").alias("place", "group"))
        .withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("group.chunks_to_meet") - 1))
        )
    )
    return replicated.select(
        "group.leader",
        F.least("group.chunk", "other").alias("low_chunk"),
        F.greatest("group.chunk", "other").alias("high_chunk"),
        "group.chunk",
        "doc_id",
        "copies",
        "clique",
        F.slice("groups.leader", 1, F.col("place")).alias("earlier_leaders"),
        "shingles",
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked class with its component root (``target``) and ``links`` in this tile."""
    ids, distinct_rows = np.unique(tile["doc_id"].to_numpy(), return_index=True)

    def get_column(name: str) -> np.ndarray:
        return tile[name].to_numpy()[distinct_rows]

    chunks = {get_column("low_chunk")[0], get_column("high_chunk")[0]}
    sides = [np.flatnonzero(get_column("chunk") == chunk) for chunk in chunks]
    adjacency = np.zeros((len(ids), len(ids)), bool)
    if all(len(side) for side in sides):
        trees = SignatureTrees(get_column("shingles"), threshold)
        roots = [trees.build(side) for side in sides]
        prior_blocks = token_bitmaps(get_column("earlier_leaders"))
        cliques = get_column("clique")
        for left, right in trees.join(roots[0], roots[-1]):
            # Count each pair once: in its clique, or else in the first block that contains both.
            is_new = (cliques[left] != cliques[right]) & ~(
                prior_blocks[left] & prior_blocks[right]
            ).any(1)
            adjacency[left[is_new], right[is_new]] = adjacency[
                right[is_new], left[is_new]
            ] = True
    edges = {
        "source": ids,
        "target": ids[_find_component_roots(adjacency)],
        "links": adjacency @ get_column("copies"),
    }
    return pa.table(edges).filter(adjacency.any(axis=1))


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, using breadth-first search."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _resolve_class_components(forest: DataFrame) -> DataFrame:
    """Return the ``component_id`` and total ``links`` for each ``class_id`` linked to another."""
    components = connected_components(forest.where("source != target"))
    component_ids = stage(
        components.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    link_counts = forest.groupBy(F.col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    labelled = lookup_join(components, component_ids, ["component"]).join(
        link_counts, "node"
    )
    return labelled.select(F.col("node").alias("class_id"), "component_id", "links")
