"""Near-duplicate clustering using an inverted index join on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one node, indexed under each (coordinate, value) pair.
2. Prefix filter: each node keeps just enough of its rarest postings that any pair with sufficient collisions must
   share one. Nodes whose prefix postings are all unique have no near duplicates, which prunes most nodes.
3. Each posting list is assigned to its most central node, the hub. A hub's lists form one neighbourhood, so a
   document is shuffled to a few tasks instead of one task per posting.
4. Tasks merge the lists, skip already linked nodes, count collisions and verify matches on the full shingle sets.
5. A neighbourhood too large for one task is split into blocks, with the hub replicated to each. This links a
   large cluster of near duplicates in linear time.
6. Nodes that remain unlinked are compared against every block, but only if they share enough shingles with other
   components to reach the threshold. Pages that share only boilerplate are pruned without being paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markroute.llm.components import connected_components
from markroute.llm.documents import select_rows_by_key, select_keyed_texts, settle
from markroute.llm.minhash import (
    EDGE_SCHEMA,
    SKETCH_SCHEMA,
    SimilarityConfig,
    TileLinker,
    explode_shingles,
    compute_sketches,
)
from markroute.operators.joins import join_salted, join_many_to_one
from markroute.session import get_shuffle_partitions

BLOCK_SHINGLES = 250_000
_DEFAULT_SIMILARITY = SimilarityConfig()
_HUB_COPIES_AT_ONCE = 1024


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = _DEFAULT_SIMILARITY,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ID in the connected component of near duplicates, and that document is marked
    ``kept``. Words are compared after ASCII lowercasing. ``block_shingles`` affects task size only, not the results.

    Texts that are null or contain no words match nothing. Long texts are not truncated. Repeated rows get identical
    results. ``component_id`` is null only if every ID in the component is null. Other columns are ignored.
    """
    assignments = _assign_components(
        select_keyed_texts(docs), similarity, block_shingles
    )
    return assignments.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = _DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep exactly one full row per :func:`near_duplicates` component, even when IDs tie or rows repeat."""
    canonical_rows = _assign_components(
        select_keyed_texts(docs), similarity, BLOCK_SHINGLES
    ).filter("kept")
    group_key = F.coalesce(
        F.col("component").cast("string"), F.concat(F.lit("alone "), "row_key")
    )
    return select_rows_by_key(
        docs, canonical_rows.groupBy(group_key).agg(F.min("row_key").alias("row_key"))
    )


def _assign_components(
    texts: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    sketches = settle(
        texts.mapInArrow(
            lambda batches: compute_sketches(batches, similarity), SKETCH_SCHEMA
        ),
        "sketches",
    )
    nodes = _deduplicate_shingle_sets(sketches)
    members = _build_neighbourhoods(nodes, texts, similarity)
    roots = _link_near_duplicates(members, TileLinker(similarity), block_shingles)

    labelled_nodes = settle(
        _with_component(nodes.select("node", "set_digest", "doc_id"), roots),
        "components",
    )
    min_doc_ids = labelled_nodes.groupBy("component").agg(
        F.min("doc_id").alias("first_id")
    )
    component_lookup = join_salted(labelled_nodes, min_doc_ids, ["component"]).select(
        "set_digest", "component", "first_id"
    )
    component_id = F.coalesce("first_id", "doc_id")
    return join_salted(
        sketches.drop("signature"), component_lookup, ["set_digest"]
    ).withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("doc_id"))}
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Assign a node ID to each distinct non-empty shingle set, keeping its smallest ``doc_id`` and any one ``row_key``."""
    first_aggs = (
        F.first(name).alias(name) for name in ("row_key", "n_shingles", "signature")
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("doc_id"), *first_aggs)
    )
    return settle(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()),
        "shingle-sets",
    )


def _compute_prefixes(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each node's ``prefix`` (excluding unique postings) and ``centrality`` (total frequency of shared postings)."""
    postings = nodes.select("node", F.explode("signature").alias("posting"))
    shared_postings = settle(
        postings.groupBy("posting").count().filter("count > 1"), "shared-postings"
    )
    sorted_postings = (
        join_salted(postings, shared_postings, ["posting"], "inner")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "posting")))["posting"].alias(
                "shared"
            ),
            F.sum("count").alias("centrality"),
        )
    )
    n_unique = similarity.coordinates - F.size("shared")
    prefix = F.slice("shared", 1, similarity.prefix_length - n_unique)
    candidates = sorted_postings.filter(n_unique < similarity.prefix_length)
    return settle(
        candidates.select("node", "centrality", prefix.alias("prefix")), "prefixes"
    )


def _build_neighbourhoods(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per (``hub``, ``node``) with the node's text. Nodes with overlapping prefixes always share a hub."""
    prefixes = _compute_prefixes(nodes, similarity)
    postings = prefixes.select(
        "node", "centrality", F.explode("prefix").alias("posting")
    )
    posting_hubs = postings.groupBy("posting").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("hub"),
        F.count("*").alias("length"),
    )
    with_hubs = join_salted(
        postings, posting_hubs.filter("length > 1"), ["posting"], "inner"
    )
    node_hubs = with_hubs.groupBy("node").agg(F.collect_set("hub").alias("hubs"))
    candidates = node_hubs.join(prefixes, "node").join(
        nodes.select("node", "row_key", "n_shingles"), "node"
    )
    with_texts = join_salted(
        texts.select("row_key", "text"), candidates, ["row_key"], "inner"
    ).dropDuplicates(["row_key"])
    members = with_texts.select(
        F.explode("hubs").alias("hub"),
        "node",
        "n_shingles",
        "centrality",
        "prefix",
        "text",
    )
    return settle(
        members.withColumn("weight", F.col("n_shingles") + similarity.coordinates),
        "neighbourhoods",
    )


def _link_near_duplicates(
    members: DataFrame, linker: TileLinker, block_shingles: int
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a node with a smaller ID."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        # Repartition explicitly, or Spark would reuse the partitioning by hub and send a whole neighbourhood to one task.
        grouped_tiles = tiles.repartition("hub", "tile").groupBy("hub", "tile")
        return grouped_tiles.applyInArrow(lambda tile: linker.links(tile), EDGE_SCHEMA)

    # Shrink hub blocks to as little as 1/8 of block_shingles, so that none is much larger than an average partition.
    avg_partition_weight = (
        members.agg(F.sum("weight")).first()[0] or 0
    ) // get_shuffle_partitions(members.sparkSession)
    capacity = min(block_shingles, max(avg_partition_weight, block_shingles // 8))
    n_blocks = F.ceil(F.sum("weight") / _block_capacity(F.max("weight"), capacity))
    block_counts = settle(
        members.groupBy("hub").agg(n_blocks.alias("n_blocks")), "neighbourhood-sizes"
    )
    roots = connected_components(
        find_edges(_build_hub_tiles(join_many_to_one(members, block_counts, ["hub"])))
    )
    multi_block_hubs = block_counts.filter("n_blocks > 1").select("hub")
    if multi_block_hubs.isEmpty():
        return roots
    labelled_members = _with_component(
        join_many_to_one(members, multi_block_hubs, ["hub"], "left_semi"), roots
    )
    candidates = filter_link_candidates(
        settle(labelled_members, "large-neighbourhoods"), linker.similarity
    )
    if candidates.isEmpty():
        return roots
    new_edges = settle(
        find_edges(_build_cross_component_tiles(candidates, block_shingles)), "links"
    )
    return (
        roots if new_edges.isEmpty() else connected_components(roots.union(new_edges))
    )


def filter_link_candidates(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the neighbourhood members that could still match a node in another ``component``, with no false negatives.

    A pair's intersection is at most either node's overlap with all other components combined, and the other set is
    at least as large as the smallest in the neighbourhood. This gives an upper bound on the Jaccard similarity.
    """
    spans_components = (F.min("component") < F.max("component")).alias("is_mixed")
    hub_stats = members.groupBy("hub").agg(
        spans_components, F.min("n_shingles").alias("smallest")
    )
    multi_component_members = join_many_to_one(
        members,
        settle(hub_stats.filter("is_mixed").drop("is_mixed"), "hubs"),
        ["hub"],
        "inner",
    )

    shingles = explode_shingles(
        multi_component_members.select("hub", "node", "component", "text"), similarity
    )
    cross_component_shingles = (
        shingles.groupBy("hub", "shingle")
        .agg(spans_components)
        .filter("is_mixed")
        .drop("is_mixed")
    )
    shared_shingles = join_many_to_one(
        shingles,
        settle(cross_component_shingles, "shared-shingles"),
        ["hub", "shingle"],
        "left_semi",
    )
    overlaps = shared_shingles.groupBy("hub", "node").agg(F.count("*").alias("overlap"))

    min_union_size = (
        F.col("n_shingles") + F.greatest("smallest", "overlap") - F.col("overlap")
    )
    candidates = multi_component_members.join(overlaps, ["hub", "node"]).filter(
        similarity.is_reached(F.col("overlap"), min_union_size)
    )
    return settle(candidates.select(members.columns), "undecided")


def _block_capacity(max_weight: Column, block_shingles: int) -> Column:
    """Size blocks to hold at least twice the largest text, so an oversized text is not replicated to empty blocks."""
    return F.greatest(2 * max_weight, F.lit(block_shingles))


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        df.join(roots, "node", "left")
        .withColumn("component", F.coalesce("root", "node"))
        .drop("root")
    )


def _build_hub_tiles(members: DataFrame) -> DataFrame:
    """Assign each node to one block of its neighbourhood and replicate the hub to every block.

    A skewed neighbourhood may have millions of blocks, so replicating its hub is distributed across several tasks.
    """
    first_tile = F.col("first_tile")
    last_tile = F.col("n_blocks") - 1
    hub_replicas = (
        members.filter("node = hub")
        .withColumn(
            "first_tile",
            F.explode(F.sequence(F.lit(0), last_tile, F.lit(_HUB_COPIES_AT_ONCE))),
        )
        .repartition(get_shuffle_partitions(members.sparkSession), "hub", first_tile)
        .withColumn(
            "tile",
            F.explode(
                F.sequence(
                    first_tile, F.least(first_tile + _HUB_COPIES_AT_ONCE - 1, last_tile)
                )
            ),
        )
    )
    non_hubs = members.filter("node != hub").withColumn(
        "tile", F.pmod(F.xxhash64("node"), "n_blocks")
    )
    tiles = non_hubs.union(hub_replicas.select(non_hubs.columns))
    return tiles.withColumns(
        {"component": F.col("node"), "probes": F.lit(True), "probed": F.lit(True)}
    )


def _build_cross_component_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that compare nodes outside the main (highest-weight) component with their whole neighbourhood.

    Those nodes occupy the first ``n_stray`` blocks. Each tile pairs one such block with itself or a later block.
    """
    component_weights = members.groupBy("hub", "component").agg(
        F.sum("weight").alias("weight"), F.max("weight").alias("most")
    )
    capacity = _block_capacity(F.max("most"), block_shingles)
    layouts = component_weights.groupBy("hub").agg(
        F.max(F.struct("weight", "component"))["component"].alias("main"),
        F.ceil(F.max("weight") / capacity).alias("n_main"),
        F.ceil((F.sum("weight") - F.max("weight")) / capacity).alias("n_stray"),
    )
    node_hash = F.xxhash64("node")
    n_non_main = F.col("n_stray")
    n_main = F.col("n_main")
    block = F.col("block")
    is_non_main = F.col("component") != F.col("main")
    return (
        join_salted(
            members, settle(layouts.filter(n_non_main > 0), "layouts"), ["hub"], "inner"
        )
        .withColumn(
            "block",
            F.when(is_non_main, F.pmod(node_hash, n_non_main)).otherwise(
                n_non_main + F.pmod(node_hash, n_main)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0), n_non_main - 1 + F.when(is_non_main, n_main).otherwise(0)
                )
            ),
        )
        .withColumns(
            {
                "tile": F.least(block, "other") * (n_non_main + n_main)
                + F.greatest(block, "other"),
                "probes": block <= F.col("other"),
                "probed": block >= F.col("other"),
            }
        )
    )
