"""Near-duplicate detection: a Jaccard similarity self-join on word n-grams using MinHash LSH.

Exact duplicates are first collapsed into one node. Nodes are shuffled by the hash of each signature
band, and a candidate pair is verified on its full n-gram sets in the first band where it collides.

Candidate pairs are never materialized as rows. Large buckets are split into blocks, and each pair
of blocks (a tile) is a bounded unit of work. A tile returns each member's link count and a spanning
forest of the links.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from panelflow.llm import documents, minhash
from panelflow.llm.batches import coalesce_batches
from panelflow.llm.components import connected_components
from panelflow.llm.documents import DOC_KEY_COLUMNS, stored
from panelflow.llm.minhash import TILE_COLUMNS
from panelflow.runtime import repartition_for_compute

_BUCKET_COLUMNS = ["band", "bucket"]
_GRAMS_PER_BLOCK = 400_000
_SIGNATURE_SCHEMA = "grams bigint, buckets array<bigint>"
_MEMBERS_SCHEMA = "band int, bucket bigint, low int, high int, block int, node bigint"
_LINKS_SCHEMA = "node bigint, partner bigint, links bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose word `n`-gram Jaccard similarity is at least `threshold`.

    There are no false positives. A pair at the threshold is found with probability `recall`, and
    more similar pairs with higher probability. Tokenization ignores ASCII case and punctuation, and
    n-grams are compared by 64-bit hash. A text with fewer than `n` words counts as one n-gram. Null
    texts and texts without words are never linked. `block_rows` limits the work per task and does
    not affect the result.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 144
    block_rows: int = 768


def jaccard_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `class_id` and `n_links` for each row.

    `class_id` is the smallest id in the row's connected component. Null ids sort last, so it is
    null only if every id in the cluster is null. `n_links` is the number of other rows linked to
    this one, including duplicate rows and identical texts. Counting links requires comparing all
    pairs of a text's near duplicates, though this is spread across tasks. Other columns are dropped.
    """
    join = _SimilarityJoin(docs, similarity)
    links = join.verify(
        _assign_tiles(join.members(), _assign_block(col("blocks")), col("blocks"))
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = join.with_leaders(connected_components(links.select("node", "partner")))
    return join.rows.join(
        nodes.join(link_counts, "node", "left"), "digest", "left"
    ).select(
        "doc_id",
        coalesce("leader.doc_id", "doc_id").alias("class_id"),
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per `jaccard_classes` cluster, preserving all columns.

    The first row by id and then text hash is kept, with ties broken arbitrarily. Links within a
    cluster are not counted, so the work scales linearly with the size of a near-duplicate group.
    """
    join = _SimilarityJoin(docs, similarity)
    representatives = (
        join.with_leaders(join.roots()).filter("first = leader").select("first.*")
    )
    empty_doc_keys = join.rows.filter("grams = 0").select(*DOC_KEY_COLUMNS).distinct()
    keys_to_keep = representatives.select(*DOC_KEY_COLUMNS).union(empty_doc_keys)
    temp_col = documents.temp_column_name()
    return (
        documents.join_results(docs, keys_to_keep, temp_col, "inner")
        .dropDuplicates([temp_col])
        .drop(temp_col)
    )


class _SimilarityJoin:
    """Intermediate state of the similarity self-join.

    `rows` holds each document's MinHash signature, `nodes` the distinct texts, and `sizes` the size
    of each bucket with more than one node.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self.similarity = similarity
        self.texts = documents.select_keyed_text(docs)
        banding_params = similarity.threshold, similarity.recall, similarity.max_hashes
        hasher = minhash.MinHasher(
            similarity.n, minhash.choose_banding(*banding_params)
        )
        signature = documents.apply_arrow_udf(
            hasher.sign, _SIGNATURE_SCHEMA, col("text")
        )
        digests = self.texts.withColumn("digest", unhex(sha2("text", 256)))
        self.rows = stored(documents.expand_struct(digests, signature).drop("text"))
        self.nodes = stored(_build_nodes(self.rows))
        num_blocks = ceil(F.sum("weight")).cast("int").alias("blocks")
        sizes = (
            self._entries()
            .groupBy(_BUCKET_COLUMNS)
            .agg(count("*").alias("size"), num_blocks)
        )
        self.sizes = stored(sizes.filter("size > 1"))

    def members(self) -> DataFrame:
        """Return one row per node and multi-node bucket, with the bucket's number of `blocks`."""
        collisions = self._entries().join(self.sizes, _BUCKET_COLUMNS)
        return collisions.join(self.nodes.select("node", "buckets"), "node")

    def verify(self, tiles: DataFrame) -> DataFrame:
        """Join texts to the candidates in each tile and compute each `node`'s verified `links`."""
        candidates = _map_tiles(tiles, minhash.with_candidates, _MEMBERS_SCHEMA)
        node_tiles = candidates.groupBy("node").agg(
            collect_list(struct(*TILE_COLUMNS, "block")).alias("tiles")
        )
        nodes = self.nodes.select("node", "copies", "buckets", "first.*")
        joined = documents.join_results(
            self.texts, stored(node_tiles.join(nodes, "node")), "own", "inner"
        )
        deduplicated = joined.select("own.*", "text").dropDuplicates(["node"])
        members = deduplicated.select(
            inline("tiles"), "node", "copies", "buckets", "text"
        )
        verifier = minhash.JaccardVerifier(self.similarity.n, self.similarity.threshold)
        return stored(_map_tiles(members, verifier.links, _LINKS_SCHEMA))

    def roots(self) -> DataFrame:
        """Compute the `connected_components` of the link graph, skipping already connected pairs.

        The first pass only compares nodes within a block. Blocks are assigned differently in each
        band, which connects a group of near duplicates. The second pass then only has to compare
        the remaining nodes of a large bucket against the whole bucket.
        """
        # Substitute signatures that never collide, so the second band also checks pairs from the first.
        is_retry_band = (col("blocks") > 1) & (col("band") == 1)
        buckets = when(is_retry_band, array_repeat("node", size("buckets")))
        members = self.members().withColumn(
            "buckets", buckets.otherwise(col("buckets"))
        )
        intra_block_links = self.verify(
            _assign_tiles(members, _assign_block(col("blocks")))
        )
        roots = connected_components(intra_block_links.select("node", "partner"))
        if self.sizes.filter("blocks > 1").isEmpty():
            return roots
        cross_block_links = self.verify(
            _unresolved_tiles(_join_roots(self.members().filter("blocks > 1"), roots))
        )
        return connected_components(
            roots.union(cross_block_links.select("node", "partner"))
        )

    def with_leaders(self, roots: DataFrame) -> DataFrame:
        """Return the nodes with a `leader` column holding the first document of their cluster."""
        nodes_with_roots = _join_roots(
            self.nodes.select("node", "digest", "copies", "first"), roots
        )
        leaders = stored(
            nodes_with_roots.groupBy("root").agg(F.min("first").alias("leader"))
        )
        return nodes_with_roots.join(leaders, "root")

    def _entries(self) -> DataFrame:
        """Explode nodes to one row per bucket. `weight` is the fraction of a block the node fills."""
        length_weight = least(col("grams") / _GRAMS_PER_BLOCK, lit(1))
        weight = greatest(lit(1 / self.similarity.block_rows), length_weight).alias(
            "weight"
        )
        return self.nodes.select(
            "node", weight, posexplode("buckets").alias(*_BUCKET_COLUMNS)
        )


def _build_nodes(rows: DataFrame) -> DataFrame:
    """Build one node per distinct text, excluding texts without words.

    Each has a signature, a `copies` count, its `first` document and a `node` id.
    """
    first_doc = F.min(
        struct(col("doc_id").isNull().alias("has_no_id"), *DOC_KEY_COLUMNS)
    )
    grouped = rows.filter("grams > 0").groupBy("digest", "grams", "buckets")
    grouped = grouped.agg(count("*").alias("copies"), first_doc.alias("first"))
    # Sort so that ids are deterministic across task retries.
    return grouped.sortWithinPartitions("digest").withColumn(
        "node", monotonically_increasing_id()
    )


def _join_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node", "band"), num_blocks)


def _assign_tiles(
    members: DataFrame, block: Column, num_paired_blocks: Column | None = None
) -> DataFrame:
    """Assign members to tiles by pairing their block with each of the first `num_paired_blocks`.

    By default, each block is paired only with itself.
    """
    other_block = (
        block
        if num_paired_blocks is None
        else explode(sequence(lit(0), num_paired_blocks - 1))
    )
    paired = members.select(
        *_BUCKET_COLUMNS,
        "node",
        "buckets",
        block.alias("own"),
        other_block.alias("other"),
    )
    tile_exprs = "int(least(own, other)) AS low", "int(greatest(own, other)) AS high"
    return paired.selectExpr(
        *_BUCKET_COLUMNS, *tile_exprs, "int(own) AS block", "node", "buckets"
    )


def _unresolved_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in each bucket, except pairs within its largest cluster."""
    clusters = members.groupBy(*_BUCKET_COLUMNS, "root").agg(
        F.sum("weight").alias("weight")
    )
    bucket_stats = clusters.groupBy(_BUCKET_COLUMNS).agg(
        count("*").alias("classes"),
        F.max(struct("weight", "root"))["root"].alias("largest"),
        ceil(F.max("weight")).alias("settled"),
        ceil(F.sum("weight") - F.max("weight")).alias("loose"),
    )
    in_largest = col("root") == col("largest")
    resolved_blocks = col("settled")
    unresolved_blocks = col("loose")
    block = when(
        in_largest, unresolved_blocks + _assign_block(resolved_blocks)
    ).otherwise(_assign_block(unresolved_blocks))
    num_paired_blocks = when(in_largest, unresolved_blocks).otherwise(
        unresolved_blocks + resolved_blocks
    )
    return _assign_tiles(
        members.join(stored(bucket_stats.filter("classes > 1")), _BUCKET_COLUMNS),
        block,
        num_paired_blocks,
    )


def _map_tiles(
    members: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], returns: str
) -> DataFrame:
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return coalesce_batches(map(func, minhash.rebatch_by_tile(batches)), 2**16)

    partitioned = repartition_for_compute(members, TILE_COLUMNS)
    return partitioned.sortWithinPartitions(*TILE_COLUMNS, "block", "node").mapInArrow(
        process_partition, returns
    )
