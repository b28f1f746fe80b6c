"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Each distinct text is a *node*, and edges connect similar nodes. Nodes are grouped into *tiles*: the nodes in a
band of set sizes that share a signature with one pivot. This grouping misses no edges. Within a tile, popcounts
of hashed bitmaps give an upper bound on each overlap, and only the remaining candidate pairs have their sorted
shingles intersected. Large tiles are split into blocks so that a task never holds more than two blocks.

Letters A-Z are lowercased and words are split on ASCII whitespace. A text shorter than the shingle size is
treated as a single shingle. Texts that are NULL or contain no words never match.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    batch_slices,
    binary_array,
    byte_view,
    differs_from_previous,
    list_array,
    rebatch_by_key,
)
from skyledger.llm.frames import (
    MAX_ID,
    WORD_PATTERN,
    nest_row,
    let,
    nulls_last_id,
    checkpoint_and_cleanup,
    text_or_empty,
    unnest_row,
)
from skyledger.llm.shingles import BANDS, Similarity
from skyledger.operators.components import label_components
from skyledger.operators.joins import lookup_join

NEAR_DUPLICATES = Similarity(shingle_words=5, percent=80)
BLOCK_SHINGLES = 1 << 18

_TILE_KEY = ["band", "pivot"]
# Fixed overhead, in shingles, added to each set's weight to also limit the number of small sets per block.
_SET_OVERHEAD = 256


def group_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the document's connected component.

    All rows are returned, including duplicates. Documents are matched by text only, never by id. NULL ids are
    ignored when labelling, so ``component_id`` is NULL if all ids in the component are NULL.
    """
    joined = lookup_join(
        nest_row(docs, nulls_last_id(), _text_key()),
        _find_components(docs, similarity, block_shingles),
        ["text_key"],
    )
    min_id = F.when(F.col("size") > 0, F.col("first.id")).otherwise(F.col("id"))
    return unnest_row(
        joined, F.col("size").alias("n_shingles"), _doc_id(min_id).alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep only the row with the smallest id in each connected component, breaking ties by content hash.

    Documents without words are deduplicated only on identical id and text.
    """
    keys = ["id", "text_key"]
    components = _find_components(docs, similarity, block_shingles)
    representatives = components.filter("text_key = first.text_key").select(
        "first.*", F.lit(True).alias("is_first")
    )
    min_hash_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    df = (
        nest_row(docs, nulls_last_id(), _text_key())
        .groupBy(*keys)
        .agg(min_hash_row)
        .join(representatives, keys, "left")
    )
    return unnest_row(
        df.filter(F.col("is_first") | ~text_or_empty("row.text").rlike(WORD_PATTERN))
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATES,
    block_shingles: int = BLOCK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from each document to its text's representative.

    Each text is represented by its smallest id. The pairs have ``doc_id`` and ``other_id``; the mapping has
    ``doc_id`` and ``representative_id``. A cluster of n near-duplicates produces about n^2/2 pairs, so prefer
    ``group_near_duplicates`` unless you need the individual pairs.
    """
    nodes = _build_nodes(docs, similarity)
    members = _tile_members(nodes, similarity)
    cells = _block_pair_cells(
        members.withColumn("component", F.col("node")), block_shingles
    )
    edges = _find_edges(
        cells,
        _build_shingle_sets(docs, nodes, members, similarity),
        similarity,
        spanning=False,
    )
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges,
            nodes.select(
                F.col("node").alias(endpoint), F.col("id").alias(f"{endpoint}_id")
            ),
            [endpoint],
        )
    id_cols = ("source_id", "target_id")
    pairs = edges.select(
        _doc_id(F.least(*id_cols)).alias("doc_id"),
        _doc_id(F.greatest(*id_cols)).alias("other_id"),
    )
    membership = lookup_join(docs.select("doc_id", _text_key()), nodes, ["text_key"])
    return pairs, membership.select(
        "doc_id", _doc_id(F.col("id")).alias("representative_id")
    )


def _find_components(
    docs: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return each distinct text's ``text_key``, ``size`` and ``first``, its component's smallest ``(id, text_key)``.

    The first pass searches within each block, which is enough to connect a dense cluster of near-duplicates. The
    second searches block pairs only for nodes still in different components, avoiding quadratic work on the cluster.
    """
    nodes = _build_nodes(docs, similarity)
    members = _tile_members(nodes, similarity)
    shingle_sets = _build_shingle_sets(docs, nodes, members, similarity)
    edges = _find_edges(
        _single_block_cells(members, block_shingles),
        shingle_sets,
        similarity,
        spanning=True,
    )
    labelled = checkpoint_and_cleanup(
        label_components(nodes.drop("signatures"), "node", edges)
    )

    multi_block_df = members.filter(F.col("tile_weight") > block_shingles)
    if not multi_block_df.isEmpty():
        multi_block_df = checkpoint_and_cleanup(
            lookup_join(multi_block_df, labelled.select("node", "component"), ["node"])
        )
        cross_edges = _find_edges(
            _block_pair_cells(multi_block_df, block_shingles),
            shingle_sets,
            similarity,
            spanning=True,
        )
        labelled = checkpoint_and_cleanup(
            label_components(
                labelled.withColumnRenamed("component", "part"), "part", cross_edges
            )
        )

    representatives = labelled.groupBy("component").agg(
        F.min(F.struct("id", "text_key")).alias("first")
    )
    return lookup_join(labelled, representatives, ["component"]).select(
        "text_key", "size", "first"
    )


def _text_key() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("text_key")


def _doc_id(sortable_id: Column) -> Column:
    return F.nullif(sortable_id, F.lit(MAX_ID))


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        nulls_last_id(), _text_key(), F.col("text").cast("binary").alias("content")
    )


def _build_nodes(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per distinct text, with a node id, its smallest document id, shingle count and signatures."""
    schema = "id long, text_key binary, size long, signatures array<long>"
    signatures = _keyed_texts(docs).mapInArrow(
        partial(_signature_batches, similarity), schema
    )
    texts = signatures.groupBy("text_key", "size").agg(
        F.min("id").alias("id"), F.first("signatures").alias("signatures")
    )
    return checkpoint_and_cleanup(
        texts.withColumn("node", F.monotonically_increasing_id())
    )


def _tile_members(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the members of each tile with multiple nodes. A signature's pivot is the smallest node id that has it."""
    signatures = nodes.select("node", F.explode("signatures").alias("signature"))
    signature_stats = signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("node").alias("pivot")
    )
    pivots_rarest_first = F.sort_array(
        F.collect_list(F.struct("holders", "signature", "pivot"))
    )["pivot"]
    n_spare = F.lit(similarity.spare_signatures(np.arange(BANDS)).tolist())[
        F.col("band")
    ]
    prefix_pivots = let(
        F.size("pivots") - n_spare, lambda n: F.filter("pivots", lambda _, i: i < n)
    )
    members = checkpoint_and_cleanup(
        lookup_join(signatures, signature_stats.filter("holders > 1"), ["signature"])
        .groupBy("node", F.pmod("signature", F.lit(BANDS)).cast("int").alias("band"))
        .agg(pivots_rarest_first.alias("pivots"))
        .select(
            "node", "band", F.explode(F.array_distinct(prefix_pivots)).alias("pivot")
        )
        .join(
            nodes.select("node", (F.col("size") + _SET_OVERHEAD).alias("weight")),
            "node",
        )
    )
    tiles = members.groupBy(*_TILE_KEY).agg(
        F.count("*").alias("n_members"),
        F.sum("weight").alias("tile_weight"),
        F.min("node").alias("hub"),
    )
    return checkpoint_and_cleanup(
        lookup_join(members, tiles.filter("n_members > 1"), _TILE_KEY)
    )


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute sorted shingle sets only for nodes that belong to a tile."""
    candidate_nodes = nodes.select("node", "id", "text_key").join(
        members.select("node").distinct(), "node"
    )
    texts = (
        _keyed_texts(docs)
        .dropDuplicates(["id", "text_key"])
        .join(candidate_nodes, ["id", "text_key"])
    )
    schema = "node long, size long, shingles binary"
    return checkpoint_and_cleanup(
        texts.select("node", "content").mapInArrow(
            partial(_shingle_batches, similarity), schema
        )
    )


def _block_count(weight: Column, block_shingles: int) -> Column:
    return F.ceil(weight / block_shingles)


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "pivot"), n_blocks)


def _single_block_cells(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build one comparison cell per block. Each tile's hub node is replicated to all its blocks to connect them."""
    n_blocks = _block_count(F.col("tile_weight"), block_shingles)
    blocks = F.when(F.expr("node = hub"), F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        F.array(_assign_block(n_blocks))
    )
    return members.withColumn("block", F.explode(blocks)).select(
        F.xxhash64(*_TILE_KEY, "block").alias("cell"),
        "node",
        F.col("node").alias("side"),
        F.col("node").alias("component"),
    )


def _block_pair_cells(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build one comparison cell per pair of blocks.

    Each tile's main (highest-weight) component gets dedicated blocks, which are never compared with each other.
    """
    components = members.groupBy(*_TILE_KEY, "component").agg(
        F.sum("weight").alias("weight")
    )
    main_components = components.groupBy(*_TILE_KEY).agg(
        F.max(F.struct("weight", "component")).alias("main")
    )
    n_other = _block_count(F.expr("tile_weight - main.weight"), block_shingles)
    n_main = _block_count(F.col("main.weight"), block_shingles)
    in_main = F.expr("component = main.component")
    return (
        lookup_join(members, main_components, _TILE_KEY)
        .filter("main.weight < tile_weight")
        .withColumn(
            "block",
            F.when(in_main, n_other + _assign_block(n_main)).otherwise(
                _assign_block(n_other)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(in_main, n_other).otherwise(n_other + n_main) - 1
                )
            ),
        )
        .select(
            F.xxhash64(
                *_TILE_KEY, F.least("block", "other"), F.greatest("block", "other")
            ).alias("cell"),
            "node",
            F.expr("if(block = other, node, block) AS side"),
            "component",
        )
    )


def _find_edges(
    cells: DataFrame, shingle_sets: DataFrame, similarity: Similarity, spanning: bool
) -> DataFrame:
    """Return the distinct pairs of ``component`` values connected by an edge in any cell."""
    partitioned = (
        lookup_join(cells, shingle_sets, ["node"])
        .repartition("cell")
        .sortWithinPartitions("cell", "size", "node")
    )
    edges = partitioned.mapInArrow(
        partial(_edge_batches, similarity, spanning), "source long, target long"
    )
    return checkpoint_and_cleanup(edges.distinct())


def _signature_batches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batch_slices(batches, "content"):
        shingles, offsets = similarity.sets_of(batch["content"])
        signature_cols = {
            "size": np.diff(offsets),
            "signatures": list_array(*similarity.signatures_of(shingles, offsets)),
        }
        yield pa.record_batch(
            {"id": batch["id"], "text_key": batch["text_key"]} | signature_cols
        )


def _shingle_batches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batch_slices(batches, "content"):
        shingles, offsets = similarity.sets_of(batch["content"])
        packed = binary_array(shingles, offsets * shingles.itemsize)
        yield pa.record_batch(
            {"node": batch["node"], "size": np.diff(offsets), "shingles": packed}
        )


def _edge_batches(
    similarity: Similarity, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batch_slices(batches, "shingles"), "cell"):
        data, offsets = byte_view(batch["shingles"])
        shingles = data.view(np.uint64)
        offsets = offsets // 8
        cells, sides, components = (
            batch[name].to_numpy() for name in ("cell", "side", "component")
        )
        sources, targets = [], []
        for start, stop in pairwise(
            [*np.flatnonzero(differs_from_previous(cells)), len(cells)]
        ):
            bounds = offsets[start : stop + 1]
            cell_components = components[start:stop]
            cell_args = (
                shingles[bounds[0] : bounds[-1]],
                bounds - bounds[0],
                sides[start:stop],
                cell_components,
            )
            for source_idx, target_indices in similarity.linked_pairs(
                *cell_args, spanning
            ):
                sources += [cell_components[source_idx]] * len(target_indices)
                targets += cell_components[target_indices].tolist()
        yield pa.record_batch(
            {
                "source": np.array(sources, np.int64),
                "target": np.array(targets, np.int64),
            }
        )
