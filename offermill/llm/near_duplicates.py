"""Near-duplicate detection with HyperMinHash sketches, verified on full shingle sets.

1. Sketch every text. Texts with identical shingles collapse into one *set*, a node in the graph.
2. Assign sets to the same LSH *bucket* if their compressed registers match on a whole band.
3. Partition sets that share buckets into *cells* of bounded size. A task compares the sets in a
   cell by band, then by the collision-corrected estimate, then exactly. It emits only edges that
   merge two groups, so a thousand near duplicates yield a thousand edges, not half a million.
4. If a bucket still spans several groups, compare its cells pairwise. Skip cells that already
   belong to the same group, and sets with too many unique shingles to match anything in the
   bucket. Buckets are never truncated or collected into a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from offermill.functions.values import null_to_zero
from offermill.llm import hyperminhash
from offermill.llm.components import connected_components
from offermill.llm.tables import (
    ROW_KEY_TYPE,
    Batches,
    select_keyed_texts,
    lookup,
    map_batches,
    row_key,
    stored,
    stored_with_total,
    unique_column_name,
    drop_by_keys,
)
from offermill.llm.words import (
    RaggedArray,
    hash_words,
    lengths_to_offsets,
    shingles,
    slice_batch,
    slice_text_batches,
)

# Minimum weight of a text in bytes, which bounds the number of sets per cell.
_MIN_WEIGHT = 8 << 10
# Prune a pair only if its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: texts match if their shingle Jaccard similarity is at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts
    as a single shingle. Shingles are stored as 64-bit hashes. ``cell_bytes`` sets how much text a
    task compares at a time and does not affect the results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    cell_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and a denominator, for comparisons without rounding."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted distinct shingles of each text."""
        sorted_rows = map(
            np.sort, shingles(hash_words(texts), self.shingle_words).rows()
        )
        rows = [
            np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]])
            for row in sorted_rows
        ]
        return RaggedArray(
            np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
        )

    def bands(self, registers: np.ndarray) -> np.ndarray:
        """Return the LSH bucket keys of each sketch."""
        return hyperminhash.compute_band_keys(
            registers, hyperminhash.choose_band_width(self.threshold)
        )


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    ``kept`` marks the rows with that id. A text without words never matches another text.
    """
    return _assign_groups(documents, config).select(
        "key.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        col("key.doc_id").eqNullSafe(col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group, with the smallest id, even if that row has exact duplicates.

    Texts without words are not considered duplicates, so all of them are kept.
    """
    non_empty = _assign_groups(documents, config).where(col("n_shingles") > 0)
    key_counts = non_empty.groupBy("key", "keeper").count()
    is_canonical = col("key") == col("keeper")
    duplicate_keys, repeated_count = stored_with_total(
        key_counts.where(~is_canonical | (col("count") > 1)), "copies", is_canonical
    )
    unique_rows = drop_by_keys(documents, duplicate_keys)
    if not repeated_count:
        return unique_rows
    key_col = unique_column_name(documents, "repeated")
    repeated_keys = lookup(
        duplicate_keys.where(is_canonical).select(col("key").alias(key_col))
    )
    deduplicated = (
        documents.join(repeated_keys, row_key() == col(key_col))
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return unique_rows.union(deduplicated)


def _assign_groups(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, and its group's canonical key as ``keeper``."""
    texts = select_keyed_texts(documents)
    sketches = stored(
        texts.transform(
            map_batches,
            partial(_sketch_texts, config),
            f"key {ROW_KEY_TYPE}, n_shingles long, fingerprint binary, registers binary",
        ),
        "sketches",
    )
    min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    sets = stored(
        sketches.where(col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles")
        .agg(min_key.alias("key"), first("registers").alias("registers"))
        .withColumn("node", monotonically_increasing_id()),
        "sets",
    )
    members = _find_shared_buckets(sets, config)
    candidate_keys = lookup(
        sets.join(_find_anchors(members), "node").drop("fingerprint", "registers")
    )
    candidates = stored(
        texts.join(candidate_keys, "key")
        .groupBy("node", "anchor", "n_shingles")
        .agg(first("text").alias("text"))
        .withColumn("weight", greatest(octet_length("text"), lit(_MIN_WEIGHT))),
        "candidates",
    )
    groups = connected_components(_find_links_within_cells(candidates, config))
    pending = _find_pending_members(candidates, members, groups, config)
    if pending is not None:
        cross_cell_edges = _links_across_cells(candidates, pending, config)
        groups = connected_components(groups.union(cross_cell_edges))

    labelled = _with_group(sets.select("node", "fingerprint", "key"), groups)
    canonical_keys = lookup(labelled.groupBy("group").agg(min_key.alias("keeper")))
    assignments = lookup(
        labelled.join(canonical_keys, "group").select("fingerprint", "keeper")
    )
    return sketches.join(assignments, "fingerprint", "left").select(
        "key", "n_shingles", coalesce("keeper", "key").alias("keeper")
    )


def _find_shared_buckets(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``node`` and ``leader`` (smallest node) for buckets with multiple sets."""

    def explode_bands(batches: Batches) -> Batches:
        for batch in batches:
            registers = np.frombuffer(
                b"".join(batch["registers"].to_pylist()), np.uint16
            )
            keys = config.bands(registers.reshape(-1, hyperminhash.BUCKETS))
            nodes = np.repeat(batch["node"].to_numpy(), keys.shape[1])
            yield pa.record_batch({"bucket": keys.ravel(), "node": nodes})

    bands = map_batches(
        sets.select("node", "registers"), explode_bands, "bucket long, node long"
    )
    shared_buckets = (
        bands.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("sets"))
        .where(col("sets") > 1)
    )
    return stored(bands.join(lookup(shared_buckets.drop("sets")), "bucket"), "buckets")


def _find_anchors(members: DataFrame) -> DataFrame:
    """Follow each node's smallest neighbour for two hops, so most neighbours share an anchor."""
    min_leaders = lookup(members.groupBy("node").agg(F.min("leader").alias("leader")))
    return min_leaders.join(min_leaders.toDF("leader", "anchor"), "leader").select(
        "node", "anchor"
    )


def _with_group(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    joined = nodes.join(groups, "node", "left")
    return joined.withColumn("group", coalesce("peer", "node")).drop("peer")


def _assign_cell(
    label_col: str, total_weight_col: str, config: SimilarityConfig, salt: int = 0
) -> Column:
    """Hash-partition the sets with the same label into as many cells as their weight requires."""
    num_cells = ceil(col(total_weight_col) / config.cell_bytes)
    cell_index = pmod(xxhash64("node", lit(salt)), num_cells)
    return xxhash64(lit(label_col), label_col, cell_index, when(num_cells > 1, salt))


def _find_links_within_cells(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare sets within each cell. Partitioning with two salts connects large neighbourhoods."""
    anchor_weights = lookup(
        candidates.groupBy("anchor").agg(F.sum("weight").alias("total"))
    )
    cells = array(*(_assign_cell("anchor", "total", config, salt) for salt in (0, 1)))
    tiles = (
        candidates.join(anchor_weights, "anchor")
        .withColumn("cell", explode(array_distinct(cells)))
        .withColumns({"tile": array("cell"), "group": col("node")})
    )
    return _compare_tiles(tiles, config)


def _find_pending_members(
    candidates: DataFrame,
    members: DataFrame,
    groups: DataFrame,
    config: SimilarityConfig,
) -> DataFrame | None:
    """Return the members that could still match another group in their bucket, or None if none can.

    Texts that only share a passage collide in the same buckets. A shingle unique to one of these
    sets cannot be in any intersection, so each set gets a ``slack``: the margin by which its
    remaining shingles exceed its half of the required overlap. A pair can match only if its two
    slacks sum to at least 0.
    """
    labelled = members.join(_with_group(candidates.drop("text"), groups), "node")
    bucket_flags = labelled.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("mixed")
    )
    mixed_members, count = stored_with_total(
        labelled.join(lookup(bucket_flags.where("mixed")), "bucket"), "mixed", lit(1)
    )
    if not count:
        return None
    texts = candidates.join(mixed_members.select("node").distinct(), "node").select(
        "node", "text"
    )
    unique_shingle_counts = (
        map_batches(
            texts, partial(_explode_shingles, config), "node long, shingle long"
        )
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("sets"))
        .where(col("sets") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    (numerator, denominator), size = config.ratio, col("n_shingles")
    shared_count = size - null_to_zero("private")
    eligible = (
        mixed_members.join(lookup(unique_shingle_counts), "node", "left")
        .where(shared_count * denominator >= size * numerator)
        .withColumn(
            "slack", shared_count * (denominator + numerator) - 2 * numerator * size
        )
    )
    max_slack = lookup(
        eligible.groupBy("bucket").agg(F.max(struct("slack", "group")).alias("best"))
    )
    slack = col("slack")
    is_other_group = col("group") != col("best.group")
    feasible = eligible.join(max_slack, "bucket").where(slack + col("best.slack") >= 0)
    max_other_slack = lookup(
        feasible.where(is_other_group)
        .groupBy("bucket")
        .agg(F.max(slack).alias("rival"))
    )
    pending, count = stored_with_total(
        feasible.join(max_other_slack, "bucket").where(
            is_other_group | (slack + col("rival") >= 0)
        ),
        "pending",
        lit(1),
    )
    return pending if count else None


def _links_across_cells(
    candidates: DataFrame, pending: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Partition the ``pending`` sets into new cells and compare the cells that share a bucket.

    A large group gets dedicated cells, which are never paired with each other. The cost therefore
    scales with the number of similar sets outside a group, not quadratically with the group's size.
    """
    sets = pending.select("node", "anchor", "group", "weight").distinct()
    group_weights = lookup(
        sets.groupBy("group").agg(F.sum("weight").alias("group_weight"))
    )
    is_large = col("group_weight") * 2 > config.cell_bytes
    weighted = sets.join(group_weights, "group")
    anchor_weights = lookup(
        weighted.where(~is_large).groupBy("anchor").agg(F.sum("weight").alias("total"))
    )
    cells = lookup(
        weighted.join(anchor_weights, "anchor", "left").select(
            "node",
            "group",
            when(is_large, struct("group_weight", "group")).alias("owner"),
            when(is_large, _assign_cell("group", "group_weight", config))
            .otherwise(_assign_cell("anchor", "total", config))
            .alias("cell"),
        )
    )
    by_cell = pending.join(cells, "node").groupBy("bucket", "cell", "owner")
    tiles = _build_cell_pairs(by_cell.agg(F.max("slack").alias("slack")))
    tile_cells = tiles.withColumn("cell", explode("tile"))
    return _compare_tiles(
        candidates.join(cells, "node").join(tile_cells, "cell"), config
    )


def _build_cell_pairs(bucket_cells: DataFrame) -> DataFrame:
    """Build tiles of one or two cells from the same bucket, skipping those owned by one group."""
    cells = stored(bucket_cells, "cells")
    largest_owners = lookup(
        cells.groupBy("bucket").agg(F.max("owner").alias("largest"))
    )

    def owner_differs_from(other_col: str) -> Column:
        return coalesce(col("owner") != col(other_col), lit(True))

    return (
        cells.join(largest_owners, "bucket")
        .where(owner_differs_from("largest"))
        .join(
            cells.toDF("bucket", "other_cell", "other_owner", "other_slack"), "bucket"
        )
        .where(
            owner_differs_from("other_owner") & (col("slack") + col("other_slack") >= 0)
        )
        .select(sort_array(array_distinct(array("cell", "other_cell"))).alias("tile"))
        .distinct()
    )


def _compare_tiles(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the edges in each ``tile``, either within its single cell or between its two cells."""
    entry = struct("node", "group", "cell", "text")
    return (
        tiles.groupBy("tile")
        .agg(collect_list(entry).alias("sets"), F.sum("weight").alias("weight"))
        .where(F.size("sets") > 1)
        .transform(map_batches, partial(_link_tiles, config), "node long, peer long")
    )


def _sketch_texts(config: SimilarityConfig, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        sets = config.sets(batch["text"])
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": sets.lengths,
                "fingerprint": [xxhash.xxh3_128_digest(row) for row in sets.rows()],
                "registers": [row.tobytes() for row in hyperminhash.sketch(sets)],
            }
        )


def _explode_shingles(config: SimilarityConfig, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        sets = config.sets(batch["text"])
        nodes = batch["node"].to_numpy()[sets.owners]
        yield pa.record_batch({"node": nodes, "shingle": sets.values.view(np.int64)})


def _link_tiles(config: SimilarityConfig, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in slice_batch(
            batch, batch["weight"].to_numpy(), 2 * config.cell_bytes
        ):
            entries = chunk["sets"].flatten()
            nodes, groups, cells = (
                entries.field(name).to_numpy() for name in ("node", "group", "cell")
            )
            comparator = _ShingleSetComparator(entries.field("text"), config)
            edges = [
                edge
                for start, stop in pairwise(
                    lengths_to_offsets(chunk["sets"].value_lengths().to_numpy())
                )
                for edge in comparator.merge_groups(
                    np.arange(start, stop), groups, cells
                )
            ]
            indices, labels = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"node": nodes[indices], "peer": labels})


class _ShingleSetComparator:
    """Compares the texts in one in-memory batch by their sketches and shingle sets."""

    def __init__(self, texts: pa.Array, config: SimilarityConfig) -> None:
        sets = config.sets(texts)
        self.similarity = config
        self.sizes = sets.lengths
        self.registers = hyperminhash.sketch(sets)
        self.bands = config.bands(self.registers)
        distinct, shingle_ids = np.unique(sets.values, return_inverse=True)
        self.shingles = RaggedArray(shingle_ids, sets.offsets).rows()
        self.marks = np.zeros(len(distinct), bool)

    def merge_groups(
        self, tile: np.ndarray, groups: np.ndarray, cells: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Merge the groups of matching sets in ``tile``; yield (index, group) of relabelled sets."""
        labels = groups[tile]
        in_first_cell = cells[tile] == cells[tile[0]]
        unvisited = np.ones(len(tile), bool) if in_first_cell.all() else ~in_first_cell
        for pos in np.flatnonzero(in_first_cell):
            unvisited[pos] = False
            matches = self._linked(tile[pos], tile[unvisited & (labels != labels[pos])])
            if len(matches):
                merged_labels = np.append(labels[matches - tile[0]], labels[pos])
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
        changed = labels != groups[tile]
        return zip(tile[changed].tolist(), labels[changed].tolist(), strict=True)

    def _linked(self, query: int, candidates: np.ndarray) -> np.ndarray:
        for predicate in (self._share_a_band, self._seem_similar, self._are_similar):
            if len(candidates):
                candidates = candidates[predicate(query, candidates)]
        return candidates

    def _share_a_band(self, query: int, candidates: np.ndarray) -> np.ndarray:
        return (self.bands[candidates] == self.bands[query]).any(axis=1)

    def _seem_similar(self, query: int, candidates: np.ndarray) -> np.ndarray:
        estimates, bucket_counts = hyperminhash.estimate_jaccard(
            self.registers[query],
            self.registers[candidates],
            self.sizes[query],
            self.sizes[candidates],
        )
        threshold = self.similarity.threshold
        return estimates >= threshold - _STANDARD_ERRORS * np.sqrt(
            threshold * (1 - threshold) / bucket_counts
        )

    def _are_similar(self, query: int, candidates: np.ndarray) -> np.ndarray:
        self.marks[self.shingles[query]] = True
        hits = self.marks[
            np.concatenate([self.shingles[index] for index in candidates.tolist()])
        ]
        self.marks[self.shingles[query]] = False
        intersection = np.add.reduceat(
            hits, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )
        union = self.sizes[query] + self.sizes[candidates] - intersection
        numerator, denominator = self.similarity.ratio
        return intersection * denominator >= union * numerator
