"""Near-duplicate detection on word shingles: SetSketch LSH, Jaccard estimation, then exact verification.

1. Sketch every document. Documents with identical shingle sets are deduplicated to one representative.
2. Assign documents that match on a band of registers to the same LSH bucket.
3. Compare each document with one leader: the id that is most often the minimum of its buckets. This resolves
   a cluster of near duplicates of any size with one comparison per member.
4. In buckets that still span several components, compare all pairs in tiles, skipping pairs within the largest
   component. No candidate pair is dropped, however large its bucket.
5. Templated pages create oversized buckets without being near duplicates. Before comparing such a bucket,
   use an exact count of its members' shared shingles to prune pairs that cannot reach the threshold.

Each comparison estimates similarity from the sketches first, and reads only the texts that may reach the threshold.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayvalue.distributed.components import connected_components
from stayvalue.distributed.groups import with_group_aggregates
from stayvalue.llm.batches import select_id_and_text, map_text_batches, quoted_col
from stayvalue.llm.setsketch import REGISTER_DTYPE, estimate_jaccard, sketch_sets
from stayvalue.llm.sieve import BloomFilter
from stayvalue.llm.tiles import assign_tiles, label_local_components, with_components
from stayvalue.llm.words import TokenizedTexts, hash_ngrams, splitmix64, sorted_distinct
from stayvalue.sources.folders import materialize, release, replace_materialized

# A pair is verified unless its estimate is more than this many standard errors below the threshold.
MARGIN_STANDARD_ERRORS = 5
ESTIMATE_BATCH_PAIRS = 1 << 13
MAX_MATMUL_ELEMENTS = 1 << 21
# Above this many blocks of non-guest rows, the data replicated across a bucket's tiles is about as large as its shingles.
OVERSIZED_GROUP_BLOCKS = 8


def _pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of intersection sizes. Only shared elements are counted, so the diagonal is not the set size."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements = elements[order]
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_repeat = np.concatenate([[False], elements[1:] == elements[:-1], [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    num_columns = columns.max(initial=-1) + 1
    chunk_size = MAX_MATMUL_ELEMENTS // len(sets) + 1
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, num_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    A shingle is an n-gram of ``shingle`` words, and a shorter text counts as a single shingle. Words are split
    on ASCII whitespace, with A-Z lowercased. LSH misses a pair of similarity ``s`` with probability
    ``(1 - s ** band_size) ** bands``: by default 5e-6 at 0.8 and 6e-9 at 0.85. Reduce ``band_size`` when
    lowering the threshold.

    A block holds about ``block_rows`` documents or ``block_words`` words. Block size only affects speed and memory.
    """

    shingle: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 6
    block_rows: int = 768
    block_words: int = 400_000

    def _sets(self, words: TokenizedTexts) -> list[np.ndarray]:
        starts = words.starts(self.shingle)
        shingles = np.split(
            words.fingerprints(starts, self.shingle),
            np.searchsorted(starts, words.bounds[1:-1]),
        )
        for row in np.flatnonzero((words.counts > 0) & (words.counts < self.shingle)):
            shingles[row] = words.fingerprints(
                words.bounds[row : row + 1], words.counts[row]
            )
        return list(map(sorted_distinct, shingles))

    def sketch(self, batch: pa.RecordBatch) -> dict:
        """Compute each text's word count and the size, digest and sketch registers of its shingle set."""
        words = TokenizedTexts(batch["text"], lower=True)
        sets = self._sets(words)
        sizes = np.array(list(map(len, sets)))
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_words": words.counts,
            "n_shingles": sizes,
            "digest": list(map(xxhash.xxh3_128_digest, sets)),
            "registers": list(
                map(
                    bytes,
                    sketch_sets(
                        np.concatenate(sets), sizes, self.bands * self.band_size
                    ),
                )
            ),
        }

    def shingles(self, batch: pa.RecordBatch) -> dict:
        """Explode each text into one row per distinct shingle, with the text's component id."""
        sets = self._sets(TokenizedTexts(batch["text"], lower=True))
        component_ids = np.repeat(
            batch["component_id"].to_numpy(), list(map(len, sets))
        )
        return {"component_id": component_ids, "shingle": np.concatenate(sets)}

    def _earlier_bands(self, sketches: np.ndarray) -> np.ndarray:
        """Return the sketches' bucket hashes for each band before the first band on which they all match."""
        register_hashes = splitmix64(sketches.ravel().astype(np.uint64))
        buckets = hash_ngrams(
            register_hashes,
            np.arange(0, len(register_hashes), self.band_size),
            self.band_size,
        )
        buckets = buckets.reshape(len(sketches), self.bands)
        return buckets.T[: (buckets == buckets[0]).all(axis=0).argmax()]

    def screen(self, tile: pa.Table, is_bucket_tile: bool) -> pa.Table:
        """Filter a tile to the documents whose sketches suggest a near duplicate in another component."""
        sizes, component_ids, is_left, is_inner = (
            tile[name].to_numpy()
            for name in ("n_shingles", "component_id", "left", "inner")
        )
        sketches = np.frombuffer(
            b"".join(tile["registers"].to_pylist()), REGISTER_DTYPE
        ).reshape(len(tile), -1)
        std_error = (
            math.sqrt(self.threshold * (1 - self.threshold) / sketches.shape[1])
            + 1 / sketches.shape[1]
        )
        left_rows = np.flatnonzero(is_left)[:, None]
        pair_mask = (~is_left | (is_inner & (left_rows < np.arange(len(tile))))) & (
            component_ids[left_rows] != component_ids
        )
        pair_mask &= (
            np.minimum(sizes[left_rows], sizes) / np.maximum(sizes[left_rows], sizes)
            >= self.threshold
        )
        # A pair that shares several buckets is compared only in the first one.
        for buckets in self._earlier_bands(sketches) if is_bucket_tile else []:
            pair_mask &= buckets[left_rows] != buckets
        pair_rows, pair_cols = np.nonzero(pair_mask)
        is_candidate = np.zeros(len(tile), bool)
        for start in range(0, len(pair_rows), ESTIMATE_BATCH_PAIRS):
            chunk = slice(start, start + ESTIMATE_BATCH_PAIRS)
            left = left_rows[pair_rows[chunk], 0]
            right = pair_cols[chunk]
            estimates = estimate_jaccard(
                sketches[left], sketches[right], sizes[left], sizes[right]
            )
            may_match = estimates >= self.threshold - MARGIN_STANDARD_ERRORS * std_error
            is_candidate[left[may_match]] = is_candidate[right[may_match]] = True
        return tile.select(["tile", "doc_id", "text_hash"]).take(
            np.flatnonzero(is_candidate)
        )

    def verify(self, tile: pa.Table) -> pa.Table:
        """Link a tile's texts by exact Jaccard similarity and return edges to the minimum id of each component."""
        ids = tile["doc_id"].to_numpy()
        order = np.argsort(ids)
        sets = self._sets(
            TokenizedTexts(tile["text"].combine_chunks().take(order), lower=True)
        )
        ids = ids[order]
        sizes = np.array(list(map(len, sets)))
        intersections = _pairwise_intersection_sizes(sets)
        adjacency = np.triu(
            intersections / (sizes[:, None] + sizes - intersections) >= self.threshold,
            1,
        )
        roots = ids[label_local_components(*np.nonzero(adjacency), len(ids))]
        return pa.table({"doc_id": ids[ids != roots], "root": roots[ids != roots]})


def _assign_lsh_buckets(distinct: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``leader`` (the bucket's minimum id) for buckets with multiple documents."""
    band_bytes = similarity.band_size * REGISTER_DTYPE.itemsize
    doc_buckets = distinct.selectExpr(
        "*", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    ).selectExpr(
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket",
        "doc_id",
    )
    id_ranges = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    # Materialize first: Spark can split a skewed join across tasks against a stored table, but not an aggregate.
    shared_buckets = materialize(
        id_ranges.filter("leader < last").drop("last"), "buckets"
    )
    prefiltered = BloomFilter(shared_buckets, F.col("bucket")).passing(
        doc_buckets, F.col("bucket")
    )
    members = materialize(prefiltered.join(shared_buckets, "bucket"), "members")
    release(shared_buckets)
    return members


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Group documents by their most frequent bucket leader, as guests that are compared only with that leader."""
    followers = (
        members.filter("doc_id <> leader")
        .groupBy("doc_id")
        .agg(F.mode("leader", deterministic=True).alias("leader"))
    )
    stacked = followers.selectExpr(
        "leader AS group_id", "stack(2, leader, false, doc_id, true) AS (doc_id, guest)"
    )
    return stacked.distinct().withColumn("component_id", F.col("doc_id"))


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, flagging the largest component as ``guest``.

    Buckets with identical members are deduplicated.
    """
    labeled_members = materialize(
        with_components(members, "doc_id", components).drop("leader", "kept"), "placed"
    )
    component_stats = labeled_members.groupBy("bucket", "component_id").agg(
        F.count("*").alias("size"),
        F.sum(F.xxhash64("doc_id").cast("decimal(20, 0)")).alias("roll"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.count("*").alias("parts"),
        F.sum("roll").alias("roll"),
        F.max(F.struct("size", "component_id"))["component_id"].alias("largest"),
    )
    unresolved_buckets = materialize(
        bucket_stats.filter("parts > 1")
        .groupBy("roll", "largest")
        .agg(F.min("bucket").alias("bucket")),
        "unsettled",
    )
    groups = materialize(
        labeled_members.join(unresolved_buckets, "bucket").selectExpr(
            "bucket AS group_id",
            "doc_id",
            "component_id = largest AS guest",
            "component_id",
        ),
        "groups",
    )
    release(labeled_members, unresolved_buckets)
    return groups


def _estimate_overlap_bounds(
    candidates: DataFrame,
    distinct: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``share``: an upper bound on the fraction of a candidate's shingles found in other candidate components."""
    key = F.xxhash64("doc_id")
    candidate_texts = (
        BloomFilter(candidates, key)
        .passing(texts, key)
        .dropDuplicates(["doc_id", "text_hash"])
        .join(candidates, "doc_id")
    )
    component_shingles = map_text_batches(
        candidate_texts, similarity.shingles, "component_id long, shingle long"
    ).distinct()
    shingle_counts = component_shingles.groupBy("shingle").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("holders")
    )
    unshared = shingle_counts.filter("holders = 1").selectExpr(
        "component_id", "-1 AS common"
    )
    shared_counts = component_shingles.selectExpr("component_id", "1 AS common").union(
        unshared
    )
    shared_counts = materialize(
        shared_counts.groupBy("component_id").agg(F.sum("common").alias("common")),
        "common",
    )
    doc_counts = candidates.join(shared_counts, "component_id").join(
        distinct.select("doc_id", "n_shingles"), "doc_id"
    )
    return replace_materialized(
        shared_counts,
        doc_counts.groupBy("doc_id").agg(F.expr("max(common / n_shingles) AS share")),
        "shares",
    )


def _thinned(
    groups: DataFrame,
    distinct: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Prune oversized groups so they yield the same links from fewer pairs. Releases ``groups`` if it is replaced.

    A text whose fraction of shared shingles is below the threshold ``t`` has no link in an oversized bucket and
    is removed from it. Texts below ``2t / (1 + t)`` cannot link to each other, so they can be flagged as guests.
    """
    group_sizes = groups.filter("NOT guest").groupBy("group_id").count()
    oversized_groups = materialize(
        group_sizes.filter(
            f"count > {OVERSIZED_GROUP_BLOCKS * similarity.block_rows}"
        ).drop("count"),
        "crowded",
    )
    if oversized_groups.isEmpty():
        release(oversized_groups)
        return groups
    members = groups.join(oversized_groups, "group_id")
    threshold = similarity.threshold
    candidates = materialize(
        members.select("doc_id", "component_id").distinct(), "crowd"
    )
    overlap_bounds = _estimate_overlap_bounds(candidates, distinct, texts, similarity)
    has_low_overlap = F.col("share") < 2 * threshold / (1 + threshold) - 1e-9
    retained_members = with_group_aggregates(
        members.join(
            overlap_bounds.filter(F.col("share") >= threshold), "doc_id"
        ).withColumn("distant", has_low_overlap),
        ["group_id"],
        ["doc_id"],
        F.expr("count_if(distant) > count_if(guest) AS mostly_distant"),
    ).withColumn("guest", F.expr("IF(mostly_distant, distant, guest)"))
    small_groups = groups.join(oversized_groups, "group_id", "left_anti")
    pruned_groups = materialize(
        small_groups.unionByName(retained_members.select(*groups.columns)), "groups"
    )
    release(groups, oversized_groups, candidates, overlap_bounds)
    return pruned_groups


def _find_verified_links(
    groups: DataFrame,
    distinct: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    of_buckets: bool,
) -> DataFrame:
    """Return verified links that give the same connectivity as comparing each non-guest with its whole group."""
    key = F.xxhash64("doc_id")
    member_sketches = groups.join(
        BloomFilter(groups, key).passing(distinct.drop("digest", "last_id"), key),
        "doc_id",
    )
    block_fraction = F.greatest(
        F.lit(1 / similarity.block_rows),
        F.least(F.col("n_words") / similarity.block_words, F.lit(1)),
    )
    tiles = assign_tiles(member_sketches, ["group_id"], "text_hash", block_fraction)
    candidates = materialize(
        tiles.groupBy("tile").applyInArrow(
            lambda tile: similarity.screen(tile, of_buckets),
            tiles.select("tile", "doc_id", "text_hash").schema,
        ),
        "plausible",
    )
    candidate_texts = (
        BloomFilter(candidates, key)
        .passing(texts, key)
        .dropDuplicates(["doc_id", "text_hash"])
    )
    links = materialize(
        candidates.join(candidate_texts, ["doc_id", "text_hash"])
        .groupBy("tile")
        .applyInArrow(lambda tile: similarity.verify(tile), "doc_id long, root long"),
        "links",
    )
    release(candidates)
    return links


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents that are near duplicates, directly or transitively.

    For each input row, returns ``doc_id``, ``n_shingles`` (its distinct shingle count), ``component_id`` (the
    minimum id in its group) and ``kept`` (whether it has that id). The similarity threshold is inclusive.

    A text with no words matches nothing. A row with a null id matches nothing, has no component and is kept.
    Rows with the same id belong to the same group, whether or not their texts are equal.
    """
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "text_hash", F.xxhash64("text")
    )
    sketch_schema = "doc_id long, text_hash long, n_words long, n_shingles long, digest binary, registers binary"
    sketches = materialize(
        map_text_batches(texts, similarity.sketch, sketch_schema), "sketches"
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representative = F.min(
        F.struct("doc_id", "text_hash", "n_words", "n_shingles", "registers")
    ).alias("first")
    distinct = materialize(
        valid_sketches.groupBy("digest")
        .agg(representative, F.max("doc_id").alias("last_id"))
        .select("digest", "last_id", "first.*"),
        "distinct",
    )
    duplicate_digests = distinct.filter("doc_id < last_id").selectExpr(
        "digest", "doc_id AS root"
    )
    exact_links = valid_sketches.join(duplicate_digests, "digest").select(
        "doc_id", "root"
    )

    members = _assign_lsh_buckets(distinct, similarity)
    leader_groups = materialize(_group_by_leader(members), "groups")
    leader_links = _find_verified_links(
        leader_groups, distinct, texts, similarity, of_buckets=False
    )
    leader_components = connected_components(leader_links)
    unresolved_groups = _thinned(
        _find_unresolved_buckets(members, leader_components),
        distinct,
        texts,
        similarity,
    )
    bucket_links = _find_verified_links(
        unresolved_groups, distinct, texts, similarity, of_buckets=True
    )
    components = connected_components(
        exact_links.union(leader_components).union(bucket_links)
    )
    release(
        distinct,
        members,
        leader_groups,
        leader_links,
        leader_components,
        unresolved_groups,
        bucket_links,
    )
    return with_components(
        sketches.select("doc_id", "n_shingles"), "doc_id", components
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the minimum id in each near-duplicate group, and deduplicate rows with the same id and text."""
    groups = find_near_duplicate_groups(docs, similarity, id_col, text_col)
    affected_ids = materialize(
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1"),
        "affected",
    )
    dropped_ids = affected_ids.filter("NOT kept").select("doc_id")
    bloom_filter = BloomFilter(affected_ids, F.xxhash64("doc_id"))
    key = F.xxhash64(quoted_col(id_col).cast("long"))
    deduplicated = (
        bloom_filter.passing(docs, key)
        .join(dropped_ids.toDF(id_col), id_col, "left_anti")
        .dropDuplicates([id_col, text_col])
    )
    return bloom_filter.held_back(docs, key).unionByName(deduplicated)
