"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact Jaccard verification.

A bucket may hold a third of the corpus, so its pairs are never fully enumerated. Instead:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Every bucket member is compared with the bucket's pivot, the member with the fewest shingles. This costs one
   comparison per member and already connects most of each near-duplicate cluster.
3. In buckets that still span several components, the members outside the largest are *probes*. A probe is pruned if
   too few of its shingles occur in any other component, as with documents that share only boilerplate.
4. The remaining probes are compared with all other members. Only pairs known to be connected or dissimilar are skipped,
   so the components are the same as if every candidate pair had been compared.

Both comparison passes are distributed across the cluster as tiles: pairs of bounded-size blocks from one bucket. Each
tile compares signatures first, and texts are joined in only for the pairs that pass pruning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from visitodds.llm.arrays import (
    flatten_to_bytes,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    runs,
)
from visitodds.llm.components import connected_components
from visitodds.llm.execution import (
    Batches,
    checkpoint,
    map_batches,
    map_texts,
    rebatch_by_key,
)
from visitodds.llm.expressions import text_or_empty
from visitodds.llm.minhash import FINGERPRINT_TYPE, SIGNATURE_DTYPE, MinHash
from visitodds.operators.skew import skew_join

DEFAULT_MINHASH = MinHash()
DOCUMENTS_PER_BLOCK = 256

# A document with more shingles than this counts as more than one document when sizing blocks.
_TYPICAL_SHINGLE_COUNT = 1000
_TOTAL_LOAD_SQL = f"sum(greatest(n_shingles, {_TYPICAL_SHINGLE_COUNT}))"

_PAIRS_PER_CHUNK = 16_384
_ANY_BAND = -1
_ASKING, _BOTH, _ASKED = -1, 0, 1


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = DEFAULT_MINHASH,
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each (``doc_id``, ``text``) row.

    Text is ASCII-lowercased and split on ASCII whitespace. ``component_id`` is the smallest id in the document's
    connected component, and the document with that id is kept. A text shorter than the shingle size has one shingle.
    A text that is null or has no words has no shingles and never matches. A row with a null id never matches either,
    and is kept with a null component. Each id should identify one text; rows with duplicate ids are all returned.
    Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    fingerprint = map_texts(
        docs.sparkSession, col("text"), minhash.fingerprints, FINGERPRINT_TYPE
    )
    fingerprints = checkpoint(
        texts.select("doc_id", fingerprint.alias("print")).select("doc_id", "print.*"),
        "fingerprints",
    )
    comparable = fingerprints.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    unique_docs = comparable.groupBy("digest", "n_shingles", "signature").agg(
        F.min("doc_id").alias("doc_id")
    )
    unique_docs = checkpoint(unique_docs, "representatives")

    members = checkpoint(_find_shared_buckets(unique_docs, minhash), "buckets")
    candidates = unique_docs.select("doc_id", "signature").join(
        members.select("doc_id").distinct(), "doc_id", "semi"
    )
    candidates = checkpoint(texts.join(candidates, "doc_id").distinct(), "suspects")
    find_links = partial(
        _find_verified_links,
        suspects=candidates,
        minhash=minhash,
        block_documents=block_documents,
    )

    pivot_components = connected_components(find_links(_group_by_pivot(members)))
    unresolved = _filter_multi_component_groups(
        _with_component(
            members.drop("pivot").withColumnRenamed("bucket", "group"), pivot_components
        )
    )
    probe_links = find_links(
        _filter_multi_component_groups(_prune_probes(unresolved, candidates, minhash))
    )
    components = connected_components(probe_links.union(pivot_components))

    digest_components = _with_component(unique_docs, components).select(
        "digest", "component_id"
    )
    labelled = skew_join(
        fingerprints.drop("signature"), digest_components, "digest", "left"
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("component_id", "doc_id"))
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all columns, deduplicated by id and text."""
    grouped = (
        find_near_duplicates(docs, minhash)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    duplicates = grouped.agg(
        expr("bool_or(kept) AS kept"), expr("count(*) AS rows")
    ).filter("NOT kept OR rows > 1")
    duplicates = checkpoint(duplicates, "duplicates")
    join_condition = docs["doc_id"] == duplicates["doc_id"]
    unique_docs = docs.join(duplicates, join_condition, "anti")
    repeated_ids = duplicates.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(repeated_ids, join_condition, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _find_shared_buckets(unique_docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per member of each LSH bucket with at least two members, with the bucket's ``pivot`` id."""
    band_bytes = minhash.band_values * SIGNATURE_DTYPE.itemsize
    banded = unique_docs.withColumn(
        "band", expr(f"explode(sequence(0, {minhash.bands - 1}))")
    ).selectExpr(
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
        "band",
        "doc_id",
        "n_shingles",
    )
    # Pack the shingle count and tie-breaker into one long, because a struct would force a sort-based aggregation.
    pivot = expr("min_by(doc_id, shiftleft(n_shingles, 32) + hash(doc_id)) AS pivot")
    bucket_stats = banded.groupBy("bucket").agg(pivot, count("*").alias("size"))
    return skew_join(
        banded, bucket_stats.filter("size > 1").drop("size"), "bucket", "inner"
    )


def _group_by_pivot(members: DataFrame) -> DataFrame:
    """Group documents by the pivots of their buckets. The pivot is each group's only probe."""
    pivot_members = checkpoint(
        members.selectExpr("pivot AS group", "doc_id", "n_shingles").distinct(),
        "followers",
    )
    loads = pivot_members.groupBy("group").agg(
        lit(1).alias("probe_load"), expr(f"{_TOTAL_LOAD_SQL} AS other_load")
    )
    return skew_join(pivot_members, loads, "group", "inner").withColumns(
        {
            "band": lit(_ANY_BAND),
            "component_id": col("doc_id"),
            "is_probe": col("doc_id") == col("group"),
        }
    )


def _filter_multi_component_groups(members: DataFrame) -> DataFrame:
    """Keep members of groups that span multiple components, flagging those outside the largest one as probes."""
    members = checkpoint(
        members.select("group", "band", "doc_id", "n_shingles", "component_id"),
        "members",
    )
    component_stats = members.groupBy("group", "component_id").agg(
        expr(f"{_TOTAL_LOAD_SQL} AS load"), expr("min(n_shingles) AS fewest")
    )
    group_stats = component_stats.groupBy("group").agg(
        expr("sum(load) AS total"),
        expr("min(fewest) AS fewest"),
        expr("max(struct(load, component_id)) AS main"),
    )
    unresolved = group_stats.filter("total > main.load").selectExpr(
        "group",
        "fewest",
        "main.component_id AS main",
        "total - main.load AS probe_load",
        "main.load AS other_load",
    )
    return skew_join(members, unresolved, "group", "inner").withColumn(
        "is_probe", expr("component_id != main")
    )


def _prune_probes(
    members: DataFrame, suspects: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop probes whose upper bound on Jaccard similarity within their group is below the threshold.

    The bound assumes a match with all of the probe's shingles that occur in any other component, and as few others as
    the group's smallest set allows. Counting those shingles is linear in the size of the texts, not in their pairs.
    """
    members = checkpoint(members, "divided-buckets")
    docs = members.select("doc_id", "component_id").distinct().join(suspects, "doc_id")
    hashes = map_texts(
        members.sparkSession, col("text"), minhash.shingle_hashes, "array<long>"
    )
    shingles = checkpoint(
        docs.select("doc_id", "component_id", explode(hashes).alias("shingle")),
        "shingles",
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(component_id) != max(component_id) AS is_common")
    )
    common_counts = (
        skew_join(shingles, shingle_flags.filter("is_common"), "shingle", "semi")
        .groupBy("doc_id")
        .count()
    )
    max_overlap = col("count")
    could_link = minhash.is_similar(
        max_overlap, col("n_shingles"), greatest(max_overlap, "fewest")
    )
    return members.join(common_counts, "doc_id").filter(~col("is_probe") | could_link)


def _tiles(groups: DataFrame, block_documents: int) -> DataFrame:
    """Hash-partition each group's probes and non-probes into blocks, and pair every block with every probe block."""

    def count_blocks(load_col: str) -> Column:
        return ceil(col(load_col) / (block_documents * _TYPICAL_SHINGLE_COUNT))

    probe_blocks = count_blocks("probe_load")
    other_blocks = count_blocks("other_load")
    is_probe = col("is_probe")
    doc_hash = xxhash64("doc_id")
    block = when(is_probe, pmod(doc_hash, probe_blocks)).otherwise(
        probe_blocks + pmod(doc_hash, other_blocks)
    )
    n_partners = probe_blocks + when(is_probe, other_blocks).otherwise(0)
    replicated = groups.withColumn("block", block).withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    )
    return replicated.selectExpr(
        "xxhash64(group, least(block, partner), greatest(block, partner)) AS tile",
        "int(sign(block - partner)) AS side",
        "band",
        "doc_id",
        "component_id",
    )


def _find_verified_links(
    groups: DataFrame, suspects: DataFrame, minhash: MinHash, block_documents: int
) -> DataFrame:
    """Return edges between components that connect each group's probes to their verified near duplicates."""
    with_signatures = _tiles(groups, block_documents).join(
        suspects.select("doc_id", "signature"), "doc_id"
    )
    candidates = map_batches(
        with_signatures.repartition("tile").sortWithinPartitions(
            "tile", "side", "doc_id"
        ),
        partial(_prune_tiles, minhash),
        "tile long, doc_id long, component_id long, partners array<long>",
    )
    with_texts = candidates.join(suspects.select("doc_id", "text"), "doc_id")
    ordered = with_texts.repartition("tile").sortWithinPartitions("tile", "doc_id")
    return map_batches(ordered, partial(_verify_tiles, minhash), "one long, other long")


def _get_comparison_ranges(
    tiles: np.ndarray, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of the row range to compare each row with. Rows must be sorted by tile and side."""
    ends = np.searchsorted(tiles, tiles, side="right")
    rows = np.arange(len(tiles))
    right_cumsum = lengths_to_offsets(sides == _ASKED)
    counts = np.select(
        [sides == _ASKING, sides == _BOTH],
        [right_cumsum[ends] - right_cumsum[rows], ends - rows - 1],
    )
    return ends - counts, counts


def _prune_tiles(minhash: MinHash, batches: Batches) -> Batches:
    """Yield the tile members in pairs that pass signature pruning. One of each pair lists the other in ``partners``."""
    for batch in rebatch_by_key(batches, "tile"):
        ids, components, bands = (
            batch[name].to_numpy() for name in ("doc_id", "component_id", "band")
        )
        signatures = np.frombuffer(
            flatten_to_bytes(batch["signature"])[0], SIGNATURE_DTYPE
        ).reshape(len(batch), -1)
        starts, counts = _get_comparison_ranges(
            batch["tile"].to_numpy(), batch["side"].to_numpy()
        )
        candidate_pairs = []
        for rows in chunk_by_size(counts, _PAIRS_PER_CHUNK):
            left = np.repeat(np.arange(rows.start, rows.stop), counts[rows])
            right = concat_ranges(starts[rows], counts[rows])
            is_cross_component = components[left] != components[right]
            left, right = minhash.survivors(
                signatures, left[is_cross_component], right[is_cross_component]
            )
            # A pair that collides in several bands is verified only in the first of them.
            should_verify = (bands[left] == _ANY_BAND) | (
                bands[left] == minhash.first_shared_band(signatures, left, right)
            )
            candidate_pairs.append((left[should_verify], right[should_verify]))
        left, right = np.concatenate(candidate_pairs, axis=1)
        partners = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(left, minlength=len(batch))), ids[right]
        )
        with_partners = batch.select(["tile", "doc_id", "component_id"]).append_column(
            "partners", partners
        )
        yield with_partners.take(np.union1d(left, right))


def _verify_tiles(minhash: MinHash, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "tile"):
        links = np.array(list(_find_spanning_links(minhash, batch)), np.int64).reshape(
            -1, 2
        )
        yield pa.record_batch({"one": links[:, 0], "other": links[:, 1]})


def _find_spanning_links(
    minhash: MinHash, batch: pa.RecordBatch
) -> Iterator[tuple[int, int]]:
    """Yield edges for pairs that pass the exact Jaccard test, skipping pairs already connected within the tile."""
    sets = minhash.exact_sets(batch["text"])
    in_left_set = np.zeros(sum(map(len, sets)), bool)
    ids = batch["doc_id"].to_numpy()
    components = batch["component_id"].to_numpy().copy()
    partners = batch["partners"].to_numpy(zero_copy_only=False)
    for tile in runs(batch["tile"].to_numpy()):
        for left in range(tile.start, tile.stop):
            if not len(partners[left]):
                continue
            in_left_set[sets[left]] = True
            for right in tile.start + np.flatnonzero(
                np.isin(ids[tile], partners[left])
            ):
                if components[right] == components[left]:
                    continue
                if minhash.is_similar(
                    np.count_nonzero(in_left_set[sets[right]]),
                    len(sets[left]),
                    len(sets[right]),
                ):
                    yield components[left], components[right]
                    components[tile][components[tile] == components[right]] = (
                        components[left]
                    )
            in_left_set[sets[left]] = False
