"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (Pagh, 2016): no false negatives.

Fingerprints are deduplicated before comparison. Each distinct fingerprint is assigned to one bucket per mask, and
the masks guarantee that any two fingerprints within the Hamming radius share a bucket. Oversized buckets are split
recursively with masks over the bits in which their members may still differ, which bounds the bucket size without
losing any pair. Each bucket emits spanning trees instead of all matching pairs, and these are merged into clusters.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    struct,
    to_json,
)

from signalsift.cluster import checkpoint
from signalsift.functions.literals import typed_literal
from signalsift.llm.components import connected_components
from signalsift.llm.frames import named, row_key, sanitize_text
from signalsift.llm.words import split_words, make_text_udf
from signalsift.operators.joins import (
    lookup,
    checkpoint_and_measure,
    make_unique_column_name,
)

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
HASH_SEED = 42
# Maximum fingerprints compared pairwise in one bucket. Affects how the work is split, never the result.
BUCKET_SIZE = 512

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _extract_shingles(texts: list[bytes], size: int) -> tuple[list[bytes], np.ndarray]:
    """Return all shingles in a batch and the index of the text each came from."""
    words = split_words([text.lower() for text in texts])
    word_counts = np.diff(words.bounds)
    starts = np.flatnonzero(
        np.arange(len(words.values)) + size <= words.bounds[1:][words.text_no]
    )
    columns = [words.values.take(starts + offset) for offset in range(size)]
    shingles = pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary()))
    short_idx = np.flatnonzero((word_counts > 0) & (word_counts < size))
    short_texts = [b" ".join(texts[i].lower().split()) for i in short_idx]
    return shingles.to_numpy(
        zero_copy_only=False
    ).tolist() + short_texts, np.concatenate([words.text_no[starts], short_idx])


def _compute_fingerprints(size: int, texts: list[bytes]) -> pa.Array:
    shingles, text_idx = _extract_shingles(texts, size)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )
    # Building a histogram for each of the eight bytes takes fewer passes than counting 64 bits separately.
    bin_offsets = text_idx * 256
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hash_bytes
    )
    bit_counts = [
        histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms
    ]
    majority_bits = (
        2 * np.hstack(bit_counts) > np.bincount(text_idx, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks extending ``base_mask``, such that any ``radius`` other bits are unset in some mask.

    The free bits are labelled round-robin with the non-zero vectors of ``radius + 1`` bits. Each vector's mask
    selects the bits whose label has an odd inner product with it. For any ``radius`` labels, some non-zero vector is
    orthogonal to all of them, so its mask excludes all of their bits.
    """
    vectors = range(1, 2 << radius)
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    weights = [
        (vectors[i % len(vectors)], -(1 << 63) if bit == 63 else 1 << bit)
        for i, bit in enumerate(free_bits)
    ]
    return [
        base_mask
        | sum(weight for label, weight in weights if (label & v).bit_count() % 2)
        for v in vectors
    ]


def _build_candidate_buckets(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Group distinct fingerprints into ``members`` arrays so that every pair within the radius shares an array."""
    # A bucket with more than 2**radius members has over ``radius`` free bits, so each child mask adds at least one.
    max_size = max(bucket_size, 1 << radius)
    pending, masks, levels = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        child_masks = {
            str(mask): sorted(set(covering_masks(radius, mask))) for mask in masks
        }
        row_masks = typed_literal(child_masks, "map<string,array<long>>")[
            col("mask").cast("string")
        ]
        bucket = struct(
            "mask", col("fingerprint").bitwiseAND(col("mask")).alias("bits")
        )
        entries = pending.withColumn("mask", explode(row_masks)).withColumn(
            "bucket", bucket
        )
        oversized = checkpoint_and_measure(
            entries.groupBy("bucket").count().filter(col("count") > max_size)
        )
        masks = oversized.rows.agg(collect_set("bucket.mask")).first()[0]
        if masks:
            joined = lookup(entries, oversized, "bucket", col("fingerprint"))
            entries = joined.filter(col("count").isNull())
            pending = checkpoint_and_measure(
                joined.filter(col("count").isNotNull())
                .select("fingerprint", "mask")
                .distinct()
            ).rows
        levels.append(
            entries.groupBy("bucket").agg(collect_set("fingerprint").alias("members"))
        )
    return (
        reduce(DataFrame.union, levels).filter(F.size("members") > 1).select("members")
    )


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place, in a union-find forest where a node's parent is a smaller index or itself."""
    while left.size:
        left_parent = parents[left]
        right_parent = parents[right]
        differs = left_parent != right_parent
        left = np.maximum(left_parent, right_parent)[differs]
        right = np.minimum(left_parent, right_parent)[differs]
        is_root = parents[left] == left
        np.minimum.at(parents, left[is_root], right[is_root])


def _find_spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints pairwise within each bucket and yield edges from each component's root to its members."""
    for batch in batches:
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        members = batch["members"].flatten().to_numpy()
        bits = members.view(np.uint64)
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        parents = np.arange(len(members))
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_end[left]]
            matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
            _union_sets(parents, matches, matches + offset)
        while (parents != parents[parents]).any():
            parents = parents[parents]
        is_child = members != members[parents]
        yield pa.record_batch({"a": members[parents][is_child], "b": members[is_child]})


def cluster_fingerprints(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Cluster distinct 64-bit fingerprints, returning ``fingerprint, leader`` for those with a neighbour.

    Neighbours are fingerprints within the Hamming radius, and each connected component shares one leader. The
    number of masks doubles with each additional bit of radius.
    """
    if not 0 <= radius <= 8:
        raise ValueError("the radius must be 0 to 8 bits")
    buckets = _build_candidate_buckets(
        fingerprints.select("fingerprint"), radius, bucket_size
    )
    edges = buckets.mapInArrow(
        lambda batches: _find_spanning_edges(radius, batches), "a long, b long"
    )
    return connected_components(edges).toDF("fingerprint", "leader")


def _cluster_documents(
    docs: DataFrame, shingle_words: int, radius: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``first``: its cluster's smallest key, or null for singletons."""
    simhash_udf = make_text_udf(
        docs.sparkSession, "long", lambda: partial(_compute_fingerprints, shingle_words)
    )
    hashed_docs = checkpoint(
        docs.select(
            row_key(id_col, text_col).alias("key"),
            simhash_udf(sanitize_text(text_col)).alias("fingerprint"),
        )
    )
    nulls_last_key = struct(col("key.id").isNull(), "key")
    aggregates = F.min(nulls_last_key).alias("best"), count("*").alias("rows")
    fingerprints = checkpoint(hashed_docs.groupBy("fingerprint").agg(*aggregates))
    members = (
        lookup(fingerprints, cluster_fingerprints(fingerprints, radius), "fingerprint")
        .filter(col("leader").isNotNull() | (col("rows") > 1))
        .withColumn("leader", coalesce("leader", "fingerprint"))
    )
    canonical_keys = members.groupBy("leader").agg(F.min("best")["key"].alias("first"))
    clusters = lookup(members, canonical_keys, "leader", col("fingerprint")).select(
        "fingerprint", "first"
    )
    return lookup(hashed_docs, clusters, "fingerprint", col("key"))


def find_simhash_clusters(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (a long) and ``component_id``, the smallest id in its cluster.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A fingerprint bit is 1 if it is set in more
    than half of the XXH64 shingle hashes, so ties give 0. A text shorter than ``shingle_words`` is a single shingle.
    Null or blank text has fingerprint 0, which is clustered like any other. Duplicate rows are all returned. Rows
    with a null id are clustered too; ``component_id`` is null only if every id in the cluster is null. Other columns
    are not read, and empty input returns no rows.
    """
    return _cluster_documents(docs, shingle_words, radius, id_col, text_col).select(
        col("key.id").alias(id_col),
        "fingerprint",
        coalesce("first", "key")["id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from ``find_simhash_clusters``.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by row content.
    """
    key_col = make_unique_column_name(docs, "key")
    keep_col = make_unique_column_name(docs, "stays")
    # Only rows to drop and canonical rows whose key occurs more than once need a flag.
    keep_flags = checkpoint_and_measure(
        _cluster_documents(docs, shingle_words, radius, id_col, text_col)
        .filter(col("first").isNotNull())
        .groupBy(
            col("key").alias(key_col), (col("key") == col("first")).alias(keep_col)
        )
        .count()
        .filter(~col(keep_col) | (col("count") > 1))
        .drop("count")
    )
    flagged_docs = lookup(
        docs.withColumn(key_col, row_key(id_col, text_col)), keep_flags, key_col
    )
    unique_docs = flagged_docs.filter(col(keep_col).isNull()).drop(key_col, keep_col)
    if keep_flags.rows.filter(keep_col).isEmpty():
        return unique_docs
    row = struct(*map(named, docs.columns))
    deduplicated = (
        flagged_docs.filter(keep_col)
        .groupBy(key_col)
        .agg(min_by(row, to_json(row)).alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))
