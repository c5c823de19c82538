"""Near-duplicate documents: one-permutation MinHash, then exact comparison.

1. A document's set of word shingles is hashed once. Each hash falls into one of
   ``BINS`` bins, and a bin keeps its smallest. An empty bin borrows from the
   first filled one in a random order of its own (optimal densification), so all
   bins agree between two documents about as often as their sets overlap.
2. Documents with equal sets are one from here on.
3. Bins are joined into bands; documents that agree in a band share a bucket.
   Each bucket becomes a star around its best-connected member, so a bucket of n
   documents gives n - 1 pairs. These are compared on their full sets, and the
   links found give first components.
4. A star can miss links between its points. So members of one bucket that are
   still in different components are compared as well, unless a bit signature
   rules a link out. The largest component of a bucket is never compared with
   itself, which keeps groups of copies from costing the square of their size.

At a similarity equal to the threshold, the chance that no band agrees is about
5 in a million, and that the signature rules a link out about 3 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import id_and_text, slices
from tripflow.llm.components import connected_components
from tripflow.llm.staging import Staging, broadcast_ids

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
BINS = 1024
BANDS = 32
ROWS_PER_BAND = 4
BIT_LONGS = BINS // 64
# Expected differing bits at the threshold, plus four standard deviations.
MAX_DIFFERING_BITS = 170

PRIME = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``size`` words.

    Words are separated by ASCII white space; A-Z count as a-z. A text with
    fewer words gives one hash of them all, a text without words none.
    """
    words = text.encode().lower().split()
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))][: len(words)], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - size + 1
    runs = np.zeros(count, np.uint64)
    for i in range(size):
        runs = runs * PRIME + hashes[i : i + count]
    return np.unique(mix(runs))


class Signer:
    """Bin minima of shingle sets, with the random orders that fill empty bins."""

    def __init__(self):
        rng = np.random.default_rng(7)
        self.order = np.argsort(rng.random((BINS, BINS)), axis=1).astype(np.int32)
        self.place = np.argsort(self.order, axis=1).astype(np.int16)
        self.salt = np.arange(BINS, dtype=np.uint64) * PRIME

    def minima(self, hashes: np.ndarray) -> np.ndarray:
        """One value per bin; ``hashes`` are sorted, so a bin's first is its least."""
        filled, first = np.unique(hashes >> np.uint64(54), return_index=True)
        filled = filled.astype(np.int64)
        values = np.zeros(BINS, np.uint64)
        values[filled] = hashes[first]
        has = np.zeros(BINS, bool)
        has[filled] = True
        source = np.arange(BINS)
        empty = np.flatnonzero(~has)
        for attempt in range(8):
            if not len(empty):
                break
            candidate = self.order[empty, attempt]
            found = has[candidate]
            source[empty[found]] = candidate[found]
            empty = empty[~found]
        if len(empty):
            source[empty] = filled[np.argmin(self.place[empty][:, filled], axis=1)]
        return values[source]

    def sign(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(band keys, bits): a key also holds its band's number."""
        salted = mix(self.minima(hashes) + self.salt)
        bands = salted[: BANDS * ROWS_PER_BAND].reshape(BANDS, ROWS_PER_BAND)
        keys = np.zeros(BANDS, np.uint64)
        for column in bands.T:
            keys = keys * PRIME + column
        bits = np.packbits((salted >> np.uint64(40) & np.uint64(1)).astype(np.uint8))
        return mix(keys).view(np.int64), bits.view(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    flat = np.concatenate([*rows, np.zeros(0, np.int64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_hash``, ``bands`` and ``bits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer()
        none = np.zeros(0, np.int64)
        for keys, texts in slices(batches):
            sets = [shingles(text) for text in texts]
            signed = [signer.sign(s) if len(s) else (none, none) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    keys,
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    _lists([bands for bands, _ in signed]),
                    _lists([bits for _, bits in signed]),
                ],
                ["doc_id", "n_shingles", "set_hash", "bands", "bits"],
            )

    return docs.mapInArrow(
        run,
        "doc_id bigint, n_shingles bigint, set_hash binary, bands array<bigint>, bits array<bigint>",
    )


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its full set of shingle hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in slices(batches):
            sets = _lists([shingles(text) for text in texts])
            yield pa.RecordBatch.from_arrays([keys, sets], ["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id bigint, shingles array<bigint>")


def _long_enough(n: Column, m: Column) -> Column:
    """Sets whose sizes differ too much can't be similar."""
    return 100 * F.least(n, m) >= MIN_SIMILARITY_PERCENT * F.greatest(n, m)


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("s"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("t"))
    n, m = F.size("s"), F.size("t")
    common = F.size(F.array_intersect("s", "t"))
    similar = 100 * common >= MIN_SIMILARITY_PERCENT * (n + m - common)
    return pairs.join(left, "a").join(right, "b").where(_long_enough(n, m) & similar).select("a", "b")


def _stars(buckets: DataFrame) -> DataFrame:
    """Each bucket's members paired with the one that meets the most others."""
    met = buckets.groupBy("doc_id").agg(F.sum("size").alias("met"))
    centres = (
        buckets.join(met, "doc_id")
        .groupBy("key")
        .agg(F.max(F.struct("met", (-F.col("doc_id")).alias("minus"))).alias("best"))
        .select("key", (-F.col("best.minus")).alias("b"))
    )
    return (
        buckets.join(centres, "key").where("doc_id != b")
        .select(F.col("doc_id").alias("a"), "b").distinct()
    )


def _between_components(buckets: DataFrame, labels: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs of a bucket's members in different components that may be similar."""
    labelled = buckets.join(
        labels.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    largest = (
        labelled.groupBy("key", "component").agg(F.count("*").alias("n"))
        .groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts"))
        .where("parts > 1").select("key", F.col("top.component").alias("main"))
    )
    rows = labelled.join(largest, "key").join(signed, "doc_id").select(
        "key", "doc_id", "component", (F.col("component") == F.col("main")).alias("in_main"),
        "n_shingles", "bands", *[F.col("bits")[i].alias(f"w{i}") for i in range(BIT_LONGS)],
    )
    x, y = rows.where("not in_main").alias("x"), rows.alias("y")
    differing = sum(F.bit_count(F.col(f"x.w{i}").bitwiseXOR(F.col(f"y.w{i}"))) for i in range(BIT_LONGS))
    once = F.col("y.in_main") | (F.col("x.doc_id") < F.col("y.doc_id"))
    # A pair that shares several buckets is taken from the one of the smallest key.
    first = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.key")
    return x.join(
        y,
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.component") != F.col("y.component")) & once
        & _long_enough(F.col("x.n_shingles"), F.col("y.n_shingles"))
        & (differing <= MAX_DIFFERING_BITS) & first,
    ).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of 0.75 or more; ``component_id`` is the smallest id reachable
    over links and ``kept`` marks the document that has it. Documents without
    words have an empty set and are linked with nothing. Ids are integers; rows
    that repeat an id and text get equal results, rows without an id none.
    """
    staging = Staging(docs.sparkSession, "near-duplicates")
    texts = id_and_text(docs, id_col, text_col).where("doc_id is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text"
    )
    signed = staging.table(signatures(texts), "signatures")
    equal = signed.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("first_id"))
    equal = staging.table(equal, "equal-sets")
    firsts = signed.where("n_shingles > 0").join(
        equal.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])

    members = firsts.select("doc_id", F.explode("bands").alias("key"))
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = staging.table(members.join(sizes, "key"), "buckets")
    ids = staging.table(buckets.select("doc_id").distinct(), "bucket-ids")
    candidates = texts.join(broadcast_ids(ids), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = staging.table(shingle_sets(candidates), "shingles")

    links = staging.table(_links(_stars(buckets), sets), "star-links")
    labels = connected_components(links, staging, "first")
    rest = _links(_between_components(buckets, labels, firsts), sets)
    links = staging.table(
        rest.union(labels.select(F.col("node").alias("a"), F.col("component").alias("b"))), "links"
    )
    staging.drop("buckets", "bucket-ids", "shingles", "star-links")
    labels = connected_components(links, staging, "all").withColumnRenamed("node", "first_id")

    found = equal.join(labels, "first_id", "left").select(
        "set_hash", F.coalesce("component", "first_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n_shingles", "set_hash").join(found, "set_hash", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )
