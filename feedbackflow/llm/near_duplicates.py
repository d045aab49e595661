"""Group documents whose sets of five-word shingles are at least 75 % alike.

1. Each distinct set gets a fast similarity sketch of 200 coordinates. In a round, every shingle is
   hashed to one coordinate and a value, and the coordinate keeps the smallest. Values of earlier
   rounds are smaller than those of later ones, so a set stops after the round that fills its last
   coordinate; from round 200 on each round fills one coordinate for certain. Two sets agree in a
   coordinate with a chance equal to their similarity.
2. Sets that agree in all 5 coordinates of one of 40 bands are candidates. Two sets that are 75 %
   alike are missed with a chance of 2 in 100,000, more similar ones with less.
3. Candidates are confirmed on their full shingle sets, and links joined to components.

A band's bucket can hold a great many sets, so its pairs aren't listed. Each set is first compared
with the most alike of two random members of each of its buckets, which joins nearly all of a group. Only the sets
that are then outside their bucket's largest component are compared with the bucket's other
components; no further pair can change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedbackflow.llm.components import connected_components
from feedbackflow.llm.packed import pack_texts, unpacked
from feedbackflow.llm.words import mix, odd_constants, shingle_hashes, texts_of
from feedbackflow.session import pin, store

COORDINATES = 200
BANDS, BAND_ROWS = 40, 5
LEAST_PERCENT = 75
FIRST_PARTNERS = 4
MEMBERS_A_TASK = 256
VALUES_AT_ONCE = 2048

# One bit of 192 coordinates. Sets that are 75 % alike differ in 24 bits on average, with a
# standard deviation of 4.6. A difference above 46, whose chance is one in a million, rules a pair
# out.
SAMPLED_BITS, MOST_DIFFERENT_BITS = 192, 46

_ROUNDS = odd_constants(2 * COORDINATES, 11)
_BAND_MULTIPLIERS = odd_constants(BAND_ROWS, 13)
_BAND_SEEDS = odd_constants(BANDS, 14)
_EMPTY = np.uint64(2**64 - 1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The 200 coordinates of a set of 64-bit shingle hashes (at least one).

    Small sets take several rounds at once; values of rounds that come after the last coordinate
    has been filled change nothing, since they are larger.
    """
    coordinates = np.full(COORDINATES, _EMPTY)
    step = max(1, VALUES_AT_ONCE // len(shingles))
    for start in range(0, COORDINATES, step):
        rounds = np.arange(start, min(start + step, COORDINATES), dtype=np.uint64)
        multipliers = _ROUNDS[start : start + len(rounds), None]
        values = mix(shingles * multipliers + multipliers)
        # The round is the highest 9 bits, so that an earlier one always wins.
        ranked = (values >> np.uint64(9)) | (rounds << np.uint64(55))[:, None]
        places = (values & np.uint64(0xFFFFFFFF)) * np.uint64(COORDINATES) >> np.uint64(32)
        np.minimum.at(coordinates, places.ravel().astype(np.intp), ranked.ravel())
        if coordinates.max() != _EMPTY:
            return coordinates
    for place in np.flatnonzero(coordinates == _EMPTY):
        multiplier = _ROUNDS[COORDINATES + place]
        coordinates[place] = ((mix(shingles * multiplier + multiplier) >> np.uint64(9)).min()
                              | np.uint64(int(COORDINATES + place) << 55))
    return coordinates


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bits, bands = [], [], [], []
        for text in texts_of(batch):
            shingles = shingle_hashes(text)
            sizes.append(len(shingles))
            if not len(shingles):
                keys.append(None), bits.append(None), bands.append(None)
                continue
            # 128 bits that stand for the whole set.
            keys.append([int(mix(shingles).sum(dtype=np.uint64).view(np.int64)),
                         int(mix(shingles * _BAND_SEEDS[0]).sum(dtype=np.uint64).view(np.int64))])
            scrambled = mix(sketch(shingles))
            bits.append(np.packbits((scrambled[:SAMPLED_BITS] & np.uint64(1)).astype(np.uint8))
                        .view(np.int64))
            grouped = (scrambled.reshape(BANDS, BAND_ROWS) * _BAND_MULTIPLIERS).sum(1, np.uint64)
            bands.append(mix(grouped + _BAND_SEEDS).view(np.int64))
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, longs),
             pa.array(bits, longs), pa.array(bands, longs)],
            ["id", "n_shingles", "set_key", "bits", "bands"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between each pivot and the members that follow it."""
    pivot, pivot_set = None, None
    for batch in batches:
        found = []
        for b, a, text in zip(batch.column("pivot").to_pylist(), batch.column("member").to_pylist(),
                              unpacked(batch), strict=True):
            own = shingle_hashes(text)
            if a is None:
                pivot, pivot_set = b, own
                continue
            assert pivot == b
            small, large = sorted((own, pivot_set), key=len)
            if 100 * len(small) < LEAST_PERCENT * len(large):
                continue
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            common = int((large[at] == small).sum())
            if 100 * common >= LEAST_PERCENT * (len(own) + len(pivot_set) - common):
                found.append((a, b))
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that are alike enough, judged on their whole shingle sets.

    The members of a pivot ``b`` are dealt over as many tasks as they need, each with its own copy
    of the pivot's text; a task holds two sets at a time.
    """
    counts = pairs.groupBy("b").agg(F.ceil(F.count("*") / MEMBERS_A_TASK).alias("parts"))
    dealt = pairs.join(counts, "b").select(
        "a", "b", F.expr("pmod(xxhash64(a), parts)").alias("part"))
    needed = dealt.select(F.col("a").alias("id"), F.col("b").alias("pivot"), "part",
                          F.col("a").alias("member")).unionByName(
        dealt.select(F.col("b").alias("id"), F.col("b").alias("pivot"), "part",
                     F.lit(None).cast("long").alias("member")).distinct())
    rows = (needed.join(texts, "id").select("pivot", "part", "member", "packed")
            .repartition("pivot", "part")
            .sortWithinPartitions("pivot", "part", F.col("member").asc_nulls_first()))
    return pin(rows.mapInArrow(_confirm, "a long, b long"))


def _differing_bits(x: str, y: str) -> Column:
    return sum((F.bit_count(F.col(x)[k].bitwiseXOR(F.col(y)[k])) for k in range(1, 3)),
               F.bit_count(F.col(x)[0].bitwiseXOR(F.col(y)[0])))


def _links(sets: DataFrame, documents: DataFrame) -> DataFrame:
    """Links between distinct sets that connect all sets that any chain of links connects."""
    # Most buckets hold a single set, so all that is shuffled for them is two numbers a row.
    bands = sets.select("rep", F.explode("bands").alias("bucket"))
    shared = (bands.groupBy("bucket").agg(F.min("rep").alias("least"), F.max("rep").alias("most"))
              .filter("least < most").select("bucket"))
    crowded = pin(bands.join(shared, "bucket").join(sets.select("rep", "bits"), "rep"))
    # Two members of each bucket, other ones in each bucket that the same sets share.
    drawn = F.struct(F.xxhash64("rep", "bucket").alias("draw"), "rep", "bits")
    ends = crowded.groupBy("bucket").agg(F.array(F.min(drawn), F.max(drawn)).alias("ends"))
    near = crowded.join(ends, "bucket").select("rep", "bits", F.explode("ends").alias("end")).select(
        "rep", F.col("end.rep").alias("partner"), _differing_bits("bits", "end.bits").alias("far"))
    # At most 80 partners a set, two for each band.
    first = (near.filter((F.col("rep") != F.col("partner")) & (F.col("far") <= MOST_DIFFERENT_BITS))
             .groupBy("rep").agg(F.array_sort(F.collect_set(F.struct("far", "partner"))).alias("all"))
             .select(F.col("rep").alias("a"),
                     F.explode(F.slice("all", 1, FIRST_PARTNERS)["partner"]).alias("b")))
    # Stored, their size is known: while they are few, Spark picks the texts without a shuffle.
    involved = store(crowded.select(F.col("rep").alias("id")).distinct(), "crowded_sets")
    texts = pin(pack_texts(documents).join(involved, "id", "left_semi"))
    labels = connected_components(_confirmed(first, texts))
    return labels.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(
        _confirmed(_undecided(crowded, labels, texts), texts))


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingle_hashes(text).view(np.int64) for text in unpacked(batch)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])


def _undecided(crowded: DataFrame, labels: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs that share a bucket's sets and may be alike, though they have other ``labels`` yet.

    If all sets order their shingles in one way, here the rarest first, a pair's first common
    shingle tells how many more it can have at most. Pairs for which that is too few are left out,
    which is exact and leaves little more than the true links.
    """
    members = pin(crowded.select("bucket", "rep").join(labels, F.col("rep") == F.col("node"), "left")
                  .select("bucket", "rep", F.coalesce("component", "rep").alias("component")))
    largest = (members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
               .groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"),
                                      F.count("*").alias("components"))
               .filter("components > 1").select("bucket", F.col("main.component").alias("main")))
    sets = members.join(largest, "bucket").groupBy(F.col("rep").alias("id")).agg(
        F.first("component").alias("component"),
        F.max(F.col("component") != F.col("main")).alias("outside"))
    shingles = pin(texts.join(sets.select("id"), "id").mapInArrow(
        _shingles, "id long, shingles array<long>").select(
        "id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1")
    shared = shingles.join(common, "shingle")
    # A set's own shingles come first; ``place`` counts from 1.
    of_set = Window.partitionBy("id")
    place = (F.row_number().over(of_set.orderBy("sets", "shingle"))
             + F.col("n") - F.count("*").over(of_set))
    front = pin(shared.withColumn("place", place)
                .filter(f"100 * (n - place + 1) >= {LEAST_PERCENT} * n")
                .join(sets, "id").select("shingle", "id", "component", "outside", "n", "place"))
    x, y = front.alias("x"), front.filter("outside").alias("y")
    most = F.least(F.expr("x.n - x.place"), F.expr("y.n - y.place")) + 1
    return (x.join(y, F.expr("x.shingle = y.shingle AND x.component <> y.component "
                             "AND (x.id < y.id OR NOT x.outside)")
                   & (most * (100 + LEAST_PERCENT) >= F.expr("x.n + y.n") * LEAST_PERCENT))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that a chain of links reaches, the document's own included,
    and ``kept`` marks the document that bears it. Ids are distinct integers; rows without an id
    are left out. Null texts and texts without words have no shingles and no links. Other columns
    are ignored. An empty table gives an empty result.
    """
    documents = documents.select(F.col(id_column).cast("long").alias("id"),
                                 F.col(text_column).alias("text")).filter("id IS NOT NULL")
    signatures = pin(documents.mapInArrow(
        _signatures, "id long, n_shingles long, set_key array<long>, bits array<long>, "
                     "bands array<long>"))
    # Texts with the same set, a hot text's copies above all, count as one from here on.
    sets = pin(signatures.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("rep"), F.first("bits").alias("bits"), F.first("bands").alias("bands")))
    components = connected_components(_links(sets, documents))
    named = sets.select("set_key", "rep").join(
        components, F.col("rep") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "rep").alias("component"))
    return (signatures.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
