"""Near duplicates: a Jaccard self-join of documents on sets of word n-grams.

Documents with the same set form a class, and one of them stands for it. Each set is ordered
rare elements first. Two sets that are similar enough must then share an element among the
first few of both, so only these prefixes are joined. Pairs are tested by length, by the
position of the shared element and by short signatures before their sets are compared.

A large group of copies shares most prefix elements, and listing all its pairs would take
the square of its size. So each element first links its documents to the smallest of them
alone, which settles those that only two documents share. Only where documents of different
components still share an element are their pairs looked at; pairs within a component could
add nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.words import hash_words, mix, windows
from dimforge.operators.graph import connected_components
from dimforge.plans.storage import discard, stage

#: Counters of the frequency sketch. A frequent element stands out from the elements that
#: share its counter once its count exceeds a few times the square root of their number.
SKETCH_BITS = 20
BLOCK = 1 << 14
#: Documents whose sets are fetched by sending their ids to every task; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct n-gram hashes per text, grouped by row: first row, rows, hashes, and offsets."""
    for words in hash_words(column):
        values, rows = windows(words, size)
        order = np.lexsort((values, rows))
        values, rows = values[order], rows[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
        n = len(words.starts) - 1
        yield words.first_row, n, values[new], np.searchsorted(rows[new], np.arange(n + 1))


def frequency_sketch(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """How many n-grams of all documents fall on each counter: 2^SKETCH_BITS numbers, whatever the input."""
    n_blocks = (1 << SKETCH_BITS) // BLOCK

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for _, _, values, _ in _sets(batch.column(0), size):
                at, counts = np.unique(values >> np.uint64(64 - SKETCH_BITS), return_counts=True)
                total[at.astype(np.int64)] += counts
        if total.any():
            yield _blocks(dict(enumerate(total.reshape(n_blocks, BLOCK))))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        if sums:
            yield _blocks(sums)

    schema = "block int, counts binary"
    partial = docs.select(text).mapInArrow(counted, schema)
    sketch = np.zeros((n_blocks, BLOCK), np.int64)
    for block, counts in partial.repartition(n_blocks // 4, "block").mapInArrow(added, schema).collect():
        sketch[block] += np.frombuffer(counts, np.int64)
    return sketch.ravel()


def _blocks(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.int32()), pa.array([c.tobytes() for c in counts.values()], pa.binary())],
        ["block", "counts"])


def least_overlap(a: Column, b: Column, percent: int) -> Column:
    """Common elements that sets of these sizes need: 100 * both >= percent * (a + b - both)."""
    return F.ceil(F.lit(percent) * (a + b) / F.lit(100.0 + percent) - 1e-9)


def set_rows(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """One row per document: key, size of its set, two hashes of the whole set, and its signature.

    A signature has a bit for every value of the hashes' last bits: whether an odd number of
    elements has it. Its length is the set's size, rounded up to a power of two from 64 on.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, values, ends in _sets(batch.column(1), size):
                sums = []
                for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F):
                    total = np.zeros(len(values) + 1, np.uint64)
                    np.cumsum(mix(values + np.uint64(salt)), out=total[1:])
                    sums.append(pa.array((total[ends[1:]] - total[ends[:-1]]).view(np.int64)))
                sizes = np.diff(ends)
                bits = 1 << np.ceil(np.log2(np.maximum(sizes, 64))).astype(np.int64)
                starts = np.concatenate([[0], np.cumsum(bits)])
                last = (values & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
                odd = np.bincount(np.repeat(starts[:-1], sizes) + last, minlength=starts[-1]) & 1
                signatures = pa.ListArray.from_arrays(pa.array(starts // 64, pa.int32()), pa.array(
                    np.packbits(odd.astype(bool), bitorder="little").view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(sizes), *sums, signatures], ["id", "n", "h1", "h2", "signature"])

    return docs.select(key, text).mapInArrow(summed, "id long, n long, h1 long, h2 long, signature array<long>")


def differing_bits(a: str, b: str) -> Column:
    """Bits in which two signatures differ; each takes an element that only one of the sets has.

    The longer signature is folded to the length of the shorter, as if it had been made with it.
    """
    length = F.least(F.size(a), F.size(b))

    def folded(signature: str) -> Column:
        parts = F.sequence(F.lit(0), F.size(signature) - length, length)
        return F.aggregate(parts, F.array_repeat(F.lit(0).cast("long"), length), lambda total, start: F.zip_with(
            total, F.slice(signature, start + 1, length), lambda x, y: x.bitwiseXOR(y)))

    differing = F.zip_with(folded(a), folded(b), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)


def _prefix_rows(members: DataFrame, sketch: np.ndarray, size: int, percent: int) -> DataFrame:
    """The rarest elements of every set: element, id, set size, and place in the order."""
    shared = members.sparkSession.sparkContext.broadcast(sketch.astype(np.uint64))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, values, ends in _sets(batch.column(1), size):
                rows = np.repeat(np.arange(n), np.diff(ends))
                common = shared.value[(values >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                order = np.lexsort((values, common, rows))
                place = np.arange(len(values)) - ends[rows]
                sizes = np.diff(ends)[rows]
                kept = place <= sizes - -(-percent * sizes // 100)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[order][kept].view(np.int64)), batch.column(0).slice(first, n).take(pa.array(rows[kept])),
                     pa.array(sizes[kept].astype(np.int32)), pa.array(place[kept].astype(np.int32))],
                    ["element", "id", "n", "place"])

    return members.mapInArrow(prefixes, "element long, id long, n int, place int")


def _shared_rows(prefix: DataFrame, percent: int) -> DataFrame:
    """Prefix rows whose element another document of a fitting size has, too.

    Adds `band`, `members` and `hub`. An element's documents are in different bands if their sizes
    rule out every pair between them; a band has so many members, the smallest of which is the
    hub. Of two members only the other one is returned.
    """
    by_size = Window.partitionBy("element").orderBy("n")
    smaller, larger = F.lag("n").over(by_size), F.lead("n").over(by_size)
    reached = smaller >= least_overlap(F.col("n"), smaller, percent)
    fits = reached | (F.col("n") - F.col("place") >= least_overlap(F.col("n"), larger, percent))
    rows = prefix.withColumn("fits", fits).where("fits").drop("fits")
    rows = rows.withColumn("first", F.when(reached, 0).otherwise(1)).withColumn("band", F.sum("first").over(by_size))
    band = Window.partitionBy("element", "band")
    rows = rows.drop("first").withColumns({"members": F.count("id").over(band), "hub": F.min(F.struct("id", "n", "place")).over(band)})
    return rows.where("members > 2 or members = 2 and id <> hub.id")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()


def few(ids: DataFrame) -> DataFrame:
    """Ids or pairs to join with wide rows: sent to every task if they are few, else shuffled."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def verified(pairs: DataFrame, docs: DataFrame, profiles: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough; every pair is compared once."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, values, ends in _sets(batch.column(1), size):
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), lists], ["id", "elements"])

    def both(pairs: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
        side = lambda end: rows.select(F.col("id").alias(end), *(F.col(c).alias(c + end) for c in columns))
        return side("a").join(few(pairs), "a").join(side("b"), "b")

    asked, _ = stage(_ends(pairs), "near")
    profiles = profiles.join(few(asked), "id", "left_semi")
    n, m = F.col("na"), F.col("nb")
    close = both(pairs, profiles, "n", "signature").where(
        differing_bits("signaturea", "signatureb") <= n + m - 2 * least_overlap(n, m, percent))
    close, _ = stage(close.select("a", "b"), "near")
    ids, _ = stage(_ends(close), "near")
    sets, path = stage(docs.join(few(ids), "id", "left_semi").mapInArrow(listed, "id long, elements array<long>"), "near")
    need = least_overlap(F.size("elementsa"), F.size("elementsb"), percent)
    similar = both(close, sets, "elements").where(F.size(F.array_intersect("elementsa", "elementsb")) >= need)
    links, _ = stage(similar.select("a", "b"), "near")
    discard(docs.sparkSession, path)
    return links


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                    percent: int = 75) -> DataFrame:
    """Group documents whose sets of `size`-word n-grams have a Jaccard similarity of at least `percent` %.

    Returns `key`, `n_shingles` (the set's size) and `component_id`, the smallest key that
    similar pairs connect the document to, itself included. A text with fewer than `size`
    words has its whole sequence as its one element. An empty or null text has no elements
    and stands alone. Every row gives a row; rows that repeat a key count as texts of one
    document, and a row with a null key joins the component of an equal text, if there is one.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    classes, _ = stage(set_rows(docs, "id", "text", size), "near")
    first = classes.where("n > 0 and id is not null").groupBy("h1", "h2").agg(F.min("id").alias("rep"))
    rows, _ = stage(classes.drop("signature").join(first, ["h1", "h2"], "left")
                    .select("id", "n", F.when(F.col("n") > 0, F.col("rep")).alias("rep")), "near")
    copies, _ = stage(rows.where("id is not null").groupBy("id").agg(F.min(F.col("id") != F.col("rep")).alias("copy"))
                      .where("copy").select("id"), "near")
    once = docs.where("id is not null").join(few(copies), "id", "left_anti")
    profiles = classes.where("n > 0 and id is not null").select("id", "n", "signature")

    sketch = frequency_sketch(once, "text", size)
    shared, _ = stage(_shared_rows(_prefix_rows(once, sketch, size, percent), percent), "near")

    def near_enough(x: str, y: str) -> Column:
        """Nothing before the first shared element matches, so what follows it bounds the overlap."""
        n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
        return F.least(n - F.col(f"{x}.place"), m - F.col(f"{y}.place")) >= least_overlap(n, m, percent)

    stars, _ = stage(shared.alias("y").where((F.col("id") != F.col("hub.id")) & near_enough("hub", "y"))
                     .select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct(), "near")
    links = verified(stars, once, profiles, size, percent)
    found, _ = stage(connected_components(_ends(links), links, "id", "a", "b"), "near")

    # Where an element still joins different components, look at the pairs between them.
    placed = (shared.where("members > 2").join(few(found), "id", "left")
              .select("element", "band", "id", "n", "place", F.coalesce("component", "id").alias("component")))
    mixed = placed.groupBy("element", "band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi")
    between, _ = stage(placed.join(mixed.select("element", "band"), ["element", "band"]), "near")
    apart = between.alias("x").join(between.alias("y"), (F.col("x.element") == F.col("y.element")) & (F.col("x.band") == F.col("y.band"))
                                    & (F.col("x.component") < F.col("y.component")) & near_enough("x", "y"))
    pairs = apart.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    pairs, _ = stage(pairs.join(stars, ["a", "b"], "left_anti"), "near")
    links = links.unionByName(verified(pairs, once, profiles, size, percent))
    groups = connected_components(_ends(links), links, "id", "a", "b").withColumnRenamed("id", "rep")
    return rows.join(groups, "rep", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "rep", "id").alias("component_id"))
