"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's fingerprint has a bit set where more than half of its shingles'
hashes do.  Two fingerprints are linked if they differ in at most ``radius``
bits.  Equal fingerprints are folded first.  The rest is dealt into tiles by
how many bits are set in each 16-bit quarter.  Fingerprints within the radius
differ by no more than the radius in the sum of these counts, so all other
pairs of tiles are skipped, and no link is lost.  Each remaining pair of tiles
is compared with exclusive-or and bit counts, and hands on a spanning forest
of its links instead of all of them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.common import indexes, lower_ascii, stored, words
from textloom.llm.components import connected_components

QUARTERS = 4
#: Hashes or pairs handled at once, for bounded memory.
PIECE = 1 << 19


def majority(starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each document the number whose bits are set in over half of its
    hashes.  ``starts`` has where each document's hashes begin, and the end."""
    sizes = np.diff(starts)
    full = np.flatnonzero(sizes)
    begins, counts = starts[full], np.zeros((len(full), 64), np.int64)
    for at in range(0, len(hashes), PIECE):
        piece = np.ascontiguousarray(hashes[at : at + PIECE])
        bits = np.unpackbits(piece.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        first = np.searchsorted(begins, at, "right") - 1
        last = np.searchsorted(begins, at + len(piece), "left")
        cuts = np.maximum(begins[first:last] - at, 0)
        counts[first:last] += np.add.reduceat(bits, cuts, axis=0, dtype=np.int32)
    out = np.zeros(len(sizes), np.int64)
    out[full] = np.packbits(2 * counts > sizes[full, None], axis=1, bitorder="little").view(np.int64).ravel()
    return out


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("hashes")
        starts = lists.offsets.to_numpy()
        values = lists.values.to_numpy()[starts[0] : starts[-1]] if len(batch) else np.zeros(0, np.int64)
        found = majority(starts - starts[0], values) if len(batch) else values
        columns = [batch.column("doc_id"), batch.column("digest"), pa.array(found, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "fingerprint"])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(doc_id, digest, fingerprint) for every row; a text without words has
    fingerprint 0.  ``digest`` tells the texts of rows with one id apart."""
    text = F.col(text_col)
    # The word list is a column of its own, so that it is made once per text.
    listed = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("digest"), words(lower_ascii(text)).alias("w"))
    n = F.size("w")
    runs = F.transform(indexes(n - (shingle - 1)), lambda i: F.xxhash64(F.concat_ws(" ", *[F.col("w")[i + k] for k in range(shingle)])))
    whole = F.when(n > 0, F.array(F.xxhash64(F.concat_ws(" ", "w")))).otherwise(F.array().cast("array<bigint>"))
    hashed = listed.select("doc_id", "digest", F.when(n >= shingle, runs).otherwise(whole).alias("hashes"))
    return hashed.mapInArrow(_fingerprint_batches, "doc_id bigint, digest bigint, fingerprint bigint")


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give a[k] and b[k] the same root for every k, the smallest there is."""
    while True:
        x, y = root[a], root[b]
        if not (apart := x != y).any():
            return
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def linked(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest, as two lists of fingerprints, of the links between
    those of ``a`` and those of ``b``."""
    both = np.concatenate([a, b])
    root = np.arange(len(both))
    rows = max(1, PIECE // max(1, len(b)))
    for at in range(0, len(a), rows):
        i, j = np.nonzero(np.bitwise_count(a[at : at + rows, None] ^ b[None, :]) <= radius)
        _unite(root, i + at, j + len(a))
    hung = np.flatnonzero(root != np.arange(len(both)))
    return both[hung], both[root[hung]]


def _compare(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("a"), batch.column("b")
            at, bt = a.offsets.to_numpy(), b.offsets.to_numpy()
            av, bv = a.values.to_numpy().view(np.uint64), b.values.to_numpy().view(np.uint64)
            found = [linked(av[at[k] : at[k + 1]], bv[bt[k] : bt[k + 1]], radius) for k in range(len(batch))]
            ends = [np.concatenate([f[e] for f in found] or [np.zeros(0, np.uint64)]).view(np.int64) for e in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["u", "v"])

    return compare


def fingerprint_links(prints: DataFrame, radius: int = 3, tile_rows: int = 4096) -> DataFrame:
    """(u, v) links that join all of ``prints`` (one column of distinct
    fingerprints) within ``radius`` bits of each other into their groups."""
    fp = F.col(prints.columns[0])
    counts = [F.bit_count(F.shiftrightunsigned(fp, 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(QUARTERS)]
    # Counts reach 16 and neighbours -3 to 19: digits to base 64 keep them apart.
    cell = sum((c.cast("bigint") + 16) * 64**k for k, c in enumerate(counts))
    placed = stored(prints.select(fp.alias("fp"), cell.alias("cell")), "fingerprints")
    largest = placed.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
    part = F.pmod(F.xxhash64("fp"), F.lit(largest // tile_rows + 1))
    tiles = placed.groupBy("cell", part.alias("part")).agg(F.collect_list("fp").alias("fps"))
    steps = [d for d in itertools.product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, d)) <= radius and d >= (0,) * QUARTERS]
    reach = F.array(*[F.lit(sum(x * 64**k for k, x in enumerate(d))) for d in steps])
    # Pairs of tile numbers are spread first and fetch their tiles then, so that
    # a crowded cell is compared by all tasks.
    numbers = placed.select("cell", part.alias("part")).distinct()
    left = numbers.select(F.explode(reach).alias("step"), F.col("cell").alias("cell_a"), F.col("part").alias("part_a"))
    near = left.withColumn("cell", F.col("cell_a") + F.col("step")).join(numbers, "cell").filter("step != 0 or part_a <= part")
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = near.drop("step").repartition(tasks, "cell_a", "part_a", "cell", "part")
    first = tiles.select(F.col("cell").alias("cell_a"), F.col("part").alias("part_a"), F.col("fps").alias("a"))
    pairs = near.join(first, ["cell_a", "part_a"]).join(tiles.withColumnRenamed("fps", "b"), ["cell", "part"])
    return pairs.select("a", "b").mapInArrow(_compare(radius), "u bigint, v bigint")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, radius: int) -> DataFrame:
    """(doc_id, digest, fingerprint, component, component_id) for every row;
    ``component`` is the fingerprint that stands for the group."""
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = stored(fingerprint_links(first.select("fingerprint"), radius), "fingerprint-links")
    groups = connected_components(links)
    named = first.join(groups, first.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(names, "component").drop("first_id"), "fingerprint")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint bigint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id among the documents that chains of
    links reach, itself included.  Texts without words share fingerprint 0
    and are linked like any other.  Null ids are kept and never name a group
    unless it has no other id.
    """
    return _grouped(docs, id_col, text_col, shingle, radius).select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near copies: one with the
    smallest id.

    Rows that share an id are documents of their own: different texts all
    stay, and of equal rows, as in a table that was loaded twice, one does.
    Rows without an id are kept.  Other columns are kept as they are.
    """
    rows = _grouped(docs, id_col, text_col, shingle, radius).filter("doc_id is not null")
    texts = stored(rows.groupBy("component", "doc_id", "digest").agg(F.count("*").alias("n")), "near-copies")
    first = texts.groupBy("component").agg(F.min(F.struct("doc_id", "digest", "n")).alias("first")).select("first.*")
    again = first.filter("n > 1").select("doc_id", "digest")
    others = texts.select("doc_id", "digest").join(first, ["doc_id", "digest"], "left_anti")
    # All columns of a row travel as one, so that none can clash with the keys.
    packed = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text_col).alias("digest"))
    single = packed.join(others.unionByName(again), ["doc_id", "digest"], "left_anti")
    once = packed.join(again, ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id", "digest"])
    return single.unionByName(once).select("row.*")
