"""N-gram Jaccard join: every pair of documents whose shingle sets are similar enough.

Candidates. Two sets of sizes n and m with Jaccard similarity t or more differ in
at most (1 - t) / (1 + t) * (n + m) shingles. Sizes are cut into bands so wide that
linked documents lie in the same or in adjacent bands. For each pair of adjacent
bands, shingles are dealt by hash to a few more parts than linked sets can differ
in, so some part is equal in both. A tile holds the documents of two adjacent bands
that agree in one whole part. No shingle shared by many documents makes a tile by
itself, and every linked pair shares a tile.

Verification. Each document has a hashed bitmap as its signature. Bits that only one
of two signatures has count shingles that only one set has, which bounds
the overlap from above. In long documents nearly all of these bits are set, so pairs that
pass are compared by sketches as long as their sets are large. The pairs left are
settled by intersecting their sorted shingle arrays; most of them are links, so the
arrays that move grow with the links, not with the pairs that share a passage.

Tiles may hold thousands of near copies, so pairs are not written out. First each
document is compared with one leader per tile. Tiles whose members are then all
connected have nothing more to find; in the others, members of different components
are compared pair by pair, large tiles in blocks. Near copies share many tiles, so each
node knows its largest ones, and a pair counts in the first of them that both name.
Documents with equal shingle sets are one node throughout.

Joins that move texts or shingles are sort-merge joins at every size: what they cost on a
small table tells what they will on a large one.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.graph import connected_components
from promolens.llm.shingles import mix, shingle_sets
from promolens.sources.files import Workspace

# Partitions of the shingle hashes that a document may try until few parts are empty.
TRIES = 32
SIGNATURE_WORDS = 16
LEADERS = 4
# Members of a tile that are compared at once, on average.
BLOCK_NODES = 1024
# Largest tiles that each node names.
NAMED_TILES = 8
# Sets that a task remembers, to list the tiles of exact copies only once.
RECENT_SETS = 1 << 20
# Bits of the hash that names a set.
NODE_BITS = 64


class Tiling:
    """Tile keys of a shingle set for the similarity ``t``."""

    def __init__(self, t: float) -> None:
        if not 0.7 <= t <= 1:
            raise ValueError("tiles need a similarity from 0.7 to 1")
        self.t = t
        self.width = max(math.log(1 / t) * (1 + 1e-9), 1e-6)
        self.parts: dict[int, tuple[int, int]] = {}

    def band(self, n: int) -> int:
        return int(math.log(n) / self.width)

    def layout(self, upper: int) -> tuple[int, int]:
        """Number of parts for the bands ``upper`` - 1 and ``upper``, and how many
        of them may be empty in a document without hiding its links."""
        if upper not in self.parts:
            largest = math.exp((upper + 1) * self.width)
            differ = int((1 - self.t) / (1 + self.t) * 2 * largest + 1e-6)
            smallest, spare, empty = largest * self.t**2, 0, 1.0
            while spare <= differ and spare < empty + empty**0.5:
                spare += 1
                empty = (differ + 1 + spare) * math.exp(-smallest / (differ + 1 + spare))
            self.parts[upper] = differ + 1 + spare, spare
        return self.parts[upper]

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Keys of all tiles that a document with these sorted hashes lies in.

        Of two linked documents' parts, more than ``spare`` are equal. If one of
        the two has no more than ``spare`` empty parts, an equal part is not empty.
        If both have more, both deal their shingles anew; after the last try,
        empty parts make keys as well.
        """
        found = []
        band = self.band(len(shingles))
        for upper in (band, band + 1):
            n_parts, spare = self.layout(upper)
            if n_parts == 1 + spare:  # so small that only equal sets are linked
                continue
            for attempt in range(TRIES):
                hashes = shingles if attempt == 0 else np.sort(mix(shingles + np.uint64(attempt)))
                part = ((hashes >> np.uint64(32)) * np.uint64(n_parts)) >> np.uint64(32)
                first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
                sums = np.add.reduceat(mix(hashes), first)
                tag = np.uint64((upper * TRIES + attempt) << 32)
                found.append(mix(sums ^ mix(part[first] + tag)))
                empty = n_parts - len(first)
                if empty <= spare:
                    break
            else:
                missing = np.setdiff1d(np.arange(n_parts, dtype=np.uint64), part[first])
                found.append(mix(missing + tag))
        return np.concatenate([np.zeros(0, dtype=np.uint64), *found])


def signature(shingles: np.ndarray) -> np.ndarray:
    """Bitmap of ``SIGNATURE_WORDS`` 64-bit words with a bit set for every shingle."""
    bits = np.zeros(64 * SIGNATURE_WORDS, dtype=bool)
    bits[(shingles % np.uint64(len(bits))).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").view(np.int64)


def sketch(shingles: np.ndarray) -> bytes:
    """Bitmap with a bit or more per shingle, set where an odd number of shingles fall."""
    size = 1 << max(6, (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles % np.uint64(size)).astype(np.int64), minlength=size)
    return np.packbits(counts % 2 == 1, bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """The fewest shingles that only one of two sets can have by their sketches."""
    short, long = sorted((np.frombuffer(x, dtype=np.uint64) for x in (a, b)), key=len)
    folded = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)
    return int(np.bitwise_count(folded ^ short).sum())


def _close_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (a, b) of nodes, those whose sketches allow a link."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, *sketches = (batch.column(c).to_pylist() for c in ("total", "sketch_a", "sketch_b"))
            differ = [least_difference(*x) for x in zip(*sketches)]
            fits = [100 * (n - d) >= percent * (n + d) for n, d in zip(total, differ)]
            yield batch.select(["a", "b"]).filter(pa.array(fits, pa.bool_()))

    for side in ("a", "b"):
        ends = nodes.select(F.col("node").alias(side), F.col("of.n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))
        pairs = pairs.hint("merge").join(ends, side)
    pairs = pairs.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("total"), "sketch_a", "sketch_b")
    return pairs.mapInArrow(close, "a long, b long")


def _enough(overlap: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (n_a + n_b - overlap)


def _most_shared(a: Column, b: Column) -> Column:
    """The most shingles that two nodes can share by their sizes and signatures (structs)."""

    def only(x: Column, y: Column) -> Column:
        words = [F.bit_count(x["bits"][i].bitwiseAND(F.bitwise_not(y["bits"][i]))) for i in range(SIGNATURE_WORDS)]
        return functools.reduce(operator.add, words)

    return F.least(a["n"] - only(a, b), b["n"] - only(b, a))


def _pairs_of_tile(rows: dict[str, np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Nodes of different components in one block of a tile whose signatures allow a link."""
    n, bits, component, block, named = (rows[c] for c in ("n", "bits", "component", "block", "named"))
    bits = bits.view(np.uint64)  # of a negative number, bitwise_count counts the bits of its absolute value
    unmarked = n - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    step = max(1, (1 << 16) // len(n))
    for low in range(0, len(n), step):
        part = slice(low, low + step)
        shared = np.bitwise_count(bits[part, None] & bits[None]).sum(axis=2, dtype=np.int64)
        most = np.minimum(unmarked[part, None], unmarked[None]) + shared
        fits = 100 * most >= percent * (n[part, None] + n[None] - most)
        fits &= component[part, None] < component[None]
        if rows["low"][0] != rows["high"][0]:
            fits &= block[part, None] != block[None]
        a, b = np.nonzero(fits)
        a += low
        both = (named[a][:, :, None] == named[b][:, None, :]).any(axis=2)
        first = named[a, both.argmax(axis=1)]
        here = ~both.any(axis=1) | (first == rows["tile"][0])
        yield rows["node"][a[here]], rows["node"][b[here]]


def _open_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes of different components that share a tile and may be linked.

    ``members`` has ``tile``, its ``size``, ``node``, ``component``, ``n``, ``bits`` and
    ``named``. Tiles are cut into blocks of bounded size, and each pair of blocks is
    compared by itself.
    """
    keys = ["tile", "low", "high"]
    blocks = F.floor(F.col("size") / BLOCK_NODES) + 1
    dealt = members.withColumn("block", F.pmod(F.xxhash64("node"), blocks))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    dealt = dealt.select(
        "tile", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "node", "component", "n", "bits", "named",
    )

    def found(rows: dict[str, np.ndarray], ends: np.ndarray) -> pa.RecordBatch:
        pairs = [(np.zeros(0, dtype=np.int64),) * 2]
        for low, high in zip(ends[:-1], ends[1:]):
            pairs += _pairs_of_tile({c: x[low:high] for c, x in rows.items()}, percent)
        a, b = map(np.concatenate, zip(*pairs))
        return pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}  # the last block so far, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = {}
            for name, column in zip(batch.schema.names, batch.columns):
                nested = pa.types.is_list(column.type)
                rows[name] = column.flatten().to_numpy().reshape(len(column), -1) if nested else column.to_numpy()
            if held:
                rows = {c: np.concatenate([held[c], x]) for c, x in rows.items()}
            new = np.any([rows[c][1:] != rows[c][:-1] for c in keys], axis=0)
            ends = np.r_[0, np.flatnonzero(new) + 1]
            yield found(rows, ends)
            held = {c: x[ends[-1] :] for c, x in rows.items()}
        if held:
            yield found(held, np.array([0, len(held["tile"])]))

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long").distinct()


def _set_hash(shingles: np.ndarray, bits: int = 64) -> int:
    return int(np.add.reduce(mix(shingles)).view(np.int64)) >> (64 - bits)


def _tile_leaders(members: DataFrame) -> DataFrame:
    """``tile``, ``node`` and ``leader`` for all tiles that two or more nodes share.

    ``members`` may repeat rows. They are shuffled once and sorted so that the leader of a
    tile comes first; the pass over them holds one row back. A node lies in many tiles,
    so even a tile that all nodes share is a small part of the rows.
    """

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tile, node and leader of the last row so far, and whether its tile is known to be shared.
        last: tuple[int, int, int, bool] | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            tile, node = (batch.column(c).to_numpy() for c in ("tile", "node"))
            if last:
                tile, node = np.r_[last[0], tile], np.r_[last[1], node]
            new_tile = np.r_[True, tile[1:] != tile[:-1]]
            distinct = new_tile | np.r_[True, node[1:] != node[:-1]]
            tile, node, new_tile = tile[distinct], node[distinct], new_tile[distinct]
            first = np.flatnonzero(new_tile)
            of = np.cumsum(new_tile) - 1
            leader = node[first][of]
            shared = (np.diff(np.r_[first, len(tile)]) > 1)[of]
            if last:
                leader[of == 0] = last[2]
                shared[of == 0] |= last[3]
            ready = shared.copy()
            ready[0] &= not (last and last[3])  # that row went out with its own batch
            last = int(tile[-1]), int(node[-1]), int(leader[-1]), bool(shared[-1])
            yield pa.RecordBatch.from_pydict({"tile": tile[ready], "node": node[ready], "leader": leader[ready]})

    # Tiles of one group take one of a few leaders, so that a copy far from one may be close to another.
    rank = F.xxhash64("node", F.pmod("tile", F.lit(LEADERS)))
    ordered = members.repartition("tile").sortWithinPartitions("tile", rank, "node")
    return ordered.mapInArrow(lead, "tile long, node long, leader long")


def jaccard_components(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of documents connected by links of Jaccard ``similarity`` or more.

    ``docs`` needs ``doc_id`` and ``text``. A document's set holds its distinct
    shingles of ``words`` words, A-Z lower-cased; a shorter text is one shingle.
    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links reach. A document without words (or with a null text)
    is linked with nothing. Rows that repeat a ``doc_id`` are returned each. Documents
    without a ``doc_id`` are linked like others, but never name a component.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near_duplicates")
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    percent = round(100 * similarity)

    bits = NODE_BITS
    clashes: dict[int, int] = {}

    def node_of(shingles: np.ndarray) -> int:
        """Name of a set. Where two sets have the same hash, all but one go by a second hash."""
        node = _set_hash(shingles, bits)
        if node in clashes and (twin := _set_hash(~shingles)) != clashes[node]:
            return twin
        return node

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in shingle_sets(batches, words):
            node = [node_of(x) if len(x) else None for x in found]
            twin = [_set_hash(~x) if len(x) else None for x in found]
            columns = {"doc_id": ids, "n": [len(x) for x in found], "node": node, "twin": twin}
            columns = {c: pa.array(x, pa.int64()) for c, x in columns.items()}
            columns["bits"] = pa.array([signature(x) for x in found], pa.list_(pa.int64()))
            columns["sketch"] = pa.array([sketch(x) for x in found], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiling = Tiling(similarity)
        recent: set[int] = set()
        for _, found in shingle_sets(batches, words):
            new = {node: x for x in found if len(x) and (node := node_of(x)) not in recent}
            if len(recent) > RECENT_SETS:
                recent.clear()
            recent.update(new)
            keys = [tiling.keys(x) for x in new.values()]
            nodes = np.repeat(np.array(list(new), dtype=np.int64), [len(k) for k in keys])
            tiles = np.concatenate([np.zeros(0, dtype=np.uint64), *keys])
            yield pa.RecordBatch.from_pydict({"tile": tiles.view(np.int64), "node": nodes})

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in shingle_sets(batches, words):
            hashes = pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({"node": pa.array([node_of(x) for x in found], pa.int64()), "shingles": hashes})

    sized = work.keep(texts.mapInArrow(sets, "doc_id long, n long, node long, twin long, bits array<long>, sketch binary"))
    by_hash = sized.filter("n > 0").groupBy("node").agg(F.min("twin").alias("kept"), F.max("twin").alias("other"))
    clashes.update((r["node"], r["kept"]) for r in by_hash.filter("kept != other").collect())
    if clashes:  # a handful among billions of sets
        second = [F.when((F.col("node") == node) & (F.col("twin") != kept), F.col("twin")) for node, kept in clashes.items()]
        sized = sized.withColumn("node", F.coalesce(*second, "node"))
    nodes = work.keep(
        sized.filter("n > 0")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first_id"), F.first(F.struct("n", "bits")).alias("of"), F.first("sketch").alias("sketch"))
    )
    shared = work.keep(_tile_leaders(texts.mapInArrow(tiles, "tile long, node long")))

    def end(table: DataFrame, side: str, column: str) -> DataFrame:
        return table.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}"))

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of nodes that are linked, of pairs whose signatures allow it."""
        pairs = work.keep(_close_pairs(pairs, nodes, percent))
        ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        wanted = nodes.join(ends, "node").select("node", "first_id", "of.n")
        read = texts.join(wanted.hint("merge"), texts["doc_id"].eqNullSafe(wanted["first_id"]), "left_semi")
        read = read.mapInArrow(features, "node long, shingles array<long>").dropDuplicates(["node"])
        known = work.keep(read.join(ends.hint("merge"), "node"))
        exact = pairs.hint("merge").join(end(known, "a", "shingles"), "a").hint("merge").join(end(known, "b", "shingles"), "b")
        overlap = F.size(F.array_intersect("shingles_a", "shingles_b"))
        return work.keep(
            exact.filter(_enough(overlap, F.size("shingles_a"), F.size("shingles_b"), percent)).select("a", "b")
        )

    led = shared.filter("node != leader").select("node", "leader").distinct()
    led = led.join(nodes.select("node", F.col("of").alias("own")), "node")
    led = led.join(nodes.select(F.col("node").alias("leader"), F.col("of").alias("other")), "leader")
    led = led.withColumn("most", _most_shared(F.col("own"), F.col("other")))
    led = led.filter(_enough(F.col("most"), F.col("own.n"), F.col("other.n"), percent))
    # A node meets many leaders of its group. Two are tried: the first one, which others try too, and the closest one.
    tried = led.groupBy("node").agg(F.array(F.min("leader"), F.max_by("leader", F.struct("most", "leader"))).alias("leaders"))
    tried = tried.select("node", F.explode("leaders").alias("leader"))
    led = work.keep(tried.select(F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b")).distinct())
    links = verified(led)
    groups = connected_components(links, "a", "b")
    placed = work.keep(
        shared.join(groups, "node", "left").select("tile", "node", F.coalesce("component", "node").alias("component"))
    )
    sizes = placed.groupBy("tile").agg(
        F.min("component").alias("c1"), F.max("component").alias("c2"), F.count("*").alias("size")
    )
    mixed = work.keep(placed.join(sizes.filter("c1 != c2").select("tile", "size"), "tile"))
    largest = F.sort_array(F.collect_list(F.struct((-F.col("size")).alias("order"), "tile")))
    named = mixed.groupBy("node").agg(largest.alias("tiles"))
    # Fewer tiles than that: the last one is named again.
    places = F.sequence(F.lit(0), F.lit(NAMED_TILES - 1))
    named = named.select(
        "node", F.transform(places, lambda i: F.col("tiles.tile")[F.least(i, F.size("tiles") - 1)]).alias("named")
    )
    named = named.join(nodes.select("node", "of.n", "of.bits"), "node")
    rest = _open_pairs(mixed.join(named, "node"), percent)
    rest = work.keep(rest.join(led, ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        groups = connected_components(links.union(verified(rest)), "a", "b")

    smallest = nodes.join(groups, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("group"))
    first = smallest.groupBy("group").agg(F.min("first_id").alias("component_id"))
    classes = smallest.join(first, "group").select("node", "component_id")
    return work.finish(
        sized.join(classes, "node", "left").select(
            "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
        )
    )


def keep_one_per_group(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` without near duplicates: of each group the smallest ``doc_id`` stays.

    Rows that repeat a ``doc_id`` stay or go together.
    """
    gone = jaccard_components(docs, **limits).filter("doc_id != component_id").select(F.col("doc_id").alias("gone"))
    return docs.join(gone.hint("merge"), docs["doc_id"] == gone["gone"], "left_anti")
