"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact confirmation.

Documents are compared by their sets of k-word shingles. Equal sets are merged
first, so copies cost one row each from then on. A signature of ``HASHES``
minimum hashes is cut into bands; sets that agree on a band are candidates.

Candidates are compared by batches of their signatures. After each batch, the
matches so far give a posterior of the similarity, and a pair whose chance of
reaching the threshold has fallen below ``MISS`` is dropped. What survives is
confirmed on the full shingle sets.

Large groups are not compared pair by pair. In each band's group, every set is
first compared with one hub, the set with the most copies. Only groups that do
not fall together that way are compared further: between the parts that are
still separate, in blocks of bounded size.

Defined results: null, empty and blank texts have no shingles and are linked
with nothing. A text with fewer than k words is one shingle. Rows without an
id take part like others. Repeated rows are copies of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm.components import connected_components
from cartload.llm.hashset import contains, hash_set
from cartload.llm.rows import in_small_batches, put_back, set_aside, without_rows
from cartload.llm.words import NON_SPACE, WordHasher, shingles
from cartload.session import save_table

BAND_HASHES = 5
BANDS = 32  # a pair of similarity 0.8 shares no band with a chance of 3 in a million
HASHES = BAND_HASHES * BANDS
BATCH = 32  # hashes compared before a pair is judged again
MISS = 1e-5  # chance of dropping a pair that reaches the threshold
SET_BLOCK = 256  # full sets that one task holds at once, twice
SIGNATURE_BLOCK = 4096  # signatures likewise; they are far smaller

_RNG = np.random.default_rng(77)
_FLIPS = _RNG.integers(0, 2**32, (HASHES, 1), dtype=np.uint32)
_FACTORS = _RNG.integers(0, 2**31, (HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The low 16 bits of the least value of every hash function over a set."""
    keys = (shingle_set >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(keys), 4096):
        np.minimum(least, ((keys[i:i + 4096] ^ _FLIPS) * _FACTORS).min(axis=1), out=least)
    return least.astype(np.uint16)


def least_matches(compared: int, threshold: float, miss: float) -> int:
    """Matches that a pair needs after so many hashes to stay in.

    With a uniform prior, the posterior chance of reaching the threshold after
    m matches of n equals that of at most m successes in n + 1 trials.
    """
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= miss:
            return m
    return compared + 1


def plausible(a: np.ndarray, b: np.ndarray, threshold: float, miss: float = MISS) -> np.ndarray:
    """Which pairs of signature rows may reach the threshold, judged batch by batch."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for start in range(0, HASHES, BATCH):
        part = slice(start, start + BATCH)
        matches[alive] += (a[alive, part] == b[alive, part]).sum(axis=1)
        alive = alive[matches[alive] >= least_matches(min(start + BATCH, HASHES), threshold, miss)]
    return alive


def _set_id(shingle_set: np.ndarray) -> bytes:
    return hashlib.blake2b(shingle_set.tobytes(), digest_size=16).digest()


def _sets(column: pa.Array, hasher: WordHasher, k: int) -> Iterator[np.ndarray]:
    for words in hasher.chunks(column):
        for i in range(len(words.offsets) - 1):
            yield shingles(words.hashes[words.offsets[i]:words.offsets[i + 1]], k)


def _profile(k: int) -> Callable:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NON_SPACE)
        for batch in batches:
            sizes, names, signatures = [], [], []
            for own in _sets(batch.column("text"), hasher, k):
                sizes.append(len(own))
                names.append(_set_id(own) if len(own) else None)
                signatures.append(signature(own).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array(names, pa.binary()), pa.array(signatures, pa.binary())],
                ["id", "text_hash", "n_shingles", "set_id", "signature"],
            )

    return profile


def _wanted_sets(k: int, wanted) -> Callable:
    """The shingle sets of texts that may be among the wanted ones."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WordHasher(NON_SPACE), set()
        for batch in batches:
            hashes = batch.column("text_hash").to_numpy(zero_copy_only=False).view(np.uint64)
            keep = [i for i in np.flatnonzero(contains(wanted.value, hashes)).tolist() if hashes[i] not in seen]
            seen.update(hashes[keep])
            for i in range(0, len(keep), 200):
                own = list(_sets(batch.column("text").take(pa.array(keep[i:i + 200])), hasher, k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(s) for s in own], pa.binary()), pa.array([s.tobytes() for s in own], pa.binary())],
                    ["set_id", "shingles"],
                )

    return sets


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, HASHES)


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _prune(threshold: float) -> Callable:
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive = plausible(_matrix(batch.column("signature_a")), _matrix(batch.column("signature_b")), threshold)
            yield _pairs(batch.column("a").to_numpy()[alive], batch.column("b").to_numpy()[alive])

    return prune


def _confirm(percent: int) -> Callable:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for i in range(batch.num_rows):
                a, b = (np.frombuffer(batch.column(c)[i].as_py(), np.uint64) for c in ("shingles_a", "shingles_b"))
                both = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * both >= percent * (len(a) + len(b) - both):
                    keep.append(i)
            yield _pairs(batch.column("a").to_numpy()[keep], batch.column("b").to_numpy()[keep])

    return confirm


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one cell after another, from rows sorted by cell that batches may cut anywhere."""
    parts: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch.column("cell").to_numpy()
        bounds = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
        for start, end in zip(bounds, bounds[1:]):
            if parts and parts[0].column("cell")[0].as_py() != cells[start]:
                yield pa.Table.from_batches(parts).combine_chunks()
                parts = []
            parts.append(batch.slice(start, end - start))
    if parts:
        yield pa.Table.from_batches(parts).combine_chunks()


def _find_visits(threshold: float) -> Callable:
    """Which sets have to visit which homes: those of a plausible partner in another part.

    Of a pair, the set whose part has fewer members in the cell is the visitor.
    """
    need = least_matches(BATCH, threshold, MISS)

    def visits(cell: pa.Table) -> set[tuple[int, int]]:
        nodes, parts, halves, homes = (cell.column(c).to_numpy() for c in ("node", "part", "half", "home"))
        _, own, counts = np.unique(parts, return_inverse=True, return_counts=True)
        order = np.lexsort((nodes, counts[own]))  # visitors first
        nodes, own, halves, homes = nodes[order], own[order], halves[order], homes[order]
        signatures = _matrix(cell.column("signature").combine_chunks().take(pa.array(order)))
        two = (halves != halves[0]).any()
        found = set()
        for i in range(len(nodes)):
            others = np.flatnonzero((own[i + 1:] != own[i]) & ((halves[i + 1:] != halves[i]) | (not two))) + i + 1
            if len(others):
                others = others[(signatures[others, :BATCH] == signatures[i, :BATCH]).sum(axis=1) >= need]
            if len(others):
                alive = plausible(np.broadcast_to(signatures[i], (len(others), HASHES)), signatures[others], threshold)
                found.update((int(nodes[i]), home) for home in np.unique(homes[others[alive]]).tolist())
        return found

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[tuple[int, int]] = set()
        for cell in _cells(batches):
            found |= visits(cell)
            if len(found) > 100_000:
                yield _pairs(*np.array(sorted(found), np.int64).T)
                found = set()
        if found:
            yield _pairs(*np.array(sorted(found), np.int64).T)

    return find


def shared_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every set of a with every set of b."""
    sizes = [len(s) for s in (*a, *b)]
    _, column, counts = np.unique(np.concatenate([*a, *b]), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    common = counts[column] > 1
    row, column = row[common], np.unique(column[common], return_inverse=True)[1]
    out = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        at = (column >= start) & (column < start + 4096)
        table = np.zeros((len(sizes), 4096), np.float32)
        table[row[at], column[at] - start] = 1
        out += table[:len(a)] @ table[len(a):].T
    return out


def _confirm_visits(percent: int) -> Callable:
    """Links between the visitors and the residents of each cell, one for each visitor and part."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            nodes, parts = (cell.column(c).to_numpy() for c in ("node", "part"))
            visitor = cell.column("visitor").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in cell.column("shingles").to_pylist()]
            guests, hosts = np.flatnonzero(visitor), np.flatnonzero(~visitor)
            both = shared_counts([sets[i] for i in guests], [sets[i] for i in hosts])
            sizes = np.array([len(s) for s in sets])
            linked = 100 * both >= percent * (sizes[guests][:, None] + sizes[hosts] - both)
            linked &= parts[guests][:, None] != parts[hosts]
            pairs = []
            for i in np.flatnonzero(linked.any(axis=1)).tolist():
                found = hosts[linked[i]]
                found = found[np.unique(parts[found], return_index=True)[1]]
                pairs += [(nodes[guests[i]], nodes[j]) for j in found.tolist()]
            if pairs:
                yield _pairs(*np.array(pairs, np.int64).T)

    return confirm


def _with_both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Pairs with a column of either node."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def _homes(groups: DataFrame) -> DataFrame:
    """A home for every grouped set: up to about ``SET_BLOCK`` sets that share their highest hub."""
    families = groups.groupBy("node").agg(F.max_by("hub", "hub_rank").alias("family"))
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / SET_BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("node", F.lit("home")), F.col("blocks"))
    return save_table(families.join(sizes, "family").select("node", F.xxhash64("family", block).alias("home")), "near-homes")


def _links_between_parts(
    groups: DataFrame, links: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Links between sets of one band group that the links so far have not joined into one part.

    Band groups are compared by signatures, in cells of at most two blocks.
    That tells which sets have to be compared in full, and with whose homes.
    Each home then receives its visitors, again a block at a time, so a full
    set is sent once for every home and not for every pair or band.
    """
    parts = connected_components(links).withColumnRenamed("component", "part")
    homes = _homes(groups)
    members = save_table(
        groups.where("n > 2").join(parts, "node", "left").select("band", "node", "n", F.coalesce("part", "node").alias("part")),
        "near-members",
    )
    open_bands = members.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    visits = (
        members.join(open_bands.select("band"), "band")
        .withColumn("blocks", F.ceil(F.col("n") / SIGNATURE_BLOCK).cast("int"))
        .withColumn("half", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("cell", F.xxhash64("band", F.least("half", "other"), F.greatest("half", "other")))
        .join(homes, "node")
        .join(signatures, "node")
        .select("cell", "node", "part", "half", "home", "signature")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_find_visits(percent / 100), "a bigint, b bigint")
        .select(F.col("a").alias("node"), F.col("b").alias("home"))
        .distinct()
    )
    visits = save_table(visits, "near-visits")
    blocks = visits.groupBy("home").agg(F.ceil(F.count("*") / SET_BLOCK).cast("int").alias("blocks"))
    guests = visits.join(blocks, "home").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    hosts = homes.join(blocks, "home").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return save_table(
        guests.withColumn("visitor", F.lit(True))
        .unionByName(hosts.withColumn("visitor", F.lit(False)))
        .join(parts, "node", "left")
        .join(sets, "node")
        .select(
            F.xxhash64("home", "block").alias("cell"), "node", F.coalesce("part", "node").alias("part"), "visitor", "shingles"
        )
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_confirm_visits(percent), "a bigint, b bigint"),
        "near-links",
    )


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """For every row: its set size and the smallest id that links lead to.

    Two documents are linked if 100 * shared shingles >= percent * all their
    shingles. Columns: the id, ``text_hash`` (xxhash64 of the text),
    ``n_shingles``, ``component_id``, which is the row's own id if it has no
    links, and ``component``, a number that only linked rows and copies share
    (null for rows without shingles).
    """
    docs = in_small_batches(docs)
    id_type = docs.schema[doc_id].dataType.simpleString()
    threshold = percent / 100
    docs = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    rows = save_table(
        docs.mapInArrow(
            _profile(words), f"id {id_type}, text_hash bigint, n_shingles bigint, set_id binary, signature binary"
        ),
        "near-rows",
    )
    nodes = save_table(
        rows.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("id").alias("id"), F.min("text_hash").alias("text_hash"), F.count("*").alias("copies"),
             F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id()),
        "near-nodes",
    )
    # Copies first, then a hash: the same order in every band, so that a group meets at the same hub.
    rank = F.shiftleft(F.least("copies", F.lit(2**40)), 20) + F.pmod(F.xxhash64("node"), F.lit(2**20))
    keys = F.array(*(
        F.xxhash64(F.lit(i), F.substring("signature", 2 * BAND_HASHES * i + 1, 2 * BAND_HASHES)) for i in range(BANDS)
    ))
    members = nodes.select("node", rank.alias("rank"), F.explode(keys).alias("band"))
    hubs = members.groupBy("band").agg(F.max_by("node", "rank").alias("hub"), F.max("rank").alias("hub_rank"), F.count("*").alias("n"))
    hubs = hubs.where("n > 1")
    groups = save_table(members.select("node", "band").join(hubs, "band"), "near-groups")

    grouped = nodes.join(groups.select("node").distinct(), "node").select("node", "set_id", "text_hash")
    grouped = save_table(grouped, "near-grouped")
    sets = save_table(
        docs.select("text_hash", "text")
        .mapInArrow(_wanted_sets(words, hash_set(grouped, "text_hash")), "set_id binary, shingles binary")
        .join(grouped, "set_id")
        .select("node", "shingles")
        .dropDuplicates(["node"]),
        "near-sets",
    )

    stars = groups.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    stars = _with_both(stars, nodes, "signature").select("a", "b", "signature_a", "signature_b")
    stars = _with_both(stars.mapInArrow(_prune(threshold), "a bigint, b bigint"), sets, "shingles")
    links = save_table(
        stars.select("a", "b", "shingles_a", "shingles_b").mapInArrow(_confirm(percent), "a bigint, b bigint"), "near-links"
    )
    more = _links_between_parts(groups, links, nodes.select("node", "signature"), sets, percent)
    components = connected_components(links.union(more))
    named = nodes.select("node", "set_id", "id").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(smallest, "component").select("set_id", "component", "component_id")
    return rows.select("id", "text_hash", "n_shingles", "set_id").join(named, "set_id", "left").select(
        F.col("id").alias(doc_id), "text_hash", "n_shingles", F.coalesce("component_id", "id").alias("component_id"), "component"
    )


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows without near duplicates, and of every group of near duplicates the row with the smallest id.

    Rows without shingles are kept. Of repeated rows, equal in id and text, one stays.
    """
    used = ("doc_id", "text")
    return put_back(_one_of_each(set_aside(docs, *used), words, percent), docs, *used)


def _one_of_each(docs: DataFrame, words: int, percent: int) -> DataFrame:
    found = save_table(near_duplicates(docs, words, percent).where("component IS NOT NULL"), "near-found")
    # Only rows with the smallest id can stay, so a large group is never gathered by its number.
    smallest = F.col("doc_id").eqNullSafe(F.col("component_id"))
    heads = save_table(found.where(smallest).groupBy("component", "doc_id", "text_hash").count(), "near-heads")
    heads = heads.join(heads.groupBy("component").agg(F.min("text_hash").alias("first")), "component")
    others = found.where(~smallest).select("doc_id", "text_hash")
    dropped = save_table(others.union(heads.where("text_hash != first").select("doc_id", "text_hash")), "near-dropped")
    unique = without_rows(docs, dropped)
    again = save_table(heads.where("text_hash = first AND count > 1").select("doc_id", "text_hash"), "near-repeated")
    if again.isEmpty():
        return unique
    repeated = docs.join(again.select("text_hash").distinct(), F.xxhash64("text") == F.col("text_hash"), "left_semi")
    repeated = without_rows(repeated, dropped)
    return without_rows(unique, again).unionByName(
        repeated.withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "text_hash"]).drop("text_hash")
    )


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs; one of each group is to be kept."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = near_duplicates(docs, words=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
