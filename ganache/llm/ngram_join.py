"""Documents that share most of their word shingles, linked exactly.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 3/4.  Equal sets are collapsed first; a *node* is one
distinct set.

Shingles have one global order: by hash, very frequent ones last.  Linked
sets of sizes a and b share at least 3(a + b)/7 shingles, so they must also
share some of the first quarter of each set in that order, its *prefix*.

1. Prefix entries are dealt to fragments by their hash.  Each fragment finds
   on its own which entries at least two nodes share.
2. The two rounds below count shared prefix entries over all fragments and
   drop what shares too few for a link of its size.
3. The first round pairs each node with the one central node it shares most
   with.  What links becomes a component.
4. The second round is exhaustive but only looks between components: a node is
   counted against a whole component at once, and only if that count allows a
   link is it compared with the members' prefixes.  So a large group of near copies never expands
   into all its pairs.
5. Every surviving pair is checked on the full sets.

Shingles are compared by 63-bit hashes and sets by the 64-bit sum of them.
Entries that many nodes of one task share are reported by that task; only one
of them goes on to the fragment, so a very common shingle gathers nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ganache.llm.bpe import slices
from ganache.llm.storage import stored
from ganache.llm.word_hash import BLANKS, Tokenizer, joined, mix

WORDS_PER_SHINGLE = 5
FACTORS = mix(np.arange(11, 11 + WORDS_PER_SHINGLE, dtype=np.uint64)) | np.uint64(1)
WORD_CLASS = np.where(BLANKS, 0, 1)

# Shingles counted as frequent go last in the order.  The list only speeds up
# the join, so it is capped at a size that every task can hold.
FREQUENT_IN_TASK = 4
FREQUENT = 20
MAX_FREQUENT = 500_000
LATE = 1 << 62

# Sizes within one class of a component differ by at most this factor.
SIZE_STEP = 1.03

FRAGMENT_ENTRIES = 250_000
FLUSH_ENTRIES = 1_000_000
# Coarse filter of wanted document ids, broadcast as at most this many numbers.
ID_SLOTS = 1 << 20


def shingle_sets(texts: pa.Array, split: Tokenizer) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes (63 bits) of each text.

    A text with fewer than five words has one shingle of all of them; without
    a word, none.
    """
    data, starts = joined(texts)
    blocks = list(split.blocks(data))
    words = np.concatenate([b.hashes() for b in blocks] or [np.empty(0, np.uint64)])
    at = np.concatenate([b.starts + b.offset for b in blocks] or [np.empty(0, np.int64)])
    last = len(words) - WORDS_PER_SHINGLE + 1
    rows = mix(sum(words[i:last + i] * FACTORS[i] for i in range(WORDS_PER_SHINGLE))) >> np.uint64(1) \
        if last > 0 else words[:0]
    cuts = np.searchsorted(at, starts)
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a >= WORDS_PER_SHINGLE:
            yield np.unique(rows[a:b - WORDS_PER_SHINGLE + 1])
        elif b > a:
            short = (words[a:b] * FACTORS[:b - a]).sum(keepdims=True) + np.uint64(b - a)
            yield mix(short) >> np.uint64(1)
        else:
            yield rows[:0]


def node_of(shingles: np.ndarray) -> int:
    """The id of a set: the sum of its mixed hashes, as a signed number."""
    return int(mix(shingles + np.uint64(1)).sum().astype(np.int64))


def prefix_length(n: int) -> int:
    """How many first shingles of a set of size ``n`` hold one that any linked set has too."""
    return n - (3 * n + 3) // 4 + 1


def sized_documents(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, node, n) of every document, and (null, shingle, -count) of shingles frequent in a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen, waiting, size = Tokenizer(WORD_CLASS, True), set(), [], 0

        def frequent() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate([*waiting, np.empty(0, np.uint64)]), return_counts=True)
            many = counts >= FREQUENT_IN_TASK
            return pa.RecordBatch.from_arrays([
                pa.nulls(int(many.sum()), pa.int64()), pa.array(found[many].astype(np.int64)),
                pa.array(-counts[many].astype(np.int64))], ["doc_id", "node", "n"])

        for part in (p for batch in batches for p in slices(batch, 200)):
            nodes, sizes = [], []
            for shingles in shingle_sets(part.column(1), split):
                node = node_of(shingles) if len(shingles) else None
                nodes.append(node)
                sizes.append(len(shingles))
                if node is not None and node not in seen:
                    seen.add(node)
                    waiting.append(shingles)
                    size += len(shingles)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64())], ["doc_id", "node", "n"])
            if size >= FLUSH_ENTRIES:
                yield frequent()
                waiting, size = [], 0
        yield frequent()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, node long, n long")


def runs(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For entries sorted by key: whether each key has two different nodes, and where its first entry is."""
    first = np.concatenate(([True], keys[1:] != keys[:-1]))
    starts = np.flatnonzero(first)
    group = np.cumsum(first) - 1
    differs = np.zeros(len(starts), bool)
    np.logical_or.at(differs, group, nodes != nodes[starts][group])
    return differs[group], first


def prefix_entries(docs: DataFrame, frequent: np.ndarray, fragments: int) -> DataFrame:
    """Prefix entries of every node, packed per fragment.

    Entries that one task finds shared come apart, under a negative fragment
    of their own.  Keys are 32 random bits within their fragment; a chance collision only
    adds a pair that the check on full sets removes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, often, seen, waiting, size = Tokenizer(WORD_CLASS, True), shared.value, set(), [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            orders = np.concatenate([w[0] for w in waiting])
            nodes = np.repeat(np.array([w[1] for w in waiting], np.int64), [len(w[0]) for w in waiting])
            sizes = np.repeat(np.array([w[2] for w in waiting], np.int32), [len(w[0]) for w in waiting])
            keys = (orders % np.uint64(fragments)) << np.uint64(32) | mix(orders) >> np.uint64(32)
            order = np.lexsort((nodes, keys))
            keys, nodes, sizes = keys[order].astype(np.int64), nodes[order], sizes[order]
            told, first = runs(keys, nodes)
            if told.any():
                yield packed(-1 - int(nodes[told][0] & 0x3FFFFFFF), keys[told], nodes[told], sizes[told])
            sizes = np.where(told, -sizes, sizes)
            keep = ~told | first
            keys, nodes, sizes = keys[keep], nodes[keep], sizes[keep]
            cuts = np.searchsorted(keys, np.arange(fragments + 1, dtype=np.int64) << 32)
            for fragment, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                if b > a:
                    yield packed(fragment, (keys[a:b] & 0xFFFFFFFF).astype(np.uint32), nodes[a:b], sizes[a:b])

        for part in (p for batch in batches for p in slices(batch, 200)):
            for shingles in shingle_sets(part.column(0), split):
                if not len(shingles) or (node := node_of(shingles)) in seen:
                    continue
                seen.add(node)
                place = np.searchsorted(often, shingles)
                late = often[np.minimum(place, len(often) - 1)] == shingles if len(often) else np.zeros(1, bool)
                orders = (shingles >> np.uint64(1)) | np.where(late, np.uint64(LATE), np.uint64(0))
                keep = prefix_length(len(shingles))
                orders = np.partition(orders, keep - 1)[:keep] if late.any() else orders[:keep]
                waiting.append((orders, node, len(shingles)))
                size += keep
            if size >= FLUSH_ENTRIES:
                yield from flush()
                waiting, size = [], 0
        if waiting:
            yield from flush()

    return docs.select("text").mapInArrow(run, "fragment int, keys binary, nodes binary, sizes binary")


def packed(fragment: int, keys: np.ndarray, nodes: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """One row holding the entries as bytes."""
    return pa.RecordBatch.from_arrays(
        [pa.array([fragment], pa.int32()), *[pa.array([a.tobytes()], pa.binary()) for a in (keys, nodes, sizes)]],
        ["fragment", "keys", "nodes", "sizes"])


def within_fragment(table: pa.Table) -> pa.Table:
    """The entries of one fragment whose key occurs with more than one node and that no task has reported yet."""
    fragment = table["fragment"][0].as_py()
    keys, nodes, sizes = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (
        ("keys", np.int64 if fragment < 0 else np.uint32), ("nodes", np.int64), ("sizes", np.int32)))
    if fragment >= 0:
        order = np.lexsort((nodes, keys))
        keys, nodes, sizes = keys[order].astype(np.int64) + (fragment << 32), nodes[order], sizes[order]
        found = runs(keys, nodes)[0] & (sizes > 0)
        keys, nodes, sizes = keys[found], nodes[found], sizes[found]
    return pa.table({"key": pa.array(keys, pa.int64()), "node": pa.array(nodes, pa.int64()),
                     "n": pa.array(sizes.astype(np.int64), pa.int64())})


def shared_entries(docs: DataFrame, sized: DataFrame) -> DataFrame:
    """Rows (key, node, n, weight): the prefix entries that at least two nodes have.

    ``weight`` is the share of a node's prefix that other nodes have too, in
    thousandths.  The text that near copies were made from has the highest.
    """
    counts = sized.where("n < 0").groupBy("node").agg(F.sum(-F.col("n")).alias("count")) \
        .where(F.col("count") >= FREQUENT).orderBy(F.desc("count"), "node").limit(MAX_FREQUENT)
    frequent = np.sort(counts.select("node").toArrow()["node"].to_numpy().astype(np.uint64))
    total = sized.where("n > 0").agg(F.sum(F.col("n") / 4 + 1)).first()[0] or 0
    fragments = int(total // FRAGMENT_ENTRIES) + 1
    shared = stored(prefix_entries(docs, frequent, fragments).groupBy("fragment").applyInArrow(
        within_fragment, "key long, node long, n long"))
    weights = shared.groupBy("node").agg(F.floor(1000 * F.count(F.lit(1)) / (F.max("n") / 4 + 1)).alias("weight"))
    return stored(shared.join(weights, "node"))


def least_overlap(a: Column, smallest: Column, largest: Column) -> Column:
    """Shared prefix entries that a set of size ``a`` must have with any linked set of a size in the range.

    The prefix that ends first lacks no more entries than the whole set may.
    """
    def expected(own: Column, b: Column) -> Column:
        return 1 - F.ceil(own * 3 / 4) + F.ceil((a + b) * 3 / 7)

    low, high = F.greatest(smallest, F.ceil(a * 3 / 4)), F.least(largest, F.floor(a * 4 / 3))
    # Rounding may lower the second figure by one for a size just below the largest.
    return F.least(expected(a, low), expected(high, high) - F.when(low < high, 1).otherwise(0))


def best_partners(shared: DataFrame) -> DataFrame:
    """For each node, the central node that it shares most entries with, if that may link.

    An entry's central node is the heaviest that has it.
    """
    central = shared.groupBy("key").agg(F.max(F.struct("weight", "node", "n")).alias("to"))
    counted = shared.join(central, "key").where("node <> to.node and 4 * n >= 3 * to.n and 4 * to.n >= 3 * n") \
        .groupBy("node", "n", "to").agg(F.count(F.lit(1)).alias("shared"))
    # Half the overlap of a link is enough here: another node may be central in some entries.
    likely = counted.where(2 * F.col("shared") >= least_overlap(F.col("n"), F.col("to.n"), F.col("to.n")))
    return likely.groupBy("node").agg(F.max_by("to", F.struct("shared", "to")).alias("to")) \
        .select(F.col("node").alias("a"), F.col("to.node").alias("b"))


def with_step(nodes: DataFrame) -> DataFrame:
    """Adds the size class of each node."""
    return nodes.withColumn("step", F.floor(F.log("n") / F.log(F.lit(SIZE_STEP))))


def near_components(shared: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nodes with the other components (``to``) that their prefixes allow a link with.

    ``nodes`` has (node, n, root).  Nodes of one component and of nearly the
    same size form a class.  A node of the smaller component is counted
    against a class of the larger one as a whole.
    """
    nodes = with_step(nodes)
    members = nodes.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    classes = nodes.groupBy("root", "step").agg(F.min("n").alias("smallest"), F.max("n").alias("largest"))
    placed = shared.join(nodes.select("node", "root", "step"), "node")
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    placed = stored(placed.join(mixed.select("key"), "key").join(members, "root"))
    whole = placed.select("key", "members", "root", "step").distinct().join(classes, ["root", "step"]) \
        .select("key", F.struct("members", "root", "step", "smallest", "largest").alias("to"))
    able = "struct(members, root) < struct(to.members, to.root) and 4 * n >= 3 * to.smallest and 3 * n <= 4 * to.largest"
    return placed.join(whole, "key").where(able) \
        .groupBy("node", "n", "to").agg(F.count(F.lit(1)).alias("shared")) \
        .where(F.col("shared") >= least_overlap(F.col("n"), F.col("to.smallest"), F.col("to.largest")))


def to_members(near: DataFrame, nodes: DataFrame, shared: DataFrame) -> DataFrame:
    """Each node with those members of its near components that share enough of its prefix for a link."""
    # Entries of one node may have the same key by chance, and common keys are counted once.
    own = stored(shared.groupBy("node").agg(F.collect_list("key").alias("keys")).withColumn(
        "equal", F.size("keys") - F.size(F.array_distinct("keys"))))
    asking = near.join(own, "node").select(F.col("node").alias("a"), "n", "to", F.col("keys").alias("x"), F.col("equal").alias("equal_x"))
    members = with_step(nodes).join(own, "node").select(
        F.col("node").alias("b"), F.col("n").alias("m"), F.struct("root", "step").alias("class"), F.col("keys").alias("y"),
        F.col("equal").alias("equal_y"))
    common = F.size(F.array_intersect("x", "y")) + F.least("equal_x", "equal_y")
    enough = common >= least_overlap(F.col("n"), F.col("m"), F.col("m"))
    return asking.join(members, F.expr("struct(to.root, to.step) = class and 4 * n >= 3 * m and 4 * m >= 3 * n") & enough) \
        .select("a", "b")


def id_slot(doc_id: Column) -> Column:
    """The place of a document id in the coarse filter of wanted ids."""
    return F.pmod(F.xxhash64(doc_id), F.lit(ID_SLOTS)).cast("int")


def linked(pairs: DataFrame, docs: DataFrame, owners: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    ``owners`` names one document per node; only those texts are read again.
    Another document may carry the same id, so each text's node is checked.
    """
    pairs = stored(pairs)
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(owners, "node")
                         .select("node", "owner"))
    few = docs.select(F.col("doc_id").cast("long").alias("id"), "text", id_slot(F.col("doc_id").cast("long")).alias("slot")) \
        .join(F.broadcast(wanted.select(id_slot(F.col("owner")).alias("slot")).distinct()), "slot", "left_semi")
    texts = stored(few.join(wanted, F.col("id").eqNullSafe(F.col("owner"))).select("node", "text"))
    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("x")), "a") \
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("y")), "b").select("a", "b", "x", "y")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Tokenizer(WORD_CLASS, True)
        for part in (p for batch in batches for p in slices(batch, 100)):
            a, b = part.column(0).to_numpy(), part.column(1).to_numpy()
            similar = [x_node == node_of(x) and y_node == node_of(y) and are_similar(x, y) for x_node, y_node, x, y in zip(
                a, b, shingle_sets(part.column(2), split), shingle_sets(part.column(3), split))]
            yield part.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return stored(both.mapInArrow(run, "a long, b long").distinct())


def are_similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sets have a Jaccard similarity of at least 3/4."""
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= 75 * (len(x) + len(y) - common)


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an edge; ``root`` is the smallest node it is connected with.

    Each round takes the smallest root among a node's neighbours and then
    that root's own root, so long chains shrink fast.
    """
    both = stored(edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")))
    while True:
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")) \
            .agg(F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", F.least("root", "near").alias("root"), F.col("root").alias("old"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        new = stored(lower.join(above, "root").select("node", F.least("root", "top").alias("root"), "old"))
        if not new.where("root <> old").limit(1).count():
            return new.select("node", "root")
        roots = new.select("node", "root")


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``node``, ``root``, ``n_shingles`` and ``component_id``.

    ``root`` is the same for all nodes that links connect.

    ``component_id`` is the smallest document id reachable by links.  A text
    without words has no shingles and links with nothing, not even another
    such text.
    """
    sized = stored(sized_documents(docs))
    rows = sized.where("n >= 0")
    owners = stored(rows.where("n > 0").groupBy("node", "n").agg(F.min("doc_id").alias("owner")))
    shared = shared_entries(docs, sized)

    edges = linked(best_partners(shared), docs, owners)
    sizes = stored(shared.select("node", "n").distinct())
    nodes = stored(sizes.join(components(edges), "node", "left").withColumn("root", F.coalesce("root", "node")))
    near = near_components(shared, nodes)
    roots = components(edges.unionAll(linked(to_members(near, nodes, shared), docs, owners)))

    grouped = owners.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ids = grouped.groupBy("root").agg(F.min("owner").alias("component_id"))
    placed = stored(grouped.join(ids, "root").select("node", "root", "component_id"))
    return rows.join(placed, "node", "left").select(
        "doc_id", "node", "root", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of similar texts, that with the smallest id.

    Rows without words stay; repeats of one id and text count as copies.
    """
    groups = similar_groups(docs).where("n_shingles > 0")
    kept = groups.groupBy("root").agg(F.min(F.struct("doc_id", "node")).alias("kept")).select("kept")

    @F.arrow_udf("long")
    def nodes(texts: pa.Array) -> pa.Array:
        split = Tokenizer(WORD_CLASS, True)
        return pa.array([node_of(s) if len(s) else None for start in range(0, len(texts), 200)
                         for s in shingle_sets(texts[start:start + 200], split)], pa.int64())

    rows = docs.select(F.struct("*").alias("doc"), F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), nodes("text").alias("node")).alias("key"))
    worded = rows.join(kept, F.col("key") == F.col("kept"), "left_semi").dropDuplicates(["key"]).select("doc.*")
    wordless = docs.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^ \t-\r]"))
    return worded.unionAll(wordless)
