"""Join of documents whose shingle sets are alike (Jaccard similarity 0.8 or more).

Two sets that are alike differ in at most H elements, a bound that follows
from their sizes.  So the universe of shingles is cut by hash into more than H
segments: then the two sets agree in some whole segment.  Every set is indexed
by a signature of its elements in a segment, and only sets that share a
signature are compared, exactly.

* The number of segments goes with the size band of the larger set, and a set
  near the end of its band is indexed for the next one too.
* Sets of up to 7 shingles differ in at most one, so they have one segment and
  are indexed by it and by what is left without each single element.
* Of its segments a set needs only the first H + 1 in an order that all sets
  share.  The order puts those first that cost least: segments with many
  elements before those with few, and contents that a sample shows to be
  frequent (license texts, page furniture) last.

Equal sets are one node from the start.  Nodes that share many signatures
form a family, within which blocks of sets are compared inside a task and
only links that join something new leave it.  Pairs that share a signature
across families are compared one by one, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmart.llm.components import components
from airmart.llm.scratch import briefly_stored, join_known, stored
from airmart.llm.shingles import blocks, mix, shingle_sets

_TINY = 8  # sets below this size differ from a partner in one element at most


def linked(a: int | np.ndarray, b: int | np.ndarray, common: int | np.ndarray) -> bool | np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` with ``common`` elements are alike."""
    return 100 * common >= 80 * (a + b - common)


def signatures(elements: np.ndarray, costly: np.ndarray, every: bool = False) -> np.ndarray:
    """Index keys of one set; ``every`` gives those of all its segments.

    ``costly`` holds sorted signatures to be avoided.
    """
    n = len(elements)
    if not n:
        return np.zeros(0, np.uint64)
    values, found = mix(elements, 2), []
    low = _TINY if n < _TINY else 1 << (n.bit_length() - 1)
    if n < _TINY:
        whole = values.sum(dtype=np.uint64)
        found.append(mix(np.append(whole - values if n > 1 else values[:0], whole), 3))
        bands = [low] if n * 5 // 4 >= low else []
    else:
        bands = [low, 2 * low] if n * 5 // 4 >= 2 * low else [low]
    most_different = (n + n * 5 // 4) // 9
    for low in bands:
        segments = -(-6 * low // 10) + 4
        segment = (mix(elements, 4) >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
        segment = segment.astype(np.int64)
        size = np.bincount(segment, minlength=segments)
        # Sums of 64-bit numbers from exact sums of their halves.
        high, rest = (np.bincount(segment, half.astype(np.float64), segments).astype(np.uint64) for half in (values >> np.uint64(32), values & np.uint64(0xFFFFFFFF)))
        keys = mix((high << np.uint64(32)) + rest + mix(np.arange(segments, dtype=np.uint64), low))
        if every:
            found.append(keys[size > 0])
            continue
        place = np.minimum(np.searchsorted(costly, keys), max(len(costly) - 1, 0))
        avoid = costly[place] == keys if len(costly) else np.zeros(segments, bool)
        found.append(keys[np.lexsort([keys, -size, avoid])[: most_different + 1]])
    return np.concatenate(found)


def _frequent(docs: DataFrame, sample: int, least: int = 4, most: int = 200_000) -> np.ndarray:
    """Signatures found in ``least`` or more different sets of a bounded sample."""
    n = docs.count()
    drawn = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample / max(n, 1)))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for _, texts in blocks(batch["text"]):
                for own in shingle_sets(texts):
                    name = own.sum(dtype=np.uint64).item()
                    if len(own) >= _TINY and name not in seen:
                        seen.add(name)
                        yield pa.RecordBatch.from_arrays([pa.array(signatures(own, own[:0], True).view(np.int64))], ["key"])

    found = drawn.select("text").mapInArrow(keys, "key bigint").groupBy("key").count()
    top = found.where(F.col("count") >= least).orderBy(F.desc("count"), "key").limit(most).toPandas()
    return np.sort(top["key"].to_numpy().astype(np.int64).view(np.uint64))


def _indexed(docs: DataFrame, costly: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (a hash of the set) and ``keys``, empty for a node seen before in the task."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for first, texts in blocks(batch["text"]):
                sets, nodes, keys = shingle_sets(texts), [], []
                for own in sets:
                    node = int(mix(mix(own, 5).sum(dtype=np.uint64, keepdims=True), len(own)).view(np.int64)[0])
                    keys.append((own[:0] if node in seen else signatures(own, costly)).view(np.int64))
                    nodes.append(node)
                    seen.add(node)
                ends = np.cumsum([0, *map(len, keys)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(texts)).cast(pa.int64()),
                        pa.array([len(own) for own in sets], pa.int64()),
                        pa.array(nodes, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys))),
                    ],
                    ["doc_id", "n_shingles", "node", "keys"],
                )

    return docs.select("doc_id", "text").mapInArrow(index, "doc_id bigint, n_shingles bigint, node bigint, keys array<bigint>")


def _shared(indexed: DataFrame) -> DataFrame:
    """Rows of ``key`` and ``node`` whose key belongs to more than one node.

    Reads each key's rows in order and holds back one row, so a key of any
    size passes through in bounded memory.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 2), np.int64)
        tied = False  # whether the held row shares its key with an earlier one
        for batch in batches:
            rows = np.concatenate([held, np.column_stack([batch["key"].to_numpy(), batch["node"].to_numpy()])])
            rows = rows[np.append(True, (rows[1:] != rows[:-1]).any(axis=1))]
            same = rows[1:, 0] == rows[:-1, 0]
            before, after = np.append(tied, same), np.append(same, False)
            out = rows[:-1][(before | after)[:-1]]
            held, tied = rows[-1:], bool(before[-1])
            yield pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], ["key", "node"])
        if tied:
            yield pa.RecordBatch.from_arrays([pa.array(held[:, 0]), pa.array(held[:, 1])], ["key", "node"])

    rows = indexed.select(F.explode("keys").alias("key"), "node")
    return rows.repartition("key").sortWithinPartitions("key", "node").mapInArrow(keep, "key bigint, node bigint")


def _families(shared: DataFrame) -> DataFrame:
    """``node`` and ``family``: nodes that share a fifteenth of their keys or more with one centre."""
    centre = F.min_by("node", F.xxhash64("node"))
    centres = shared.groupBy("key").agg(centre.alias("centre"))
    n_keys = shared.groupBy("node").agg(F.count("*").alias("n_keys"))
    common = shared.join(centres, "key").groupBy("node", "centre").agg(F.count("*").alias("n"))
    close = common.join(n_keys, "node").where(F.col("n") * 15 >= F.col("n_keys"))
    found = components(close.select(F.col("node").alias("a"), F.col("centre").alias("b")))
    return found.select("node", F.col("component").alias("family"))


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node``, ``family``, ``n_shingles`` and ``elements``, from the text of one document of each wanted node.

    What is known of a node goes along with its text, so no set is moved to meet it.
    """
    texts = join_known(docs.select("doc_id", "text"), wanted, "inner").select("node", "family", "text")

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, own in blocks(batch["text"]):
                sets = shingle_sets(own)
                known = [batch[c].slice(first, len(own)) for c in ("node", "family")]
                rows = [pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays([*known, *rows], ["node", "family", "n_shingles", "elements"])

    return texts.mapInArrow(elements, "node bigint, family bigint, n_shingles bigint, elements binary")


def forest(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of positions that are alike, as few as connect all that are connected."""
    sizes = np.array([len(s) for s in sets])
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(element, kind="stable")
    ends = np.cumsum(np.bincount(element))
    ends = np.concatenate([[0], ends])
    holders, group, found = owner[order], np.arange(len(sets)), []
    start = 0
    for i, size in enumerate(sizes.tolist()):
        own = element[start : start + size]
        start += size
        # Sets before this one that hold each of its elements.
        lists = [holders[ends[e] : ends[e + 1]] for e in own.tolist() if ends[e + 1] - ends[e] > 1]
        if not lists:
            continue
        common = np.bincount(np.concatenate(lists), minlength=len(sets))[:i]
        for j in np.flatnonzero(linked(size, sizes[:i], common)).tolist():
            if group[i] != group[j]:
                group[group == group[i]] = group[j]
                found.append((i, j))
    return found


def _family_links(members: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Links within families, from ``node``, ``family``, ``n_shingles`` and ``elements``.

    A family of more than ``most`` elements is split into blocks by hash, and
    each pair of blocks is a group of its own.
    """
    sizes = members.groupBy("family").agg(
        F.count("*").alias("n"), F.ceil(F.sum("n_shingles") / most).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("node", F.lit(2)), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = join_known(members, sizes.where("n > 1"), "inner", "family").withColumn("part", part).withColumn("other", other)
    rows = rows.select("family", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "node", "elements")

    def compare(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        pairs = forest([np.frombuffer(e.as_py(), np.uint64) for e in group["elements"]])
        return pa.table({"a": [nodes[i] for i, _ in pairs], "b": [nodes[j] for _, j in pairs]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return rows.groupBy("family", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def _other_links(shared: DataFrame, members: DataFrame) -> DataFrame:
    """Links between nodes of different families that share a key."""
    about = members.select("node", "family", "n_shingles")
    rows = shared.join(about, "node")
    mixed = rows.groupBy("key").agg(F.min("family").alias("f"), F.max("family").alias("g")).where("f < g").select("key")
    rows = rows.join(mixed, "key")
    a, b = rows.alias("a"), rows.alias("b")
    near = F.least("a.n_shingles", "b.n_shingles") * 100 >= F.greatest("a.n_shingles", "b.n_shingles") * 80
    pairs = (
        a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.family") < F.col("b.family")) & near)
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
        .distinct()
    )
    pairs = stored(pairs, "pairs")
    # Most sets have no partner outside their family and stay where they are.
    paired = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = join_known(members.select("node", "elements"), paired, "left_semi", "node")
    left, right = sets.toDF("a", "x"), sets.toDF("b", "y")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[np.frombuffer(e.as_py(), np.uint64) for e in batch[c]] for c in ("x", "y")]
            common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)]
            alike = [linked(len(x), len(y), n) for x, y, n in zip(*sets, common)]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").mapInArrow(compare, "a bigint, b bigint")


def similar_documents(docs: DataFrame, sample: int = 10_000) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    ``docs`` needs ``doc_id`` (unique) and ``text``.  A document is linked with
    all whose sets of five-word shingles reach a Jaccard similarity of 0.8, and
    ``component_id`` is the smallest ``doc_id`` that links reach from it,
    itself included.  Null and empty texts have no shingles and no links.  At
    most about ``sample`` documents are read to learn which contents are
    frequent; that changes the cost, never the result.
    """
    # Keys and sets are far larger than what is learnt from them, so they go as soon as that is stored.
    with briefly_stored(_indexed(docs, _frequent(docs, sample)), "set-index") as index:
        indexed = stored(index.drop("keys"), "set-sizes")
        shared = stored(_shared(index), "shared-keys")
    nodes = indexed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    families = _families(shared)
    near = shared.select("node").distinct().join(families, "node", "left").withColumn("family", F.coalesce("family", "node"))
    near = stored(near.join(nodes, "node"), "near-nodes")
    with briefly_stored(_sets(docs, near.select("node", "family", "doc_id")), "near-sets") as members:
        links = stored(_family_links(members).union(_other_links(shared, members)), "set-links")
    first = nodes.select("node", "doc_id")
    ends = links.join(first.toDF("a", "x"), "a").join(first.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    joined = components(ends).withColumnRenamed("node", "doc_id")
    groups = first.join(joined, "doc_id", "left").select("node", F.coalesce("component", "doc_id").alias("component_id"))
    return (
        indexed.select("doc_id", "n_shingles", "node")
        .join(groups, "node", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )
