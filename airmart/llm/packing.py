"""Packing documents into training sequences that all show the same mixture.

Every source is a queue of tokens.  Queues are served in blocks by deficit
round-robin: a queue earns credit in proportion to its target weight, pays a
block's length when it is served, and carries what is left to the next window
of the output.  So each window holds the sources in their target proportions,
to within one block, and no token is dropped.

Serving the queues one after another would need one task.  But the turn in
which a block is served depends only on the weights and the queue lengths:
block i of a queue with weight w falls due at time (2i + 1) / w, and its turn
is the number of blocks due earlier, a sum with one term per queue.  Each task
therefore places its own documents, once it knows how many tokens of their
queues lie before them.  Where there are many queues, that sum costs more than
sorting all blocks by the time at which they fall due, which gives the same turns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airmart.llm import bpe
from airmart.llm.scratch import stored

_UNIT = 1 << 26  # weights are whole multiples of 1 / _UNIT, so turns are exact


@dataclass(frozen=True)
class Turns:
    """Where each block of each queue goes: ``tokens`` and ``weights`` by queue number."""

    tokens: np.ndarray
    weights: np.ndarray
    block: int

    def position(self, queue: int, blocks: np.ndarray) -> np.ndarray:
        """First output position of some blocks of one queue.

        The incomplete last blocks of all queues follow after the full ones.
        """
        full = self.tokens // self.block
        due = (2 * blocks + 1).astype(np.int64)
        turn = np.zeros(len(blocks), np.int64)
        for other, (weight, most) in enumerate(zip(self.weights, full)):
            # Blocks of the other queue that are due earlier, or at once with a lower number.
            earlier = (due * weight - (other >= queue)) // self.weights[queue]
            turn += np.minimum((earlier + 1) // 2, most)
        rest = self.tokens - full * self.block
        tail = int(full.sum()) * self.block + int(rest[:queue].sum())
        return np.where(blocks < full[queue], turn * self.block, tail)


def _sorted_places(docs: DataFrame, weights: Mapping[str, float] | None, block: int) -> DataFrame:
    """The output positions of the blocks that each document touches, as ``places``, from a sort of all blocks.

    ``docs`` has ``queue``, ``chunk``, ``before``, ``first`` (its offset in the queue) and ``doc_tokens``.
    """
    last = F.expr(f"(first + doc_tokens - 1) div {block}")
    queues = docs.groupBy("queue").agg(F.sum("doc_tokens").alias("n"))
    if weights:
        wanted = docs.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()], "queue string, wanted double")
        queues = queues.join(wanted, "queue", "left").fillna(0.0, ["wanted"])
    else:
        queues = queues.withColumn("wanted", F.col("n").cast("double"))
    queues = stored(queues, "queues")
    total = max(queues.agg(F.sum("wanted")).first()[0] or 0.0, 1e-300)
    queues = queues.select("queue", "n", F.greatest(F.lit(1.0), F.rint(F.col("wanted") / total * _UNIT)).alias("weight"))
    # Each block once, from the document in which it begins.
    begins = docs.withColumns({"low": F.expr(f"(first + {block - 1}) div {block}"), "high": last}).where("low <= high")
    blocks = begins.select("queue", F.explode(F.sequence("low", "high")).alias("block")).join(queues, "queue")
    length = F.least(F.lit(block), F.col("n") - F.col("block") * block)
    due = F.when(length == block, (2 * F.col("block") + 1) / F.col("weight")).otherwise(float("inf"))
    order = ["due", "queue", "block"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            ends = at + np.cumsum(batch["length"].to_numpy())
            if len(ends):
                at = int(ends[-1])
                columns = [batch["queue"], batch["block"], batch["length"], pa.array(ends - batch["length"].to_numpy()), pa.array([part] * len(ends), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["queue", "block", "length", "start", "part"])

    ranged = blocks.select("queue", "block", length.cast("bigint").alias("length"), due.alias("due")).repartitionByRange(*order)
    placed = ranged.sortWithinPartitions(*order).mapInArrow(place, "queue string, block bigint, length bigint, start bigint, part int")
    placed = stored(placed, "block-places")
    # One row per partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.sum("length").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    starts = placed.join(F.broadcast(parts), "part").select("queue", "block", (F.col("start") + F.col("offset")).alias("start"))
    touched = docs.select("queue", "chunk", "before", F.explode(F.sequence(F.expr(f"first div {block}"), last)).alias("block"))
    found = touched.join(starts, ["queue", "block"]).groupBy("queue", "chunk", "before")
    return found.agg(F.transform(F.array_sort(F.collect_list(F.struct("block", "start"))), lambda b: b["start"]).alias("places"))


def _tokenized(docs: DataFrame, queue: Column, ranks: bytes, end: int) -> DataFrame:
    """Ids of each document, its task as ``chunk`` and the tokens of its queue before it there."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, chunk = bpe.encoding(ranks), TaskContext.get().partitionId()
        before: dict[str, int] = defaultdict(int)
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows = batch.slice(part, 500)
                ids = [np.append(bpe.encode(encoder, t.as_py()), end).astype("<u4") for t in rows["_text"]]
                starts = []
                for name, own in zip(rows["queue"].to_pylist(), ids):
                    starts.append(before[name])
                    before[name] += len(own)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"].cast(pa.int64()),
                        rows["queue"],
                        pa.array([chunk] * len(rows), pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array([len(own) for own in ids], pa.int64()),
                        pa.array([own.tobytes() for own in ids], pa.binary()),
                    ],
                    ["doc_id", "queue", "chunk", "before", "doc_tokens", "ids"],
                )

    return docs.select("doc_id", queue.alias("queue"), F.col("text").alias("_text")).mapInArrow(
        encode, "doc_id bigint, queue string, chunk int, before bigint, doc_tokens bigint, ids binary"
    )


def _block_places(turns: Turns, queue: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Output positions of the blocks that each document touches, document by document."""
    size = turns.block
    blocks = (first + n - 1) // size - first // size + 1
    doc = np.repeat(np.arange(len(n)), blocks)
    block = np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks) + (first // size)[doc]
    place = np.empty(len(doc), np.int64)
    for q in np.unique(queue):
        own = queue[doc] == q
        place[own] = turns.position(int(q), block[own])
    return place


def _pieces(size: int, window: int, places: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Rows of (document, start in it, length, output position) for documents of a batch.

    ``first`` is a document's offset in its queue and ``n`` its length;
    ``places`` has the positions of the blocks, of ``size`` tokens, that it touches.
    """
    blocks = (first + n - 1) // size - first // size + 1
    doc = np.repeat(np.arange(len(n)), blocks)
    block = np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks) + (first // size)[doc]
    start = np.maximum(first[doc], block * size)
    length = np.minimum((first + n)[doc], (block + 1) * size) - start
    place = places + start - block * size
    # A piece of the last, incomplete blocks may cross the end of a window.
    over = np.maximum((place + length - 1) // window * window - place, 0)
    over = np.where((place + length - 1) // window > place // window, over, 0)
    cut = over > 0
    doc = np.concatenate([doc, doc[cut]])
    start = np.concatenate([start, (start + over)[cut]])
    place = np.concatenate([place, (place + over)[cut]])
    length = np.concatenate([np.where(cut, over, length), (length - over)[cut]])
    order = np.lexsort([start, doc])
    doc, start, place, length = doc[order], start[order], place[order], length[order]
    # Neighbours in document, output and window are one piece.
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + length[:-1]) | (place[1:] % window == 0)
    heads = np.flatnonzero(new)
    return np.column_stack([doc[heads], (start - first[doc])[heads], np.add.reduceat(length, heads), place[heads]])


def pack(
    docs: DataFrame,
    ranks: bytes,
    weights: Mapping[str, float] | None = None,
    window: int = 1024,
    block: int = 256,
    end: int = 0,
    max_queues: int = 256,
) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``ranks`` comes from
    ``bpe.vocabulary``.  Every document is followed by the id ``end``, so a
    null or empty text is that one id.  ``weights`` gives the target share of
    each source; by default a source's share of all tokens, so that all queues
    end together.  With other weights a queue that runs dry leaves its turns to
    the rest.  A null source is a queue of its own.  With more than ``max_queues``
    sources the turns come from a sort, which changes the cost, never the result.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in tokens of
    the document, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    and ``ids`` as little-endian 32-bit numbers.  Only the last sequence can be
    short.  Repeated rows are packed as often as they occur; no rows give none.
    """
    if window % block:
        raise ValueError("window must be a multiple of block")
    tokens = stored(_tokenized(docs, F.coalesce("source", F.lit("")), ranks, end), "tokens")
    parts = tokens.groupBy("queue", "chunk").agg(F.sum("doc_tokens").alias("n"))
    earlier = Window.partitionBy("queue").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "queue-offsets")
    tokens = tokens.join(parts.drop("n"), ["queue", "chunk"]).withColumn("first", F.col("before") + F.col("offset"))
    many = parts.select("queue").distinct().limit(max_queues + 1).count() > max_queues
    if many:
        sorted_places = _sorted_places(tokens.select("queue", "chunk", "before", "first", "doc_tokens"), weights, block)
        tokens = tokens.join(sorted_places, ["queue", "chunk", "before"])
    else:
        # One row per queue, at most max_queues.
        totals = {r["queue"]: r["n"] for r in parts.groupBy("queue").agg(F.sum("n").alias("n")).orderBy("queue").collect()}
        number = {name: i for i, name in enumerate(totals)}
        wanted = np.array([(weights or totals).get(name, 0) for name in totals], float)
        shares = np.maximum(1, np.round(wanted / max(wanted.sum(), 1e-300) * _UNIT)).astype(np.int64)
        turns = Turns(np.array(list(totals.values()), np.int64), shares, block)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows = batch.slice(part, 500)
                first, n = rows["first"].to_numpy(), rows["doc_tokens"].to_numpy()
                if many:
                    places = rows["places"].flatten().to_numpy()
                else:
                    places = _block_places(turns, np.array([number[q] for q in rows["queue"].to_pylist()]), first, n)
                doc, start, length, at = _pieces(block, window, places, first, n).T
                ids = [i.as_buffer() for i in rows["ids"]]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"].take(pa.array(doc)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(n[doc]),
                        pa.array(at // window),
                        pa.array(at % window),
                        pa.array([ids[d][4 * s : 4 * (s + k)].to_pybytes() for d, s, k in zip(doc.tolist(), start.tolist(), length.tolist())], pa.binary()),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    return tokens.mapInArrow(
        place,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary",
    )
