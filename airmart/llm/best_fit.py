"""Packing whole documents into as few training sequences as possible.

A document is cut only where it is longer than a sequence.  Each task packs its
own documents block by block: first every piece goes, longest first, to the
sequence in which it leaves the least room.  Then a local search moves pieces
between sequences that are not full.  It fills the fullest one further from
emptier ones, by moving a piece or by exchanging one for one, two for one or one for two.
Each step makes the sum of squared lengths larger, so it ends, and what it takes
from the emptiest sequences makes some of them disappear.

Sequences that still have much room when a task is done are taken apart and
packed again with those of other tasks, in fewer blocks each time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmart.llm import bpe
from airmart.llm.scratch import stored

_PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class _Sizes:
    """Things by size, with quick look-up of the nearest size that occurs."""

    def __init__(self, most: int):
        self.at: list[list] = [[] for _ in range(most + 1)]
        self.present = 0  # bit s is set while a thing of size s may be there

    def add(self, size: int, thing) -> None:
        self.at[size].append(thing)
        self.present |= 1 << size

    def take(self, size: int):
        thing = self.at[size].pop()
        if not self.at[size]:
            self.present ^= 1 << size
        return thing

    def least_from(self, size: int) -> int:
        """The smallest size from ``size`` on, or -1."""
        found = self.present >> size
        return size + (found & -found).bit_length() - 1 if found else -1

    def most_up_to(self, size: int) -> int:
        """The largest size up to ``size``, or -1."""
        return (self.present & ((2 << size) - 1)).bit_length() - 1


def best_fit(sizes: list[int], window: int) -> list[list[int]]:
    """Bins of pieces by number, each put where it leaves the least room, longest first."""
    bins: list[list[int]] = []
    room = _Sizes(window)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        left = room.least_from(sizes[i])
        if left < 0:
            left, own = window, len(bins)
            bins.append([])
        else:
            own = room.take(left)
        bins[own].append(i)
        if left > sizes[i]:
            room.add(left - sizes[i], own)
    return bins


def _fill_once(bins: list[list[int]], sizes: list[int], window: int) -> list[list[int]]:
    """One pass of the local search over all bins with room, from the fullest to the emptiest."""
    fill = [sum(sizes[i] for i in own) for own in bins]
    home = {i: b for b, own in enumerate(bins) if fill[b] < window for i in own}
    done = [f == window for f in fill]
    # What a bin can give: one piece, or two at once while it has few.
    offers = _Sizes(window)
    for b, own in enumerate(bins):
        if not done[b]:
            for given in _one_or_two(own):
                offers.add(sum(sizes[i] for i in given), given)

    def nearest(size: int) -> tuple[int, ...]:
        """The largest offer up to ``size`` of a bin that comes later."""
        while (s := offers.most_up_to(size)) >= 0:
            given = offers.at[s][-1]
            if not done[home[given[0]]] and home[given[0]] == home[given[-1]]:
                return given
            offers.take(s)
        return ()

    queue = [(-f, b) for b, f in enumerate(fill) if not done[b]]
    heapq.heapify(queue)
    while queue:
        f, b = heapq.heappop(queue)
        if done[b] or -f != fill[b]:
            continue
        done[b] = True
        while fill[b] and fill[b] < window:
            room, gain, new, out = window - fill[b], 0, (), ()
            for leaving in [(), *_one_or_two(bins[b])]:
                size = sum(sizes[i] for i in leaving)
                coming = nearest(size + room)
                if coming and (more := sum(sizes[i] for i in coming) - size) > gain:
                    gain, new, out = more, coming, leaving
                    if gain == room:
                        break
            if not gain:
                break
            other = home[new[0]]
            bins[b] = [i for i in bins[b] if i not in out] + [*new]
            bins[other] = [i for i in bins[other] if i not in new] + [*out]
            home.update({i: b for i in new} | {i: other for i in out})
            for i in out:
                offers.add(sizes[i], (i,))
            fill[b], fill[other] = fill[b] + gain, fill[other] - gain
            heapq.heappush(queue, (-fill[other], other))
    return [own for own in bins if own]


def _one_or_two(own: list[int]) -> list[tuple[int, ...]]:
    """Each piece of a bin, and each pair of them where there are few."""
    return [*((i,) for i in own), *(combinations(own, 2) if len(own) <= 8 else ())]


def fill_up(bins: list[list[int]], sizes: list[int], window: int) -> list[list[int]]:
    """Repeat the local search for as long as it empties bins."""
    while len(fuller := _fill_once(bins, sizes, window)) < len(bins):
        bins = fuller
    return fuller


def _packed(rows: pa.Table, window: int, first: int) -> pa.Table:
    """The pieces with ``sequence_id``, counted from ``first``, ``offset`` and the ``fill`` of their sequence."""
    sizes = rows["length"].to_pylist()
    bins = fill_up(best_fit(sizes, window), sizes, window)
    order = np.array([i for own in bins for i in own], np.int64)
    counts = np.array([len(own) for own in bins], np.int64)
    length = np.array(sizes, np.int64)[order]
    before = np.cumsum(length) - length
    heads = np.cumsum(counts) - counts
    own = np.repeat(np.arange(len(bins)), counts)
    fill = np.add.reduceat(length, heads)
    out = rows.take(pa.array(order))
    for name, values in (("sequence_id", own + first), ("offset", before - before[heads][own]), ("fill", fill[own])):
        out = out.append_column(name, pa.array(values))
    return out


def _in_blocks(pieces: Iterator[pa.RecordBatch], window: int, block: int, step: int) -> Iterator[pa.RecordBatch]:
    """Pack a task's pieces, of which it holds about ``block`` tokens at a time."""
    first = (step << 58) + (TaskContext.get().partitionId() << 32)
    held, tokens = [], 0

    def pack_held() -> Iterator[pa.RecordBatch]:
        nonlocal first, held, tokens
        packed = _packed(pa.Table.from_batches(held), window, first)
        first += packed.num_rows
        held, tokens = [], 0
        yield from packed.combine_chunks().to_batches(2000)

    for batch in pieces:
        if len(batch):
            held.append(batch)
            tokens += sum(batch["length"].to_pylist())
        if tokens >= block:
            yield from pack_held()
    if held:
        yield from pack_held()


def _cut(ids: list[np.ndarray], window: int) -> list[tuple[int, int, int, int]]:
    """(document, piece, start, length) of all pieces: only the first of a document is shorter than a sequence."""
    found = []
    for d, own in enumerate(ids):
        start, end = 0, (len(own) - 1) % window + 1
        for piece in range(-(-len(own) // window)):
            found.append((d, piece, start, end - start))
            start, end = end, end + window
    return found


def pack(docs: DataFrame, ranks: bytes, window: int = 2048, end: int = 0, block: int = 4_000_000, room: float = 0.02) -> DataFrame:
    """Pack all documents into few sequences of at most ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; ``ranks`` comes from
    ``bpe.vocabulary``.  Every document is followed by the id ``end``, so a null
    or empty text is that one id.  Only a document longer than ``window`` is cut,
    and only its first piece is shorter than that.  A task holds about ``block``
    tokens at once.  Sequences with more than the share ``room`` left free are
    packed again together with others.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` and
    ``length`` in tokens of the document, ``ids`` as little-endian 32-bit
    numbers, ``sequence_id`` and ``offset`` there.  Repeated rows are packed as
    often as they occur; no rows give none.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.encoding(ranks)
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows = batch.slice(part, 500)
                ids = [np.append(bpe.encode(encoder, t.as_py()), end).astype("<u4") for t in rows["text"]]
                doc, piece, start, length = map(list, zip(*_cut(ids, window)))
                own = [ids[d][s : s + n].tobytes() for d, s, n in zip(doc, start, length)]
                columns = [rows["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(own, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    schema = f"{_PIECE}, sequence_id bigint, offset bigint, fill bigint"
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    placed = stored(texts.mapInArrow(lambda batches: _in_blocks(encoded(batches), window, block, 0), schema), "packed")
    still_open = F.col("fill") < window * (1 - room)
    full, open_before, step = [], None, 0
    while True:
        sequences, tokens = placed.where(still_open).agg(F.count_distinct("sequence_id"), F.coalesce(F.sum("length"), F.lit(0))).first()
        tasks = -(-tokens // block)
        # A single block has just been packed as a whole; and where pieces don't fit together, more rounds don't help.
        if sequences < 2 or open_before and (open_before[1] == 1 or sequences > 0.9 * open_before[0]):
            break
        full.append(placed.where(~still_open))
        open_before, step = (sequences, tasks), step + 1
        again = placed.where(still_open).select("doc_id", "piece", "start", "length", "ids").repartition(tasks)
        placed = stored(again.mapInArrow(lambda batches, step=step: _in_blocks(batches, window, 2 * block, step), schema), "packed-again")
    for part in full:
        placed = placed.unionByName(part)
    return placed.drop("fill")
