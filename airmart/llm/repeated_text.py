"""Removal of long passages that occur more than once in the corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
anywhere else.  A full suffix array would answer this, but its sort moves every
suffix of the corpus several times.  Only common prefixes of ``LENGTH`` bytes
count here, so one level of the difference-cover method is enough:

1. Sample the positions of a difference cover.  For any two positions there is
   a shift below ``PERIOD`` that takes both to sampled ones.  So if two strings
   of ``LENGTH`` bytes are equal, so are two sampled strings, a little shorter.
2. Name the sampled strings by a hash, sort the names and compare neighbours.
   This leaves a small part of the corpus in which a repeat can start.
3. Merge the remaining suffixes: name the strings of ``LENGTH`` bytes that start
   in that part, sort and compare neighbours again.

Names travel in packed arrays, one row for each block of texts and range of
names.  A block sends a name once however often it holds it, so a passage
that a third of all documents share stays as small as the number of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmart.llm.scratch import join_known, stored
from airmart.llm.shingles import _BASE, _VALUES, blocks, mix, powers

LENGTH = 200
# A perfect difference set: every shift below PERIOD is the difference of two elements.
PERIOD = 73
COVER = np.array([1, 2, 4, 8, 16, 32, 37, 55, 64])

_BYTES = np.concatenate([_VALUES[:65], mix(_VALUES[97:123], 6), _VALUES[91:]])  # upper case counts here
_BLOCK = 1 << 20
_SENT = "part int, chunk bigint, names binary, at binary, docs binary, ends binary, known binary"


def _runs(positions: np.ndarray) -> np.ndarray:
    """Sorted numbers as rows of first and last of each run without gaps."""
    breaks = np.flatnonzero(np.diff(positions) != 1)
    return np.column_stack([positions[np.append(0, breaks + 1)], positions[np.append(breaks, -1)]]) if len(positions) else np.zeros((0, 2), np.int64)


def _spread(runs: np.ndarray) -> np.ndarray:
    """The sorted numbers in rows of first and last."""
    sizes = runs[:, 1] - runs[:, 0] + 1
    return np.arange(sizes.sum()) + np.repeat(runs[:, 0] - np.cumsum(sizes) + sizes, sizes)


def _pack(increasing: np.ndarray) -> bytes:
    """Increasing numbers as steps, like bytes together, which Spark's compression shrinks well."""
    return np.diff(increasing, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("<u4").ravel().astype(np.int64))


def sampled(n_bytes: int) -> np.ndarray:
    """Positions of the cover at which a sampled string fits into a text."""
    places = (np.arange(0, n_bytes, PERIOD)[:, None] + COVER).ravel()
    return places[places <= n_bytes - (LENGTH - PERIOD + 1)] if n_bytes >= LENGTH else places[:0]


def candidates(n_bytes: int, near: bytes) -> np.ndarray:
    """Positions from which a repeat can start: up to a period before a repeated sample."""
    index = _spread(np.frombuffer(near, np.int64).reshape(-1, 2))
    places = index // len(COVER) * PERIOD + COVER[index % len(COVER)]
    steps = np.zeros(n_bytes - LENGTH + 2, np.int64)
    np.add.at(steps, np.clip(places - PERIOD + 1, 0, len(steps) - 1), 1)
    np.add.at(steps, np.minimum(places + 1, len(steps) - 1), -1)
    return np.flatnonzero(np.cumsum(steps)[:-1])


def _repeated(texts: DataFrame, places: Callable[[int, bytes], np.ndarray], size: int, width: int, parts: int) -> DataFrame:
    """``doc_id`` and runs of indices into ``places`` whose strings occur elsewhere.

    ``texts`` has ``doc_id``, ``text`` and ``state``, the argument of ``places``.
    ``width`` is the number of bytes of a name that are sent.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, states = batch["doc_id"].to_numpy().astype(np.int64), batch["state"].to_pylist()
            for first, own in blocks(batch["text"], _BLOCK):
                starts = np.cumsum([0, *map(len, own)])
                inside = [places(len(t), states[first + k]) for k, t in enumerate(own)]
                ends = np.cumsum(list(map(len, inside)))
                if not ends[-1]:
                    continue
                at = np.concatenate([p + s for p, s in zip(inside, starts)])
                data = np.frombuffer(b"".join(own), np.uint8)
                sums = np.zeros(len(data) + 1, np.uint64)
                np.cumsum(_BYTES[data] * powers(_BASE, len(data))[:-1], out=sums[1:])
                names = mix((sums[at + size] - sums[at]) * powers(pow(_BASE, -1, 2**64), len(data))[at])
                unique, index, inverse, found = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
                part = ((unique >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                order = np.lexsort([index, part])
                cuts = np.searchsorted(part, np.arange(parts + 1))
                short = unique[order].view(np.uint8).reshape(-1, 8)[:, :width]
                rows = [
                    (k, chunk, short[i:j].tobytes(), _pack(index[order[i:j]]), None, None, None)
                    for k, (i, j) in enumerate(zip(cuts[:-1], cuts[1:]))
                ]
                known = _pack(np.flatnonzero(found[inverse] > 1))
                rows[0] = (*rows[0][:4], ids[first : first + len(own)].tobytes(), ends.tobytes(), known)
                chunk += 1
                yield from pa.table(dict(zip("abcdefg", zip(*rows))), pa.schema(zip("abcdefg", [pa.int32(), pa.int64(), *[pa.binary()] * 5]))).rename_columns([c.split()[0] for c in _SENT.split(", ")]).to_batches()

    def compare(group: pa.Table) -> pa.Table:
        counts = [len(n.as_py()) // width for n in group["names"]]
        names = np.zeros((sum(counts), 8), np.uint8)
        names[:, :width] = np.frombuffer(b"".join(group["names"].to_pylist()), np.uint8).reshape(-1, width)
        values = names.view(np.uint64).ravel()
        order = np.argsort(values)
        same = np.flatnonzero(values[order[1:]] == values[order[:-1]])
        hit = np.zeros(len(values), bool)
        hit[order[same]] = hit[order[same + 1]] = True
        ends = np.cumsum([0, *counts])
        hits = [_pack(_unpack(a.as_py())[hit[i:j]]) for a, i, j in zip(group["at"], ends[:-1], ends[1:])]
        return group.select(["chunk", "docs", "ends", "known"]).append_column("hits", pa.array(hits, pa.binary()))

    def collect(group: pa.Table) -> pa.Table:
        head = next(r for r in group.select(["docs", "ends", "known"]).to_pylist() if r["docs"] is not None)
        hits = np.unique(np.concatenate([_unpack(head["known"]), *(_unpack(h.as_py()) for h in group["hits"])]))
        docs, ends = np.frombuffer(head["docs"], np.int64), np.frombuffer(head["ends"], np.int64)
        cuts = np.searchsorted(hits, np.append(0, ends))
        found = [(d, _runs(hits[i:j] - s).tobytes()) for d, i, j, s in zip(docs.tolist(), cuts[:-1], cuts[1:], np.append(0, ends)) if j > i]
        return pa.table({"doc_id": [d for d, _ in found], "runs": [r for _, r in found]}, pa.schema([("doc_id", pa.int64()), ("runs", pa.binary())]))

    return (
        texts.mapInArrow(name, _SENT)
        .groupBy("part")
        .applyInArrow(compare, "chunk bigint, docs binary, ends binary, known binary, hits binary")
        .groupBy("chunk")
        .applyInArrow(collect, "doc_id bigint, runs binary")
    )


def find(docs: DataFrame) -> DataFrame:
    """What ``cut`` needs to know: ``doc_id``, ``copied``, ``near`` and ``found``.

    Only documents with a repeat have a row.  Equal texts are compared as a
    whole first, and one of each stands for all in the search.
    """
    docs = docs.select("doc_id", "text").where(F.octet_length("text") >= LENGTH)
    whole = docs.select("doc_id", F.xxhash64("text").alias("x"), F.xxhash64(F.lit(1), "text").alias("y"), F.octet_length("text").alias("n"))
    whole = stored(whole, "text-hashes")
    groups = whole.groupBy("x", "y", "n").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copied = stored(whole.join(groups, ["x", "y", "n"]).select("doc_id", (F.col("doc_id") == F.col("first")).alias("first")), "copied-texts")
    parts = (whole.agg(F.sum("n")).first()[0] or 0) // (8 << 20) + 8
    single = join_known(docs, copied.where(~F.col("first")).select("doc_id"), "left_anti")
    sample = single.withColumn("state", F.lit(b""))
    near = _repeated(sample, lambda n, _: sampled(n), LENGTH - PERIOD + 1, 4, parts)
    near = stored(near.withColumnRenamed("runs", "near"), "repeated-samples")
    rest = join_known(single, near, "inner").withColumnRenamed("near", "state")
    found = _repeated(rest, lambda n, state: candidates(n, state) if n >= LENGTH else np.zeros(0, np.int64), LENGTH, 7, parts)
    found = found.withColumnRenamed("runs", "found").join(near, "doc_id")
    all_of_it = copied.select("doc_id", F.lit(True).alias("copied"))
    return stored(found.join(all_of_it, "doc_id", "full").withColumn("copied", F.coalesce("copied", F.lit(False))), "repeats")


def spans(n_bytes: int, copied: bool, near: bytes, found: bytes) -> np.ndarray:
    """Rows of first and last byte of each maximal stretch to remove."""
    if copied:
        return np.array([[0, n_bytes - 1]])
    starts = candidates(n_bytes, near)[_spread(np.frombuffer(found, np.int64).reshape(-1, 2))]
    steps = np.zeros(n_bytes + 1, np.int64)
    steps[starts] += 1
    steps[starts + LENGTH] -= 1
    return _runs(np.flatnonzero(np.cumsum(steps)[:-1]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` and a struct ``repeats`` on their repeated passages.

    ``docs`` needs ``doc_id`` (unique) and ``text``.  The struct has ``spans``
    (offset and length in bytes of each removed stretch) and ``kept``, the
    remaining bytes.  Strings are judged as they stand in the input and don't
    cross documents.  A null text counts as empty.  A column that is already
    called ``repeats`` is replaced.
    """

    @F.pandas_udf("spans array<struct<offset: bigint, length: bigint>>, kept binary")
    def cut(texts: pd.Series, copied: pd.Series, near: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, whole, *state in zip(texts, copied, near, found):
            data = (text or "").encode("utf-8", "replace")
            gone = spans(len(data), bool(whole), *state) if whole is not None and whole == whole else np.zeros((0, 2), np.int64)
            edges = [0, *(e for a, b in gone.tolist() for e in (a, b + 1)), len(data)]
            kept = b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2]))
            rows.append(([{"offset": a, "length": b - a + 1} for a, b in gone.tolist()], kept))
        return pd.DataFrame(rows, columns=["spans", "kept"])

    about = find(docs).withColumnsRenamed({c: f"_{c}" for c in ("copied", "near", "found")})
    joined = join_known(docs.drop("repeats"), about, "left")
    # Not deterministic, for the planner: so a filter on the result doesn't run it twice.
    return joined.withColumn("repeats", cut.asNondeterministic()("text", "_copied", "_near", "_found")).drop("_copied", "_near", "_found")


def kept_text(repeats: Column) -> Column:
    """The remaining text; characters that a cut has split go, as do replacement characters."""
    return F.replace(F.make_valid_utf8(repeats["kept"].cast("string")), F.lit("\ufffd"), F.lit(""))
