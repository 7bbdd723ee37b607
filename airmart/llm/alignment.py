"""Aligning the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes.  Where a token of each ends at the
same byte, the text can be cut; what lies between two such cuts is a group of
tokens that say the same.  Groups are found by pointer jumping: every token
points to the overlapping token that reaches farthest to the right, and following
twice as many pointers in each step leads all tokens of a group to its last one
after a few steps.  The texts of a batch lie end to end, so one array holds all.

Each pair of overlapping tokens is a link.  How often two ids are linked in the
whole corpus tells how well they translate into each other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airmart.llm import bpe
from airmart.llm.scratch import stored

MARKER = "▁"
_COUNTS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


@lru_cache(maxsize=1)
def _piece_model(data: bytes):
    """The encoder of a SentencePiece model, the bytes of its pieces and their lengths; built once in each Python process."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=data)
    names = [model.id_to_piece(i) for i in range(len(model))]
    pieces = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace(MARKER, " ").encode() for i, n in enumerate(names)]
    return model, pieces, np.array([len(p) for p in pieces])


@lru_cache(maxsize=1)
def _byte_lengths(ranks: bytes) -> np.ndarray:
    encoder = bpe.encoding(ranks)
    return np.array([len(encoder.decode_single_token_bytes(i)) for i in range(encoder.n_vocab)])


@lru_cache(maxsize=2)
def _decimals(n: int, last: str) -> np.ndarray:
    """Ids in decimal digits, followed by a comma and, from number ``n`` on, by ``last``."""
    return np.array([b"%d," % i for i in range(n)] + [b"%d%s" % (i, last.encode()) for i in range(n)], object)


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both sequences, the last token of its group, as a number in the second one.

    The arrays hold the bytes at which the tokens end; both end with the same byte.
    """
    n = len(ends_a)
    # The token of the other sequence that holds a token's last byte reaches farthest.
    over_a = np.searchsorted(ends_b, ends_a) + n
    over_b = np.searchsorted(ends_a, ends_b)
    own = np.arange(n, n + len(ends_b))
    to = np.concatenate([over_a, np.where(ends_a[over_b] > ends_b, over_b, own)]) if len(own) else over_a
    while not np.array_equal(after := to[to], to):
        to = after
    return to[:n] - n, to[n:] - n


@dataclass(frozen=True)
class Aligned:
    """The alignment of some texts: per text its counts, digest and distinct links with their numbers."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    digests: list[str]
    pairs: list[bytes]


def align(texts: list[str | None], ranks: bytes, model: bytes) -> Aligned:
    """Align all texts at once; see ``align_documents``."""
    encoder, lengths_a = bpe.encoding(ranks), _byte_lengths(ranks)
    pieces_model, pieces, lengths_b = _piece_model(model)
    found_b = pieces_model.encode([t or "" for t in texts], num_threads=1)
    ids_a, ids_b, none = [], [], np.zeros(0, np.int64)
    for text, own_b in zip(texts, found_b):
        data = b" " + text.encode() if text else b""
        own_a = bpe.encode(encoder, " " + text, special=False) if text else none
        same = data and b"".join(map(pieces.__getitem__, own_b)) == data and encoder.decode_bytes(own_a.tolist()) == data
        ids_a.append(own_a.astype(np.int64) if same else none)
        ids_b.append(np.array(own_b, np.int64) if same else none)
    n_a, n_b = (np.array([len(i) for i in ids]) for ids in (ids_a, ids_b))
    a, b = np.concatenate([none, *ids_a]), np.concatenate([none, *ids_b])
    ends_a, ends_b = np.cumsum(lengths_a[a]), np.cumsum(lengths_b[b])
    doc_a, doc_b = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)

    # Two tokens overlap in a stretch without an end inside, so every end closes one link.
    ends = np.union1d(ends_a, ends_b)
    in_a, in_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
    doc = doc_a[in_a]
    size = len(lengths_a) * len(lengths_b)
    links, times = np.unique(doc * size + a[in_a] * len(lengths_b) + b[in_b], return_counts=True)
    cuts = np.searchsorted(links, np.arange(len(texts) + 1) * size)
    counted = np.column_stack([links % size if len(links) else links, times]).astype("<i8")

    to_a, to_b = group_ends(ends_a, ends_b)
    last_b = to_b == np.arange(len(b))
    # The last token of a group in the first sequence is followed by the other side.
    last_a = np.append(to_a[1:] != to_a[:-1], True)[: len(a)]
    text_a, text_b = _decimals(len(lengths_a), "|"), _decimals(len(lengths_b), ";")
    written = np.concatenate([text_a[a + last_a * len(lengths_a)], text_b[b + last_b * len(lengths_b)]])
    order = np.lexsort([np.repeat([0, 1], [len(a), len(b)]), np.concatenate([to_a, to_b])])
    written = written[order].tolist()
    stops = np.append(0, np.cumsum(n_a + n_b)).tolist()
    digests = [hashlib.sha256(b"".join(written[i:j])[:-1]).hexdigest() if j > i else "" for i, j in zip(stops, stops[1:])]
    return Aligned(
        n_a,
        n_b,
        np.bincount(doc_b[last_b], minlength=len(texts)),
        np.bincount(doc, minlength=len(texts)),
        digests,
        [counted[i:j].tobytes() for i, j in zip(cuts.tolist(), cuts[1:].tolist())],
    )


def _summed(pairs: np.ndarray) -> np.ndarray:
    """Rows of (pair, number) with the numbers of equal pairs added up."""
    keys, place = np.unique(pairs[:, 0], return_inverse=True)
    return np.column_stack([keys, np.bincount(place, pairs[:, 1], len(keys)).astype(np.int64)])


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a task's documents, added up before they are shuffled."""
    held, size = [], 0
    for batch in batches:
        for part in range(0, len(batch), 500):
            held.append(np.frombuffer(b"".join(batch["pairs"].slice(part, 500).to_pylist()), "<i8").reshape(-1, 2))
            size += len(held[-1])
            if size > 4_000_000:
                held = [_summed(np.concatenate(held))]
                if len(held[0]) > 2_000_000:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, held.pop().T)), ["pair", "n"])
                size = sum(map(len, held))
    if held:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, _summed(np.concatenate(held)).T)), ["pair", "n"])


def _link_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and pair of linked ids."""
    for batch in batches:
        for part in range(0, len(batch), 500):
            rows = batch.slice(part, 500)
            own = rows["pairs"].to_pylist()
            pairs = np.frombuffer(b"".join(own), "<i8").reshape(-1, 2)
            row = np.repeat(rows["row"].to_numpy(), [len(p) // 16 for p in own])
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["row", "pair", "times"])


def align_documents(docs: DataFrame, ranks: bytes, model: bytes, most_pairs: int = 8_000_000) -> DataFrame:
    """Align the tokens of two tokenizers in every document.

    ``docs`` needs ``doc_id`` and ``text``.  ``ranks`` is the rank file of a
    byte-level vocabulary (``bpe.vocabulary``), ``model`` a SentencePiece model;
    both encode the text with a space in front and take the names of special
    tokens in it for plain text.

    Returns per document the numbers of tokens (``n_a``, ``n_b``), groups and
    links; ``count_sum``, over its links the number of times that the corpus
    links the same two ids; ``n_best``, its links with the number that is the
    highest of their second id; and ``groups_sha256``, a digest of the ids of all
    groups in order.  A null or empty text, and one that a tokenizer doesn't
    give back byte by byte, has no tokens: zeros and an empty digest.  Repeated
    rows are aligned, and counted, as often as they occur.

    The counts go to all tasks while the corpus links at most ``most_pairs``
    different pairs of ids, and are joined to the documents' links beyond that.
    """
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            sizes = np.cumsum([len(t or "") for t in batch["text"].to_pylist()]) // 500_000
            for own in np.unique(sizes).tolist():
                first, end = np.searchsorted(sizes, [own, own + 1]).tolist()
                found = align(batch["text"].slice(first, end - first).to_pylist(), ranks, model)
                numbers = [pa.array(n.astype(np.int64)) for n in (found.n_a, found.n_b, found.n_groups, found.n_links)]
                columns = [batch["doc_id"].slice(first, end - first), pa.array(np.arange(row, row + end - first)), *numbers]
                columns += [pa.array(found.digests, pa.string()), pa.array(found.pairs, pa.binary())]
                row += end - first
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"])

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    aligned = stored(texts.mapInArrow(run, f"doc_id bigint, row bigint, {_COUNTS}, pairs binary"), "aligned")
    counts = aligned.select("pairs").mapInArrow(_pair_rows, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    second = Window.partitionBy(F.col("pair") % len(_piece_model(model)[1]))
    counts = stored(counts.withColumn("best", F.col("n") == F.max("n").over(second)), "pair-counts")
    totals = ["n_best", "count_sum"]
    if counts.count() <= most_pairs:
        table = counts.orderBy("pair").toArrow()
        known = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pair, n, best = known.value
            for batch in batches:
                sums = np.zeros((len(batch), 2), np.int64)
                for i, own in enumerate(batch["pairs"]):
                    links = np.frombuffer(own.as_buffer(), "<i8").reshape(-1, 2)
                    at = np.searchsorted(pair, links[:, 0])
                    sums[i] = links[best[at], 1].sum(), (links[:, 1] * n[at]).sum()
                kept = [batch[c] for c in kept_columns]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(sums[:, 0]), pa.array(sums[:, 1])], [*kept_columns, *totals])

        kept_columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
        found = aligned.drop("row").mapInArrow(look_up, f"doc_id bigint, {_COUNTS}, n_best bigint, count_sum bigint")
    else:
        links = aligned.select("row", "pairs").mapInArrow(_link_rows, "row bigint, pair bigint, times bigint").join(counts, "pair")
        sums = links.groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")
        )
        found = aligned.drop("pairs").join(sums, "row", "left").fillna(0, totals)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *totals, "groups_sha256")


def piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A SentencePiece model file, read once by the driver and sent to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
