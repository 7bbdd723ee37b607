"""Unigram encoding of texts into vocabulary pieces, and decoding back.

Of all ways to cut a text into pieces, the encoder takes the one with the
highest sum of log scores (Viterbi).  The pieces lie in a double-array trie over
their bytes, in which one array look-up follows one byte.  A character that no
piece covers is written as its UTF-8 bytes.  Spaces become the marker U+2581,
and a text gets one in front, which decoding takes away again.

No piece runs across the start of a word, so a task encodes each distinct word
once and keeps its pieces for the texts that follow.  New words go through the
trie and the Viterbi steps together, as array operations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = "▁"

_WORD = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")


@dataclass(frozen=True)
class Trie:
    """Double array: from state s, byte b leads to ``base[s] + b`` if ``check`` there is s."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # the piece that ends in a state, or -1


def build_trie(pieces: dict[bytes, int]) -> Trie:
    """The trie of some byte strings and their numbers."""
    children: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    for data, number in pieces.items():
        node = 0
        for byte in data:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
        ends[node] = number
    # Nodes with many children are placed first, while there is room; those with
    # equally many go from left to right.
    size = 3 * len(children) + 1024
    used = np.zeros(size, bool)
    used[0] = True
    start, before = 1, 0
    starts: dict[int, int] = {}
    for node in sorted(range(len(children)), key=lambda n: -len(children[n])):
        codes = np.fromiter(children[node], np.int64, len(children[node]))
        if not len(codes):
            break
        if len(codes) != before:
            start, before = 1, len(codes)
        while used[start + codes].any():
            start += 1
            if start + 256 >= len(used):
                used = np.append(used, np.zeros(len(used), bool))
        used[start + codes] = True
        starts[node] = start
    size = len(used) + 256
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    state = np.zeros(len(children), np.int64)
    for node, own in enumerate(children):  # parents come before their children
        at = state[node]
        piece[at] = ends.get(node, -1)
        base[at] = starts.get(node, 0)
        for code, child in own.items():
            state[child] = starts[node] + code
            check[state[child]] = at
    return Trie(base, check, piece)


class Words:
    """The pieces of the words seen so far, one word after the other."""

    def __init__(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.starts, self.scores = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0)

    def add(self, ids: np.ndarray, ends: np.ndarray, scores: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, ends + len(self.ids)])
        self.ids, self.scores = np.concatenate([self.ids, ids.astype(np.int32)]), np.concatenate([self.scores, scores])


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by number: their bytes, log scores and trie; ``byte_ids`` are the pieces of single bytes."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: Trie

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the pieces of all words in a row, where each word's end, and the words' scores."""
        own = [w.encode("utf-8", "replace") for w in words]
        data = np.frombuffer(b"".join(own) + b"\0", np.uint8).astype(np.int64)
        starts = np.cumsum([0, *map(len, own)])
        n = len(data) - 1
        end_of = np.repeat(starts[1:], np.diff(starts))
        chars = np.flatnonzero((data[:n] & 0xC0) != 0x80)
        width = np.diff(np.append(chars, n))
        # Edges of the lattice, as start, end and piece; -1 stands for a character in bytes.
        edges = [(chars, chars + width, np.full(len(chars), -1))]
        at, state, reach = chars, np.zeros(len(chars), np.int64), chars
        while len(at):
            into = self.trie.base[state] + data[reach]
            ok = (self.trie.check[into] == state) & (self.trie.base[state] > 0)
            at, state, reach = at[ok], into[ok], reach[ok] + 1
            done = self.trie.piece[state] >= 0
            edges.append((at[done], reach[done], self.trie.piece[state[done]]))
            more = reach < end_of[at]
            at, state, reach = at[more], state[more], reach[more]
        start, end, piece = map(np.concatenate, zip(*edges))
        cost = np.where(piece >= 0, self.scores[piece], self.scores.min() - 10)
        # Steps of equal start offset and length touch different positions, so they go together.
        offset, length = start - (starts[np.searchsorted(starts, start, "right") - 1]), end - start
        order = np.lexsort([length, offset])
        start, end, piece, cost = start[order], end[order], piece[order], cost[order]
        cuts = np.flatnonzero(np.diff(offset[order]) | np.diff(length[order])) + 1
        best, back = np.full(n + 1, -np.inf), np.full(n + 1, -1)
        # The end of a word is the start of the next, so scores at starts are kept apart.
        first = np.zeros(n + 1, bool)
        first[starts] = True
        for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(start)]):
            s, e = start[i:j], end[i:j]
            total = np.where(first[s], 0.0, best[s]) + cost[i:j]
            better = total > best[e]
            best[e[better]], back[e[better]] = total[better], np.arange(i, j)[better]
        # Walk back from the ends of all words at once.
        found, live = [], np.flatnonzero(np.diff(starts))
        here = starts[1:][live]
        while len(live):
            step = back[here]
            found.append(step)
            here = start[step]
            more = here > starts[live]
            live, here = live[more], here[more]
        steps = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
        steps = steps[np.argsort(start[steps], kind="stable")]
        chosen, at, to = piece[steps], start[steps], end[steps]
        size = np.where(chosen >= 0, 1, to - at)
        ids = np.repeat(chosen, size)
        inside = np.arange(len(ids)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(at, size)
        ids = np.where(ids >= 0, ids, self.byte_ids[data[inside]])
        return ids, np.searchsorted(inside, starts[1:]), np.where(np.diff(starts) > 0, best[starts[1:]], 0.0)

    def encode(self, texts: list[str | None], known: Words | None = None) -> list[tuple[np.ndarray, float]]:
        """The pieces of each text and their summed log score; ``known`` keeps the words for the next call."""
        known = known or Words()
        number, before = known.number, len(known.number)
        rows = [
            [number.setdefault(w, len(number)) for w in _WORD.findall(MARKER + t.replace(" ", MARKER))] if t else []
            for t in texts
        ]
        if len(number) > before:
            known.add(*self.encode_words(list(islice(number, before, None))))
        ids, starts, scores = known.ids, known.starts, known.scores
        found = []
        for row in rows:
            size = starts[1:][row] - starts[row] if row else np.zeros(0, np.int64)
            inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(starts[row] if row else size, size)
            found.append((ids[inside], float(scores[row].sum()) if row else 0.0))
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of some pieces; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.replace(MARKER, " ")[1:]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file.

    A model made by merging pairs has ranks for scores; they become log
    probabilities by Zipf's law, under which rank r has a share of about 1 / r.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(len(model))]
    scores = np.array([model.get_score(i) for i in range(len(model))])
    if scores.min() < -1000:
        scores = -np.log(2.0 - scores) - np.log(np.log(len(names)))
    pieces, byte_ids, known = [], np.zeros(256, np.int64), {}
    for i, name in enumerate(names):
        if model.is_byte(i):
            byte_ids[int(name[1:-1], 16)] = i
            pieces.append(bytes([int(name[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            pieces.append(b"")
        else:
            pieces.append(name.encode())
            if MARKER not in name.lstrip(MARKER):
                known[name.encode()] = i
    return Vocabulary(pieces, scores, byte_ids, build_trie(known))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, most_words: int = 200_000) -> DataFrame:
    """``doc_id``, ``ids``, ``log_score`` and ``decoded`` for every document.

    ``docs`` needs ``doc_id`` and ``text``.  A null or empty text has no pieces
    and decodes to an empty one.  A marker character in a text decodes to a
    space.  Repeated rows are encoded as often as they occur.  A task forgets its
    words when it knows more than ``most_words``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words()
        for batch in batches:
            # Small groups bound what the Viterbi steps hold.
            group = np.cumsum([len(t or "") for t in batch["text"].to_pylist()]) // 500_000
            for own in np.unique(group).tolist():
                first, end = np.searchsorted(group, [own, own + 1]).tolist()
                rows = batch.slice(first, end - first)
                if len(known.number) > most_words:
                    known = Words()
                found = vocabulary.encode(rows["text"].to_pylist(), known)
                ends = np.cumsum([0, *(len(ids) for ids, _ in found)])
                ids = pa.array(np.concatenate([ids for ids, _ in found]).astype(np.int32))
                decoded = pa.array([vocabulary.decode(ids) for ids, _ in found], pa.string())
                columns = [rows["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([s for _, s in found]), decoded], ["doc_id", "ids", "log_score", "decoded"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, "doc_id bigint, ids array<int>, log_score double, decoded string")
