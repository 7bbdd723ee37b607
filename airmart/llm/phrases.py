"""Phrases whose words keep together, found with a sample and a few exact passes.

A phrase can only be frequent if the phrases inside it are.  A sample of the
documents proposes phrases; a pass over all documents then counts, exactly, each
phrase whose two longest parts were proposed.  That covers the proposed phrases
and their negative border: those that the sample missed although nothing inside
them speaks against them.  Where the border holds a frequent phrase, longer ones
around it may have been missed, so a further pass counts these, until no new
frequent phrase can hide.  The sample decides how many passes it takes, never
what is found.

Tasks know proposed and frequent phrases by a table of bits of fixed size.  Two
phrases can share a bit; that makes a pass count more, not differently.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airmart.llm.scratch import stored
from airmart.llm.shingles import mix

# Marks that end a piece of text, A-Z in lower case; a dot stands for all marks.
_MARKS = b".,;:!?\n\v\f\r"
_LOWER = bytes.maketrans(_MARKS + bytes(range(65, 91)), b"." * len(_MARKS) + bytes(range(97, 123)))
_PER_ROW = 1 << 15  # bits in one value of Spark's bitmap aggregate


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[str, bytes]]:
    """A task's texts of each language, end to end, in blocks of about ``most`` bytes in all."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.large_binary())):
            data = text.as_py() or b""
            held[lang].append(data)
            size += len(data)
            if size >= most:
                yield from ((k, b" . ".join(own)) for k, own in held.items())
                held, size = defaultdict(list), 0
    yield from ((k, b" . ".join(own)) for k, own in held.items())


def _start(lang: str) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(lang.encode()))


def _holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bits of some phrases are set."""
    at = _bit(hashes, len(bits) * 8)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


def _bit(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes % np.uint64(size)).astype(np.int64)


def _longer(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases that go on with one more word."""
    return mix(hashes * np.uint64(0x9E3779B97F4A7C15) + words)


def count_phrases(lang: str, data: bytes, known: list[np.ndarray], longest: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Phrases of a block, with their numbers and hashes, that no earlier pass has counted.

    ``known`` has the bits of each pass so far, this one's last.  A phrase is
    counted in the first pass that reaches its two longest parts and knows both;
    single words in the first one, which also gives the number of all words as an
    empty phrase.  Bits alone don't tell what an earlier pass has counted: a part
    can share its bit with a known phrase though that pass never reached it.
    """
    tokens = pa.array(data.translate(_LOWER).replace(b".", b" . ").split(), pa.binary()).dictionary_encode()
    words, ids = tokens.dictionary, tokens.indices.to_numpy().astype(np.int64)
    names = words.to_pylist()
    own = np.array([xxhash.xxh64_intdigest(w) for w in names], np.uint64)
    label = np.where(ids == (names.index(b".") if b"." in names else -1), -1, ids)
    hashes = _longer(np.full(len(own), _start(lang)), own)
    if len(known) == 1:
        counts = np.bincount(label[label >= 0], minlength=len(names))
        yield pa.array([b""], pa.binary()), np.array([counts.sum()]), np.zeros(1, np.uint64)
        at = np.flatnonzero(counts)
        yield words.take(pa.array(at)), counts[at], hashes[at]
    reached = np.zeros(len(hashes), np.int8)  # the first pass that counts each phrase
    for length in range(2, longest + 1):
        if not len(hashes):
            return
        # Parts by pass: a phrase goes on where one pass knows both.
        inside = np.stack([_holds(bits, hashes) for bits in known])
        left, right = label[:-1], label[1:]
        at = np.flatnonzero((left >= 0) & (right >= 0))
        both = inside[:, left[at]] & inside[:, right[at]]
        goes_on = both.any(axis=0)
        at, knows = at[goes_on], both[:, goes_on].argmax(axis=0)
        found = pa.array(left[at] * len(names) + ids[at + length - 1]).dictionary_encode()
        place = found.indices.to_numpy()
        first = np.zeros(len(found.dictionary), np.int64)
        first[place[::-1]] = np.arange(len(place))[::-1]
        counts = np.bincount(place, minlength=len(first))
        hashes = _longer(hashes[left[at[first]]], own[ids[at[first] + length - 1]])
        parts = np.maximum(reached[left[at[first]]], reached[right[at[first]]])
        reached = np.maximum(parts, knows[first]).astype(np.int8)
        new = np.flatnonzero(reached == len(known) - 1)
        if len(new):
            spelled = [words.take(pa.array(ids[at[first[new]] + k])) for k in range(length)]
            yield pc.binary_join_element_wise(*spelled, b" "), counts[new], hashes[new]
        label = np.full(len(label) - 1, -1)
        label[at] = place


def _as_bits(numbered: DataFrame, size: int) -> np.ndarray:
    """The table with the bits of column ``bit`` set: ``size`` bits, however many rows there are."""
    row, bit = F.expr(f"bit div {_PER_ROW}").alias("row"), F.col("bit") % _PER_ROW
    table = np.zeros((size // _PER_ROW, _PER_ROW // 8), np.uint8)
    for r in numbered.groupBy(row).agg(F.bitmap_construct_agg(bit).alias("bits")).toLocalIterator():
        table[r["row"]] = np.frombuffer(r["bits"], np.uint8)
    return table.reshape(-1)


def _phrase_bits(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The bit of each phrase in a table of phrases, and whether it was set in the last pass."""
    for batch in batches:
        bits = np.zeros(len(batch), np.int64)
        for i, (lang, phrase) in enumerate(zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist())):
            value = np.full(1, _start(lang))
            for word in phrase.encode().split(b" "):
                value = _longer(value, np.full(1, xxhash.xxh64_intdigest(word), np.uint64))
            bits[i] = _bit(value, size)[0]
        yield pa.RecordBatch.from_arrays([pa.array(bits)], ["bit"])


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, sample: int = 16, table_bits: int = 1 << 26, block: int = 2 << 20) -> DataFrame:
    """``lang``, ``phrase`` and exact ``n`` of all phrases of up to ``longest`` words that occur ``least`` times.

    ``docs`` needs ``text`` and ``lang``; languages are counted apart, a null one
    as ``und``.  Phrases don't cross the marks ``.,;:!?`` or line ends.  One row
    per language with an empty phrase has the number of all its words.  One
    document in ``sample`` proposes phrases.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    everything = np.full(_PER_ROW // 8, 255, np.uint8)

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in _blocks(batches, block):
            for _, counts, hashes in count_phrases(lang, data, [everything], longest - 1):
                yield pa.RecordBatch.from_arrays([pa.array(_bit(hashes[counts > 1], table_bits))], ["bit"])

    proposed = texts.where(F.pmod(F.xxhash64("text"), F.lit(sample)) == 0).mapInArrow(propose, "bit bigint")
    known, found = [_as_bits(proposed, table_bits)], []
    while True:
        tables = spark.sparkContext.broadcast(known)

        def count(batches: Iterator[pa.RecordBatch], tables=tables) -> Iterator[pa.RecordBatch]:
            for lang, data in _blocks(batches, block):
                for phrase, counts, _ in count_phrases(lang, data, tables.value, longest):
                    for i in range(0, len(phrase), 50_000):
                        own = phrase.slice(i, 50_000)
                        columns = [pa.array([lang] * len(own)), own.cast(pa.string()), pa.array(counts[i : i + 50_000])]
                        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

        counted = texts.mapInArrow(count, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        found.append(stored(counted.where((F.col("n") >= least) | (F.col("phrase") == "")), "phrases"))
        # Frequent phrases that the last pass didn't know can be part of others.
        inner = found[-1].where((F.col("phrase") != "") & (_words(F.col("phrase")) < longest)).select("lang", "phrase")
        bits = _as_bits(inner.mapInArrow(lambda batches: _phrase_bits(batches, table_bits), "bit bigint"), table_bits)
        if not (bits & ~known[-1]).any():
            break
        # From the second pass on, only what is frequent for certain is known.
        known = [*known, bits | known[-1] if len(known) > 1 else bits]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _words(phrase: Column) -> Column:
    return F.size(F.split(phrase, " "))


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, most: int = 2000, **options) -> DataFrame:
    """The phrases of each language whose words keep together best.

    A phrase of two to ``longest`` words with ``a`` >= ``least`` occurrences can
    be cut in two; ``l`` and ``r`` count the occurrences of the parts, and
    2000000 * a / (l + r), rounded down, is its score at the cut where that is
    lowest (of equal ones the first).  A phrase is left out if a longer one that
    contains it occurs at least 80 % as often.  Returns, per ``lang``, the first
    ``most`` by score, ``a`` and phrase with ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``.

    Other arguments are those of ``frequent_phrases``.  Null and empty texts hold
    no words; repeated rows count as often as they occur; no rows give none.
    """
    counted = stored(frequent_phrases(docs, least, longest, **options), "frequent-phrases")
    counts = counted.where("phrase != ''")
    words = F.split("phrase", " ")
    candidates = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)

    k, size = F.col("k"), F.size("words")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.col("words"), 1, k).alias("first"), _part(F.col("words"), k + 1, size - k).alias("rest"))
    left, right = (counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)) for part, name in (("first", "l"), ("rest", "r")))
    score = F.expr("cast(2000000 AS decimal(7,0)) * cast(a AS decimal(19,0)) div (cast(l AS decimal(19,0)) + cast(r AS decimal(19,0)))")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # The most frequent longer phrase around each.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: _part(F.col("words"), i, n))))
    around = candidates.where(size > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    covered = F.expr("cast(longer AS decimal(19,0)) * 100 >= cast(a AS decimal(19,0)) * 80")
    kept = weakest.join(around, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    totals = counted.where("phrase = ''").select("lang", F.col("n"))
    best = _ranked(kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), most)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _ranked(phrases: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language; each task keeps no more than that before they meet."""
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= most)
