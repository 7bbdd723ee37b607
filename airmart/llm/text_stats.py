"""Counts that describe one text: words, symbols, repeated lines and phrases.

Words are runs of bytes other than the six ASCII white-space characters, so
that a text splits alike in every language and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_exclaims",
    "n_digits",
    "n_distinct_words",
)

_SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)


def counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; all 0 for a null or empty one.

    ``word_chars`` counts code points in words.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line.  ``n_repeat_words`` counts words
    inside three-word windows that occur twice or more, the first included.
    """
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode("utf-8", "replace")
    by_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    continued = int(by_byte[0x80:0xC0].sum())
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(data) - continued - int(by_byte[_SPACES].sum()),
        int(by_byte[_SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        int(by_byte[65:91].sum()),
        int(by_byte[33]),
        int(by_byte[48:58].sum()),
        len(set(words)),
    )


def _repeated_words(words: list[bytes]) -> int:
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict[tuple[bytes, bytes, bytes], int] = {}
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        first = seen.setdefault(window, i)
        if first != i:
            covered[i : i + 3] = b"\1\1\1"
            covered[first : first + 3] = b"\1\1\1"
    return sum(covered)


def with_counts(docs: DataFrame, keep: tuple[str, ...], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` beside the counts of each whole text."""
    picked = docs.select(*keep, F.col(text).alias("_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([counts(t.as_py()) for t in batch.column("_text")], np.int64)
            columns = [batch.column(c) for c in keep]
            columns += [pa.array(c) for c in rows.reshape(-1, len(COUNTS)).T]
            yield pa.RecordBatch.from_arrays(columns, [*keep, *COUNTS])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in picked.schema.fields[:-1]]
    return picked.mapInArrow(count, ", ".join([*kept, *(f"{c} bigint" for c in COUNTS)]))
