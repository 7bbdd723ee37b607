"""Quality rules whose thresholds follow the data.

Fixed cutoffs fit one language and one source and fail on the next: a normal
share of symbols in a code forum is junk in a novel.  Here each rule looks at
a rate (symbols per character, repeated words per word, ...), and its limit
is an upper fence above the quartiles of that rate among documents of the
same language and source:

    limit = min(q3 + spread * (q3 - q1), q2 + (1 + 2 * spread) * (q2 - q1))

Both fences are the same where a rate spreads evenly around its median q2.
Where more than a quarter of the documents are bad in the same way, they set
q3; the second fence holds until they are half of all.

No limit is fixed.  Most good texts hold no symbol and no repeated line at all,
and quartiles of 0 would forbid the first one.  So the quartiles describe rates
with a few more events than were counted (``RATES``): they say how high the
rate of a text of that length could be by chance, and short texts get their
due.  A group whose quartiles coincide takes its distance between median and
limit from its language, or else from the whole corpus; where nothing varies
at all, there is no limit.

The quartiles come from KLL sketches, one per language, source and rate.
Sketches are built inside the tasks that read the text and then merged, so a
source that holds a third of all rows costs no more than its share.  A pair of
language and source with few documents uses the merged sketch of its language,
and a rare language that of the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmart.llm.scratch import stored
from airmart.llm.text_stats import with_counts

# Rate: what is counted, in how much, and how many events chance may add.  A
# phrase that occurs twice covers six words.
RATES = {
    "symbol_rate": ("n_symbols", "word_chars", 3),
    "repeat_rate": ("n_repeat_words", "n_words", 6),
    "duplicate_line_rate": ("n_dup_lines", "n_lines", 1),
    "shout_rate": ("n_upper", "word_chars", 3),
    "word_length": ("word_chars", "n_words", 0),
}


def _rates(stats: DataFrame) -> DataFrame:
    return stats.withColumns(
        {rate: F.coalesce(F.try_divide(F.col(n), F.col(total)), F.lit(0.0)) for rate, (n, total, _) in RATES.items()}
    )


def _by_chance(rate: str) -> Column:
    n, total, more = RATES[rate]
    return F.try_divide(F.col(n) + more, F.col(total) + more)


def limits(rated: DataFrame, spread: float, least_rows: int) -> DataFrame:
    """One row per language and source: the limit of each rate, as ``max_<rate>``.

    Only documents that passed the fixed base rules shape the sketches.
    """
    sketches = (
        rated.where(~F.col("base_failed"))
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(_by_chance(r)).alias(r) for r in RATES))
    )
    sketches = stored(sketches, "rate-sketches")
    merged = [F.kll_merge_agg_double(r).alias(r) for r in RATES]
    by_lang = sketches.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    overall = sketches.agg(F.sum("n").alias("n"), *merged)

    def quartiles(sketch: str) -> list[Column]:
        return [F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q)) for q in (0.25, 0.5, 0.75)]

    def distance(sketch: str) -> Column:
        """From the median to the limit; NULL where the quartiles coincide."""
        q1, q2, q3 = quartiles(sketch)
        return F.nullif(F.least(q3 - q2 + F.lit(spread) * (q3 - q1), F.lit(1 + 2 * spread) * (q2 - q1)), F.lit(0.0))

    def limit(rate: str) -> Column:
        own, lang, corpus = (f"{group}.{rate}" for group in "sla")
        wider = F.coalesce(distance(lang), distance(corpus))
        return (
            F.when(F.col("s.n") >= least_rows, quartiles(own)[1] + F.coalesce(distance(own), wider))
            .when(F.col("l.n") >= least_rows, quartiles(lang)[1] + wider)
            .otherwise(quartiles(corpus)[1] + distance(corpus))
            .alias(f"max_{rate}")
        )

    return (
        sketches.alias("s")
        .join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
        .join(F.broadcast(overall).alias("a"), F.lit(True))  # one row
        .select("s.lang", "s.source", *map(limit, RATES))
    )


def apply_rules(docs: DataFrame, spread: float = 8.0, least_rows: int = 50) -> DataFrame:
    """Judge every document: its counts, rates, ``base_failed``, ``failed_rules``, ``kept``.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored.  A null or empty text has counts of 0 and fails the base
    rules, as does any text under 50 words or with more than half of its words
    in repeated phrases.  Null languages and sources form groups of their own.
    Repeated rows are judged row by row.  No rows give no rows.
    """
    stats = stored(with_counts(docs, ("doc_id", "lang", "source")), "text-counts")
    rated = _rates(stats).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    bounds = limits(rated, spread, least_rows).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    broken = F.filter(
        F.array(*(F.when(F.col(r) > F.col(f"max_{r}"), F.lit(r)) for r in RATES)), lambda r: r.isNotNull()
    )
    return (
        rated.join(bounds, same_group, "left")
        .withColumn("failed_rules", broken)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("_lang", "_source")
    )
