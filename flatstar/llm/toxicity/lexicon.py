"""Word and stem lexicons, and lexicon mining from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatstar.llm.common.arrays import distinct_pairs
from flatstar.llm.common.frames import SkewSafeLookup, broadcast_if_small
from flatstar.llm.common.words import NON_LETTER, map_batches, split_words, text_slices
from flatstar.llm.dedup.classes import near_duplicate_classes
from flatstar.sources.scratch import materialize

STEM_WILDCARD = "*"
STEM_LENGTHS = range(3, 9)
MAX_TERM_LENGTH = 40
COUNT_SLICE_BYTES = 4 << 20
MIN_TOXIC_USES = 3
MIN_PRECISION = 0.6
CREDITS_PER_DOCUMENT = 4
MIN_CREDITS = 2


class Lexicon:
    """Lowercase terms in priority order. A term ending in `STEM_WILDCARD` matches by prefix."""

    def __init__(self, terms: Sequence[str]):
        self.terms = list(terms)
        self._by_length: dict[int | None, dict[str, int]] = {}
        for rank, term in enumerate(self.terms):
            length = len(term) - 1 if term.endswith(STEM_WILDCARD) else None
            self._by_length.setdefault(length, {}).setdefault(
                term.removesuffix(STEM_WILDCARD), rank
            )

    def match(self, words: pa.Array) -> np.ndarray:
        """Return the index of the first matching term for each word, or the number of terms if none matches."""
        first_match = np.full(len(words), len(self.terms))
        for length, ranks in self._by_length.items():
            prefixes = (
                words if length is None else pc.utf8_slice_codeunits(words, 0, length)
            )
            indices = (
                pc.index_in(prefixes, pa.array(list(ranks), words.type))
                .fill_null(len(ranks))
                .to_numpy()
            )
            first_match = np.minimum(
                first_match, np.array([*ranks.values(), len(self.terms)])[indices]
            )
        return first_match


def mine_lexicon(labelled: DataFrame, max_terms: int) -> Lexicon:
    """Mine the words and stems that indicate toxicity from all rows of `text` and boolean `toxic`.

    Exact and near duplicates with the same label count as one document containing the union of their words.
    Candidates are ranked by a lower bound on their precision and selected greedily. Each toxic document has
    `CREDITS_PER_DOCUMENT` credits, and awards a term one for each word it is the first to match. A term is kept if
    it earns at least `MIN_CREDITS` and more credits than it has non-toxic occurrences; otherwise its words and
    credits remain available to lower-ranked terms. This prunes words that merely co-occur with toxic terms without
    displacing other terms. Raises ValueError if more than `max_terms` are kept.
    """
    word_counts = materialize(_count_word_uses(labelled))
    terms = SkewSafeLookup(
        _candidate_terms(word_counts).withColumn("kept", F.lit(False)), "term"
    )
    matches = materialize(
        terms.onto(_explode_terms(word_counts.where("toxic")), "group").select(
            "group", "word", "term"
        )
    )
    while not terms.table.where(~F.col("kept")).isEmpty():
        terms = SkewSafeLookup(_prune_by_credits(terms.onto(matches, "group")), "term")
    selected_terms = (
        terms.table.orderBy(*_term_order())
        .select("term")
        .limit(max_terms + 1)
        .collect()
    )
    if len(selected_terms) > max_terms:
        raise ValueError(
            f"the labels give a lexicon of more than {max_terms} terms; raise max_terms"
        )
    return Lexicon([row.term for row in selected_terms])


def _count_word_uses(labelled: DataFrame) -> DataFrame:
    """Count the `uses` of each `word` by duplicate `group` and label, counting a word once per group.

    Non-toxic documents without duplicates need not be tracked individually, so they are summed under a null group.
    """
    # Near-duplicate clustering requires integer ids, which the input may not have.
    texts = labelled.select(F.xxhash64("*").alias("doc_id"), "text", "toxic")
    clustered = texts.join(
        broadcast_if_small(near_duplicate_classes(texts).drop("keep")), "doc_id"
    )
    duplicate_classes = SkewSafeLookup(
        clustered.groupBy("class_id").count().where(F.col("count") > 1), "class_id"
    )
    group = F.when(F.col("toxic") | F.col("count").isNotNull(), F.col("class_id"))
    grouped = duplicate_classes.onto(clustered, "doc_id", "left").select(
        group.alias("group"), "toxic", "text"
    )
    partial_counts = map_batches(
        grouped, _count_words, "group long, toxic boolean, word string, uses long"
    )
    doc_frequency = F.when(F.col("group").isNull(), F.sum("uses")).otherwise(1)
    return partial_counts.groupBy("group", "toxic", "word").agg(
        doc_frequency.alias("uses")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in text_slices(batch["text"], COUNT_SLICE_BYTES):
            words = split_words(texts, NON_LETTER)
            doc_indices, codes = distinct_pairs(words.owners, words.codes)
            doc_words = pa.table(
                {
                    name: batch[name][row_slice].take(doc_indices)
                    for name in ("group", "toxic")
                }
                | {"code": codes}
            )
            counts = doc_words.group_by(
                doc_words.column_names, use_threads=False
            ).aggregate([([], "count_all")])
            columns = (
                counts["group"],
                counts["toxic"],
                words.vocabulary.take(counts["code"]),
                counts["count_all"],
            )
            yield from pa.table(
                list(columns), ["group", "toxic", "word", "uses"]
            ).to_batches()


def _explode_terms(words: DataFrame) -> DataFrame:
    """Explode each row into one row per `term` that would match its `word`."""
    stems = (
        F.when(
            F.length("word") >= n,
            F.concat(F.substring("word", 1, n), F.lit(STEM_WILDCARD)),
        )
        for n in STEM_LENGTHS
    )
    terms = F.array(F.when(F.length("word") <= MAX_TERM_LENGTH, F.col("word")), *stems)
    return words.withColumn("term", F.explode(terms)).where(F.col("term").isNotNull())


def _candidate_terms(word_counts: DataFrame) -> DataFrame:
    """Return each candidate `term` with its precision lower bound (`certainty`) and required credits (`needed`)."""
    toxic, total = F.col("toxic"), F.col("uses")
    sums = F.sum(toxic).alias("toxic"), F.sum(total).alias("uses")
    word_totals = (
        word_counts.withColumn("toxic", F.when(toxic, total).otherwise(0))
        .groupBy("word")
        .agg(*sums)
    )
    term_totals = _explode_terms(word_totals).groupBy("term").agg(*sums)
    candidates = term_totals.where(
        (toxic >= MIN_TOXIC_USES) & (toxic >= MIN_PRECISION * total)
    )
    required_credits = F.greatest(F.lit(MIN_CREDITS), total - toxic + 1)
    return candidates.select(
        "term",
        _wilson_lower_bound(toxic, total).alias("certainty"),
        required_credits.alias("needed"),
    )


def _term_order() -> list[Column]:
    return [F.desc("certainty"), F.col("term").endswith(STEM_WILDCARD), F.desc("term")]


def _prune_by_credits(matches: DataFrame) -> DataFrame:
    """Drop terms that cannot reach their required credits, and mark those guaranteed to reach them as `kept`.

    A term's lower bound assumes all higher-ranked terms are selected, and its upper bound assumes only the `kept`
    ones are. The bounds are equal for the top-ranked undecided term, so each pass resolves at least that term and
    the final result matches sequential greedy selection.
    """
    word_window, group_window = (
        Window.partitionBy(*keys)
        .orderBy(*_term_order())
        .rowsBetween(Window.unboundedPreceding, -1)
        for keys in (["group", "word"], ["group"])
    )

    def allot_credits(n_words: Column, consumed: Column) -> Column:
        remaining = CREDITS_PER_DOCUMENT - F.coalesce(
            F.sum(consumed).over(group_window), F.lit(0)
        )
        return F.greatest(F.least(n_words, remaining), F.lit(0))

    term_columns = ("term", "certainty", "needed")
    first = F.col("first")
    free = F.col("free")
    match_flags = {
        "first": F.count("*").over(word_window) == 0,
        "free": F.count_if("kept").over(word_window) == 0,
    }
    by_term = (
        matches.repartition("group")
        .withColumns(match_flags)
        .groupBy("group", "kept", *term_columns)
    )
    counts = by_term.agg(
        F.count_if(first).alias("first"), F.count_if(free).alias("free")
    )
    bounds = counts.withColumns(
        {
            "least": allot_credits(first, first),
            "most": allot_credits(free, F.when(F.col("kept"), free)),
        }
    )
    totals = bounds.groupBy(*term_columns).agg(
        F.sum("least").alias("least"), F.sum("most").alias("most")
    )
    required = F.col("needed")
    return totals.where(F.col("most") >= required).select(
        *term_columns, (F.col("least") >= required).alias("kept")
    )


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 2.0) -> Column:
    """Return the lower bound of the Wilson score interval."""
    return (
        successes
        + z**2 / 2
        - z * F.sqrt(successes * (1 - successes / trials) + z**2 / 4)
    ) / (trials + z**2)
