"""Language identification for text that may mix languages.

A word's script rules out the languages that aren't written in it. The remaining languages are scored on the word's
character n-grams. Viterbi decoding then labels every word in the text with a penalty for each language switch, so a
foreign passage gets its own span while an isolated word doesn't.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.llm.common.arrays import offsets_of, run_starts
from flatstar.llm.common.frames import share
from flatstar.llm.common.words import (
    NON_LETTER,
    Words,
    map_batches,
    map_texts,
    split_words,
    text_slices,
)
from flatstar.llm.language.spelling import BUCKETS, ORDERS, SCRIPT_COUNT, EncodedWords
from flatstar.llm.language.viterbi import best_paths

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"
SLICE_BYTES = 4 << 20
# Minimum fraction of a language's words that must use a script for it to count as one of that language's scripts.
MIN_SCRIPT_SHARE = 0.02
WRONG_SCRIPT_SCORE = -1e4
# Smoothing weight for interpolating n-gram frequencies with the cross-language mean. Bounds a rare n-gram's influence.
BLEND = 0.02


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    gram_scores: (
        np.ndarray
    )  # per language and n-gram bucket, the log-likelihood ratio to the cross-language mean
    script_scores: np.ndarray  # per script and language, 0 or WRONG_SCRIPT_SCORE

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return a log-likelihood for each word and language, shifted so that each word's maximum is 0."""
        encoded = EncodedWords(words)
        scores = (
            encoded.gram_sums(self.gram_scores) / ORDERS
            + self.script_scores[encoded.scripts()]
        )
        return scores - scores.max(axis=1, keepdims=True)


def fit_languages(docs_df: DataFrame, max_languages: int = 200) -> LanguageModel:
    """Fit a model from script and n-gram counts over all rows of `text` and `lang`.

    Rows with a null `lang` or no letters are ignored. The model uses half a megabyte per language. Raises
    `ValueError` if there are more than `max_languages` languages.
    """
    train_df = docs_df.select("text", "lang").where(F.col("lang").isNotNull())
    languages = sorted(
        row.lang
        for row in train_df.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"`lang` has more than {max_languages} values")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS + SCRIPT_COUNT))
        for batch in batches:
            for language in batch["lang"].unique():
                for _, texts in text_slices(
                    batch["text"].filter(pc.equal(batch["lang"], language)), SLICE_BYTES
                ):
                    counts[
                        languages.index(language.as_py())
                    ] += _count_ngrams_and_scripts(split_words(texts, NON_LETTER))
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(counts),
                "count": counts[counts > 0].astype(np.int64),
            }
        )

    totals = (
        map_batches(train_df, count_partition, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(languages), BUCKETS + SCRIPT_COUNT), np.float32)
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    has_data = counts.any(axis=1)
    return _model(
        tuple(language for language, keep in zip(languages, has_data) if keep),
        counts[has_data],
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `spans` for the full `text` of every row, including duplicates.

    A span has `start`, `end` (code points, end exclusive) and `lang`. `lang_pred` is the language with the most
    letters, with ties broken alphabetically. `score` is its fraction of the letters times the probability that its
    spans are in that language rather than another. Null texts and texts without letters get `und`, 0 and no spans,
    as do all texts if the model has no languages. Other columns are ignored. Empty input returns no rows.
    """
    model_bc = share(docs_df.sparkSession, model)
    # Limit the slice size because decoding uses two bytes per word and language.
    limit = SLICE_BYTES * 16 // max(len(model.languages), 16)
    pred = map_texts(
        "text",
        lambda texts: _identify(texts, model_bc.value, switch_penalty),
        PREDICTION_SCHEMA,
        limit,
    )
    return docs_df.select("doc_id", pred.alias("verdict")).select("doc_id", "verdict.*")


def _count_ngrams_and_scripts(words: Words) -> np.ndarray:
    encoded = EncodedWords(words.vocabulary)
    word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
    return np.concatenate(
        [
            encoded.gram_counts(word_counts),
            np.bincount(encoded.scripts(), word_counts, SCRIPT_COUNT),
        ]
    )


def _model(languages: tuple[str, ...], counts: np.ndarray) -> LanguageModel:
    if not languages:
        return LanguageModel(
            (),
            np.zeros((1, BUCKETS + 1), np.float32),
            np.zeros((SCRIPT_COUNT, 1), np.float32),
        )
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.split(counts, [BUCKETS], axis=1)
    )
    ratios = (ngram_freqs + 1e-9) / (ngram_freqs.mean(axis=0) + 1e-9)
    uses_script = script_freqs.T >= MIN_SCRIPT_SHARE
    is_allowed = uses_script | ~uses_script.any(axis=1, keepdims=True)
    ngram_scores = np.pad(np.log(BLEND + (1 - BLEND) * ratios), [(0, 0), (0, 1)])
    return LanguageModel(
        languages,
        ngram_scores,
        np.where(is_allowed, 0, WRONG_SCRIPT_SCORE).astype(np.float32),
    )


def _identify(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    is_scorable = pc.and_(
        pc.match_substring_regex(texts, r"\pL"), bool(model.languages)
    )
    words = split_words(pc.if_else(is_scorable, texts, ""), NON_LETTER)
    scores = model.word_scores(words.vocabulary)
    path = best_paths(scores, words.codes, words.counts, switch_penalty)

    n_langs = scores.shape[1]
    n_letters = np.bincount(
        words.owners * n_langs + path, words.lengths, len(texts) * n_langs
    ).reshape(-1, n_langs)
    top_lang = n_letters.argmax(axis=1)
    is_top_lang = path == top_lang[words.owners]
    text_idx = words.owners[is_top_lang]
    codes = words.codes[is_top_lang]
    logits = np.stack(
        [
            np.bincount(text_idx, lang_scores[codes], len(texts))
            for lang_scores in scores.T
        ]
    )
    confidence = np.exp(
        logits[top_lang, np.arange(len(texts))]
        - np.logaddexp.reduce(logits, dtype=np.float64)
    )
    score = confidence * n_letters.max(axis=1) / n_letters.sum(axis=1).clip(min=1)

    labels = pa.array([*model.languages, UNDETERMINED])
    lang_pred = labels.take(np.where(words.counts > 0, top_lang, len(model.languages)))
    return pa.StructArray.from_arrays(
        [lang_pred, score, _spans(words, path, labels)], ["lang_pred", "score", "spans"]
    )


def _spans(words: Words, path: np.ndarray, labels: pa.Array) -> pa.ListArray:
    first_idx = np.flatnonzero(run_starts(words.owners, path))
    last_idx = np.append(first_idx, len(path))[1:] - 1
    fields = [
        words.starts[first_idx],
        words.starts[last_idx] + words.lengths[last_idx],
        labels.take(path[first_idx]),
    ]
    offsets = offsets_of(
        np.bincount(words.owners[first_idx], minlength=len(words.counts))
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    )
