"""Lexicon-based toxicity scoring, using the total weight of abusive terms per word of text.

A single Aho-Corasick automaton matches all terms and exception phrases in one pass over the normalised text. A term
ending in ``*`` is a stem and matches any word with that prefix.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import TextBatches, rebatch_texts, make_text_udf
from tillsight.llm.columns import quoted_col, text_or_empty, with_struct_fields
from tillsight.llm.folding import TextNormaliser
from tillsight.sources.workspace import materialize

# Common abusive English terms grouped by weight, and harmless phrases that contain some of them.
_TERMS_BY_WEIGHT = {
    2.0: "asshole*, bitch*, cunt*, fuck*, go to hell, kill yourself, motherfuck*, piece of shit, slut*, whore*",
    1.0: "bastard*, cretin*, dickhead*, dumbass*, idiot*, imbecil*, moron*, scum, scumbag*, shit, stupid*",
    0.5: "clown, disgusting, dumb, jerk, loser, losers, pathetic, shut up, trash, ugly, worthless",
}
_HARMLESS_PHRASES = (
    "circus clown, clown fish, dumb luck, dumb waiter, idiot proof, jerk chicken, knee jerk, pathetic fallacy, "
    "pond scum, soap scum, take out the trash, trash bag, trash bin, trash can, ugly duckling"
)

# Smoothing added to every word count, so that one mild term doesn't flag a short text as toxic.
_PRIOR_WORDS = 100
_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 40
_WILSON_Z_SCORE = 2.2
_STEPS_PER_DOUBLING = 4
_MAX_DOUBLINGS = 3


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases that suppress matches, and the density (weight per word) that scores 0.5."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    midpoint: float = 0.005


ENGLISH_ABUSE = Lexicon(
    {
        term: weight
        for weight, terms in _TERMS_BY_WEIGHT.items()
        for term in terms.split(", ")
    },
    tuple(_HARMLESS_PHRASES.split(", ")),
)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_ABUSE, *, text_col: str = "text"
) -> DataFrame:
    """Add the distinct ``terms`` matched in each full text, their ``density``, and a ``score`` from 0 to 1.

    Overlapping terms resolve to the leftmost-longest match. Null and empty texts score 0. No shuffle is needed, and
    duplicate rows get the same result. Other columns pass through unless they share a name with an output column.
    """
    score_udf = make_text_udf(
        partial(_score_batches, lexicon),
        "terms array<string>, density double, score double",
    )
    return with_struct_fields(
        docs, score_udf(F.make_valid_utf8(text_or_empty(text_col)))
    )


def fit_lexicon(
    labelled: DataFrame,
    seed: Lexicon = ENGLISH_ABUSE,
    *,
    text_col: str = "text",
    label_col: str = "toxic",
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend and reweight ``seed`` with the words and stems that predict label 1, then calibrate its midpoint.

    All labelled texts are counted, and the ``max_terms`` terms with the highest support are added. Rows whose label
    is neither 0 nor 1 are ignored, and rows are not deduplicated. Returns ``seed`` unless both labels are present.
    """
    examples = labelled.select(
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
        quoted_col(label_col).try_cast("int").alias("label"),
    )
    examples = materialize(examples.filter(F.col("label").isin(0, 1)))
    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    batch_counts = examples.mapInArrow(
        _count_words, "word string, toxic long, clean long"
    )
    word_counts = materialize(batch_counts.groupBy("word").agg(*sum_exprs))
    n_toxic, n_clean = word_counts.agg(*sum_exprs).first()
    if not n_toxic or not n_clean:
        return seed

    word = F.col("word")
    stems = [
        F.when(F.length(word) >= length, F.concat(word.substr(1, length), F.lit("*")))
        for length in _STEM_LENGTHS
    ]
    terms = (
        word_counts.withColumn(
            "term", F.explode(F.array_compact(F.array(word, *stems)))
        )
        .groupBy("term")
        .agg(*sum_exprs)
    )
    frequency = F.col("toxic") + F.col("clean")
    # Keep terms whose toxic rate has a lower confidence bound closer to 1 than to the base rate.
    candidates = terms.filter(
        _wilson_lower_bound(F.col("toxic"), frequency)
        > (1 + n_toxic / (n_toxic + n_clean)) / 2
    )
    top_terms = (
        candidates.orderBy(F.desc("toxic"), "term")
        .limit(max_terms)
        .select("term", F.col("toxic") / (frequency + 2))
    )
    lexicon = replace(seed, weights={**seed.weights, **dict(top_terms.collect())})
    return replace(lexicon, midpoint=_fit_midpoint(examples, lexicon))


def _score_batches(lexicon: Lexicon, batches: TextBatches) -> Iterator[dict]:
    normaliser = TextNormaliser()
    automaton = _build_automaton(lexicon, normaliser)
    for texts in batches:
        terms, density = [], np.zeros(len(texts))
        for row_idx, text in enumerate(texts.to_pylist()):
            words = normaliser.words(text)
            matched_terms = _match_terms(automaton, words)
            terms.append(sorted(set(matched_terms)))
            density[row_idx] = sum(lexicon.weights[term] for term in matched_terms) / (
                len(words) + _PRIOR_WORDS
            )
        score = density**2 / (density**2 + lexicon.midpoint**2)
        yield {
            "terms": pa.array(terms, pa.list_(pa.string())),
            "density": density,
            "score": score,
        }


def _build_automaton(
    lexicon: Lexicon, normaliser: TextNormaliser
) -> ahocorasick.Automaton:
    """Map each normalised, space-padded phrase to ``(length, term)``, where ``term`` is None for exception phrases."""
    automaton = ahocorasick.Automaton()
    by_weight = sorted(lexicon.weights, key=lexicon.weights.get)
    for phrase, term in [
        *zip(by_weight, by_weight),
        *((phrase, None) for phrase in lexicon.exceptions),
    ]:
        if words := normaliser.words(phrase):
            pattern = " " + " ".join(words) + ("" if phrase.endswith("*") else " ")
            automaton.add_word(pattern, (len(pattern), term))
    automaton.make_automaton()
    return automaton


def _match_terms(automaton: ahocorasick.Automaton, words: list[str]) -> list[str]:
    if not len(automaton):
        return []
    matches = [
        (end + 1 - length, end, term)
        for end, (length, term) in automaton.iter(f" {' '.join(words)} ")
    ]
    matched_terms, covered_end = [], 0
    for start, end, term in sorted(matches, key=lambda match: (match[0], -match[1])):
        if term is None:
            covered_end = max(covered_end, end)
        elif start >= covered_end:
            matched_terms.append(term)
            covered_end = end
    return matched_terms


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each normalised word, per batch and label."""
    normaliser = TextNormaliser()
    for batch in batches:
        for label in (0, 1):
            for texts in rebatch_texts(
                [batch["text"].filter(batch["label"].to_numpy() == label)]
            ):
                counts = Counter()
                for text in texts.to_pylist():
                    counts.update(set(normaliser.words(text)))
                words = [word for word in counts if len(word) <= _MAX_TERM_LENGTH]
                doc_freqs = np.fromiter(map(counts.get, words), np.int64, len(words))
                yield pa.record_batch(
                    {
                        "word": pa.array(words, pa.string()),
                        "toxic": doc_freqs * label,
                        "clean": doc_freqs * (1 - label),
                    }
                )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval."""
    margin = _WILSON_Z_SCORE * F.sqrt(
        successes / trials * (trials - successes) + _WILSON_Z_SCORE**2 / 4
    )
    return (successes + _WILSON_Z_SCORE**2 / 2 - margin) / (trials + _WILSON_Z_SCORE**2)


def _fit_midpoint(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the density threshold closest to the current midpoint that has near-minimal classification error.

    The terms were selected on the same examples, which favours low midpoints, so one standard error is tolerated.
    """
    max_steps = _STEPS_PER_DOUBLING * _MAX_DOUBLINGS
    bucket_expr = F.greatest(
        F.floor(F.log2(F.col("density") / lexicon.midpoint) * _STEPS_PER_DOUBLING),
        F.lit(-max_steps - 1),
    )
    histogram = (
        score_toxicity(examples, lexicon)
        .groupBy(bucket_expr, "label")
        .count()
        .collect()
    )
    cutoffs = range(-max_steps, max_steps + 1)
    errors = {
        cutoff: sum(
            count for bucket, label, count in histogram if (bucket >= cutoff) != label
        )
        for cutoff in cutoffs
    }
    max_errors = min(errors.values()) + math.sqrt(min(errors.values()))
    nearest_cutoff = min(
        (cutoff for cutoff in cutoffs if errors[cutoff] <= max_errors), key=abs
    )
    return lexicon.midpoint * 2 ** (nearest_cutoff / _STEPS_PER_DOUBLING)
