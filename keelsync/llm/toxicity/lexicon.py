"""Toxic term matching, and lexicon mining from labelled texts.

A term is a lowercase word, or a stem followed by `*`, which matches longer words with that prefix.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelsync.llm.common import ragged
from keelsync.llm.common.frames import (
    Columns,
    iter_chunks,
    map_batches,
    with_computed_columns,
)
from keelsync.llm.common.terms import HashIndex, Tokens, hash_words

_TERM_COUNTS_SCHEMA = "term string, texts bigint, weight double, toxic double"
_SHORTEST_STEM, _LONGEST_STEM = 3, 8
_MIN_PRECISION = 0.8
_MIN_EVIDENCE = 7.0


class TextTerms:
    """All terms in a batch of texts. Stems are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        tokens = self._tokens = Tokens(texts)
        self._word_of_token, distinct_hashes = pd.factorize(tokens.hashes)
        token_by_word = np.empty(len(distinct_hashes), np.intp)
        token_by_word[self._word_of_token] = np.arange(len(tokens))
        starts = tokens.starts[token_by_word]
        ends = tokens.ends[token_by_word]

        counts = 1 + np.clip(
            ends - starts - _SHORTEST_STEM, 0, _LONGEST_STEM - _SHORTEST_STEM + 1
        )
        self._offsets = ragged.lengths_to_offsets(counts)
        variant_indices = ragged.ranges(0, counts)
        self._is_stem = variant_indices > 0
        self._starts = np.repeat(starts, counts)
        stem_ends = self._starts + _SHORTEST_STEM + variant_indices - 1
        self._ends = np.where(self._is_stem, stem_ends, np.repeat(ends, counts))
        self.hashes = tokens.hash_spans(self._starts, self._ends) + self._is_stem

    def spell(self, terms: np.ndarray) -> list[str]:
        spans = (
            values[terms].tolist()
            for values in (self._starts, self._ends, self._is_stem)
        )
        return [
            self._tokens.joined[start:end].lower() + "*" * is_stem
            for start, end, is_stem in zip(*spans, strict=True)
        ]

    def occurrences(
        self, terms: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text index, id) pairs, given ascending `terms` and their `ids`."""
        offsets = np.searchsorted(terms, self._offsets)
        counts = np.diff(offsets).take(self._word_of_token)
        tokens = np.flatnonzero(counts)
        matched_ids = ids[
            ragged.ranges(offsets[self._word_of_token[tokens]], counts[tokens])
        ]
        text_indices = np.repeat(self._tokens.owner_of(tokens), counts[tokens])
        return np.divmod(
            np.sort(pd.unique((text_indices << 32) | matched_ids)), 1 << 32
        )


class Lexicon:
    """A list of distinct terms."""

    def __init__(self, terms: Sequence[str]):
        self.terms = list(terms)
        is_stem = np.array([term.endswith("*") for term in terms], bool)
        self._index = HashIndex(
            hash_words([term.rstrip("*") for term in terms]) + is_stem
        )

    def find(self, text_terms: TextTerms) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (text index, term id) pairs of all lexicon matches."""
        return text_terms.occurrences(*self._index.find(text_terms.hashes))

    def with_terms(self, texts: DataFrame) -> DataFrame:
        """Add `terms`, the ids of the lexicon terms found in each `text`."""

        def match_terms(chunk: pa.Array) -> Columns:
            text_indices, term_ids = self.find(TextTerms(chunk))
            return {
                "terms": ragged.to_arrow(
                    np.searchsorted(text_indices, range(len(chunk) + 1)), term_ids
                )
            }

        return with_computed_columns(
            texts, match_terms, "terms array<int>", F.col("text")
        )


def find_predictive_terms(examples: DataFrame) -> list[str]:
    """Return the terms in `text` that predict a high `target` probability, strongest first.

    A term must have high precision and be statistically significant. A stem must match more texts
    than any more specific term, or it would only add false positives. Here and in the functions
    below, each text is weighted by its `weight`.
    """
    base_rate = examples.agg(_weighted_toxic_rate()).first()[0]
    if not base_rate or base_rate == 1:
        return []
    partial = map_batches(examples, _count_terms, _TERM_COUNTS_SCHEMA)
    counts = (
        partial.groupBy("term").sum("texts", "weight", "toxic").toDF(*partial.columns)
    )
    precision = F.col("toxic") / F.col("weight")
    evidence = F.col("weight") * (
        precision * F.log(precision / base_rate)
        + F.zeroifnull((1 - precision) * F.log((1 - precision) / (1 - base_rate)))
    )
    predictive = counts.where(
        (precision > max(_MIN_PRECISION, base_rate)) & (evidence >= _MIN_EVIDENCE)
    )
    specificity_order = [F.col("term").endswith("*"), -F.length("term"), "term"]
    ranked = predictive.orderBy(-F.round(evidence, 6), *specificity_order).select(
        "term", "texts"
    )
    candidates = list(zip(*ranked.toArrow().to_pydict().values(), strict=True))
    redundant_stems = {
        (term[:n] + "*", count)
        for term, count in candidates
        for n in range(len(term.rstrip("*")))
    }
    return [term for term, count in candidates if (term, count) not in redundant_stems]


def mine_lexicon(examples: DataFrame) -> list[str]:
    """Greedily select predictive terms by the toxic minus clean weight of newly covered texts.

    Selection stops when no term has a positive gain on the uncovered texts.
    """
    candidates = Lexicon(find_predictive_terms(examples))
    table = (
        candidates.with_terms(examples).select("terms", "target", "weight").toArrow()
    )
    offsets, term_ids = ragged.from_arrow(table["terms"].combine_chunks())
    signed_weights = table["weight"].to_numpy() * (2 * table["target"].to_numpy() - 1)
    text_indices = ragged.owners(offsets)
    selected = []
    while (
        gains := np.bincount(term_ids, signed_weights[text_indices], 1).round(6)
    ).max() > 0:
        selected.append(candidates.terms[gains.argmax()])
        uncovered = ~np.isin(text_indices, text_indices[term_ids == gains.argmax()])
        text_indices = text_indices[uncovered]
        term_ids = term_ids[uncovered]
    return selected


def find_false_positive_terms(examples: DataFrame, terms: Sequence[str]) -> set[str]:
    """Return the `terms` that occur mostly in clean texts, e.g. words harmless in this corpus."""
    matches = Lexicon(terms).with_terms(examples).withColumn("term", F.explode("terms"))
    toxic_rates = matches.groupBy("term").agg(_weighted_toxic_rate())
    return {terms[term_id] for term_id, rate in toxic_rates.collect() if rate < 0.5}


def _weighted_toxic_rate() -> Column:
    return F.sum(F.col("weight") * F.col("target")) / F.sum("weight")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in iter_chunks(batches):
        text_terms = TextTerms(batch["text"])
        _, first_indices, ids = np.unique(
            text_terms.hashes, return_index=True, return_inverse=True
        )
        text_indices, term_ids = text_terms.occurrences(np.arange(len(ids)), ids)
        weights = batch["weight"].to_numpy()[text_indices]
        yield {
            "term": text_terms.spell(first_indices),
            "texts": np.bincount(term_ids),
            "weight": np.bincount(term_ids, weights),
            "toxic": np.bincount(
                term_ids, weights * batch["target"].to_numpy()[text_indices]
            ),
        }
