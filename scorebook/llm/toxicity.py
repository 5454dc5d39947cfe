"""Score toxicity by matching clauses against the grammar in :mod:`scorebook.llm.abuse_grammar`.

A lexicon maps each word to a grammar symbol and a scale factor for the arcs that consume it. It is seeded
with English cue words and learns additional insults, in any language, from labelled documents. A text's
*evidence* is the total weight of its matched clauses, which a logistic calibration converts to a probability.
During training, near-duplicates with the same label are weighted to count as a single example.

Each row is scored independently and without truncation, regardless of id or length, and scoring needs no shuffle.
Null or empty texts have zero evidence. Without training examples, the cue words and default calibration are used.
Scoring ignores extra columns and filtering preserves them, regardless of name. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.abuse_grammar import CUE_WORDS, SCOPE_WORDS, Symbol, grammar
from scorebook.llm.arrays import deduplicate_pairs, find_run_offsets
from scorebook.llm.documents import keeps_columns, select_text_columns
from scorebook.llm.learning import LogisticCalibration, sample_labelled_examples
from scorebook.llm.near_duplicates import SimilarityConfig, find_near_duplicate_clusters
from scorebook.llm.storage import materialize
from scorebook.llm.tasks import Columns, map_batches
from scorebook.llm.words import TokenizedTexts

TOXICITY_THRESHOLD = 0.5
MAX_EXAMPLES = 50_000
MAX_TERMS = 50_000

# Minimum log-likelihood ratio for a word's association with toxic examples. A few words in 100,000 reach it by chance.
_MIN_SIGNIFICANCE = 9.0

# Minimum mean attribution a word must receive across the toxic examples that contain it.
_MIN_ATTRIBUTION = 0.04

# Texts that share half their shingles are not independent observations of a word. Shingle weights are near-uniform;
# otherwise a cluster of short texts would split as it grows and its shared shingles are outweighed by the edits.
_NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(
    threshold=0.5, smoothing=1.0, bands=40, band_samples=3
)

# ASCII replacements for non-ASCII punctuation, which would otherwise be tokenized as part of a word.
_PUNCTUATION_REPLACEMENTS = {"[“”„«»]": '"', "[…。！？]": ".", "[‘’–—¿¡\xa0]": " "}

_IS_CLAUSE_DELIMITER = np.isin(np.arange(256), list(b".!?;\n"))


def _words(texts: pa.Array) -> TokenizedTexts:
    texts = texts.cast(pa.string())
    for pattern, replacement in _PUNCTUATION_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return TokenizedTexts(texts)


class ClauseMatches(NamedTuple):
    """Per-text word count, matched clause count, total clause weight and maximum clause weight."""

    words: np.ndarray
    clauses: np.ndarray
    evidence: np.ndarray
    worst: np.ndarray

    def features(self) -> list[np.ndarray]:
        """Return the log-scaled total evidence and evidence density."""
        return [
            np.log1p(self.evidence),
            np.log1p(100 * self.evidence / (self.words + 50)),
        ]


def _score_clause(symbols: list[int], gaps: list[int], scales: list[float]) -> float:
    """Return a clause's path weight, given its symbols and the number of non-lexicon words before each."""
    arcs, state, weight = grammar().arcs, 0, 0.0
    for symbol, gap, scale in zip(symbols, gaps, scales, strict=True):
        for _ in range(gap):
            state = arcs[state][Symbol.WORD].state
        state, _, arc_weight = arcs[state][symbol]
        weight += arc_weight * scale
    return weight


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults, each with a weight of at most 1, and the calibration from evidence to probability."""

    insults: Mapping[str, float] = field(default_factory=dict)
    calibration: LogisticCalibration = LogisticCalibration((-4.0, 2.0, 2.0))

    @cached_property
    def _lexicon(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        entries = {
            word: (symbol, 1.0)
            for symbol, words in CUE_WORDS.items()
            for word in words.split()
        }
        for word, weight in self.insults.items():
            if word not in entries or entries[word][0] == Symbol.INSULT:
                entries[word] = Symbol.INSULT, weight
        words = TokenizedTexts(pa.array(list(entries)))
        if (words.counts != 1).any():
            raise ValueError("every insult must be a single word")
        symbols, scales = zip(*entries.values(), strict=True)
        return pa.array(words.hashes()), np.array(symbols), np.array(scales)

    def match(self, texts: pa.Array) -> ClauseMatches:
        """Run the grammar on clauses that contain an insult or harm word, since all others score zero."""
        words = _words(texts)
        hashes, symbols, scales = self._lexicon
        lexicon_indices = (
            pc.index_in(pa.array(words.hashes()), hashes).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(lexicon_indices >= 0)
        quote_offsets = np.flatnonzero(words.data == ord('"'))
        insert_positions = np.searchsorted(words.starts[hits], quote_offsets)
        symbols = np.insert(
            symbols[lexicon_indices[hits]], insert_positions, Symbol.QUOTE
        )
        scales = np.insert(scales[lexicon_indices[hits]], insert_positions, 1.0)
        starts = np.insert(words.starts[hits], insert_positions, quote_offsets)
        cumulative_gaps = np.searchsorted(words.starts, starts) - np.searchsorted(
            words.starts[hits], starts
        )
        gaps = np.minimum(np.diff(cumulative_gaps, prepend=0), SCOPE_WORDS + 1)

        clause_ids = np.searchsorted(
            np.flatnonzero(_IS_CLAUSE_DELIMITER[words.data]), starts
        )
        is_candidate = np.isin(
            clause_ids, clause_ids[np.isin(symbols, [Symbol.INSULT, Symbol.HARM])]
        )
        clause_offsets = find_run_offsets(clause_ids[is_candidate])
        columns = [column[is_candidate].tolist() for column in (symbols, gaps, scales)]
        weights = np.array(
            [
                _score_clause(*(column[start:end] for column in columns))
                for start, end in pairwise(clause_offsets)
            ]
        )
        text_indices = (
            np.searchsorted(
                words.text_starts, starts[is_candidate][clause_offsets[:-1]], "right"
            )
            - 1
        )
        max_weights = np.zeros(len(texts))
        np.maximum.at(max_weights, text_indices, weights)
        match_counts = np.bincount(text_indices[weights > 0], minlength=len(texts))
        return ClauseMatches(
            words.counts,
            match_counts,
            np.bincount(text_indices, weights, len(texts)),
            max_weights,
        )

    def scores(self, matches: ClauseMatches) -> np.ndarray:
        """Return each text's toxicity probability from its clause matches."""
        return self.calibration.probabilities(matches.features())


def _vocabulary(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words and the deduplicated (word index, text index) pairs as two parallel arrays."""
    words = _words(texts)
    encoded = words.strings().dictionary_encode()
    return encoded.dictionary, *deduplicate_pairs(
        encoded.indices.to_numpy(), words.texts()
    )


def _weight_by_duplicate_cluster(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` column that sums to 1 for each label within a near-duplicate cluster."""
    keyed_examples = examples.withColumn("doc_id", F.xxhash64("text"))
    members = materialize(
        find_near_duplicate_clusters(keyed_examples, _NEAR_DUPLICATE_SIMILARITY).join(
            keyed_examples.drop("text"), "doc_id"
        )
    )
    cluster_weights = members.groupBy("class_id", "label").agg(
        (1 / F.count("*")).alias("weight")
    )
    doc_weights = materialize(
        members.join(F.broadcast(cluster_weights), ["class_id", "label"]).select(
            "doc_id", "weight"
        )
    )
    return keyed_examples.join(F.broadcast(doc_weights), "doc_id").drop("doc_id")


def _rounded_sum(column: Column | str) -> Column:
    # Round so that the result does not depend on floating-point summation order.
    return F.round(F.coalesce(F.sum(column), F.lit(0.0)), 9)


def _find_candidate_terms(examples: DataFrame, max_terms: int) -> pa.Table:
    """Find words overrepresented in toxic examples, with their log-likelihood ratio (``surprise``) and ``weight``."""

    def count_terms(batch: pa.RecordBatch) -> Columns:
        vocabulary, word_indices, text_indices = _vocabulary(batch["text"])
        weights = batch["weight"].to_numpy()[text_indices]
        labels = batch["label"].to_numpy()[text_indices]
        return (
            vocabulary,
            np.bincount(word_indices, weights),
            np.bincount(word_indices, weights * labels),
        )

    total_weight, toxic_weight = examples.select(
        _rounded_sum("weight"), _rounded_sum(F.col("weight") * F.col("label"))
    ).first()
    base_rate = (toxic_weight + 1) / (total_weight + 2)
    counts = map_batches(
        examples, count_terms, "word string, texts double, toxic double"
    )
    counts = counts.groupBy("word").agg(
        _rounded_sum("texts").alias("texts"), _rounded_sum("toxic").alias("toxic")
    )
    toxic_rate = F.col("toxic") / F.col("texts")
    kl_divergence = toxic_rate * F.ln(toxic_rate / base_rate) + F.coalesce(
        (1 - toxic_rate) * F.ln((1 - toxic_rate) / (1 - base_rate)), F.lit(0)
    )
    excess_rate = (F.col("toxic") - base_rate * F.col("texts")) / (
        (1 - base_rate) * (F.col("texts") + 1)
    )
    scored_terms = counts.filter(toxic_rate > base_rate).select(
        "word",
        (F.col("texts") * kl_divergence).alias("surprise"),
        (excess_rate * excess_rate).alias("weight"),
    )
    candidates = scored_terms.filter(F.col("surprise") >= _MIN_SIGNIFICANCE)
    return candidates.orderBy(F.desc("surprise"), "word").limit(max_terms).toArrow()


def _learn_toxic_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the weights of candidate terms whose mean attribution is at least ``_MIN_ATTRIBUTION``.

    When several toxic texts quote the same passage, all of its rare words appear significant. Each toxic example
    therefore splits its attribution among its candidates, and terms that only co-occur with many others are dropped.
    """
    candidates = _find_candidate_terms(examples, max_terms)
    terms = candidates["word"].combine_chunks()
    significance = candidates["surprise"].to_numpy()

    def compute_attributions(batch: pa.RecordBatch) -> Columns:
        vocabulary, word_indices, text_indices = _vocabulary(batch["text"])
        term_indices = (
            pc.index_in(vocabulary, terms).fill_null(-1).to_numpy()[word_indices]
        )
        term_indices, text_indices = (
            term_indices[term_indices >= 0],
            text_indices[term_indices >= 0],
        )
        return (
            term_indices,
            significance[term_indices]
            / np.bincount(text_indices, significance[term_indices])[text_indices],
            batch["weight"].to_numpy()[text_indices],
        )

    attributions = map_batches(
        examples.filter("label = 1"),
        compute_attributions,
        "suspect int, blame double, weight double",
    )
    mean_attribution = _rounded_sum(F.col("blame") * F.col("weight")) / _rounded_sum(
        "weight"
    )
    selected_terms = (
        attributions.groupBy("suspect")
        .agg(mean_attribution.alias("blame"))
        .filter(F.col("blame") >= _MIN_ATTRIBUTION)
    )
    return {
        row["word"]: row["weight"]
        for row in candidates.take(selected_terms.toArrow()["suspect"]).to_pylist()
    }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Learn up to ``max_terms`` insults and fit the calibration on up to ``max_examples`` labelled documents."""
    examples = _weight_by_duplicate_cluster(
        sample_labelled_examples(docs, labels, label_column, max_examples)
    )
    model = ToxicityModel(_learn_toxic_terms(examples, max_terms))

    def extract_features(batch: pa.RecordBatch) -> Columns:
        return *model.match(batch["text"]).features(), batch["label"], batch["weight"]

    feature_table = map_batches(
        examples,
        extract_features,
        "amount double, density double, label int, weight double",
    ).toArrow()
    *features, targets, weights = (
        values.to_numpy() for values in feature_table.columns
    )
    return replace(
        model,
        calibration=model.calibration.refitted(
            features, targets, stiffness=1.0, weights=weights
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability ``score``, ``n_clauses``, ``evidence``, ``worst_clause``."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        matches = model.match(batch["text"])
        return (
            batch["doc_id"],
            model.scores(matches),
            matches.clauses,
            matches.evidence,
            matches.worst,
        )

    schema = "doc_id bigint, score double, n_clauses bigint, evidence double, worst_clause double"
    return map_batches(select_text_columns(docs), score_batch, schema)


@keeps_columns
def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep only the rows whose toxicity score is below ``threshold``."""

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        return batch.filter(
            model.scores(model.match(batch["text"])) < threshold
        ).columns

    return map_batches(docs, filter_batch, docs.schema)
