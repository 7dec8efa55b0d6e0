"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A matched clause's weight is the log-odds that it is abusive, and a text is toxic if any of its
clauses is abusive. Labelled texts are used to extend the lexicon and fit the weights.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    col,
    length,
    octet_length,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from quotemill.llm import abuse_grammar as grammar
from quotemill.llm.abuse_lexicon import (
    Lexicon,
    learn_lexicon,
    term_counts,
    prune_spurious_terms,
)
from quotemill.llm.batches import broadcast_model, with_computed_columns
from quotemill.llm.staging import interim_tables
from quotemill.llm.words import EncodingCache, Words

_RESULT_SCHEMA = "score double, clauses array<struct<clause: string, cues: array<string>, weight: double>>"
# Prior log-odds that a text is toxic for a reason the grammar does not capture.
_PRIOR_BACKGROUND = -5.0
_PRIOR_VARIANCE = 9.0
_SIGNATURE_WORDS = 5
_KILOBYTE_BITS = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and grammar weights. The defaults work without labelled data.

    ``dilution`` is the change in a clause's weight per doubling of text length, relative to about
    one kilobyte. It corrects for chance matches being more likely in longer texts.
    """

    lexicon: Lexicon = field(default_factory=Lexicon)
    weights: Mapping[str, float] = field(default_factory=lambda: grammar.PRIOR_WEIGHTS)
    background: float = _PRIOR_BACKGROUND
    dilution: float = 0.0


def score_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the matched ``clauses`` with their cues and weights.

    Clauses end at sentence punctuation, newlines and words like "but". If parses of a clause tie on
    weight, the one whose cues sort last is used. Null or empty texts have no clauses and get the
    model's background score. Long texts are not truncated. The result depends only on the text, so
    duplicate rows get the same score and ids may be null. Empty input gives empty output. Input
    columns with the same name as an output column are overwritten.
    """
    model = model or ToxicityModel()
    scorer_args = (
        dict(model.lexicon.terms),
        dict(model.weights),
        model.background,
        model.dilution,
    )
    get_scorer = broadcast_model(docs.sparkSession, _Scorer, *scorer_args)
    return with_computed_columns(
        docs, lambda texts: get_scorer()(texts), _RESULT_SCHEMA
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Learn abusive terms and weights from the documents in ``labels`` (``doc_id``, ``toxic``).

    Rows with a null id, text or label are dropped, and conflicting labels resolve to toxic. Exact
    duplicates and most near-duplicates count once. Returns the default model if there are no
    examples.

    Args:
        max_examples: Maximum size of the sample, which is selected by a hash of the id. This limits
            both the broadcast size and the training set used to fit the weights.
        max_terms: Maximum number of words and stems to add to the lexicon.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_labels), "doc_id")
    )
    with interim_tables(docs.sparkSession) as store:
        examples = store(
            with_computed_columns(labelled, _minhash_signatures, "signature long")
            .groupBy("signature")
            .agg(F.max(struct("toxic", "text")).alias("example"))
            .select("example.*")
        )
        lexicon = learn_lexicon(store(term_counts(examples)), max_terms)
        model = ToxicityModel(prune_spurious_terms(lexicon, examples))
        return _fit_weights(model, score_toxicity(examples, model))


class _Scorer:
    def __init__(self, terms: dict, weights: dict, background: float, dilution: float):
        lexicon = Lexicon(terms)
        self._classes = EncodingCache(
            lambda words: [lexicon.classes(word) for word in words]
        )
        self._grammar = grammar.Grammar()
        self._weights = weights
        self._background = background
        self._dilution = dilution

    def __call__(self, texts: pa.Array) -> tuple:
        clauses = [[] for _ in range(len(texts))]
        hazard = np.full(len(texts), np.logaddexp(0, self._background))
        byte_lengths = pc.binary_length(texts).to_pylist()
        for text_idx, clause, symbols in self._suspect_clauses(texts):
            weight, cues = self._grammar.best_reading(symbols, self._weights)
            weight += self._dilution * (
                byte_lengths[text_idx].bit_length() - _KILOBYTE_BITS
            )
            clauses[text_idx].append((clause, cues, weight))
            hazard[text_idx] += np.logaddexp(0, weight)
        return -np.expm1(-hazard), clauses

    def _suspect_clauses(self, texts: pa.Array) -> Iterator[tuple[int, str, list[int]]]:
        """Yield clauses containing a candidate head word; the grammar cannot match any others."""
        words = Words(pc.replace_substring(texts, "\n", " . "))
        classes = self._classes(words.array())
        symbols = classes.values.to_numpy()
        word_starts = classes.offsets.to_numpy()
        text_starts = word_starts[words.bounds]
        clause_bounds = np.sort(
            np.append(text_starts, np.flatnonzero(symbols == grammar.BREAK) + 1)
        )
        head_positions = np.flatnonzero(np.isin(symbols, grammar.HEAD_CLASSES))
        end_indices = np.unique(np.searchsorted(clause_bounds, head_positions, "right"))
        starts = clause_bounds[end_indices - 1]
        ends = clause_bounds[end_indices]
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        phrases = words.phrases(
            np.searchsorted(word_starts, starts, "right") - 1,
            np.searchsorted(word_starts, ends),
        )
        for text_idx, phrase, start, end in zip(text_indices, phrases, starts, ends):
            yield text_idx, phrase.decode(errors="replace"), symbols[start:end].tolist()


def _minhash_signatures(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's minimum shingle hash, which near-duplicates are likely to share."""
    words = Words(texts)
    shingle_hashes = words.gram_hashes(_SIGNATURE_WORDS)
    word_hashes = words.gram_hashes(1)
    signatures = [
        (
            shingle_hashes[start : end - _SIGNATURE_WORDS + 1].min()
            if end - start >= _SIGNATURE_WORDS
            else word_hashes[start:end].sum()
        )
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    return [np.array(signatures, np.uint64).view(np.int64)]


def _fit_weights(
    model: ToxicityModel, scored: DataFrame, n_iterations: int = 60
) -> ToxicityModel:
    """Fit MAP weights by Fisher scoring, with a Gaussian prior centred on the model's weights."""
    clause_cues = col("clauses.cues")
    cue_counts = transform(
        sort_array(array_distinct(clause_cues)),
        lambda cues: struct(
            cues, F.size(clause_cues) - F.size(array_remove(clause_cues, cues))
        ),
    )
    log_length = (length(F.bin(octet_length("text"))) - _KILOBYTE_BITS).alias(
        "doublings"
    )
    groups = sorted(
        scored.groupBy("toxic", log_length, cue_counts.alias("tally")).count().collect()
    )
    if not groups:
        return model
    names = [*model.weights, "background"]
    pattern_counts = [
        {(("background",), 0): 1}
        | {(tuple(cues), row.doublings): n for cues, n in row.tally}
        for row in groups
    ]
    patterns = sorted({pattern for counts in pattern_counts for pattern in counts})
    matches = np.array(
        [[counts.get(pattern, 0) for pattern in patterns] for counts in pattern_counts]
    )
    design = np.array(
        [[*(name in cues for name in names), size] for cues, size in patterns], float
    )
    labels, n_texts = np.array([(row.toxic, row["count"]) for row in groups]).T

    prior = np.array([*model.weights.values(), model.background, model.dilution])
    weights = prior.copy()
    for _ in range(n_iterations):
        hazards = np.logaddexp(0, design @ weights)
        scores = -np.expm1(-matches @ hazards)
        jacobian = matches * -np.expm1(-hazards) @ design
        gradient = (
            jacobian.T @ (n_texts * (labels / scores - 1))
            - (weights - prior) / _PRIOR_VARIANCE
        )
        fisher_information = jacobian.T * (n_texts * (1 / scores - 1)) @ jacobian
        fisher_information += np.eye(len(prior)) / _PRIOR_VARIANCE
        step = np.linalg.solve(fisher_information, gradient)
        weights += 0.5 * step / max(1, np.abs(step).max())
    *cue_weights, background, dilution = weights.tolist()
    return ToxicityModel(
        model.lexicon, dict(zip(names, cue_weights)), background, dilution
    )
