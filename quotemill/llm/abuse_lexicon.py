"""Word classes for the abuse grammar: a small seed lexicon plus terms learned from labeled data."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, log, try_divide, when, zeroifnull

from quotemill.llm import abuse_grammar as grammar
from quotemill.llm.batches import make_batch_udf, split_batches
from quotemill.llm.words import EncodingCache, Words, concat_runs

# Seed words by class, in English, French, German and Spanish.
_SEED_WORDS = {
    grammar.BREAK: ". ! ? ; but mais aber pero",
    grammar.QUOTE: '" “ ” „ « »',
    grammar.TARGET: "you your you're yourself toi vous dich dir usted eres",
    grammar.INTENT: "will i'll we'll gonna going should vais allons werde werden voy vamos",
    grammar.NEGATION: "not no never isn't aren't don't won't pas jamais nicht kein keine nunca",
    grammar.REPORT: "said says told called wrote shouted claimed dit sagte nannte dijo llamó",
    grammar.INSULT: "idiot idiots moron imbecile stupid asshole bastard connard dummkopf idiota",
    grammar.SLIGHT: "clown creep disgusting dumb filthy fool freak garbage jerk loser pathetic "
    "scum trash ugly useless vile worthless",
    grammar.VIOLENCE: "kill murder hurt stab shoot strangle punch tuer umbringen töten matar",
}
SEED_LEXICON = {
    word: word_class
    for word_class, words in _SEED_WORDS.items()
    for word in words.split()
}

_TOKEN_PATTERN = regex.compile(
    r"""[\p{L}\p{M}\p{N}]+(?:'(?:t|re|ll)\b)?|[.!?;"“”„«»]"""
)
_STEM_LENGTHS = range(7, 2, -1)
# Minimum toxic rate among texts containing a term for it to be reliable or suspect, respectively.
_RELIABLE_SHARE, _LEAST_SHARE = 0.7, 0.5
# Significance threshold: the log-likelihood ratio against a term being independent of the labels.
_MIN_EVIDENCE = 9.0
_MIN_TEXTS_TO_DEMOTE = 3


@dataclass(frozen=True)
class Lexicon:
    """Map lowercase terms to word classes. A term ending in ``*`` is a stem, matched by prefix.

    An exact match takes precedence over the longest matching stem.
    """

    terms: Mapping[str, int] = field(default_factory=lambda: SEED_LEXICON)

    def classes(self, word: bytes) -> list[int]:
        """Return the classes of the tokens in a word, such as a quotation mark and an insult."""
        lookup = self.terms
        return [
            next(
                (lookup[term] for term in _expand_terms(token) if term in lookup),
                grammar.OTHER,
            )
            for token in _tokenize(word)
        ]


def term_counts(examples: DataFrame) -> DataFrame:
    """Compute the total (``texts``) and ``toxic`` document frequency of each ``term``.

    The empty term matches every text. Toxic texts that contain abusive seed words count only toward
    those words, which makes new terms easier to detect.
    """
    return (
        examples.mapInArrow(_count_terms, "term string, texts long, toxic long")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter((col("toxic") > 0) | col("term").isin(list(SEED_LEXICON)))
    )


def learn_lexicon(counts: DataFrame, max_terms: int) -> Lexicon:
    """Extend the seed lexicon with the ``max_terms`` most predictive terms in :func:`term_counts`.

    A seed insult that occurs mostly in clean texts is demoted to ``SUSPECT``.
    """
    n_toxic = col("toxic")
    n_clean = col("texts") - col("toxic")
    toxic_rate = try_divide(n_toxic, "texts")
    (base_rate,) = counts.filter("term = ''").agg(F.max(toxic_rate)).first()
    if base_rate in (None, 1):
        return Lexicon()
    llr = n_toxic * log(toxic_rate / base_rate) + zeroifnull(
        n_clean * log((1 - toxic_rate) / (1 - base_rate))
    )
    word_class = (
        when(toxic_rate < _RELIABLE_SHARE, grammar.SUSPECT)
        .when(col("term").endswith("*"), grammar.STEM)
        .otherwise(grammar.INSULT)
    )
    learned = (
        counts.filter(
            (toxic_rate > max(_LEAST_SHARE, base_rate)) & (llr >= _MIN_EVIDENCE)
        )
        .orderBy(llr.desc(), "term")
        .limit(max_terms)
        .select("term", word_class)
    )
    insults = [
        word
        for word, word_class in SEED_LEXICON.items()
        if word_class in (grammar.INSULT, grammar.SLIGHT)
    ]
    demoted = counts.filter(
        col("term").isin(insults) & (n_clean >= n_toxic + _MIN_TEXTS_TO_DEMOTE)
    )
    updates = learned.union(demoted.select("term", lit(grammar.SUSPECT))).collect()
    return Lexicon(
        SEED_LEXICON
        | {
            t: word_class
            for t, word_class in updates
            if t in insults or t not in SEED_LEXICON
        }
    )


def prune_spurious_terms(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Drop learned terms that merely co-occur with abuse, such as rare words in near-duplicates.

    Each toxic text splits an attribution of 1 evenly among its tokens that match an abusive term.
    A learned term is kept if its total attribution is at least 0.5.
    """
    head_terms = {
        term
        for term, word_class in lexicon.terms.items()
        if word_class in grammar.HEAD_CLASSES
    }

    def compute_attributions(text: bytes) -> list[tuple[str, float]]:
        tokens = {token for word in set(text.split()) for token in _tokenize(word)}
        matches = [
            terms
            for token in tokens
            if (terms := head_terms.intersection(_expand_terms(token)))
        ]
        return [(term, 1 / len(matches)) for terms in matches for term in terms]

    attribution_udf = make_batch_udf(
        lambda texts: [
            list(map(compute_attributions, texts.cast(pa.binary()).to_pylist()))
        ],
        "shares array<struct<term: string, share: double>>",
    )
    attributed_terms = (
        examples.filter("toxic = 1")
        .select(attribution_udf(col("text")))
        .select(inline("shares"))
        .groupBy("term")
        .agg(F.round(F.sum("share"), 6).alias("blame"))
        .filter("blame >= 0.5")
    )
    retained_terms = SEED_LEXICON.keys() | {
        term for term, _ in attributed_terms.collect()
    }
    return Lexicon(
        {
            term: word_class
            for term, word_class in lexicon.terms.items()
            if term in retained_terms
        }
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield _count_batch(Words(batch["text"]), batch["toxic"].to_numpy())


def _count_batch(words: Words, labels: np.ndarray) -> pa.RecordBatch:
    head_words = [
        word
        for word, word_class in SEED_LEXICON.items()
        if word_class in grammar.HEAD_CLASSES
    ]
    term_ids = {term: term_id for term_id, term in enumerate([*head_words, ""])}

    def encode_word(word: bytes) -> list[int]:
        return [
            term_ids.setdefault(t, len(term_ids))
            for token in _tokenize(word)
            for t in _expand_terms(token)
        ]

    encoded_docs = concat_runs(
        EncodingCache(lambda batch: list(map(encode_word, batch)))(words.array()),
        words.bounds,
    )
    counts = np.zeros((2, len(term_ids)), np.int64)
    for terms, label in zip(encoded_docs, labels):
        doc_term_ids = np.append(terms.values.to_numpy(), term_ids[""])
        head_ids = doc_term_ids[doc_term_ids < len(head_words)]
        # NumPy increments a repeated index only once, so each term counts once per text.
        counts[label, head_ids if label and len(head_ids) else doc_term_ids] += 1
    terms = pa.array(list(term_ids), pa.string())
    return pa.record_batch(
        {"term": terms, "texts": counts.sum(axis=0), "toxic": counts[1]}
    )


def _tokenize(word: bytes) -> list[str]:
    text = word.decode(errors="replace").rstrip().lower()
    return [text] if text.isalpha() else _TOKEN_PATTERN.findall(text.replace("’", "'"))


def _expand_terms(token: str) -> list[str]:
    return [
        token,
        *(f"{token[:length]}*" for length in _STEM_LENGTHS if length <= len(token)),
    ]
