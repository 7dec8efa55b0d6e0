"""Licence notice detection with a paragraph classifier evaluated in built-in Spark functions.

A multinomial logistic regression over unigrams and bigrams predicts a licence family or
``unknown``. The odds of ``unknown`` are calibrated on held-out examples, and a prediction is
confirmed only if the paragraph also contains most of one of that family's templates. The model is
small enough to inline in the query, so a scan is a single projection with no shuffle.
"""

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    exp,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quotemill.functions.columns import with_columns_no_pushdown
from quotemill.llm import license_texts
from quotemill.llm.columns import columns_except, let
from quotemill.llm.license_texts import UNKNOWN
from quotemill.llm.quality import STOP_WORDS
from quotemill.llm.staging import interim_tables

FAMILIES = [UNKNOWN, *(license_texts.LICENSE_NAMES | license_texts.LICENSE_PHRASES)]
# Sampled paragraphs this similar to a template may be real notices, so are not used as negatives.
_SUSPECT_THRESHOLD = 0.5
_HOLDOUT_MODULUS = 5
_DAMAGED_PERCENT, _SCRAP_PERCENT = 95, 25


class LicenseModel(NamedTuple):
    """A trained licence classifier. Its size is bounded by the fixed texts in ``license_texts``.

    Attributes:
        weights: For each unigram and bigram in the vocabulary, a weight for each of ``FAMILIES``.
        calibration: Slope and offset for the log-odds that a paragraph has a known licence.
        templates: For each family, the unigrams and bigrams of each of its templates.
    """

    weights: dict[str, list[float]]
    intercepts: list[float]
    calibration: tuple[float, float]
    templates: dict[str, list[list[str]]]


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Add each text's confirmed ``licenses``, sorted by name, and all its ``findings``.

    A finding is a passage whose probability of having a known licence is at least
    ``min_probability``. Its fields are ``paragraph_no`` (the zero-based index of its first line),
    the most likely ``family``, that ``probability``, the ``similarity`` to the family's closest
    template, and ``confirmed`` (whether that reaches ``min_similarity``). Ties between families are
    broken by their order in ``FAMILIES``. A passage with no in-vocabulary word is unknown.

    Passages are classified at three levels: single lines, runs of lines that wrap within a template
    phrase, and paragraphs delimited by lines with no words. A multi-line passage is a finding only
    if it confirms a family that its parts do not, without relying on the words of a closer match.
    It then replaces findings on fragments of its wording, such as "General Public License" on the
    line after "GNU Lesser".

    Null or empty text yields two empty arrays, and long text is not truncated. Results depend only
    on the text, so duplicate rows get the same result and ids may be null. Empty input gives empty
    output, and input columns with the same name as an output column are replaced.
    """
    weights = _json_literal(model.weights, "map<string, array<double>>")
    templates = _json_literal(model.templates, "map<string, array<array<string>>>")
    slope, offset = model.calibration
    template_ngrams = {
        ngram
        for family in model.templates.values()
        for template in family
        for ngram in template
    }
    template_bigrams = sorted(ngram for ngram in template_ngrams if " " in ngram)

    def classify(logits: Column) -> Column:
        known_logits = F.slice(logits, 2, len(FAMILIES))
        family = lit(FAMILIES)[
            array_position(known_logits, array_max(known_logits)).cast("int")
        ]
        probability = 1 / (1 + exp(-slope * _known_log_odds(logits) - offset))
        return struct(family.alias("family"), probability.alias("probability"))

    def detect_license(tokens: Column, line_no: Column) -> Column:
        def score_ngrams(ngrams: Column) -> Column:
            def build_finding(prediction: Column) -> Column:
                similarity = _template_similarity(
                    ngrams, templates[prediction["family"]]
                )
                finding = struct(
                    line_no.alias("paragraph_no"),
                    prediction["family"].alias("family"),
                    prediction["probability"].alias("probability"),
                    similarity.alias("similarity"),
                    (similarity >= min_similarity).alias("confirmed"),
                    ngrams.alias("grams"),
                )
                return when(prediction["probability"] >= min_probability, finding)

            def add_weights(logits: Column, ngram: Column) -> Column:
                return zip_with(
                    logits, weights[ngram], lambda logit, weight: logit + weight
                )

            logits = aggregate(
                ngrams, _json_literal(model.intercepts, "array<double>"), add_weights
            )
            return when(size(ngrams) > 0, let(let(logits, classify), build_finding))

        return let(_extract_known_ngrams(tokens, list(model.weights)), score_ngrams)

    def merge_findings(parts: Column, combined: Column) -> Column:
        def is_fragment(part: Column) -> Column:
            shared_ngrams = array_intersect(
                part["grams"], flatten(templates[combined["family"]])
            )
            return (
                _template_similarity(shared_ngrams, templates[part["family"]])
                >= part["similarity"]
            )

        def takes_precedence(part: Column) -> Column:
            remaining_ngrams = array_except(
                combined["grams"], flatten(templates[part["family"]])
            )
            depends_on_part = (
                _template_similarity(remaining_ngrams, templates[combined["family"]])
                < min_similarity
            )
            is_closer_match = (
                part["similarity"] > combined["similarity"]
            ) & depends_on_part
            return part["confirmed"] & (
                (part["family"] == combined["family"]) | is_closer_match
            )

        merged = concat(
            array(combined), F.filter(parts, lambda part: ~is_fragment(part))
        )
        return when(
            combined["confirmed"] & ~exists(parts, takes_precedence), merged
        ).otherwise(parts)

    def scan_lines(lines: Column) -> Column:
        def continues_paragraph(line_no: Column) -> Column:
            return (size(lines[line_no - 1]) > 0) & (size(lines[line_no]) > 0)

        def continues_phrase(line_no: Column) -> Column:
            prev_token = element_at(lines[line_no - 1], -1)
            next_token = lines[line_no][0]
            # Templates omit bigrams of two stop words, so treat any such bigram as a possible match.
            both_stop_words = prev_token.isin(STOP_WORDS) & next_token.isin(STOP_WORDS)
            return both_stop_words | concat_ws(" ", prev_token, next_token).isin(
                template_bigrams
            )

        def scan_combined_lines(parts: Column, start: Column, end: Column) -> Column:
            tokens = flatten(F.slice(lines, start + 1, end - start))
            combined = when(end - start > 1, detect_license(tokens, start))
            return let(
                parts,
                lambda findings: let(
                    combined, lambda candidate: merge_findings(findings, candidate)
                ),
            )

        def scan_wrapped_lines(start: Column, end: Column) -> Column:
            line_findings = transform(
                sequence(start, end - 1), lambda i: detect_license(lines[i], i)
            )
            return scan_combined_lines(array_compact(line_findings), start, end)

        def scan_paragraph(start: Column, end: Column) -> Column:
            return scan_combined_lines(
                _collect_findings_by_run(
                    start, end, continues_phrase, scan_wrapped_lines
                ),
                start,
                end,
            )

        findings = _collect_findings_by_run(
            lit(0), size(lines), continues_paragraph, scan_paragraph
        )
        return transform(findings, lambda finding: finding.dropFields("grams"))

    def summarise(findings: Column) -> Column:
        confirmed = array_distinct(
            F.filter(findings, lambda finding: finding["confirmed"])["family"]
        )
        return struct(
            sort_array(confirmed).alias("licenses"), findings.alias("findings")
        )

    lines = transform(split(coalesce(docs["text"], lit("")), "\n"), _tokenize)
    result = let(let(lines, scan_lines), summarise)
    return docs.select(
        *columns_except(docs, ["licenses", "findings"]), inline(array(result))
    )


def train_license_model(docs: DataFrame, max_background: int = 2_000) -> LicenseModel:
    """Train on the notices in ``license_texts``, with paragraphs of ``docs`` labelled ``unknown``.

    Args:
        max_background: Maximum number of paragraphs to take from ``docs``. They come from about as
            many documents, sampled by a hash of their text.
    """
    spark = docs.sparkSession
    ngrams = let(_tokenize(col("paragraph")), _extract_ngrams)
    notices = _create_labelled_df(spark, license_texts.build_training_examples())
    vocabulary = sorted(
        {ngram for (ngram,) in notices.select(explode(ngrams)).collect()}
    )
    templates: dict[str, list[list[str]]] = {}
    templates_df = _create_labelled_df(spark, license_texts.templates())
    for family, template_ngrams in templates_df.select("family", ngrams).collect():
        templates.setdefault(family, []).append(template_ngrams)
    sample_modulus = docs.count() // max(max_background, 1) + 1
    sample = docs.filter(xxhash64(docs["text"]) % sample_modulus == 0)
    background = _background(sample, vocabulary, templates).limit(max_background)
    # Scattered words from a notice can occur in any prose, so use them as negative examples.
    fragments = notices.select(
        array_join(_sample_tokens(_SCRAP_PERCENT), " ").alias("text")
    )
    # Apply token dropout but keep the label, so that no family depends on one exact wording.
    augmented = notices.select(
        "family", let(_sample_tokens(_DAMAGED_PERCENT), _extract_ngrams).alias("grams")
    )
    examples = augmented.union(background).union(
        _background(fragments, vocabulary, templates)
    )
    examples = examples.withColumns(
        {
            "label": array_position(lit(FAMILIES), col("family")) - 1,
            "held_out": pmod(xxhash64("grams"), lit(_HOLDOUT_MODULUS)) == 0,
        }
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    with interim_tables(spark) as store:
        # With only a few thousand examples, more partitions would just slow each training iteration.
        examples = vectorizer.transform(store(examples).coalesce(1))
        classifier = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=50
        ).fit(examples.filter("NOT held_out"))
        holdout_scores = classifier.transform(examples.filter("held_out")).select(
            (col("label") > 0).cast("int").alias("label"),
            vector_to_array("rawPrediction").alias("logits"),
        )
        holdout_scores = holdout_scores.withColumn(
            "odds", _known_log_odds(col("logits"))
        )
        calibrator = LogisticRegression(regParam=1e-3, maxIter=20).fit(
            VectorAssembler(inputCols=["odds"], outputCol="features").transform(
                holdout_scores
            )
        )
    return LicenseModel(
        dict(
            zip(vocabulary, classifier.coefficientMatrix.toArray().T.round(3).tolist())
        ),
        classifier.interceptVector.toArray().tolist(),
        (float(calibrator.coefficients[0]), calibrator.intercept),
        templates,
    )


def _collect_findings_by_run(
    start: Column,
    end: Column,
    continues_run: Callable[[Column], Column],
    scan_run: Callable[[Column, Column], Column],
) -> Column:
    """Split a line range into runs where ``continues_run`` is false, and collect their findings."""

    def scan_all_runs(starts: Column) -> Column:
        ends = array_append(F.slice(starts, 2, size(starts)), end)
        return flatten(zip_with(starts, ends, scan_run))

    def starts_run(line_no: Column) -> Column:
        return when(line_no > start, ~continues_run(line_no)).otherwise(True)

    return let(F.filter(sequence(start, end - 1), starts_run), scan_all_runs)


def _sample_tokens(percent: int) -> Column:
    """Return a deterministic, hash-based sample of about ``percent``% of a notice's tokens."""
    return F.filter(
        _tokenize(col("paragraph")),
        lambda _, position: pmod(xxhash64("number", position), lit(100)) < percent,
    )


def _background(
    docs: DataFrame, vocabulary: list[str], templates: dict[str, list]
) -> DataFrame:
    """Return distinct negative examples, in hash order, from paragraphs resembling no template."""
    all_templates = _json_literal(
        [template for family in templates.values() for template in family],
        "array<array<string>>",
    )
    paragraphs = docs.select(explode(split(docs["text"], "\n")).alias("paragraph"))
    return (
        with_columns_no_pushdown(
            paragraphs,
            grams=_extract_known_ngrams(_tokenize(col("paragraph")), vocabulary),
        )
        .filter(
            (size("grams") > 0)
            & (_template_similarity(col("grams"), all_templates) < _SUSPECT_THRESHOLD)
        )
        .select(lit(UNKNOWN).alias("family"), "grams")
        .distinct()
        .orderBy(xxhash64("grams"))
    )


def _tokenize(paragraph: Column) -> Column:
    return regexp_extract_all(lower(paragraph), lit(r"[\p{L}\p{N}]+"), 0)


def _extract_ngrams(tokens: Column) -> Column:
    """Return the distinct unigrams and bigrams, excluding those that contain only stop words."""

    def get_token_ngrams(token: Column, position: Column) -> Column:
        prev_token = get(tokens, position - 1)
        next_token = get(tokens, position + 1)
        space = lit(" ")
        ngrams = array(
            token, concat(prev_token, space, token), concat(token, space, next_token)
        )
        return when(~token.isin(STOP_WORDS), ngrams)

    ngrams_by_token = array_compact(transform(tokens, get_token_ngrams))
    return array_distinct(array_compact(flatten(ngrams_by_token)))


def _extract_known_ngrams(tokens: Column, vocabulary: list[str]) -> Column:
    """Return the in-vocabulary n-grams of ``tokens``, or null if there are none.

    Every known bigram contains a known unigram, so checking unigrams is enough to rule out a match.
    """
    unigrams = [ngram for ngram in vocabulary if " " not in ngram]

    def filter_to_vocabulary(tokens: Column) -> Column:
        ngrams = F.filter(_extract_ngrams(tokens), lambda ngram: ngram.isin(vocabulary))
        return when(exists(tokens, lambda token: token.isin(unigrams)), ngrams)

    return let(tokens, filter_to_vocabulary)


def _known_log_odds(logits: Column) -> Column:
    odds = transform(
        F.slice(logits, 2, len(FAMILIES)), lambda logit: exp(logit - logits[0])
    )
    return log(aggregate(odds, lit(0.0), lambda acc, x: acc + x))


def _template_similarity(ngrams: Column, templates: Column) -> Column:
    """Return the largest fraction of any one template's n-grams contained in ``ngrams``."""
    return array_max(
        transform(
            templates,
            lambda template: size(array_intersect(template, ngrams)) / size(template),
        )
    )


def _create_labelled_df(
    spark: SparkSession, examples: list[tuple[str, str]]
) -> DataFrame:
    df = spark.range(1, numPartitions=1).select(
        posexplode(_json_literal(examples, "array<array<string>>")).alias(
            "number", "pair"
        )
    )
    return df.selectExpr("number", "pair[0] AS family", "pair[1] AS paragraph")


def _json_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
