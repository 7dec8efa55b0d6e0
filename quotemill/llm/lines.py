"""Line deduplication by a template tree, in built-in functions only.

The tree is that of He et al., "Drain" (2017): a line's token count and leading tokens lead to a
leaf, and within a leaf the fields that vary become wildcards. Drain merges lines as they arrive.
Here a leaf's tokens are counted instead, so the order of the lines does not matter and a crowded
leaf spreads over many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quotemill.llm.columns import WORD_PATTERN, columns_except, let, split_words
from quotemill.llm.crowds import SkewedTexts
from quotemill.llm.staging import Store, interim_tables, materialize_for_result
from quotemill.scaling.joins import join_lookup

WILDCARD = "<*>"
# Tokens that vary by their nature: numbers, dates, ids, mail addresses and links.
_VARIABLE_FIELD_PATTERN = r"[0-9@]|://"


def drop_template_lines(
    docs: DataFrame,
    min_texts: int = 5,
    leading_tokens: int = 2,
    *,
    spare_one: bool = False,
) -> DataFrame:
    """Drop every line whose template occurs in at least ``min_texts`` different texts.

    Tokens with a digit, mail addresses and links are wildcards from the start, unless they make up
    over half of a line. After the ``leading_tokens``, up to two in five of a line's tokens, however
    long it is, become wildcards too where they are rarer in the leaf than all the line's others.
    Equally common tokens are treated alike, so ties need no order. With ``spare_one``, the text of
    least digest keeps each template, so that a much-copied article does not vanish altogether.

    ``text`` becomes the remaining lines, ``n_lines`` counts the original's, and ``removed_lines``
    lists each dropped ``line_no``, from 0, with its ``template``.

    Copies of a text, such as repeated rows, count as one and get the same result. Lines without a
    word stay. A null text stays null and an empty one empty; both have no lines. Long texts count
    whole. Ids play no part and may be null. An empty table stays empty, and input columns named
    like a result are replaced.
    """
    crowds = SkewedTexts(docs)
    with interim_tables(docs.sparkSession) as store:
        texts = crowds.thinned_texts(min_texts, store)
        lines = store(_parse_lines(texts, leading_tokens))
        candidates = store(_filter_frequent_leaves(lines, min_texts))
        variants = store(_aggregate_variants(candidates, texts))
        similar = store(
            _filter_frequent_branches(variants, leading_tokens, min_texts, store)
        )
        templates = store(_derive_templates(similar, leading_tokens))
        templated = store(candidates.join(templates, "line_id"))
        dropped = materialize_for_result(
            _find_lines_to_remove(templated, min_texts, spare_one)
        )

    text = docs["text"]
    removed = dropped["removed_lines"]

    def remaining(split: Column) -> Column:
        kept = array_except(sequence(lit(0), size(split) - 1), removed["line_no"])
        return array_join(transform(kept, lambda line_no: split[line_no]), "\n")

    results = {
        "text": when(removed.isNull(), text).otherwise(
            let(F.split(text, "\n"), remaining)
        ),
        "n_lines": when(text != "", size(F.split(text, "\n")))
        .otherwise(0)
        .cast("long"),
        "removed_lines": coalesce(removed, array()),
    }
    return crowds.joined_with(dropped).select(
        *columns_except(docs, results),
        *(value.alias(name) for name, value in results.items()),
    )


def _parse_lines(texts: DataFrame, leading_tokens: int) -> DataFrame:
    """Return each line's place, the hash of its tokens as ``line_id``, and its ``leaf``."""

    def hashes(tokens: Column) -> Column:
        leaf = _leaf_key(tokens, leading_tokens)
        return struct(xxhash64(tokens).alias("line_id"), leaf.alias("leaf"))

    return (
        texts.select(
            "text_key", posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .filter(col("line").rlike(WORD_PATTERN))
        .select(
            "text_key", "line_no", inline(array(let(_tokenize(col("line")), hashes)))
        )
    )


def _filter_frequent_leaves(lines: DataFrame, min_texts: int) -> DataFrame:
    """Keep the lines whose leaf may hold a recurring template. The others end here, as hashes."""
    busy = (
        lines.groupBy("leaf").count().filter(col("count") >= min_texts).select("leaf")
    )
    return join_lookup(lines, busy, ["leaf"], "semi").drop("leaf")


def _aggregate_variants(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct candidate's number of ``lines`` and ``texts``, and its ``tokens``."""
    requests = (
        candidates.groupBy("line_id", "text_key")
        .agg(count("*").alias("lines"), F.min("line_no").alias("line_no"))
        .groupBy("line_id")
        .agg(
            F.sum("lines").alias("lines"),
            count("*").alias("texts"),
            F.min(struct("text_key", "line_no")).alias("place"),
        )
        .groupBy("place.text_key")
        .agg(
            expr(
                "collect_list(struct(line_id, lines, texts, place.line_no)) AS requests"
            )
        )
    )

    def fetch(split: Column) -> Column:
        return transform(
            "requests",
            lambda one: one.withField("tokens", _tokenize(split[one["line_no"]])),
        )

    return (
        join_lookup(texts, requests, ["text_key"], "inner")
        .select(inline(let(F.split("text", "\n"), fetch)))
        .drop("line_no")
        .distinct()
    )


def _filter_frequent_branches(
    variants: DataFrame, leading_tokens: int, min_texts: int, store: Store
) -> DataFrame:
    """Keep the variants that may have a recurring template.

    A branch is the leaf and one block of the remaining tokens. There is one more block than the
    line may have variables, so all lines of a template share at least one branch.
    """
    tokens = col("tokens")
    blocks = _max_variable_tokens(tokens) + 1
    # Times a block's number, the length of a very long line outgrows an int.
    rest = greatest(size(tokens) - leading_tokens, lit(0)).cast("long")

    def hashes(leaf: Column) -> Column:
        def branch(block: Column) -> Column:
            start, end = (
                floor(edge * rest / blocks).cast("int") for edge in (block, block + 1)
            )
            return xxhash64(
                leaf, block, F.slice(tokens, leading_tokens + start + 1, end - start)
            )

        return transform(sequence(lit(0), blocks - 1), branch)

    own = explode(let(_leaf_key(tokens, leading_tokens), hashes))
    branches = variants.select("line_id", "lines", own.alias("branch"))
    traffic = branches.groupBy("branch").agg(F.sum("lines").alias("lines"))
    # Stored, their sizes are known: if they are small, neither branches nor tokens move for a join.
    busy = store(traffic.filter(col("lines") >= min_texts).select("branch"))
    wanted = store(
        join_lookup(branches, busy, ["branch"], "semi").select("line_id").distinct()
    )
    return join_lookup(variants, wanted, ["line_id"], "semi")


def _derive_templates(variants: DataFrame, leading_tokens: int) -> DataFrame:
    """Return the ``template`` of each ``line_id``."""
    tokens = col("tokens")
    leaf = _leaf_key(col("tokens"), leading_tokens)
    placed = transform(tokens, lambda token, position: xxhash64(leaf, position, token))
    cells = variants.select(
        "line_id", "texts", posexplode(placed).alias("position", "cell")
    )
    supports = (
        join_lookup(
            cells, cells.groupBy("cell").agg(F.sum("texts").alias("support")), ["cell"]
        )
        .groupBy("line_id")
        .agg(sort_array(collect_list(struct("position", "support"))).alias("cells"))
    )

    def template(backbone: Column) -> Column:
        def field(token: Column, cell: Column) -> Column:
            return when(cell["support"] < backbone, WILDCARD).otherwise(token)

        return array_join(zip_with(tokens, "cells", field), " ")

    backbone = sort_array("cells.support")[_max_variable_tokens(tokens)]
    return variants.join(supports, "line_id").select(
        "line_id", let(backbone, template).alias("template")
    )


def _find_lines_to_remove(
    lines: DataFrame, min_texts: int, spare_one: bool
) -> DataFrame:
    """Return the ``removed_lines`` of each text that has any."""
    holders = (
        lines.select("template", "text_key")
        .distinct()
        .groupBy("template")
        .agg(count("*").alias("texts"), F.min("text_key").alias("spared"))
    )
    return (
        join_lookup(
            lines, holders.filter(col("texts") >= min_texts), ["template"], "inner"
        )
        .filter("text_key <> spared" if spare_one else "true")
        .groupBy("text_key")
        .agg(
            sort_array(collect_set(struct("line_no", "template"))).alias(
                "removed_lines"
            )
        )
    )


def _tokenize(line: Column) -> Column:
    def masked(words: Column) -> Column:
        fields = size(F.filter(words, lambda word: word.rlike(_VARIABLE_FIELD_PATTERN)))
        hidden = transform(
            words,
            lambda w: when(w.rlike(_VARIABLE_FIELD_PATTERN), WILDCARD).otherwise(w),
        )
        return when(2 * fields <= size(words), hidden).otherwise(words)

    # Most lines have neither a field nor any white space but spaces, and need no pattern per word.
    is_plain = ~line.rlike(r"[0-9@\x09-\x0D]") & ~line.contains("://")
    plain = array_remove(F.split(line, " "), "")
    return when(is_plain, plain).otherwise(let(split_words(line), masked))


def _leaf_key(tokens: Column, leading_tokens: int) -> Column:
    return xxhash64(size(tokens), F.slice(tokens, 1, leading_tokens))


def _max_variable_tokens(tokens: Column) -> Column:
    return floor(size(tokens) * 2 / 5).cast("int")
