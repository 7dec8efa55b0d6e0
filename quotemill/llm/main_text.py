"""Main text extraction from web pages, using content paths learned per host.

Scoring a page in isolation is unreliable: a long sidebar can outscore a short article. A host
builds its pages from a few templates, so each page votes for the path of its best container, and a
second pass extracts the text at the winning paths. Boilerplate boxes that repeat across articles
are detected the same way.
"""

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    lit,
    lower,
    make_valid_utf8,
    md5,
    nullif,
    pmod,
    regexp_extract,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
)
from xxhash import xxh64_digest, xxh128_digest

from quotemill.llm.batches import make_batch_udf
from quotemill.llm.columns import columns_except
from quotemill.llm.page_outline import Outline
from quotemill.llm.staging import interim_tables, materialize_for_result
from quotemill.scaling.joins import salted_join
from quotemill.session import get_shuffle_partitions

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
# A box must appear in at least this many distinct articles to count as boilerplate.
_BOILERPLATE_MIN_ARTICLES = 4
_MIN_VOTES, _MIN_SHARE = 2, 0.3
_VOTE_SCHEMA = (
    "layout binary, paths array<string>, best string, candidates array<string>, article binary, "
    "boxes array<struct<path: string, text: binary>>"
)


def learn_content_paths(
    pages: DataFrame, *, min_votes: int = _MIN_VOTES, min_share: float = _MIN_SHARE
) -> DataFrame:
    """Return a row for each ``host`` and tag-and-class ``path`` that holds content or boilerplate.

    A content path needs at least ``min_votes`` votes, from at least ``min_share`` of the pages on
    which it is a candidate, so each of a host's templates gets its own. Only content paths have a
    ``merit`` score, which increases with that vote share. ``is_stock`` marks boilerplate: a box
    inside articles with at most half as many distinct texts as there are articles containing it. A
    host may have any number of paths of either kind.
    """
    with interim_tables(pages.sparkSession) as store:
        return materialize_for_result(
            _aggregate_votes(store(_compute_page_votes(pages)), min_votes, min_share)
        )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add the ``text`` of each page's article and the ``path`` at which it was found.

    ``pages`` must have ``url`` and ``html`` columns. Text is extracted from the host's
    highest-``merit`` content path present on the page, with ties broken by ascending path, falling
    back to the page's own best container. Menus, adverts, comments and similar boilerplate are
    excluded. Whitespace within a block is collapsed to one space, and blocks are joined with
    newlines; ``<br>`` ends a block.

    Null or empty HTML gives an empty text and a null path. A page whose URL has no host is scored
    in isolation. Malformed and very long pages are parsed in full, and invalid UTF-8 bytes become
    U+FFFD. Duplicate rows each cast a vote and are each returned. Ties between containers go to the
    last one. Empty input gives empty output, and input columns with the same name as an output
    column are replaced.

    Args:
        paths: A precomputed result of :func:`learn_content_paths`, used instead of relearning them.
    """
    with interim_tables(pages.sparkSession) as store:
        page_votes = store(_compute_page_votes(pages))
        paths = (
            store(_aggregate_votes(page_votes, _MIN_VOTES, _MIN_SHARE))
            if paths is None
            else paths
        )
        layout_key = _host_join_key(col("host"), col("layout")).alias("layout")
        layouts = store(page_votes.groupBy(layout_key, "host", "paths").count())
        rows_per_partition = (
            page_votes.count() // get_shuffle_partitions(pages.sparkSession) + 1
        )
        layouts = layouts.withColumn("tasks", ceil(col("count") / rows_per_partition))
        # Materialize so Spark knows the size and can broadcast small rules instead of shuffling pages.
        layout_rules = materialize_for_result(_build_layout_rules(layouts, paths))
    extract_udf = make_batch_udf(_extract_batch, "text string, path string")
    return _salted_join_by_layout(pages, layout_rules).select(
        *columns_except(pages, ["text", "path"]),
        extract_udf(
            make_valid_utf8(pages["html"]),
            layout_rules["winners"],
            layout_rules["stock_boxes"],
        ),
    )


def _extract_host(url: Column) -> Column:
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def _host_join_key(host: Column, value: Column) -> Column:
    """Return a 16-byte join key for a host's path or layout, or null if the host is null."""
    return unhex(
        md5(concat(concat(host, lit("/")).cast("binary"), value.cast("binary")))
    )


def _compute_page_votes(pages: DataFrame) -> DataFrame:
    """Return each page's ``best`` path among its ``candidates``, with article and box text hashes.

    A page's ``layout`` is a hash of all its ``paths``.
    """

    def compute_vote(outline: Outline) -> tuple:
        paths = outline.paths()
        if not (best_region := outline.best()):
            return _hash_layout(paths), paths, None, None, None, None
        candidates = sorted({region.name for region in outline.regions if region.score})
        box_hashes = [
            (path, xxh64_digest(text.encode()))
            for path, text in outline.boxes(best_region)
        ]
        article_hash = xxh64_digest(outline.text(best_region).encode())
        return (
            _hash_layout(paths),
            paths,
            best_region.name,
            candidates,
            article_hash,
            box_hashes,
        )

    def compute_batch_votes(htmls: pa.Array) -> list:
        return list(
            zip(*(compute_vote(Outline(html or "")) for html in htmls.to_pylist()))
        )

    vote = make_batch_udf(compute_batch_votes, _VOTE_SCHEMA)(
        make_valid_utf8(pages["html"])
    )
    return pages.select(_extract_host(pages["url"]).alias("host"), vote).dropna(
        subset=["host"]
    )


def _aggregate_votes(
    page_votes: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    content_paths = (
        page_votes.select("host", "best", explode("candidates").alias("path"))
        .groupBy("host", "path")
        .agg(expr("count_if(path = best) AS votes"), expr("count(*) AS voters"))
        .filter(
            (col("votes") >= min_votes) & (col("votes") >= min_share * col("voters"))
        )
        # Smooth the denominator so that a few unanimous votes do not outrank a large majority.
        .selectExpr("host", "path", "votes / (voters + 1) AS merit")
    )
    boilerplate_paths = (
        page_votes.select("host", "article", inline("boxes"))
        .groupBy("host", "path")
        .agg(
            expr("count(DISTINCT article) AS articles"),
            expr("count(DISTINCT text) AS n"),
        )
        .filter(f"articles >= greatest(2 * n, {_BOILERPLATE_MIN_ARTICLES})")
        .selectExpr("host", "path", "true AS is_stock")
    )
    return content_paths.join(boilerplate_paths, ["host", "path"], "full").fillna(
        {"is_stock": False}
    )


def _build_layout_rules(layouts: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the extraction rules for each layout, replicated once per ``salt``.

    ``winners`` holds the ranked content paths and ``stock_boxes`` the boilerplate paths. Both are
    subsets of the layout's paths, so their size is bounded by one page, however large the host is.
    """
    join_key = _host_join_key(col("host"), col("path")).alias("key")
    layout_paths = layouts.withColumn("path", explode("paths")).select(
        "layout", "tasks", join_key
    )
    sort_key = when(col("merit").isNotNull(), struct(-col("merit"), "path"))
    return (
        salted_join(
            layout_paths,
            paths.select(join_key, "path", "merit", "is_stock"),
            "key",
            "layout",
        )
        .groupBy("layout", "tasks")
        .agg(
            sort_array(collect_list(sort_key))["path"].alias("winners"),
            collect_list(when(col("is_stock"), col("path"))).alias("stock_boxes"),
        )
        .withColumn("salt", explode(sequence(lit(0), col("tasks") - 1)))
    )


def _salted_join_by_layout(pages: DataFrame, layout_rules: DataFrame) -> DataFrame:
    """Left-join each page to its layout's rules, spreading skewed layouts over ``tasks`` salts.

    There is at most one skewed layout per shuffle partition, which bounds the broadcast size.
    """

    def hash_batch_layouts(htmls: pa.Array) -> list:
        return [
            [_hash_layout(Outline(html or "").paths()) for html in htmls.to_pylist()]
        ]

    key_col, tasks_col, partition_col = (f"helper_{uuid.uuid4().hex}" for _ in range(3))
    layout_hash = make_batch_udf(hash_batch_layouts, f"{key_col} binary")(
        make_valid_utf8(pages["html"])
    )
    skewed_layouts = (
        layout_rules.filter("salt = 1")
        .select("layout", "tasks")
        .toDF(key_col, tasks_col)
    )
    keyed_pages = (
        pages.select("*", layout_hash)
        .withColumns(
            {
                key_col: _host_join_key(_extract_host(pages["url"]), col(key_col)),
                partition_col: spark_partition_id(),
            }
        )
        .join(broadcast(materialize_for_result(skewed_layouts)), key_col, "left")
    )
    salt = pmod(partition_col, coalesce(tasks_col, lit(1)))
    join_condition = (col(key_col) == layout_rules["layout"]) & (
        salt == layout_rules["salt"]
    )
    return keyed_pages.join(layout_rules, join_condition, "left")


def _hash_layout(paths: list[str]) -> bytes:
    return xxh128_digest("\n".join(paths).encode())


def _extract_batch(*columns: pa.Array) -> tuple:
    texts, paths = [], []
    for html, content_paths, boilerplate_paths in zip(
        *(column.to_pylist() for column in columns)
    ):
        outline = Outline(html or "")
        path_ranks = {path: rank for rank, path in enumerate(content_paths or [])}
        region = min(
            (
                region
                for region in reversed(outline.regions)
                if region.name in path_ranks
            ),
            key=lambda candidate: (
                not candidate.score,
                path_ranks[candidate.name],
                -candidate.score,
            ),
            default=outline.best(),
        )
        texts.append(
            outline.text(region, set(boilerplate_paths or ())) if region else ""
        )
        paths.append(region.name if texts[-1] else None)
    return texts, paths
