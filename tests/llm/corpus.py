"""Builders for small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.building import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = (
    "anchor clauses component_id count doc_tokens findings fingerprint host ids kept key Length "
    "licenses line line_id marks n_lines n_removed N_WORDS offset part passages path paths place "
    "removed_lines rest row score sequence_id shard signature start text_key toxic a.b `c"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, length: int = 80) -> str:
    """Generate random words, 25% of them stop words; different seeds share no long passages."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("bcdfghlmnrstaeiouéß", k=6)) for _ in range(length)
    )
    return " ".join(
        word if index % 4 else "the" for index, word in enumerate(random_words, 1)
    )


def make_documents(*texts: str | None) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_df(DOCUMENT_SCHEMA, enumerate(texts))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Two  words\n"),
    (6, "no break here \x00 \x1f \u0085 İ ΟΔΟΣ é 😀😀 <|endoftext|> it's"),
    (7, "same " * 200),
    (8, "ab cd " * 30 + "\n\n" + "ab cd " * 30),
    (None, prose(1)),
    (None, None),
    (-(2**63), prose(2)),
    (9, prose(3)),
    (9, prose(3)),
    (10, prose(4)),
    (10, prose(5)),
    (2**63 - 1, "\n".join(prose(seed, 100) for seed in range(1_000, 1_600))),
]


def make_edge_case_documents(*extra_rows: tuple) -> DataFrame:
    """Build documents with nulls, empty/long text, duplicate rows/ids and conflicting columns."""
    return with_conflicting_columns(
        make_df(DOCUMENT_SCHEMA, [*EDGE_CASE_ROWS, *extra_rows])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def assert_same_multiset(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows with the same counts, in any order."""
    assert Counter(map(tuple, actual.collect())) == Counter(expected)
