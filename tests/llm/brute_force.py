"""Brute-force reference implementations and test helpers for the corpus operators."""

import hashlib
import math
import operator
import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_intdigest

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
# Column names that collide with the operators' temporary columns or require quoting.
CLASHING_COLUMNS = (
    "key",
    "_key",
    "_key0",
    "__key0_found",
    "item",
    "owner",
    "offset",
    "_spans",
    "row",
    "a.b",
    "x`y",
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, "en", (*rest, "web")[0], text and len(text) or 0)
        for doc_id, text, *rest in rows
    ]
    return table(spark, full_rows, DOCUMENTS_SCHEMA)


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame with two partitions."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CLASHING_COLUMNS`, with its own name as a literal value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name.replace('`', '``')}`" for name in CLASHING_COLUMNS)
    )


def preserves_clashing_columns(rows: Iterable) -> bool:
    """Return whether the columns added by `with_clashing_columns` are unchanged in the collected rows."""
    return all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def uses_python_udf(df: DataFrame) -> bool:
    """Return whether the physical plan contains a Python UDF."""
    return bool(
        re.search(
            "EvalPython|InPandas|InArrow",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words, with short stop words making up about a third of the words."""
    syllables = ("ba", "lor", "min", "tu", "é", "ver", "san", "dik", "ño", "pel")
    words, starts_sentence = [], True
    for i in range(n_words):
        is_short = rng.random() < 0.3
        word = (
            rng.choice(("a", "of", "the", "in", "to", "it"))
            if is_short
            else "".join(rng.choices(syllables, k=3))
        )
        word = word.capitalize() if starts_sentence else word
        starts_sentence = rng.random() < 0.09
        words.append(word + "." * (starts_sentence or i == n_words - 1))
    return " ".join(words)


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(3)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    """Return the distinct shingles of `width` words. If there are fewer words, they form a single shingle."""
    words = split_words((text or "").translate(_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def repeated_spans(
    texts: Sequence[str | None], window: int
) -> list[list[tuple[int, int]]]:
    """Return, for each text, the maximal byte spans covered by windows that occur more than once in the corpus."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window]
        for data in encoded_texts
        for i in range(len(data) - window + 1)
    )
    result = []
    for data in encoded_texts:
        spans: list[tuple[int, int]] = []
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= i else i, i + window)
                )
        result.append(spans)
    return result


def expected_periodic_runs(
    words: Sequence, min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Scan every lag and return all periodic runs as (start, length, period), sorted by start and period."""
    periods: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words) // min_repeats + 1):
        equal_mask = bytes(map(operator.eq, words, words[lag:]))
        for match in re.finditer(
            b"(?<!\1)\1{%d,}" % (max(min_words, min_repeats * lag) - lag), equal_mask
        ):
            periods.setdefault((match.start(), len(match[0]) + lag), lag)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def collapse_runs(words: Sequence[str], runs: Iterable[tuple[int, int, int]]) -> str:
    """Drop the words of each run beyond its first period and join the remaining words."""
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def summarize_runs(words: Sequence[str]) -> tuple:
    """Return the run count, the most repeated run and its exponent, and digests of the runs and collapsed text."""
    runs = expected_periodic_runs(words)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_stats,
        sha256(serialized_runs),
        sha256(collapse_runs(words, runs)),
    )


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the UTF-8 encoded text."""
    return hashlib.sha256(text.encode()).hexdigest()


def exponential_draw(key: int, *extra_values: bytes) -> float:
    """Derive an exponentially distributed sample from Spark's xxhash64 of a 64-bit key and any extra values."""
    state = 42
    for value in (key.to_bytes(8, "little", signed=True), *extra_values):
        state = xxh64_intdigest(value, state)
    return -math.log(((state >> 12) + 0.5) / 2**52)


def summarize_links(
    ids: Sequence[int | None], links: Iterable[tuple[int, int]]
) -> Counter:
    """Return the multiset of (id, degree, minimum id in the connected component), given links as index pairs."""
    labels, degrees = list(range(len(ids))), Counter()
    for a, b in links:
        degrees.update((a, b))
        if labels[a] != labels[b]:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    indices = sorted(range(len(ids)), key=labels.__getitem__)
    min_ids = {
        label: min((ids[i] for i in members if ids[i] is not None), default=None)
        for label, members in groupby(indices, labels.__getitem__)
    }
    return Counter((ids[i], degrees[i], min_ids[labels[i]]) for i in indices)
