"""Detect and collapse periodic repetition in text, which is typical of spam and looping model output.

A *run* is a span of words with a minimal period q (words q apart are identical) that cannot be extended in either
direction. Words are delimited by ASCII whitespace and indexed from 0. Each text is processed within its partition
(see `periods`), so there is no shuffle and no extra cost from duplicates or skewed sources.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, col, get, size, when

from themeloom.llm.arrays import counts_to_offsets, to_lists
from themeloom.llm.frames import unique_column_names
from themeloom.llm.periods import MIN_REPEATS, Runs, find_runs
from themeloom.llm.words import Words
from themeloom.llm.workers import prepare_workers

_RUN_SCHEMA = "STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>"


@dataclass(frozen=True)
class RunFinder:
    """Finds every run of at least `min_words` words and `min_repeats` periods.

    Periods up to `direct_lags` use a direct scan instead of minimizers; this setting never affects the results.
    """

    min_words: int = 24
    min_repeats: int = MIN_REPEATS
    direct_lags: int = 10

    def __post_init__(self) -> None:
        if self.min_repeats < MIN_REPEATS or self.direct_lags < 1:
            raise ValueError(
                f"a run has at least {MIN_REPEATS} periods, and at least one lag is scanned directly"
            )

    def mark(
        self, docs: DataFrame, runs_col: str = "runs", collapsed_col: str = "collapsed"
    ) -> DataFrame:
        """Add each text's runs as (start, length, period), sorted by start then period, and its collapsed text.

        Runs may overlap and nest. Collapsing removes every word of a run after its first period and joins the
        remaining words with single spaces. Text that is null or has no words has no runs and collapses to an empty
        string. Rows are processed independently regardless of ID, and empty input produces empty output. The two
        columns overwrite existing columns of the same name. Texts are never truncated and need about 30 bytes of
        memory per input byte.
        """
        prepare_workers(docs.sparkSession)

        @arrow_udf(f"STRUCT<runs: ARRAY<{_RUN_SCHEMA}>, collapsed: STRING>")
        def search_texts(texts: pa.Array) -> pa.Array:
            words = Words.of(texts)
            runs = find_runs(
                words.codes,
                words.counts,
                self.min_words,
                self.min_repeats,
                self.direct_lags,
            )
            run_array = pa.StructArray.from_arrays(
                runs[1:], ["start", "length", "period"]
            )
            run_array = to_lists(
                run_array, np.bincount(runs.owners, minlength=len(texts))
            )
            return pa.StructArray.from_arrays(
                [run_array, _collapse_runs(words, runs)], ["runs", "collapsed"]
            )

        (temp_col,) = unique_column_names(docs, "result")
        # Mark the UDF nondeterministic so that a filter on the result does not evaluate it twice.
        marked = docs.withColumn(temp_col, search_texts.asNondeterministic()("text"))
        return marked.withColumns(
            {runs_col: col(temp_col)["runs"], collapsed_col: col(temp_col)["collapsed"]}
        ).drop(temp_col)

    def collapse(self, docs: DataFrame) -> DataFrame:
        """Replace each `text` that has a run with its collapsed form. Other texts, including nulls, are unchanged."""
        runs_col, collapsed_col = unique_column_names(docs, "runs", "collapsed")
        text = when(size(runs_col) > 0, col(collapsed_col)).otherwise(col("text"))
        return (
            self.mark(docs, runs_col, collapsed_col)
            .withColumn("text", text)
            .drop(runs_col, collapsed_col)
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's run count, its `most_repeated_run`, and digests of its runs and its collapsed text."""
        lines_sql = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
        marked = self.mark(docs.select("doc_id", "text")).withColumn(
            "worst", most_repeated_run(col("runs"))
        )
        return marked.selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "worst.*",
            "1000 * worst.length DIV worst.period AS exponent_milli",
            f"sha2(array_join({lines_sql}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest length-to-period ratio, or null if there are no runs.

    Ratios are compared exactly, and ties go to the first run.
    """

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def _collapse_runs(words: Words, runs: Runs) -> pa.Array:
    offsets = counts_to_offsets(words.counts)
    starts = offsets[runs.owners] + runs.starts
    deltas = np.zeros(offsets[-1] + 1, np.int32)
    np.add.at(deltas, starts + runs.periods, 1)
    np.add.at(deltas, starts + runs.lengths, -1)
    keep_idx = np.flatnonzero(np.cumsum(deltas[:-1], dtype=np.int32) == 0)
    tokens = words.vocabulary.take(words.codes[keep_idx])
    return pc.binary_join(
        to_lists(tokens, np.diff(np.searchsorted(keep_idx, offsets))),
        pa.scalar(" ", tokens.type),
    )
