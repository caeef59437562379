"""Find and remove duplicate substrings in a corpus using suffix arrays.

A *window* is any `window` consecutive UTF-8 bytes of one text. A byte is repeated if it lies in a window that also
occurs at any other position, in the same text or another. All occurrences count, including the first.

The suffix array of a whole corpus would not fit in one task, so windows are partitioned by anchor (see `segments`)
into collections of bounded size that have no window in common. Each collection gets its own suffix array (see
`collection_bwt`). Segments whose anchor occurs only once cannot have a match and are never shuffled.
Identical segments are exact duplicates, so all their windows are repeated. They are added to a collection once, and
only if they share their anchor with a unique segment, which still has to be searched.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    size,
    struct,
)

from themeloom.llm.arrays import from_lists, counts_to_segment_ids, to_lists
from themeloom.llm.frames import (
    attach,
    row_key,
    stored,
    materialize_with_cleanup,
    unique_column_names,
    text_or_empty,
)
from themeloom.llm.segments import (
    SEGMENT_SCHEMA,
    SegmentSuffixArray,
    split_into_segments,
)
from themeloom.llm.workers import prepare_workers
from themeloom.scaling.runtime import shared_folder, get_shuffle_partitions, spread

WINDOW_BYTES = 400
# Small enough to match a 50-word passage of prose, even if the words are short.
PASSAGE_BYTES = 250
_MIN_WINDOW_BYTES = 16
_NARROWING = 16
# Exclusive upper bound on the size of a Spark string, in bytes.
_MAX_TEXT_BYTES = 1 << 32
_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


@dataclass(frozen=True)
class RepeatFinder:
    """Finds repeated substrings of at least `window` bytes. The other settings do not affect the result.

    `collection_bytes` is the target input size of each suffix array. An anchor with more than `crowd` distinct
    segments is treated as a hot key and split further. `work_dir` is a URI for the temporary files of suffix array
    construction. PyArrow must be able to write to it on every executor; it defaults to the session's shared folder.
    """

    window: int = WINDOW_BYTES
    collection_bytes: int = 2 << 20
    crowd: int = 1000
    work_dir: str | None = None

    def __post_init__(self) -> None:
        if self.window < _MIN_WINDOW_BYTES:
            raise ValueError(f"a window has at least {_MIN_WINDOW_BYTES} bytes")

    def mark(
        self,
        docs: DataFrame,
        into: str = "repeated_spans",
        longer: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Add a column with each document's maximal repeated byte spans, as sorted half-open (start, end) ranges.

        `longer` maps additional output columns to longer window sizes, which reuse the same suffix arrays. Existing
        columns with the same names are overwritten. Null texts and texts shorter than a window have no spans,
        duplicate rows count as repeats, very long texts are segmented in chunks, and empty input gives empty output.
        """
        window_by_col = {into: self.window, **(longer or {})}
        if min(window_by_col.values()) < self.window:
            raise ValueError(
                f"no window may be shorter than the finder's own {self.window} bytes"
            )
        prepare_workers(docs.sparkSession)
        spans = materialize_with_cleanup(
            lambda: self._repeated_spans(docs, [*window_by_col.values()])
        ).toDF("owner", *window_by_col)
        marked = attach(docs, [row_key()], spans)
        return marked.withColumns(
            {name: coalesce(name, array().cast(_SPANS_TYPE)) for name in window_by_col}
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove repeated spans from `text`, and drop documents that become blank as a result.

        A character partly covered by a span is removed entirely. Texts without repeats, including nulls, are unchanged.
        """
        (spans_col,) = unique_column_names(docs, "spans")
        marked = self.mark(docs, into=spans_col)
        deduplicated = marked.withColumn(
            "text", remove_spans_from_text(col("text"), col(spans_col))
        )
        return deduplicated.filter(
            (size(spans_col) == 0) | col("text").rlike(r"\S")
        ).drop(spans_col)

    def _repeated_spans(self, docs: DataFrame, windows: Sequence[int]) -> DataFrame:
        """Return the row key (`owner`) and one spans column per window size for each document that has repeats."""
        content = text_or_empty().cast("binary").alias("content")
        texts = docs.select(row_key().alias("owner"), content, expr("1L AS copies"))
        runs = self._repeated_runs(
            texts, sorted(set(windows)), choices=self.window * 2 // 3
        )
        run_expr = "struct(starts, first, last + window AS stop)"
        run_lists = (
            expr(f"collect_list({run_expr}) FILTER (WHERE window = {window})")
            for window in windows
        )
        span_cols = (
            _merge_runs_into_spans(run_list).alias(f"spans_{i}")
            for i, run_list in enumerate(run_lists)
        )
        return runs.groupBy("owner").agg(*span_cols)

    def _repeated_runs(
        self, texts: DataFrame, windows: Sequence[int], choices: int
    ) -> DataFrame:
        """Return runs of repeated windows as (owner, starts, window, first, last), relative to each of `starts`."""
        occurrences = materialize_with_cleanup(
            lambda: self._places_with_shared_anchor(texts, windows, choices)
        )
        segments = occurrences.groupBy(
            "segment", "anchor", "anchor_at", "n_windows", "length"
        ).agg(
            F.sum("copies").alias("copies"),
            F.min(struct("owner", col("starts")[0].alias("start"))).alias("place"),
        )
        segments = stored(segments)
        duplicates = segments.filter("copies > 1").withColumn(
            "window", explode(lit(list(windows)))
        )
        duplicates = duplicates.selectExpr(
            "segment",
            "window",
            "0L AS first",
            "least(n_windows - 1, length - window) AS last",
        )
        candidates = segments.join(
            stored(segments.filter("copies = 1").select("anchor").distinct()),
            "anchor",
            "semi",
        )
        runs = self._search_all(
            materialize_with_cleanup(lambda: self._with_contents(candidates, texts)),
            windows,
            choices,
        )
        runs = duplicates.filter("last >= 0").union(runs)
        return occurrences.join(runs, "segment").select(
            "owner", "starts", "window", "first", "last"
        )

    def _search_all(
        self, segments: DataFrame, windows: Sequence[int], choices: int
    ) -> DataFrame:
        """Run `_search`, with separate handling for hot anchors that have too many segments for one collection."""
        anchor_stats = segments.groupBy("anchor").agg(
            count("*").alias("n"), F.sum("length").alias("n_bytes")
        )
        # When choices is 1 the anchor is the whole window, so its segments are all identical.
        is_hot = (col("n") > self.crowd) & lit(choices > 1)
        n_bytes, n_hot = anchor_stats.agg(F.sum("n_bytes"), count_if(is_hot)).first()
        if not n_hot:
            return self._search(segments, windows, n_bytes or 0)
        hot_anchors = stored(anchor_stats.filter(is_hot).select("anchor"))
        runs = self._search(
            segments.join(hot_anchors, "anchor", "anti"), windows, n_bytes
        )
        for window in windows:
            runs = runs.union(
                self._search_crowds(
                    segments.join(hot_anchors, "anchor", "semi"), window, choices
                )
            )
        return runs

    def _search_crowds(
        self, segments: DataFrame, window: int, choices: int
    ) -> DataFrame:
        """Search the segments of hot anchors for one window size by recursively splitting them with longer anchors."""
        content_expr = (
            f"substring(content, 1, int(n_windows) + {window - 1}) AS content"
        )
        texts = stored(
            spread(
                segments.selectExpr("segment AS owner", content_expr, "copies"), "owner"
            )
        )
        runs = materialize_with_cleanup(
            lambda: self._repeated_runs(texts, [window], max(choices // _NARROWING, 1))
        )
        runs = runs.withColumn("start", explode("starts"))
        return runs.selectExpr("owner", "window", "start + first", "start + last")

    @staticmethod
    def _places_with_shared_anchor(
        texts: DataFrame, windows: Sequence[int], choices: int
    ) -> DataFrame:
        """Return the occurrences of segments whose anchor appears more than once."""
        window = windows[0]
        look_ahead = windows[-1] - windows[0]

        def segment_texts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for segments in split_into_segments(
                    batch["content"].to_pylist(), window, choices, look_ahead
                ):
                    columns = [
                        *batch.select(["owner", "copies"])
                        .take(segments["row"])
                        .columns,
                        *segments.columns[1:],
                    ]
                    yield pa.record_batch(
                        columns, ["owner", "copies", *segments.column_names[1:]]
                    )

        schema = f"owner BINARY, copies BIGINT, {SEGMENT_SCHEMA}"
        occurrences = stored(
            texts.mapInArrow(segment_texts, schema).withColumn(
                "copies", expr("copies * size(starts)")
            )
        )
        shared_anchors = (
            occurrences.groupBy("anchor")
            .agg(F.sum("copies").alias("copies"))
            .filter("copies > 1")
        )
        return occurrences.join(
            stored(shared_anchors.select("anchor")), "anchor", "semi"
        )

    @staticmethod
    def _with_contents(segments: DataFrame, texts: DataFrame) -> DataFrame:
        """Add the `content` of each distinct segment, extracted from one of the texts that contain it."""
        fields = ["segment", "anchor", "anchor_at", "n_windows", "length", "copies"]

        def extract_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                contents, lookups = (
                    batch["content"].to_pylist(),
                    batch["wanted"].flatten(),
                )
                starts, lengths = (
                    lookups.field("start").to_pylist(),
                    lookups.field("length").to_pylist(),
                )
                rows = batch["wanted"].value_parent_indices().to_pylist()
                slices = [
                    contents[row][start : start + length]
                    for row, start, length in zip(rows, starts, lengths)
                ]
                yield pa.record_batch(
                    [*map(lookups.field, fields), pa.array(slices, pa.binary())],
                    [*fields, "content"],
                )

        lookups = segments.groupBy("place.owner").agg(
            collect_list(struct(*fields, "place.start")).alias("wanted")
        )
        # Materialize so the planner knows the size and can avoid shuffling the other texts where possible.
        lookups = stored(lookups)
        source_texts = texts.select("owner", "content").join(
            stored(lookups.select("owner")), "owner", "semi"
        )
        # Duplicate rows have the same key and the same content.
        source_texts = source_texts.dropDuplicates(["owner"]).join(lookups, "owner")
        return source_texts.mapInArrow(
            extract_segments, segments.select(*fields).schema.add("content", "binary")
        )

    def _search(
        self, segments: DataFrame, windows: Sequence[int], n_bytes: int
    ) -> DataFrame:
        """Return runs (segment, window, first, last) for unique segments, using one suffix array per collection."""
        spark = segments.sparkSession
        work_dir = self.work_dir or shared_folder(spark)

        def search_collection(table: pa.Table) -> pa.Table:
            anchor_offsets, n_windows, copies = (
                table[name].to_numpy() for name in ("anchor_at", "n_windows", "copies")
            )
            suffix_array = SegmentSuffixArray(
                table["content"].to_pylist(),
                anchor_offsets,
                n_windows,
                windows[0],
                work_dir,
            )
            runs = []
            for window in windows:
                segment_ids, firsts, lasts = suffix_array.repeated_windows(window)
                columns = [
                    table["segment"].take(segment_ids),
                    np.full(len(segment_ids), window),
                    firsts,
                    lasts,
                ]
                runs.append(
                    pa.table(columns, ["segment", "window", "first", "last"]).filter(
                        copies[segment_ids] == 1
                    )
                )
            return pa.concat_tables(runs)

        n_collections = max(
            n_bytes // self.collection_bytes + 1, get_shuffle_partitions(spark)
        )
        collections = spread(
            segments.withColumn("collection", col("anchor") % n_collections),
            "collection",
        )
        return collections.groupBy("collection").applyInArrow(
            search_collection,
            "segment BINARY, window BIGINT, first BIGINT, last BIGINT",
        )


def count_covered_bytes(spans: Column) -> Column:
    """Return the total number of bytes covered by a text's spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans_from_bytes(text: Column, spans: Column) -> Column:
    """Return a text's UTF-8 bytes with the spans removed. A null text gives empty bytes."""

    @arrow_udf("BINARY")
    def remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [b"".join(chunks or ()) for chunks in _iter_uncovered_chunks(texts, spans)],
            pa.binary(),
        )

    return remove_byte_spans(text.cast("binary"), spans)


def remove_spans_from_text(text: Column, spans: Column) -> Column:
    """Remove every character that overlaps one of the byte spans. A null text stays null."""

    @arrow_udf("STRING")
    def remove_text_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        uncovered = _iter_uncovered_chunks(texts, spans)
        cleaned = [
            chunks and "".join(chunk.decode(errors="ignore") for chunk in chunks)
            for chunks in uncovered
        ]
        return pa.array(cleaned, pa.string())

    # Mark the UDF as nondeterministic so that a filter on the result does not evaluate it again.
    return remove_text_spans.asNondeterministic()(text.cast("binary"), spans)


def _iter_uncovered_chunks(
    texts: pa.Array, spans: pa.Array
) -> Iterator[list[bytes] | None]:
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        bounds = zip(
            [0, *(span["end"] for span in text_spans)],
            [*(span["start"] for span in text_spans), None],
        )
        yield None if text is None else [text[start:end] for start, end in bounds]


def _merge_runs_into_spans(runs: Column) -> Column:
    """Merge a text's runs into maximal spans. A run covers bytes [`first`, `stop`) relative to each of its `starts`."""

    @arrow_udf(_SPANS_TYPE)
    def merge_runs(run_lists: pa.Array) -> pa.Array:
        runs, n_runs = from_lists(run_lists)
        offsets, n_offsets = from_lists(runs.field("starts"))
        offsets = offsets.to_numpy() + np.repeat(
            counts_to_segment_ids(n_runs) * _MAX_TEXT_BYTES, n_offsets
        )
        starts, ends = (
            np.sort(offsets + np.repeat(runs.field(bound).to_numpy(), n_offsets))
            for bound in ("first", "stop")
        )
        is_span_start = starts > np.append(-1, ends[:-1])
        text_ids, starts = np.divmod(starts[is_span_start], _MAX_TEXT_BYTES)
        spans = pa.StructArray.from_arrays(
            [starts, ends[np.roll(is_span_start, -1)] % _MAX_TEXT_BYTES],
            ["start", "end"],
        )
        return to_lists(spans, np.bincount(text_ids, minlength=len(run_lists)))

    return merge_runs(runs)
