"""Document fingerprints (FracMinHash sketches) that keep every shingle hash below a fixed fraction of the hash range.

A given shingle is kept or dropped consistently across documents, so a sketch is a uniform sample that grows with the
shingle set. The sketch of a union is therefore the union of the sketches, and containment of a short text in a book
or a whole corpus can be estimated, which a fixed-size sketch cannot do (Broder, 1997; Irber et al., 2022).
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    translate,
    trim,
    try_divide,
)

from themeloom.llm.arrays import counts_to_offsets, to_lists
from themeloom.llm.frames import attach, stored
from themeloom.llm.words import compute_shingle_sets
from themeloom.llm.workers import prepare_workers

DEFAULT_SCALE = 8
_MAX_HASH = 2**63 - 1


def with_sketch(
    docs: DataFrame,
    text_col: str = "text",
    into: str = "sketch",
    scale: int = DEFAULT_SCALE,
    width: int = 5,
) -> DataFrame:
    """Add a sketch column: the sorted hashes of about one in `scale` of each text's distinct `width`-word shingles.

    Equal texts have equal sketches. The sketch is empty for null texts and texts with no words, and may be empty
    for very short ones. Texts are processed in full, using about 30 bytes of memory per input byte. An existing
    column named `into` is replaced, and empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf("ARRAY<BIGINT>")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingles, counts = compute_shingle_sets(texts, width)
        hashes = (shingles >> 1) + 2**62
        is_sampled = hashes <= _MAX_HASH // scale
        return to_lists(
            hashes[is_sampled],
            np.diff(counts_to_offsets(is_sampled)[counts_to_offsets(counts)]),
        )

    return docs.withColumn(into, sketch_texts(text_col))


def normalized_text_hash(text: Column) -> Column:
    """Hash the full text for storage alongside its sketch. As with shingles, spacing and ASCII case are normalized."""
    normalized = trim(regexp_replace(coalesce(text, lit("")), r"\s+", " "))
    return sha2(translate(normalized, ascii_uppercase, ascii_lowercase), 256)


def estimate_jaccard(
    left: Column, right: Column, digests: tuple[Column, Column] | None = None
) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches.

    Short texts often have empty sketches. Two empty sketches score 1 if the texts' `digests` match and 0 otherwise.
    Without digests they are indistinguishable and score 1.
    """
    empty_score = (digests[0] == digests[1]).cast("double") if digests else lit(1.0)
    n_common = size(array_intersect(left, right))
    return coalesce(
        try_divide(n_common, size(left) + size(right) - n_common), empty_score
    )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of `query` shingles found in `reference`, or null if the `query` sketch is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the sketch of the union of two texts' shingle sets."""
    return sort_array(array_union(left, right))


def downsample_sketch(sketch: Column, scale: int) -> Column:
    """Downsample a sketch to a larger `scale`. Sketches are only comparable at the same scale."""
    return F.filter(sketch, lambda value: value <= _MAX_HASH // scale)


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def compare_texts(
    df: DataFrame, text_col: str, other_cols: Sequence[str], scale: int = DEFAULT_SCALE
) -> DataFrame:
    """Add `<name>_sketch` for each text column and compare `text_col` with each of `other_cols`.

    `near_<name>` is the estimated Jaccard similarity, and `within_<name>` the containment of `text_col` in `<name>`.
    """
    for name in (text_col, *other_cols):
        df = with_sketch(df, name, into=f"{name}_sketch", scale=scale)
    for name in other_cols:
        sketches = (col(f"{text_col}_sketch"), col(f"{name}_sketch"))
        digests = (normalized_text_hash(df[text_col]), normalized_text_hash(df[name]))
        scores = {
            f"near_{name}": estimate_jaccard(*sketches, digests),
            f"within_{name}": containment(*sketches),
        }
        df = df.withColumns(scores)
    return df


def with_corpus_containment(
    docs: DataFrame, corpus: DataFrame, sketch_col: str = "sketch"
) -> DataFrame:
    """Add each document's `containment` in the merged sketch of `corpus`. The merged sketch stays distributed."""
    corpus_hashes = stored(
        corpus.select(
            explode(sketch_col).alias("hash"), lit(1).alias("found")
        ).distinct()
    )
    join_key = sha2(sketch_to_hex(col(sketch_col)), 256)
    hashes = (
        docs.select(col(sketch_col))
        .distinct()
        .select(join_key.alias("name"), col(sketch_col).alias("hashes"))
    )
    joined = hashes.select("name", explode("hashes").alias("hash")).join(
        corpus_hashes, "hash", "left"
    )
    return attach(
        docs,
        [join_key],
        joined.groupBy("name").agg(expr("count(found) / count(*) AS containment")),
    )
