"""Jobs that apply the corpus operators to the tables in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    expr,
    get,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    struct,
)

from themeloom.llm.bpe import Tokenizer
from themeloom.llm.chat import build_prefix_examples
from themeloom.llm.embeddings import CosineJoin
from themeloom.llm.exact_copies import ExactDeduplicator
from themeloom.llm.fingerprints import (
    DEFAULT_SCALE,
    normalized_text_hash,
    with_corpus_containment,
    with_sketch,
)
from themeloom.llm.frames import stored, text_or_empty
from themeloom.llm.jaccard import JaccardJoin
from themeloom.llm.mixing import cyclic_weights, plan_mix, symbol_quality
from themeloom.llm.periodic_runs import RunFinder
from themeloom.llm.quality import QualityClassifier
from themeloom.llm.repeats import (
    PASSAGE_BYTES,
    WINDOW_BYTES,
    RepeatFinder,
    remove_spans_from_bytes,
    remove_spans_from_text,
    count_covered_bytes,
)
from themeloom.llm.sharding import ShardTree, assign_shards, write_shards
from themeloom.llm.urls import ALLOW, BLOCK, apply_url_rules
from themeloom.llm.whitening import Whitener, is_valid_vector, quantize
from themeloom.sources.warehouse import Warehouse

LEAST_QUALITY = 0.5
# Default URL filtering rules, as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix of 1.5x the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs."""
    quality = symbol_quality(text_or_empty())
    return plan_mix(
        docs, cyclic_weights((5, 2, 1)), total_share=1.5, max_epochs=2, quality=quality
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report the token count and digests of the token ids and decoded text."""
    round_trip = Tokenizer(spark, tokenizer_path).round_trip(col("text"))
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", round_trip.alias("coded")
    )
    return docs.selectExpr(
        "doc_id",
        "length(coded.ids) DIV 4 AS n_tokens",
        "sha2(coded.ids, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def chat_examples(
    spark: SparkSession, data_dir: str, *, train_turn_end: bool = False
) -> DataFrame:
    """Build one formatted training example per assistant turn, with its context and trainable text span."""
    return build_prefix_examples(
        read_corpus_table(spark, data_dir, "conversations"),
        train_turn_end=train_turn_end,
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, least_quality: float = LEAST_QUALITY
) -> DataFrame:
    """Train a quality classifier on weak labels, score each document, and flag those that meet the threshold."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = QualityClassifier.fit(docs).score(docs)
    return scored.select(
        "doc_id", "quality", (col("quality") >= least_quality).alias("kept")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages from each document and report results for two minimum lengths.

    `n_removed`, `n_spans` and `kept_sha256` use a 400-byte minimum. That misses many 50-word passages, so
    `n_passage_bytes`, `n_passages` and the remaining `text` use a 250-byte minimum.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    text, spans, passages = map(col, ("text", "spans", "passages"))
    return (
        RepeatFinder(PASSAGE_BYTES)
        .mark(docs, into="passages", longer={"spans": WINDOW_BYTES})
        .select(
            "doc_id",
            octet_length(text_or_empty()).cast("long").alias("n_bytes"),
            count_covered_bytes(spans).alias("n_removed"),
            size(spans).cast("long").alias("n_spans"),
            sha2(remove_spans_from_bytes(text, spans), 256).alias("kept_sha256"),
            count_covered_bytes(passages).alias("n_passage_bytes"),
            size(passages).cast("long").alias("n_passages"),
            remove_spans_from_text(text_or_empty(), passages).alias("text"),
        )
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, *, rules: str | None = None
) -> DataFrame:
    """Allow or block each page using the longest rule matching its URL. Unmatched pages are allowed.

    `rules` is the path to a Parquet table of (host, path, verdict) that replaces the default rules.
    """
    rules_df = spark.read.parquet(rules) if rules else _default_url_rules(spark)
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules_df)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_sketches(
    spark: SparkSession, data_dir: str, *, scale: int = DEFAULT_SCALE
) -> DataFrame:
    """Compute each document's digest and a sketch that samples about one in `scale` of its shingles."""
    docs = with_sketch(read_corpus_table(spark, data_dir, "documents"), scale=scale)
    return docs.select(
        "doc_id", "sketch", normalized_text_hash(docs["text"]).alias("digest")
    )


def benchmark_containment(
    spark: SparkSession, data_dir: str, *, scale: int = DEFAULT_SCALE
) -> DataFrame:
    """Estimate the fraction of each benchmark item found anywhere in the corpus, using the merged corpus sketch."""
    items, docs = (
        read_corpus_table(spark, data_dir, name) for name in ("benchmark", "documents")
    )
    scored = with_corpus_containment(
        stored(with_sketch(items, scale=scale)), with_sketch(docs, scale=scale)
    )
    return scored.select("item_id", "containment")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, count_links: bool = False
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.75 on five-word shingles.

    `count_links` adds each document's link count, which requires comparing all near-duplicates of a text pairwise.
    """
    return JaccardJoin().groups(
        read_corpus_table(spark, data_dir, "documents"), count_links
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    mix_plan = standard_mix(read_corpus_table(spark, data_dir, "documents"))
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def shard_assignment(
    spark: SparkSession,
    data_dir: str,
    *,
    n_shards: int = 8,
    shards_per_rack: int = 2,
    racks_per_region: int = 2,
) -> DataFrame:
    """Assign each document a shard and slot, and report its shard after adding one more shard to the same topology."""
    content = text_or_empty().cast("binary")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content) + 1).cast("long").alias("size"),
        crc32(content).alias("text_crc32"),
    )
    tree, expanded_tree = (
        ShardTree.of(count, shards_per_rack, racks_per_region)
        for count in (n_shards, n_shards + 1)
    )
    assigned = assign_shards(stored(docs), tree, order=("size", "text_crc32"))
    rebalanced_shard = expanded_tree.shard_of(col("doc_id")).alias("grown_shard")
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard,
    )


def shard_export(
    spark: SparkSession, data_dir: str, *, n_shards: int = 8, output: str | None = None
) -> DataFrame:
    """Export the documents as shuffled shards and report the number of rows and files written per shard."""
    assigned = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), ShardTree.of(n_shards)
    )
    path = Warehouse(spark, output).export("shards", partial(write_shards, assigned))
    shards = (
        spark.read.schema("shard INT")
        .parquet(path)
        .selectExpr("shard", "_metadata.file_path")
        .groupBy("shard")
    )
    return shards.agg(
        expr("count(*) AS n_rows"), expr("count(DISTINCT file_path) AS n_files")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by a cosine similarity of at least 0.95, and mark each group's minimum id as kept."""
    return CosineJoin().groups(read_corpus_table(spark, data_dir, "embeddings"))


def whitened_embeddings(
    spark: SparkSession, data_dir: str, *, n_components: int = 4, steps: int = 256
) -> DataFrame:
    """Whiten the embeddings and return one row per valid vector and leading principal component.

    Vectors are first quantized to `steps` levels per unit. The fit uses only the `n` distinct vectors, so duplicates
    cannot bias the principal axes. `deviation` is a vector's squared distance from their mean, times n ** 2.
    """
    valid_embeddings = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_valid_vector(col("embedding"))
    )
    vectors = valid_embeddings.select(
        "vec_id", quantize(col("embedding"), steps).alias("embedding")
    )
    distinct_vectors = stored(vectors.select("embedding").distinct())
    whitener = Whitener.fit(distinct_vectors, n_components=n_components)
    whitened = whitener.whiten(vectors).withColumn(
        "deviation", whitener.moments.scaled_deviation(col("embedding"))
    )
    return whitened.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(whitener.moments.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(whitener.explained.tolist()).cast("ARRAY<DOUBLE>"), "place").alias(
            "explained"
        ),
        lit(whitener.identity_error(distinct_vectors)).alias("identity_error"),
    )


def periodic_runs(
    spark: SparkSession, data_dir: str, *, min_words: int = RunFinder.min_words
) -> DataFrame:
    """Report the spans in each document where a word sequence occurs three or more times consecutively."""
    return RunFinder(min_words).report(read_corpus_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text after whitespace normalization, and mark each group's minimum id as kept."""
    return ExactDeduplicator().groups(read_corpus_table(spark, data_dir, "documents"))


def _default_url_rules(spark: SparkSession) -> DataFrame:
    rule_structs = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    return (
        spark.range(1, numPartitions=1)
        .select(inline(rule_structs))
        .toDF("host", "path", "verdict")
    )
