"""Classify URLs with host and path rules, using only built-in Spark functions.

Each URL is expanded into the combinations of host suffix and path prefix that a rule could match. These are
equi-joined to the rules on the first four bytes of their SHA-256 digest, which scales to any number of rules.
Matches are then verified against the full digest.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from themeloom.functions.evaluation import literal_array
from themeloom.llm.frames import attach

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PREFIX_BYTES = 4


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the best matching `rule` and its `verdict`.

    A rule (host, path, verdict) matches its host and all subdomains if the URL's path starts with the rule's. The
    longest combined host and path takes precedence; ties go to block rules, then to the longer host. If no rule
    matches, `rule` is null and the verdict is `default`. Hosts are compared after ASCII lowercasing.

    A URL that is null or lacks `://` has an empty host and path. A rule with a null path matches all paths, and one
    with a null host or verdict is ignored. Rows are evaluated independently. The four columns overwrite any of the
    same name, and empty input gives empty output.
    """
    rules = rules.dropna(subset=["host", "verdict"]).select(
        _ascii_lower(col("host")).alias("suffix"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    # Safe to collect: the size of each list is bounded by the length of the longest rule.
    label_counts, path_lengths = rules.agg(
        collect_set(size(split("suffix", r"\."))), collect_set(length("prefix"))
    ).first()

    url = coalesce("url", lit(""))
    parsed = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    # Deduplicate on the parts of the URL that rules can match, so equivalent URLs are expanded only once.
    site = substring_index("host", ".", -max(label_counts, default=1)).alias("site")
    section = left("path", lit(max(path_lengths, default=0))).alias("section")
    suffixes = array(*(substring_index("site", ".", -n) for n in label_counts or [1]))
    prefixes = transform(
        literal_array(path_lengths, "INT"), lambda n: left("section", n)
    )
    candidates = (
        parsed.select(site, section)
        .distinct()
        .withColumn("suffix", explode(array_distinct(suffixes)))
        .withColumn("prefix", explode(array_distinct(prefixes)))
    )

    rule = concat("suffix", "prefix")
    precedence = struct(
        length(rule),
        col("verdict") == BLOCK,
        length("suffix"),
        rule.alias("rule"),
        "verdict",
    )
    hashed_rules = _with_hash_columns(rules, "rule_digest").select(
        "short_hash", "rule_digest", precedence.alias("ruling")
    )
    matches = _with_hash_columns(candidates, "digest").join(hashed_rules, "short_hash")
    verified_match = when(col("digest") == col("rule_digest"), col("ruling"))
    best_matches = matches.groupBy("site", "section").agg(
        F.max(verified_match).alias("ruling")
    )
    classified = attach(
        parsed,
        [site, section],
        best_matches.select("site", "section", "ruling.rule", "ruling.verdict"),
    )
    return classified.withColumn("verdict", coalesce("verdict", lit(default)))


def _with_hash_columns(df: DataFrame, name: str) -> DataFrame:
    # The separator cannot occur in a URL's host or path.
    digest = unhex(sha2(concat_ws("?", "suffix", "prefix"), 256))
    return df.withColumn(name, digest).withColumn(
        "short_hash", substring(name, 1, _PREFIX_BYTES)
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)
