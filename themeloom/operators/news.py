"""Field profiling and story extraction for JSON news items with an unknown schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, inline, lit, try_divide

from themeloom import schemas
from themeloom.functions import json_text
from themeloom.functions.evaluation import compute_once
from themeloom.functions.parsing import parse_date


def profile_fields(items_df: DataFrame) -> DataFrame:
    """Count how often each top-level field occurs with each JSON type."""
    total_items = items_df.count()
    return (
        items_df.select("concept_id", inline(json_text.field_types(col("item_json"))))
        .groupBy("field_name", "json_type")
        .agg(
            expr("count(*) AS n_items"),
            expr("count(DISTINCT concept_id) AS n_concepts"),
        )
        .withColumn("item_share", try_divide("n_items", lit(total_items)))
    )


def extract_stories(items_df: DataFrame) -> DataFrame:
    """Extract distinct (concept_id, story_date, title) rows from items with a valid date and a string title."""
    parsed_df = compute_once(
        items_df,
        story=from_json("item_json", schemas.NEWS_STORY_SCHEMA),
        title_type=json_text.field_type(col("item_json"), "title"),
    )
    return (
        parsed_df.filter("title_type = 'string'")
        .select(
            "concept_id",
            parse_date(col("story.date")).alias("story_date"),
            "story.title",
        )
        .dropna()
        .distinct()
    )
