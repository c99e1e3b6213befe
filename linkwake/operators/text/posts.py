"""Parse posts from JSON Lines. Each valid line is one document, identified by its line_no."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwake.functions.strict_json import json_string, with_json_object
from linkwake.operators.skew import repartition_small_input

POST_SCHEMA = """
    id BIGINT,
    text VARIANT,
    user STRUCT<id BIGINT, screen_name VARIANT, name VARIANT>,
    entities STRUCT<user_mentions ARRAY<STRUCT<id BIGINT, screen_name VARIANT>>>
"""


def parse_posts(lines: DataFrame) -> DataFrame:
    """Add the parsed post fields and a `verdict` ('blank', 'not_json', 'incomplete' or 'valid') to every line.

    The fields are post_id, user_id, screen_name, user_name, text and mentions, an array of (id, screen_name).
    They are only reliable for valid lines.
    """
    mentions = F.transform(
        "post.entities.user_mentions",
        lambda mention: F.struct(
            mention["id"].alias("id"),
            json_string(mention["screen_name"]).alias("screen_name"),
        ),
    )
    fields = F.struct(
        F.col("post.id").alias("post_id"),
        F.col("post.user.id").alias("user_id"),
        json_string(F.col("post.user.screen_name")).alias("screen_name"),
        json_string(F.col("post.user.name")).alias("user_name"),
        json_string(F.col("post.text")).alias("text"),
        mentions.alias("mentions"),
    )
    has_required_fields = F.expr(
        """post_id IS NOT NULL AND user_id IS NOT NULL AND screen_name IS NOT NULL AND text IS NOT NULL
        AND forall(mentions, mention -> mention.id IS NOT NULL AND mention.screen_name IS NOT NULL)"""
    )
    validation_status = (
        F.when(F.coalesce("line", F.lit("")) == "", "blank")
        .when(~F.col("is_json_object"), "not_json")
        .when(has_required_fields, "valid")
        .otherwise("incomplete")
    )
    parsed = with_json_object(
        repartition_small_input(lines), "line", POST_SCHEMA, "post"
    )
    # Use a generator so the fields are cast only once, even though both validation and downstream code read them.
    flattened = parsed.select("*", F.inline(F.array(fields)))
    return flattened.withColumn("verdict", validation_status).drop(
        "is_json_object", "post"
    )


def parse_valid_posts(lines: DataFrame) -> DataFrame:
    """Parse the lines and return only the valid posts."""
    return parse_posts(lines).filter("verdict = 'valid'").drop("line", "verdict")
