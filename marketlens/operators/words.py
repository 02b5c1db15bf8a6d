"""Words of review comments and the scores that go with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.blocks import safe_ratio

# Runs of letters and combining marks; all else separates words.
WORD = r"[\p{L}\p{M}]+"


def review_word_scores(reviews: DataFrame) -> DataFrame:
    """Per word of the comments: reviews with it, scored ones, their mean score and one-star share.

    Words are lower-cased and keep their accents. A review row counts once per word, repeated
    rows each. Mean and share are NULL for words without a scored review.
    """
    found = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(WORD), F.lit(0)))
    score = F.col("review_score")
    scored = F.count(score)
    return (reviews.where(F.col("review_comment_message").isNotNull())
            .select("review_score", F.explode(found).alias("word"))
            .groupBy("word")
            .agg(F.count(F.lit(1)).alias("reviews"), scored.alias("scored"),
                 safe_ratio(F.sum(score), scored).alias("mean_score"),
                 safe_ratio(F.count(F.when(score == 1, 1)), scored).alias("one_star_share")))
