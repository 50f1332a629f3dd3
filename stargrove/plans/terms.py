"""Review tokenization, term extraction and term statistics by rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    when,
)

from stargrove.functions import text
from stargrove.functions.stars import STARS
from stargrove.operators.ranking import top_n_per_group
from stargrove.operators.skew import spread
from stargrove.operators.terms import (
    explode_distinct_terms,
    explode_terms_with_first_flag,
)
from stargrove.plans.inputs import extract_review_terms
from stargrove.sources.tables import (
    read_rated_reviews,
    read_whole_star_reviews,
    read_reviews_with_text,
)


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each review and tokenize it into words."""
    reviews = spread(read_reviews_with_text(spark, data_dir), "record_no")
    tokenized = reviews.select("record_no", text.words("text").alias("words"))
    return tokenized.withColumn("n_words", F.size("words"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each review and count how many were removed."""
    removed_count = (F.size("words") - F.size("unigrams")).alias("removed")
    reviews = extract_review_terms(read_reviews_with_text(spark, data_dir), data_dir)
    return reviews.select("record_no", "unigrams", removed_count)


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's terms after stop word removal: unigrams followed by bigrams."""
    return extract_review_terms(
        read_reviews_with_text(spark, data_dir), data_dir
    ).select(
        "record_no",
        "terms",
        F.size("unigrams").alias("n_unigrams"),
        F.size("bigrams").alias("n_bigrams"),
    )


def negation_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and mean ratings for negation bigrams such as "not good".

    Standard stop word removal would discard these bigrams.
    """
    reviews = extract_review_terms(
        read_rated_reviews(spark, data_dir), data_dir, keep_negations=True
    )
    negation_terms = reviews.withColumn("terms", text.negated_bigrams("unigrams"))
    return (
        explode_terms_with_first_flag(negation_terms, "stars")
        .filter(isnotnull("term"))
        .groupBy(col("term").alias("bigram"))
        .agg(
            count("*").alias("occurrences"),
            count_if("is_first").alias("n_rows"),
            avg(when(col("is_first"), col("stars"))).alias("mean_stars"),
        )
    )


def top_terms_per_star(
    spark: SparkSession, data_dir: str, least_rows: int = 20, size: int = 50
) -> DataFrame:
    """Return the top terms per rating, ranked by the share of their reviews with that rating.

    Terms with a document frequency below ``least_rows`` are excluded.
    """
    reviews = extract_review_terms(read_whole_star_reviews(spark, data_dir), data_dir)
    count_exprs = {f"rows_{star}": count_if(col("stars") == star) for star in STARS}
    counts_by_star = map_from_arrays(lit(list(STARS)), array(*count_exprs))
    term_shares = (
        explode_distinct_terms(reviews, "stars")
        .groupBy("term")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        # Derive the total after aggregating to shuffle one fewer counter per term.
        .withColumn("doc_freq", sum(map(col, count_exprs)))
        .filter(col("doc_freq") >= least_rows)
        .select("term", "doc_freq", explode(counts_by_star).alias("stars", "star_rows"))
        .filter(col("star_rows") > 0)
        .withColumn("share", col("star_rows") / col("doc_freq"))
    )
    ranked = top_n_per_group(
        term_shares, ["stars"], [desc("share"), desc("doc_freq"), "term"], size
    )
    return ranked.select("stars", "place", "term", "doc_freq", "star_rows", "share")
