"""Part-of-speech (POS) tagging with a lexicon built from manually tagged sentences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.operators.joins import lookup_join
from lexigrade.operators.terms import collect_in_token_order, explode_tokens

# Tagged tokens have the form the_POS-DT. Out-of-vocabulary words default to the noun tag.
TAG_SEPARATOR = "_POS-"
DEFAULT_TAG = "NN"


def fit_lexicon(sentences: DataFrame) -> DataFrame:
    """Map each lowercased ``word`` to its most frequent ``tag``, seen ``n_tag`` of ``n`` times; the lowest tag wins ties."""
    pairs = sentences.select(F.inline(F.arrays_zip("tokens", "tags"))).dropna()
    counts = pairs.groupBy(
        F.lower("tokens").alias("word"), F.col("tags").alias("tag")
    ).count()
    return counts.groupBy("word").agg(
        F.min_by("tag", F.struct(-F.col("count"), "tag")).alias("tag"),
        F.sum("count").alias("n"),
        F.max("count").alias("n_tag"),
    )


def tag_tokens(documents: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Append a POS tag to each of the lowercase ``tokens``; ``n_unknown`` counts the out-of-vocabulary tokens."""
    tag_lookup = lexicon.select("word", F.col("tag").alias("_tag"))
    tagged_token = F.concat(
        "word", F.lit(TAG_SEPARATOR), F.coalesce("_tag", F.lit(DEFAULT_TAG))
    )
    is_unknown = F.col("word").isNotNull() & F.col("_tag").isNull()
    return (
        lookup_join(explode_tokens(documents), tag_lookup, "word")
        .groupBy(*documents.drop("tokens").columns)
        .agg(
            collect_in_token_order(tagged_token).alias("tokens"),
            F.count_if(is_unknown).cast("int").alias("n_unknown"),
        )
    )
