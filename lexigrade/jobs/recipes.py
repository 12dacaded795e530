"""Text preprocessing steps shared by several jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigrade.functions.text import normalized_tokens, word_tokens
from lexigrade.models.sequence_tagger import SequenceTagger
from lexigrade.models.tagger import ContextTagger
from lexigrade.operators.stems import stem_counts, stem_lists
from lexigrade.operators.tagging import (
    DEFAULT_TAG,
    TAG_SEPARATOR,
    fit_lexicon,
    tag_tokens,
)
from lexigrade.operators.terms import (
    tokenize_documents,
    estimate_ngram_count,
    collect_in_token_order,
    remove_stop_words,
)
from lexigrade.operators.vocabulary import Pruning, Vocabulary
from lexigrade.runtime.partitioning import repartition_by_document, ensure_parallelism
from lexigrade.runtime.storage import Checkpoint, materialize
from lexigrade.sources.corpora import validate_tagged_sentences
from lexigrade.sources.tables import in_train

# The context tagger tags each token from its neighbours; the sequence tagger decodes all tags of a text jointly.
TAGGERS = {"context": ContextTagger, "sequence": SequenceTagger}

NGRAMS = (1, 3)

# Topic features: the 3,000 most frequent stems that occur in at least 0.1% and at most 1,000 of the reviews,
# with heavily smoothed inverse document frequencies.
TOPIC_PRUNING = Pruning(min_df=0.001, max_df=1000, max_terms=3000)
TOPIC_SMOOTHING = 18


def tokenize_articles(articles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Replace ``text`` with word tokens, preserving case and removing stop words."""
    return remove_stop_words(tokenize_documents(articles, word_tokens), stop_words)


def tokenize_and_stem(reviews: DataFrame) -> DataFrame:
    """Replace ``text`` with the stems of its normalised tokens."""
    return stem_lists(_normalize_reviews(reviews))


def tokenize_and_tag(reviews: DataFrame, tagged_sentences: DataFrame) -> DataFrame:
    """Replace ``text`` with normalised tokens, POS-tagged using a lexicon fitted on ``tagged_sentences``."""
    return tokenize_with_lexicon(reviews, build_tag_lexicon(tagged_sentences))


def build_tag_lexicon(tagged_sentences: DataFrame) -> DataFrame:
    return materialize(fit_lexicon(validate_tagged_sentences(tagged_sentences).rows))


def tokenize_with_lexicon(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    return tag_tokens(_normalize_reviews(reviews), lexicon)


def tokenize_with_context_tagger(
    reviews: DataFrame, tagged_sentences: DataFrame, tagger: str = "context"
) -> DataFrame:
    """Like :func:`tokenize_and_tag`, but one of the ``TAGGERS`` predicts each POS tag from spelling and context."""
    documents = _normalize_reviews(reviews)
    tags = (
        TAGGERS[tagger]
        .fit(validate_tagged_sentences(tagged_sentences).rows)
        .tag(documents, "line_id")
    )
    tagged_tokens = collect_in_token_order(
        F.concat(
            "token", F.lit(TAG_SEPARATOR), F.coalesce("predicted", F.lit(DEFAULT_TAG))
        )
    )
    tagged_documents = (
        tags.withColumnRenamed("pos", "token_no")
        .groupBy("line_id")
        .agg(tagged_tokens.alias("_tagged"))
    )
    joined = documents.join(tagged_documents, "line_id", "left")
    return joined.withColumn("tokens", F.coalesce("_tagged", "tokens")).drop("_tagged")


def build_topic_term_counts(
    reviews: DataFrame, pruning: Pruning = TOPIC_PRUNING
) -> tuple[DataFrame, Vocabulary]:
    """Return stem counts for all reviews, with genre as the ``gold`` label, and the pruned training vocabulary.

    If the corpus is so large that the ``min_df`` threshold exceeds ``max_df``, the ``max_df`` limit is dropped.
    """
    labelled = ensure_parallelism(
        reviews.select("line_id", "corpus", F.lower("genre").alias("gold"), "text"),
        "line_id",
    )
    # Store and shuffle tokens as a space-delimited string, since an array takes at least 16 bytes per token.
    normalized = Checkpoint(
        labelled.withColumn("text", F.array_join(normalized_tokens(F.col("text")), " "))
    ).rows
    count_exprs = F.count_if(in_train()), F.zeroifnull(
        F.sum(F.size(_split_on_spaces(F.col("text"))))
    )
    n_documents, n_tokens = normalized.agg(*count_exprs).first()
    counts = stem_counts(
        tokenize_documents(
            repartition_by_document(normalized, "line_id", n_rows=n_tokens),
            _split_on_spaces,
        ),
        "line_id",
    )
    pruning = pruning.satisfiable(n_documents)
    return counts, Vocabulary.fit(
        counts.filter(in_train()), n_documents, pruning, numbered=True
    )


def build_topic_vectors(reviews: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """Return one checkpointed TF-IDF vector per review, and the vocabulary from :func:`build_topic_term_counts`."""
    counts, vocabulary = build_topic_term_counts(reviews)
    vectors = vocabulary.tfidf_vectors(
        counts, ["line_id", "corpus", "gold"], TOPIC_SMOOTHING
    )
    return Checkpoint(vectors).rows, vocabulary


def _split_on_spaces(text: Column) -> Column:
    return F.array_remove(F.split(text, " "), "")


def _normalize_reviews(reviews: DataFrame) -> DataFrame:
    return tokenize_documents(
        repartition_by_document(
            reviews, "line_id", n_rows=estimate_ngram_count(reviews)
        ),
        normalized_tokens,
    )
