"""Corpus normalisation, tokenisation, stemming and part-of-speech (POS) tagging."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.functions.text import (
    normalized_tokens,
    pattern_tokens,
    treebank_tokens,
    word_tokens,
)
from lexigrade.jobs import annotation, sentence_corpus
from lexigrade.jobs.recipes import (
    NGRAMS,
    tokenize_articles,
    tokenize_and_stem,
    tokenize_and_tag,
)
from lexigrade.models.sequence_tagger import SequenceTagger
from lexigrade.models.tagger import ContextTagger
from lexigrade.operators.splits import ordered_split
from lexigrade.operators.tagging import fit_lexicon
from lexigrade.operators.terms import (
    tokenize_documents,
    join_tokens,
    term_counts,
    remove_stop_words,
)
from lexigrade.plans import inputs
from lexigrade.runtime.partitioning import ensure_parallelism
from lexigrade.runtime.storage import scratch_folder
from lexigrade.sources.corpora import validate_tagged_sentences, parse_sentences
from lexigrade.sources.tables import (
    ParseResult,
    write_with_quarantine,
    read_table,
    write_table,
)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase reviews and strip ASCII punctuation. Fields are split first so a punctuation-only ID cannot shift them."""
    reviews = ensure_parallelism(inputs.reviews(spark, data_dir), "line_id")
    labels = (F.lower(label).alias(label) for label in ("genre", "sentiment"))
    return join_tokens(
        tokenize_documents(
            reviews.select("line_id", *labels, "text"), normalized_tokens
        )
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's original word count and its tokens after stop word removal."""
    articles, stop_words = inputs.tables(spark, data_dir, "articles", "stop_words")
    tokenized = tokenize_documents(
        ensure_parallelism(articles.select("row_id", "text"), "row_id"), word_tokens
    )
    return join_tokens(
        remove_stop_words(tokenized.withColumn("n_words", F.size("tokens")), stop_words)
    )


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sentence line into Treebank-style tokens and quarantine malformed lines."""
    sentences, rejected = parse_sentences(read_table(spark, data_dir, "sentence_lines"))
    write_table(rejected, scratch_folder(spark, "sentence-quarantine"))
    return join_tokens(
        tokenize_documents(ensure_parallelism(sentences, "line_id"), treebank_tokens)
    )


def sentence_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sentence lines and documents into tokenised sentences, using each source's own abbreviations."""
    tables = inputs.tables(spark, data_dir, "sentence_lines", "documents")
    return sentence_corpus.run(*tables, scratch_folder(spark, "sentence-corpus"))[
        "sentences"
    ]


def stem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Porter stems of each normalised review."""
    return join_tokens(
        tokenize_and_stem(inputs.reviews(spark, data_dir).select("line_id", "text")),
        "stems",
        "n_stems",
    )


def build_tag_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lexicon of the most frequent POS tag for each word in the hand-tagged sentences."""
    sentences, rejected = validate_tagged_sentences(
        read_table(spark, data_dir, "tagged_sentences")
    )
    return write_with_quarantine(
        ParseResult(fit_lexicon(sentences), rejected),
        scratch_folder(spark, "lexicon"),
        "lexicon",
    )


def pos_tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's normalised tokens with their POS tags from the lexicon."""
    reviews = inputs.reviews(spark, data_dir).select("line_id", "text")
    tagged = tokenize_and_tag(reviews, read_table(spark, data_dir, "tagged_sentences"))
    return join_tokens(tagged, "tagged").select(
        "line_id", "tagged", "n_tokens", "n_unknown"
    )


def train_context_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the context tagger on 75% of the hand-tagged sentences and tag the rest."""
    sentences, _ = validate_tagged_sentences(
        read_table(spark, data_dir, "tagged_sentences")
    )
    split_df = ensure_parallelism(
        ordered_split(sentences, "sentence_id"), "sentence_id"
    )
    is_train = F.col("side") == "train"
    return (
        ContextTagger.fit(split_df.filter(is_train))
        .tag(split_df.filter(~is_train), "sentence_id")
        .dropna(subset="gold")
    )


def tag_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn tag transitions from 75% of the sentences and decode the full tag sequence of each remaining sentence."""
    sentences, _ = validate_tagged_sentences(
        read_table(spark, data_dir, "tagged_sentences")
    )
    split_df = ordered_split(sentences, "sentence_id")
    is_train = F.col("side") == "train"
    tagger = SequenceTagger.fit(
        ensure_parallelism(split_df.filter(is_train), "sentence_id")
    )
    write_table(tagger.transitions(), scratch_folder(spark, "tag-transitions"))
    return tagger.tag(split_df.filter(~is_train), "sentence_id")


def text_annotation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a sentence splitter and a tagger, then split, tokenise and tag every sentence line."""
    lines, tagged_sentences = inputs.tables(
        spark, data_dir, "sentence_lines", "tagged_sentences"
    )
    model_dir = scratch_folder(spark, "annotator")
    annotation.fit(lines, tagged_sentences, model_dir)
    return annotation.annotate(model_dir, lines, scratch_folder(spark, "annotations"))[
        "sentences"
    ]


def ngram_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each 1- to 3-gram per complete article after stop word removal."""
    articles = ensure_parallelism(
        inputs.read_complete_articles(spark, data_dir).select("row_id", "text"),
        "row_id",
    )
    documents = tokenize_articles(articles, read_table(spark, data_dir, "stop_words"))
    return term_counts(documents, NGRAMS).dropna(subset="term")


def custom_analyzer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms with a custom preprocessor and tokeniser: ASCII lowercasing, digits as 0, no token length limit."""

    def normalize_case_and_digits(text: Column) -> Column:
        return F.translate(
            text, ascii_uppercase + digits, ascii_lowercase + "0" * len(digits)
        )

    def tokenize_alphanumeric(text: Column) -> Column:
        return pattern_tokens(text, r"[\p{L}\p{N}]+")

    documents = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
    counts = term_counts(
        tokenize_documents(
            documents, tokenize_alphanumeric, preprocessor=normalize_case_and_digits
        )
    )
    return counts.dropna(subset="term").drop("n_words")
