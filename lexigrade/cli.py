"""Command-line interface: ``python -m lexigrade <job> ...``.

An input named ``*.parquet`` is read as a table. Any other input is treated as a plain file, a folder or a glob pattern.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lexigrade.jobs import (
    annotation,
    articles,
    compounds,
    entities,
    review_bayes,
    review_svm,
    review_topics,
    scoring,
    sentence_corpus,
    topic_labelling,
    word_labelling,
    word_similarity,
)
from lexigrade.jobs.recipes import TAGGERS
from lexigrade.runtime.session import build_session
from lexigrade.sources import locations
from lexigrade.sources.large_articles import read_large_articles
from lexigrade.sources.large_vectors import read_large_vectors
from lexigrade.sources.tables import write_with_quarantine, write_table
from lexigrade.streaming.articles import land_articles
from lexigrade.streaming.batches import read_stream
from lexigrade.streaming.guesses import track_current_guesses, track_daily_accuracy
from lexigrade.streaming.reviews import score_reviews, update_model

Arguments = argparse.Namespace

# Streaming job name -> (input schema name, function that starts the query).
STREAMING_JOBS = {
    "land-articles": ("article_files", land_articles),
    "score-reviews": ("review_lines", score_reviews),
    "update-model": ("review_lines", update_model),
    "current-guesses": ("run_guesses", track_current_guesses),
    "daily-accuracy": ("run_guesses", track_daily_accuracy),
}

# Search name -> (job function, table to print, supported grid parameters).
SVM_SEARCHES = {
    "cost-sweep": (review_svm.cost_sweep, "folds", {"costs"}),
    "cost-search": (review_svm.cost_search, "folds", {"costs"}),
    "kernel-search": (review_svm.kernel_search, "candidates", {"costs", "gammas"}),
    "gamma-search": (review_svm.gamma_search, "trials", {"costs", "gammas", "kernels"}),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its main result; all results are written under its output folder."""
    arguments = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"lexigrade {arguments.job}"
    )
    summary = arguments.run(spark, arguments)
    if summary is not None:
        summary.orderBy(*summary.columns).show(200, truncate=False)


def _run_review_bayes(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Train Naive Bayes on the first three quarters of the reviews and evaluate on the rest."""
    lines = locations.read_lines(spark, arguments.reviews)
    return review_bayes.run(lines, arguments.output, arguments.target, arguments.tfidf)[
        "report"
    ]


def _run_review_topics(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Compare a baseline, Naive Bayes, a decision tree and nearest neighbours on review topics."""
    return review_topics.run(_read_train_and_test(spark, arguments), arguments.output)[
        "accuracy"
    ]


def _fit_topics(spark: SparkSession, arguments: Arguments) -> None:
    """Fit the stem vocabulary and three topic classifiers, and save them for the label-topics command."""
    topic_labelling.fit(
        locations.read_lines(spark, arguments.train, "train"), arguments.output
    )


def _label_topics(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Predict the topic of each unlabelled line with each saved classifier."""
    texts = locations.read_lines(spark, arguments.texts).withColumnRenamed(
        "raw_line", "text"
    )
    return (
        topic_labelling.label(arguments.model, texts, arguments.output)
        .groupBy("bayes_label")
        .count()
    )


def _split_sentences(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Learn abbreviations, split text into sentences and tokenise them."""
    documents = spark.read.parquet(arguments.documents) if arguments.documents else None
    lines = locations.read_lines(spark, arguments.lines)
    return sentence_corpus.run(lines, documents, arguments.output)["abbreviations"]


def _fit_annotator(spark: SparkSession, arguments: Arguments) -> None:
    """Learn abbreviations, train a sequence tagger, and save both for the annotate command."""
    lines = locations.read_lines(spark, arguments.lines)
    annotation.fit(
        lines, spark.read.parquet(arguments.tagged_sentences), arguments.output
    )


def _annotate(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Split text into sentences and assign part-of-speech tags with a saved annotator."""
    lines = locations.read_lines(spark, arguments.lines)
    return annotation.annotate(arguments.model, lines, arguments.output)["summary"]


def _ingest_articles(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Ingest compressed article files of any size into a folder that every article command can read."""
    return (
        write_with_quarantine(
            read_large_articles(spark, arguments.files), arguments.output, "articles"
        )
        .groupBy("file_name")
        .count()
    )


def _ingest_vectors(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Ingest JSON word vector dictionaries of any size into a folder that the neural network commands can read."""
    parsed = read_large_vectors(spark, arguments.files, arguments.width)
    return (
        write_with_quarantine(parsed, arguments.output, "vectors")
        .groupBy("file_name")
        .count()
    )


def _run_review_svm(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Cross-validate a support vector machine for review sentiment, then label the test set."""
    sentences = spark.read.parquet(arguments.tagged_sentences)
    return review_svm.run(
        _read_train_and_test(spark, arguments),
        sentences,
        arguments.output,
        arguments.cost,
    )["accuracy"]


def _run_review_context_svm(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Train a review sentiment model on n-grams with part-of-speech tags from a context tagger."""
    lines = _read_train_and_test(spark, arguments)
    sentences = spark.read.parquet(arguments.tagged_sentences)
    tables = review_svm.run_with_context_tags(
        lines, sentences, arguments.output, arguments.cost, arguments.tagger
    )
    return tables["accuracy"]


def _tune_svm(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Tune the sentiment model's hyperparameters on the training set."""
    search, table_name, supported_params = SVM_SEARCHES[arguments.search]
    grid = {
        name: values
        for name in ("costs", "gammas", "kernels")
        if (values := getattr(arguments, name))
    }
    if unsupported_params := grid.keys() - supported_params:
        raise SystemExit(f"{arguments.search} takes no --{min(unsupported_params)}")
    lines = locations.read_lines(spark, arguments.train, "train")
    return search(
        lines, spark.read.parquet(arguments.tagged_sentences), arguments.output, **grid
    )[table_name]


def _classify_entities(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Train a single-layer network to predict entity types from word vectors."""
    lines = locations.read_lines(spark, arguments.entities)
    vectors = locations.read_word_vectors(spark, arguments.vectors)
    return entities.run(lines, vectors, arguments.output, arguments.two_class)[
        "confusion"
    ]


def _classify_compounds(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Train a deep network to classify noun compound relations, resuming the run if it was interrupted."""
    tables = compounds.run(
        _read_train_and_test(spark, arguments),
        locations.read_word_vectors(spark, arguments.vectors),
        arguments.output,
        run_id=arguments.run_id,
        epochs=arguments.epochs,
        batch_size=arguments.batch_size,
        confusion=arguments.confusion_matrix,
    )
    return tables["history"]


def _fit_entities(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Train the entity network, and save it with its word vectors for the label-words command."""
    lines = locations.read_lines(spark, arguments.entities)
    vectors = locations.read_word_vectors(spark, arguments.vectors)
    return word_labelling.fit_entities(
        lines, vectors, arguments.output, arguments.two_class
    )["history"]


def _fit_compounds(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Train the compound network, and save it with its word vectors for the label-words command."""
    lines = locations.read_lines(spark, arguments.train, "train")
    vectors = locations.read_word_vectors(spark, arguments.vectors)
    tables = word_labelling.fit_compounds(
        lines, vectors, arguments.output, arguments.epochs, arguments.batch_size
    )
    return tables["history"]


def _label_words(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Label entities or compounds, one per line, with a saved network."""
    lines = locations.read_lines(spark, arguments.lines)
    return word_labelling.label(arguments.model, lines, arguments.output)["summary"]


def _find_similar_words(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """List similar words from saved vectors, training the vectors first if sentences are given."""
    if arguments.sentences:
        word_similarity.train(
            locations.read_lines(spark, arguments.sentences), arguments.output
        )
    return word_similarity.write_similar_words(
        spark, arguments.output, arguments.probes
    )


def _classify_articles(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Train the article hyperpartisanship and bias classifiers, and write prediction lines for the test set."""
    decoded = locations.read_train_and_test(
        spark,
        locations.read_decoded_articles,
        arguments.train,
        arguments.test,
        "file_id",
    )
    stop_words = locations.read_stop_words(spark, arguments.stop_words)
    return articles.run_decoded(decoded, stop_words, arguments.output)["accuracy"]


def _cross_validate_articles(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Cross-validate both article models on the training set."""
    stop_words = locations.read_stop_words(spark, arguments.stop_words)
    train_articles = locations.read_articles(spark, arguments.train, "train")
    return articles.cross_validate(train_articles, stop_words, arguments.output)[
        "fold_means"
    ]


def _tune_articles(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Tune the cost parameter of both article models on the training set."""
    stop_words = locations.read_stop_words(spark, arguments.stop_words)
    train_articles = locations.read_articles(spark, arguments.train, "train")
    return articles.cost_search(
        train_articles, stop_words, arguments.output, arguments.costs
    )["trials"]


def _fit_articles(spark: SparkSession, arguments: Arguments) -> None:
    """Fit both article models and save them for the score command."""
    train_articles = locations.read_articles(spark, arguments.train, "train")
    scoring.save_article_models(
        train_articles,
        locations.read_stop_words(spark, arguments.stop_words),
        arguments.output,
    )


def _fit_sentiment(spark: SparkSession, arguments: Arguments) -> None:
    """Fit a sentiment model with a linear or Gaussian kernel and save it for the score command."""
    lines = locations.read_lines(spark, arguments.train, "train")
    sentences = spark.read.parquet(arguments.tagged_sentences)
    cost = arguments.cost or (1.0 if arguments.gamma else review_svm.COST)
    scoring.save_sentiment_model(
        lines, sentences, arguments.output, cost, arguments.gamma
    )


def _score(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Label articles or reviews with a saved model."""
    if scoring.is_article_model(spark, arguments.model):
        scored = scoring.score_articles(
            arguments.model, locations.read_articles(spark, arguments.input, "test")
        )
    else:
        scored = scoring.score_reviews(
            arguments.model, locations.read_lines(spark, arguments.input, "test")
        )
    predictions = write_table(scored.drop("corpus"), f"{arguments.output}/predictions")
    return (
        predictions.select("task", "doc_id", "predicted")
        .distinct()
        .groupBy("task", "predicted")
        .count()
    )


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Stream Parquet files from a folder and keep the output tables up to date."""
    schema_name, start_query = STREAMING_JOBS[arguments.stream]
    if (start_query is score_reviews) != bool(arguments.model):
        raise SystemExit("--model is needed for score-reviews, and for no other stream")
    model_kwargs = {"model_path": arguments.model} if arguments.model else {}
    input_stream = read_stream(
        spark, arguments.input, schema_name, arguments.files_per_batch
    )
    start_query(
        input_stream,
        output=arguments.output,
        interval=arguments.interval,
        **model_kwargs,
    ).awaitTermination()


def _read_train_and_test(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return locations.read_train_and_test(
        spark, locations.read_lines, arguments.train, arguments.test, "line_id"
    )


def _parse_gamma(text: str) -> float | str:
    return text if text in ("scale", "auto") else float(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lexigrade", description="Text classification jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")

    def add_command(
        name: str, handler: Callable, *inputs: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in (*inputs, "output"):
            command.add_argument(arg_name)
        command.set_defaults(run=handler)
        return command

    command = add_command("review-bayes", _run_review_bayes, "reviews")
    command.add_argument("--target", choices=review_bayes.TARGETS, default="sentiment")
    command.add_argument(
        "--tfidf", action="store_true", help="use TF-IDF weights instead of counts"
    )

    add_command("review-topics", _run_review_topics, "train", "test")
    add_command("fit-topics", _fit_topics, "train")
    add_command("label-topics", _label_topics, "model", "texts")

    add_command("sentences", _split_sentences, "lines").add_argument(
        "--documents", help="a table of doc_id and text to cut as well"
    )

    add_command("fit-annotator", _fit_annotator, "lines", "tagged_sentences")
    add_command("annotate", _annotate, "model", "lines")

    add_command("land-articles", _ingest_articles, "files")
    add_command("land-vectors", _ingest_vectors, "files").add_argument(
        "--width", type=int, help="the length of a valid vector"
    )

    for name, handler in (
        ("review-svm", _run_review_svm),
        ("review-context-svm", _run_review_context_svm),
    ):
        command = add_command(name, handler, "train", "test", "tagged_sentences")
        command.add_argument("--cost", type=float, default=review_svm.COST)
        if handler is _run_review_context_svm:
            command.add_argument("--tagger", choices=TAGGERS, default="context")

    command = add_command("tune-svm", _tune_svm, "train", "tagged_sentences")
    command.add_argument("--search", choices=SVM_SEARCHES, required=True)
    command.add_argument("--costs", type=float, nargs="+")
    command.add_argument(
        "--gammas", type=_parse_gamma, nargs="+", help="numbers, scale or auto"
    )
    command.add_argument("--kernels", choices=review_svm.KERNELS, nargs="+")

    command = add_command("fit-sentiment", _fit_sentiment, "train", "tagged_sentences")
    command.add_argument(
        "--gamma",
        type=_parse_gamma,
        help="use a Gaussian kernel: a number, scale or auto",
    )
    command.add_argument(
        "--cost",
        type=float,
        help=f"by default {review_svm.COST}, or 1 with a Gaussian kernel",
    )

    add_command("score", _score, "model", "input")

    for name, handler in (
        ("entities", _classify_entities),
        ("fit-entities", _fit_entities),
    ):
        command = add_command(name, handler, "entities", "vectors")
        command.add_argument(
            "--two-class",
            action="store_true",
            help="only tell locations from other entities",
        )

    command = add_command("compounds", _classify_compounds, "train", "test", "vectors")
    command.add_argument(
        "--run",
        dest="run_id",
        type=int,
        default=0,
        help="the number to store the results under",
    )
    command.add_argument(
        "--confusion-matrix",
        action="store_true",
        help="also write the development set's matrix",
    )
    for train_command in (
        command,
        add_command("fit-compounds", _fit_compounds, "train", "vectors"),
    ):
        train_command.add_argument("--epochs", type=int, default=compounds.EPOCHS)
        train_command.add_argument(
            "--batch-size", type=int, default=compounds.BATCH_SIZE
        )

    add_command("label-words", _label_words, "model", "lines")

    command = add_command("similar-words", _find_similar_words)
    command.add_argument("--sentences", help="learn the vectors from these lines first")
    command.add_argument("--probes", nargs="+", default=word_similarity.PROBE_WORDS)

    tune_command = add_command("tune-articles", _tune_articles, "train")
    tune_command.add_argument(
        "--costs", type=float, nargs="+", default=articles.SEARCHED_COSTS
    )
    for command in (
        add_command("articles", _classify_articles, "train", "test"),
        add_command("article-folds", _cross_validate_articles, "train"),
        add_command("fit-articles", _fit_articles, "train"),
        tune_command,
    ):
        command.add_argument(
            "--stop-words", help="one word per line; by default Spark's English list"
        )

    command = add_command("stream", _stream, "input")
    command.add_argument("--job", dest="stream", choices=STREAMING_JOBS, required=True)
    command.add_argument("--model", help="the model folder that review-bayes wrote")
    command.add_argument(
        "--interval",
        help="keep running, with this pause between batches, such as '1 minute'",
    )
    command.add_argument("--files-per-batch", type=int)
    return parser
