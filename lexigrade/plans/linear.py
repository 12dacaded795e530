"""Logistic regression on articles and support vector machines (SVMs) on reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.jobs import articles, review_svm, scoring
from lexigrade.jobs.recipes import NGRAMS
from lexigrade.models.linear import (
    LOGISTIC,
    SQUARED_HINGE,
    LinearModel,
    fit_model,
    load_model,
)
from lexigrade.plans import inputs
from lexigrade.runtime.storage import scratch_folder
from lexigrade.sources.tables import in_test, in_train, read_table


def article_bias_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the article job from compressed files to prediction lines and return the paired predictions."""
    tables = inputs.tables(spark, data_dir, "article_files", "stop_words")
    return articles.run(*tables, scratch_folder(spark, "article-bias"))["predictions"]


def article_cross_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on both article models and return the out-of-fold predictions."""
    output_dir = scratch_folder(spark, "article-folds")
    return articles.cross_validate(*_read_article_tables(spark, data_dir), output_dir)[
        "predictions"
    ]


def article_feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag model's test predictions using term counts alone and counts plus TF-IDF features."""
    output_dir = scratch_folder(spark, "article-features")
    return articles.compare_features(
        *_read_article_tables(spark, data_dir), output_dir
    )["predictions"]


def logistic_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the flag model; return one weight per training n-gram, with the intercept as an empty term."""
    documents = articles.article_documents(
        *_read_article_tables(spark, data_dir)
    ).filter(in_train())
    model = fit_model(documents, [articles.FLAG_MODEL], LOGISTIC, NGRAMS)
    return (
        _save_and_reload(model, scratch_folder(spark, "flag-model"))
        .weights()
        .drop("block")
    )


def logistic_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-vs-rest probability of each bias class for each test article."""
    return articles.bias_probabilities(*_read_article_tables(spark, data_dir))


def review_sentiment_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sentiment job: ten-fold cross-validation on the training reviews, then scoring of the test reviews."""
    return review_svm.run(
        *_read_review_tables(spark, data_dir), scratch_folder(spark, "review-svm")
    )["predictions"]


def cross_validate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold accuracy of a random classifier, the baseline for the sentiment models."""
    return review_svm.baseline_folds(read_table(spark, data_dir, "review_lines"))


def svm_squared_hinge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the squared-hinge sentiment model and return its weights."""
    lines, sentences = _read_review_tables(spark, data_dir)
    documents = review_svm.tagged(
        review_svm.sentiment_reviews(lines).rows.filter(in_train()), sentences
    )
    model = fit_model(
        documents, [review_svm.sentiment_task(review_svm.COST)], SQUARED_HINGE, NGRAMS
    )
    return _save_and_reload(model, scratch_folder(spark, "sentiment-model")).weights()


def svm_hinge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment for the test reviews using a linear SVM with standard hinge loss."""
    return review_svm.hinge_predictions(*_read_review_tables(spark, data_dir), cost=5.0)


def svm_rbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment for the test reviews using an SVM with an RBF kernel."""
    return review_svm.hinge_predictions(
        *_read_review_tables(spark, data_dir), cost=1.0, gamma="scale"
    )


def svm_cost_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hinge-loss model's ten-fold cross-validation accuracies for seven cost values."""
    return review_svm.cost_sweep(
        *_read_review_tables(spark, data_dir), scratch_folder(spark, "svm-costs")
    )["folds"]


def svm_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fold accuracies for the squared-hinge cost grid search, and for the best cost on the ten outer folds."""
    return review_svm.cost_search(
        *_read_review_tables(spark, data_dir), scratch_folder(spark, "svm-search")
    )["folds"]


def svm_kernel_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean accuracy per cost, gamma and kernel, and the best candidate's accuracy on a held-out fold."""
    output_dir = scratch_folder(spark, "svm-kernels")
    return review_svm.kernel_search(*_read_review_tables(spark, data_dir), output_dir)[
        "candidates"
    ]


def svm_gamma_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fold accuracies per kernel and numeric gamma, and for the best candidate on the ten outer folds."""
    trials = review_svm.gamma_search(
        *_read_review_tables(spark, data_dir), scratch_folder(spark, "svm-gammas")
    )["trials"]
    return trials.select(
        "trial", "fold_no", F.col("gamma").cast("double"), "kernel", "n", "accuracy"
    )


def article_grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fold scores for both article models' cost grid search, and for the best costs on the five outer folds."""
    return articles.cost_search(
        *_read_article_tables(spark, data_dir), scratch_folder(spark, "article-search")
    )["trials"]


def review_context_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sentiment job with POS tags from the context tagger and return every review, tagged and labelled."""
    output_dir = scratch_folder(spark, "review-context")
    return review_svm.run_with_context_tags(
        *_read_review_tables(spark, data_dir), output_dir
    )["predictions"]


def review_sequence_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sentiment job with the highest-scoring POS tag sequence for each review."""
    output_dir = scratch_folder(spark, "review-sequence")
    return review_svm.run_with_context_tags(
        *_read_review_tables(spark, data_dir), output_dir, tagger="sequence"
    )["predictions"]


def score_saved_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the flag, bias and sentiment models, then score all articles and reviews."""
    (records, stop_words), model_dir = _read_article_tables(
        spark, data_dir
    ), scratch_folder(spark, "saved-models")
    # Each fit keeps its optimiser history on the driver, so run the two sequentially.
    scoring.save_article_models(records, stop_words, f"{model_dir}/articles")
    review_predictions = _rescore_reviews(spark, data_dir, model_dir, review_svm.COST)
    return scoring.score_articles(f"{model_dir}/articles", records).unionByName(
        review_predictions
    )


def score_saved_kernel_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the RBF-kernel sentiment model, then score the test reviews."""
    predictions = _rescore_reviews(
        spark, data_dir, scratch_folder(spark, "saved-kernel"), cost=1.0, gamma="scale"
    )
    return predictions.filter(in_test()).select(
        F.col("doc_id").alias("line_id"), "gold", "margin", "predicted"
    )


def _rescore_reviews(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    cost: float,
    gamma: str | None = None,
) -> DataFrame:
    (lines, sentences), model_path = (
        _read_review_tables(spark, data_dir),
        f"{model_dir}/sentiment",
    )
    scoring.save_sentiment_model(lines, sentences, model_path, cost, gamma)
    return scoring.score_reviews(model_path, lines).filter(
        F.col("gold").isin(review_svm.POSITIVE, review_svm.NEGATIVE)
    )


def _read_article_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return inputs.tables(spark, data_dir, "articles", "stop_words")


def _read_review_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return inputs.tables(spark, data_dir, "review_lines", "tagged_sentences")


def _save_and_reload(model: LinearModel, path: str) -> LinearModel:
    model.save(path)
    return load_model(model.terms.sparkSession, path)
