"""Test every query that SQL can express against DuckDB results for the same tables."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lexigrade.plans import (
    bayes,
    bayes_sql,
    embeddings,
    embeddings_sql,
    evaluation,
    evaluation_sql,
    exports,
    exports_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)
from lexigrade.sources.tables import SCHEMAS
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_table,
    get_physical_plan,
    run_sql,
    session_settings,
)

SQL_BY_QUERY = {
    ingest.read_review_corpus: ingest_sql.PARSED_REVIEWS,
    ingest.read_entity_corpus: ingest_sql.PARSED_ENTITIES,
    ingest.read_compound_tsv: ingest_sql.PARSED_COMPOUNDS,
    ingest.read_sentence_corpus: ingest_sql.SENTENCE_TEXTS,
    ingest.read_embeddings_json: ingest_sql.VALID_VECTORS,
    ingest.drop_incomplete: ingest_sql.ARTICLE_TARGETS,
    exports.write_predictions: exports_sql.PREDICTION_LINES,
    exports.write_run_predictions: exports_sql.LAST_ATTEMPTS,
    exports.merge_word_vectors: exports_sql.MERGED_DICTIONARY,
    text.normalize_text: text_sql.NORMALIZED_TEXTS,
    text.remove_stopwords: text_sql.CONTENT_WORDS,
    text.build_tag_lexicon: text_sql.MOST_FREQUENT_TAGS,
    text.pos_tag_tokens: text_sql.TAGGED_TEXTS,
    text.ngram_range: text_sql.NGRAM_COUNTS,
    text.custom_analyzer: text_sql.FOLDED_TERM_COUNTS,
    features.build_vocabulary: features_sql.ARTICLE_VOCABULARY,
    features.count_vectorize: features_sql.REVIEW_TOKEN_COUNTS,
    features.tfidf_vectorize: features_sql.ARTICLE_TFIDF,
    features.feature_union: features_sql.COUNTS_WITH_TFIDF,
    features.index_labels: features_sql.RELATION_LABEL_INDEX,
    features.one_hot_labels: features_sql.ENTITY_ONE_HOT,
    features.argmax_decode: features_sql.PREDICTED_RELATIONS,
    embeddings.embedding_lookup: embeddings_sql.ENTITY_VECTORS,
    embeddings.compound_features: embeddings_sql.COMPOUND_VECTORS,
    embeddings.embedding_coverage: embeddings_sql.UNKNOWN_WORDS_BY_TAG,
    embeddings.most_similar_words: embeddings_sql.NEAREST_WORDS,
    splits.split_ordered: splits_sql.REVIEW_SPLITS,
    splits.split_tail: splits_sql.COMPOUND_SPLITS,
    splits.kfold_assign: splits_sql.CONTIGUOUS_FOLDS,
    splits.stratified_kfold_assign: splits_sql.STRATIFIED_FOLDS,
    splits.class_shares: splits_sql.HELD_OUT_SHARES,
    bayes.review_sentiment_bayes_job: bayes_sql.HELD_OUT_SENTIMENTS,
    bayes.review_topic_bayes_job: bayes_sql.HELD_OUT_TOPIC_SCORES,
    bayes.review_sentiment_tfidf_job: bayes_sql.HELD_OUT_SENTIMENTS_BY_TFIDF,
    bayes.naive_bayes_posterior: bayes_sql.TOPIC_POSTERIORS,
    bayes.document_language_report: bayes_sql.HELD_OUT_LANGUAGE_SCORES,
    bayes.cross_validate_bayes: bayes_sql.SENTIMENT_FOLD_ACCURACY,
    bayes.grid_search_bayes: bayes_sql.SMOOTHING_ACCURACY,
    bayes.joint_classification_bayes: bayes_sql.PAIRED_ARTICLE_LABELS,
    evaluation.align_predictions: evaluation_sql.ALIGNED_PREDICTIONS,
    evaluation.accuracy: evaluation_sql.FOLD_ACCURACY,
    evaluation.classification_report: evaluation_sql.RUN_REPORTS,
    evaluation.f1_averages: evaluation_sql.RUN_AVERAGES,
    evaluation.fold_score_means: evaluation_sql.FOLD_MEANS,
    evaluation.joint_label_report: evaluation_sql.JOINT_REPORTS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRICES,
    evaluation.confusion_normalized: evaluation_sql.BIAS_DISTRIBUTIONS,
    evaluation.confusion_filtered: evaluation_sql.FREQUENT_ERRORS,
    evaluation.majority_label: evaluation_sql.MAJORITY_LABELS,
    evaluation.accuracy_by_publisher: evaluation_sql.PUBLISHER_ACCURACY,
    evaluation.compare_runs_paired: evaluation_sql.PAIRED_RUNS,
    streams.stream_review_scoring: streams_sql.TEST_TOPICS,
    streams.stream_bayes_model: streams_sql.SENTIMENT_LIKELIHOODS,
    streams.stream_current_guesses: streams_sql.LATEST_PREDICTIONS,
    streams.stream_daily_accuracy: streams_sql.DAILY_ACCURACY,
}

# Physical plan nodes that do not scale: Cartesian or nested-loop joins, and row-at-a-time Python UDFs.
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

NON_NULL_COLUMNS = {
    "corpus",
    "file_name",
    "word",
    "vector",
    "run_id",
    "row_id",
    "task",
    "attempt",
    "line_id",
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def awkward_dir(small_dir, tmp_path_factory):
    """Write copies of the smallest tables with injected nulls and skew: a third of the rows repeat one row's values."""
    output_dir = tmp_path_factory.mktemp("awkward")
    rng = random.Random(0)
    for name in SCHEMAS:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        (key_column, *value_columns), rows = table.column_names, table.to_pylist()
        for row in rng.sample(rows, len(rows) // 3):
            row.update(
                {
                    column: rows[0][column]
                    for column in value_columns
                    if column != "corpus"
                }
            )
        for column in (
            column for column in value_columns if column not in NON_NULL_COLUMNS
        ):
            for row in rng.sample(rows, len(rows) // 20):
                row[column] = None
        rows_by_key = {row[key_column]: row for row in rows}
        rows = [rows_by_key[row[key_column]] for row in rng.sample(rows, len(rows))]
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(8):
            pq.write_table(
                pa.Table.from_pylist(rows[part::8], table.schema),
                f"{output_dir}/{name}.parquet/{part}.parquet",
            )
    return str(output_dir)


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every intermediate DataFrame that is checkpointed or written."""
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plan(method):
        def wrapper(df, **kwargs):
            plans.append(get_physical_plan(df))
            return method(df, **kwargs)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", capture_plan(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(capture_plan(dataframe_cls.write.fget))
    )
    return plans


def test_attempts_are_written_in_ascending_order(spark, data_dir, monkeypatch):
    written_attempts = []
    original_store_runs = exports.store_runs

    def spy_store_runs(df, *args):
        written_attempts.extend(
            map(tuple, df.select("run_id", "attempt").distinct().collect())
        )
        return original_store_runs(df, *args)

    monkeypatch.setattr(exports, "store_runs", spy_store_runs)
    exports.write_run_predictions(spark, data_dir)
    expected = {
        (row["run_id"], row["attempt"])
        for row in pq.read_table(f"{data_dir}/run_scores.parquet").to_pylist()
    }
    assert sorted(written_attempts, key=lambda run_attempt: run_attempt[0]) == sorted(
        expected
    )


@parametrize_queries
def test_query_matches_reference_sql(spark, data_dir, stored_plans, query):
    result_df = query(spark, data_dir)
    assert not [
        node
        for node in FORBIDDEN_PLAN_NODES
        for plan in (*stored_plans, get_physical_plan(result_df))
        if node in plan
    ]
    assert_same_table(result_df.toArrow(), run_sql(SQL_BY_QUERY[query], data_dir))


@pytest.mark.slow
@parametrize_queries
def test_query_matches_reference_sql_on_skewed_tables_without_broadcasts(
    spark, awkward_dir, query
):
    with session_settings(spark, LARGE_TABLE_CONF):
        assert_same_table(
            query(spark, awkward_dir).toArrow(),
            run_sql(SQL_BY_QUERY[query], awkward_dir),
        )
