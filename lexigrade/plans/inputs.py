"""Read and parse the corpora in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lexigrade.sources.corpora import parse_compounds, parse_entities, parse_reviews
from lexigrade.sources.tables import read_table


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_reviews(read_table(spark, data_dir, "review_lines")).rows


def entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_entities(read_table(spark, data_dir, "entity_lines")).rows


def read_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_compounds(read_table(spark, data_dir, "compound_lines")).rows


def read_complete_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the articles, dropping rows with a null in any column, including unused columns."""
    return read_table(spark, data_dir, "articles").dropna()


def tables(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]
