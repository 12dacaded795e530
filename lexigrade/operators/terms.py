"""Tokenize documents and build term tables.

A *term table* has one row per document and term. It carries the document's other columns, such as its key
and labels, to avoid joining them back later. A document without terms is preserved as a single row with
a null ``term``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigrade.operators.joins import lookup_join

# Stop word lists up to this size are inlined in the query plan as a set; larger ones are joined.
MAX_INLINE_STOP_WORDS = 5_000

_BYTES_PER_TOKEN = 6

TextFunction = Callable[[Column], Column]


def tokenize_documents(
    documents: DataFrame,
    tokenizer: TextFunction | None,
    preprocessor: TextFunction | None = None,
    column: str = "text",
) -> DataFrame:
    """Replace ``column`` with ``tokens`` by applying ``preprocessor`` and then ``tokenizer``.

    Both functions map a column to a column, so they can be Spark expressions or pandas UDFs. No other
    processing is applied; if both are ``None``, pre-tokenized input passes through unchanged.
    """
    value = F.col(column)
    for step in (preprocessor, tokenizer):
        value = value if step is None else step(value)
    return documents.select(*_other_columns(documents, column), value.alias("tokens"))


def estimate_ngram_count(documents: DataFrame, ngrams: tuple[int, int] = (1, 1)) -> int:
    """Estimate the total number of n-grams from the byte length of ``text``. Used only to size tasks."""
    n_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return n_bytes // _BYTES_PER_TOKEN * len(_sizes(ngrams))


def remove_stop_words(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove ``tokens`` that match a ``word`` in ``stop_words`` (case-sensitive), preserving order and duplicates."""
    words = stop_words.select("word").where(F.col("word").isNotNull())
    inline_words = [
        row.word for row in words.limit(MAX_INLINE_STOP_WORDS + 1).collect()
    ]
    if len(inline_words) <= MAX_INLINE_STOP_WORDS:
        return documents.withColumn(
            "tokens", F.filter("tokens", lambda token: ~token.isin(inline_words))
        )
    flagged = lookup_join(
        explode_tokens(documents),
        words.distinct().withColumn("stop", F.lit(True)),
        "word",
    )
    non_stop_word = F.when(F.col("stop").isNull(), F.col("word"))
    return flagged.groupBy(*_other_columns(documents, "tokens")).agg(
        collect_in_token_order(non_stop_word).alias("tokens")
    )


def join_tokens(
    documents: DataFrame, name: str = "tokens", count: str = "n_tokens"
) -> DataFrame:
    """Replace the ``tokens`` array with a space-separated string and a token count."""
    text = F.array_join("tokens", " ").alias(name)
    length = F.size("tokens").alias(count)
    return documents.select(*_other_columns(documents, "tokens"), text, length)


def explode_tokens(documents: DataFrame) -> DataFrame:
    """Explode ``tokens`` into ``token_no`` and ``word``; a document without tokens keeps one row with both null."""
    words = F.posexplode_outer("tokens").alias("token_no", "word")
    return documents.select(*_other_columns(documents, "tokens"), words)


def collect_in_token_order(value: Column) -> Column:
    """Aggregate a document's rows from :func:`explode_tokens` into an array of non-null values, in token order."""
    entries = F.collect_list(
        F.when(value.isNotNull(), F.struct("token_no", value.alias("value")))
    )
    return F.sort_array(entries)["value"]


def term_occurrences(
    documents: DataFrame, ngrams: tuple[int, int] = (1, 1)
) -> DataFrame:
    """Return one row per n-gram occurrence in ``tokens``, with the space-joined ``term`` and its length ``n_words``."""
    document_columns = _other_columns(documents, "tokens")
    sizes = _sizes(ngrams)
    if sizes[-1] == 1:
        return documents.select(
            *document_columns,
            F.explode_outer("tokens").alias("term"),
            F.lit(1).alias("n_words"),
        )

    # Zipping the array with shifted copies of itself runs in linear time and stays within Spark's codegen.
    word_columns = [f"_word{shift}" for shift in range(sizes[-1])]
    shifted_tokens = [
        F.slice("tokens", shift + 1, F.size("tokens")).alias(name)
        for shift, name in enumerate(word_columns)
    ]
    windows = documents.select(
        *document_columns, F.inline_outer(F.arrays_zip(*shifted_tokens))
    )
    ngram_exprs = [
        F.when(
            F.col(word_columns[size - 1]).isNotNull(),
            F.concat_ws(" ", *word_columns[:size]),
        )
        for size in sizes
    ]
    occurrences = windows.select(
        *document_columns, F.posexplode(F.array(*ngram_exprs)).alias("_extra", "term")
    )
    return _with_n_words(occurrences, sizes).select(
        *document_columns, "term", "n_words"
    )


def term_counts(documents: DataFrame, ngrams: tuple[int, int] = (1, 1)) -> DataFrame:
    """Build the term table of the documents' n-grams, with the term frequency in ``n``.

    N-grams are sorted and run-length encoded within each document, so counting needs no shuffle and cannot spill.
    """
    document_columns = _other_columns(documents, "tokens")
    sizes = _sizes(ngrams)
    tokens = F.col("tokens")
    terms = F.col("_grams")
    ends = F.col("_ends")

    def build_sorted_ngrams(size: int) -> Column:
        def build_ngram(last_token: Column, start: Column) -> Column:
            return F.concat_ws(
                " ", *(tokens[start + shift] for shift in range(size - 1)), last_token
            )

        return F.sort_array(
            tokens
            if size == 1
            else F.transform(F.slice(tokens, size, F.size(tokens)), build_ngram)
        )

    def encode_run(end: Column, run_index: Column) -> Column:
        return F.struct(
            terms[end].alias("term"),
            (end - F.coalesce(F.get(ends, run_index - 1), F.lit(-1))).alias("n"),
        )

    run_ends = F.transform(
        terms,
        lambda term, index: F.when(~term.eqNullSafe(F.get(terms, index + 1)), index),
    )
    runs = (
        documents.select(
            *document_columns,
            F.posexplode(F.array(*map(build_sorted_ngrams, sizes))).alias(
                "_extra", "_grams"
            ),
        )
        .withColumn("_ends", F.array_compact(run_ends))
        .withColumn("_runs", F.transform(ends, encode_run))
        .select(*document_columns, "_extra", F.inline_outer("_runs"))
    )
    return _with_n_words(runs, sizes).select(
        *document_columns, "term", "n_words", F.col("n").cast("long")
    )


def _sizes(ngrams: tuple[int, int]) -> range:
    min_n, max_n = ngrams
    if not 1 <= min_n <= max_n:
        raise ValueError(f"not a range of n-gram lengths: {ngrams}")
    return range(min_n, max_n + 1)


def _with_n_words(df: DataFrame, sizes: range) -> DataFrame:
    """Add ``n_words``. Null terms are kept only at the shortest length, as placeholders for documents without terms."""
    filtered = df.where(F.col("term").isNotNull() | (F.col("_extra") == 0))
    return filtered.withColumn("n_words", F.col("_extra") + sizes[0])


def _other_columns(documents: DataFrame, column: str) -> list[str]:
    return [name for name in documents.columns if name != column]
