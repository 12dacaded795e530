"""Brute-force reference implementations of the library's computations, in plain Python."""

import math
import re
import string
from collections import Counter
from functools import cache

import numpy as np

from tests.support import read_parquet_rows


def reviews(data_dir):
    parsed = (
        (row, (row["raw_line"] or "").split())
        for row in read_parquet_rows(data_dir, "review_lines")
    )
    rows = [
        {**row, "genre": fields[0], "sentiment": fields[1], "tokens": fields[3:]}
        for row, fields in parsed
        if len(fields) > 1
    ]
    return sorted(rows, key=lambda row: row["line_id"])


def normalize_tokens(tokens):
    stripped = (
        "".join(char for char in token.lower() if char not in string.punctuation)
        for token in tokens
    )
    return [token for token in stripped if token]


def ngram_counts(tokens):
    return Counter(
        " ".join(tokens[start : start + size])
        for size in (1, 2, 3)
        for start in range(len(tokens) - size + 1)
    )


def load_articles(data_dir):
    """Load the articles that have no null fields and add their n-gram ``counts``."""
    stop_words = {row["word"] for row in read_parquet_rows(data_dir, "stop_words")}
    articles = [
        row
        for row in read_parquet_rows(data_dir, "articles")
        if None not in row.values()
    ]
    for row in articles:
        row["counts"] = ngram_counts(
            [
                word
                for word in re.findall(r"\w\w+", row["text"])
                if word not in stop_words
            ]
        )
    return articles


def load_tagged_sentences(data_dir):
    """Return the ID and (position, token, tag) triples of each valid sentence, ordered by ID."""
    sentences = sorted(
        read_parquet_rows(data_dir, "tagged_sentences"),
        key=lambda row: row["sentence_id"],
    )
    valid_rows = [
        row
        for row in sentences
        if None not in row.values() and len(row["tokens"]) == len(row["tags"])
    ]
    return [
        (
            row["sentence_id"],
            [
                (pos, *pair)
                for pos, pair in enumerate(zip(row["tokens"], row["tags"]))
                if None not in pair
            ],
        )
        for row in valid_rows
    ]


def build_lexicon(sentences):
    tags_by_word = {}
    for _, tagged_tokens in sentences:
        for _, token, tag in tagged_tokens:
            tags_by_word.setdefault(token.lower(), []).append(tag)
    return {word: most_common_label(tags) for word, tags in tags_by_word.items()}


def most_common_label(labels):
    counts = Counter(labels)
    return min(counts, key=lambda label: (-counts[label], label))


def assign_contiguous_folds(items, n_folds):
    return [
        fold
        for fold, indices in enumerate(np.array_split(np.arange(len(items)), n_folds))
        for _ in indices
    ]


def tfidf(counts, doc_freq, n_documents, smooth=1):
    raw_weights = {
        term: n * (math.log((n_documents + smooth) / (doc_freq[term] + smooth)) + 1)
        for term, n in counts.items()
        if term in doc_freq
    }
    norm = math.hypot(*raw_weights.values())
    return {term: weight / norm for term, weight in raw_weights.items()}


@cache
def topic_features(data_dir):
    """Return the reviews with ``gold``, ``stems`` and TF-IDF ``weights``, along with the vocabulary.

    The vocabulary maps each stem to its (document frequency, collection frequency).
    """
    rows = reviews(data_dir)
    for row in rows:
        row.update(
            gold=row["genre"].lower(),
            stems=[porter(token) for token in normalize_tokens(row["tokens"])],
        )
    train_rows = [row for row in rows if row["corpus"] == "train"]
    doc_freq = Counter(stem for row in train_rows for stem in set(row["stems"]))
    coll_freq = Counter(stem for row in train_rows for stem in row["stems"])
    candidates = [
        stem for stem in doc_freq if len(train_rows) / 1000 <= doc_freq[stem] <= 1000
    ]
    vocab = {
        stem: doc_freq[stem]
        for stem in sorted(candidates, key=lambda stem: (-coll_freq[stem], stem))[:3000]
    }
    for row in rows:
        row["weights"] = tfidf(Counter(row["stems"]), vocab, len(train_rows), smooth=18)
    return rows, {stem: (doc_freq[stem], coll_freq[stem]) for stem in sorted(vocab)}


def to_dense_matrix(vectors, terms):
    term_index = {term: i for i, term in enumerate(terms)}
    matrix = np.zeros((len(vectors), len(term_index)))
    for row, vector in zip(matrix, vectors):
        row[[term_index[term] for term in vector]] = list(vector.values())
    return matrix


def find_nearest_neighbours(queries, training, k):
    """Return the indices of each query's k nearest training rows, breaking ties by lowest index."""
    squared_distances = (
        (queries**2).sum(1)[:, None] + (training**2).sum(1) - 2 * queries @ training.T
    )
    return np.argsort(np.round(squared_distances, 9), axis=1, kind="stable")[:, :k]


def treebank_tokenize(text):
    """Tokenize left to right, buffering each word so that a contraction or possessive suffix can be split off."""
    tokens, buffer, pos = [], "", 0

    def flush_buffer():
        nonlocal buffer
        for suffix in ("n't", "'ll", "'re", "'ve", "'s", "'m", "'d", "'"):
            if len(buffer) > len(suffix) and buffer[-len(suffix) :].lower() == suffix:
                tokens.extend([buffer[: -len(suffix)], buffer[-len(suffix) :]])
                break
        else:
            tokens.extend([buffer] if buffer else [])
        buffer = ""

    while pos < len(text):
        char, rest, punct_token = text[pos], text[pos + 1 :], None
        if text.startswith(("...", "--"), pos):
            punct_token = "..." if char == "." else "--"
        elif char in ";@#$%&?!()[]{}<>“”" or (
            char in ",:" and not (rest and rest[0] in string.digits)
        ):
            punct_token = char
        elif char == "." and all(c.isspace() or c in "\"')]}>" for c in rest):
            punct_token = char
        elif char == '"':
            punct_token = (
                "``"
                if pos == 0 or text[pos - 1].isspace() or text[pos - 1] in "([{<"
                else "''"
            )
        if punct_token or char.isspace():
            flush_buffer()
            tokens.extend([punct_token] if punct_token else [])
        else:
            buffer += char
        pos += len(punct_token) if punct_token and char != '"' else 1
    flush_buffer()
    return tokens


def _consonant_vowel_pattern(stem):
    pattern = ""
    for letter in stem:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _porter_measure(stem):
    return _consonant_vowel_pattern(stem).count("vc")


def _ends_with_cvc(stem):
    return _consonant_vowel_pattern(stem).endswith("cvc") and stem[-1] not in "wxy"


def _apply_longest_suffix_rule(word, rules, condition):
    replacements = dict(rule.partition(">")[::2] for rule in rules.split())
    suffix = max(
        (suffix for suffix in replacements if word.endswith(suffix)),
        key=len,
        default=None,
    )
    if suffix is None or not condition(word.removesuffix(suffix), suffix):
        return word
    return word.removesuffix(suffix) + replacements[suffix]


@cache
def porter(word):
    """Stem a word by applying the rules of Porter (1980) in order."""
    if len(word) <= 2:
        return word
    word = _apply_longest_suffix_rule(
        word, "sses>ss ies>i ss>ss s", lambda stem, suffix: True
    )
    before_step_1b = word
    word = _apply_longest_suffix_rule(
        word,
        "eed>ee ed ing",
        lambda stem, suffix: (
            _porter_measure(stem) > 0
            if suffix == "eed"
            else "v" in _consonant_vowel_pattern(stem)
        ),
    )
    if word != before_step_1b and not before_step_1b.endswith("eed"):
        if word.endswith(("at", "bl", "iz")):
            word += "e"
        elif word[-2:] == word[-1] * 2 and _consonant_vowel_pattern(word).endswith("c"):
            word = word if word[-1] in "lsz" else word[:-1]
        elif _porter_measure(word) == 1 and _ends_with_cvc(word):
            word += "e"
    word = _apply_longest_suffix_rule(
        word, "y>i", lambda stem, suffix: "v" in _consonant_vowel_pattern(stem)
    )
    word = _apply_longest_suffix_rule(
        word,
        "ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent eli>e ousli>ous ization>ize"
        " ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble",
        lambda stem, suffix: _porter_measure(stem) > 0,
    )
    word = _apply_longest_suffix_rule(
        word,
        "icate>ic ative alize>al iciti>ic ical>ic ful ness",
        lambda stem, suffix: _porter_measure(stem) > 0,
    )
    word = _apply_longest_suffix_rule(
        word,
        "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize",
        lambda stem, suffix: _porter_measure(stem) > 1
        and (suffix != "ion" or stem[-1] in "st"),
    )
    word = _apply_longest_suffix_rule(
        word,
        "e",
        lambda stem, suffix: _porter_measure(stem) > 1
        or (_porter_measure(stem) == 1 and not _ends_with_cvc(stem)),
    )
    return word[:-1] if word.endswith("ll") and _porter_measure(word) > 1 else word
