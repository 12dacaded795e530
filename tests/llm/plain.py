"""Reference implementations of the corpus operators, written directly from their definitions."""

import base64
import hashlib
import math
import os
import re
from collections import Counter
from itertools import combinations, groupby
from pathlib import Path

import numpy as np
import tiktoken
import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def compute_repeat_masks(sequences, n):
    """Return a mask per sequence marking elements covered by an n-gram that occurs more than once in the corpus."""
    ngrams_per_seq = [
        [seq[start : start + n] for start in range(len(seq) - n + 1)]
        for seq in sequences
    ]
    counts = Counter(ngram for ngrams in ngrams_per_seq for ngram in ngrams)
    masks = [[False] * len(sequence) for sequence in sequences]
    for mask, ngrams in zip(masks, ngrams_per_seq):
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                mask[start : start + n] = [True] * n
    return masks


def spans(mask):
    runs = (
        [pos for pos, _ in run]
        for value, run in groupby(enumerate(mask), lambda pair: pair[1])
        if value
    )
    return [{"start": run[0], "stop": run[-1] + 1} for run in runs]


def unmasked(sequence, mask):
    return [element for element, is_masked in zip(sequence, mask) if not is_masked]


def text_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": sum(compute_repeat_masks([tuple(words)], 3)[0]),
    }


def normalized_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def find_benchmark_matches(texts, items, ngram_size):
    """Yield a mask of matched words and the sorted IDs of the matching benchmark items for each text."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = normalized_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    sizes = set(map(len, item_ids_by_ngram))
    for words in map(normalized_words, texts):
        mask, matched_ids = [False] * len(words), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(words[start : start + size]):
                    mask[start : start + size] = [True] * size
                    matched_ids |= ids
        yield mask, sorted(matched_ids - {None})


def simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    bit_columns = zip(
        *(
            f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}"
            for shingle in shingles
        )
    )
    return int(
        "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns)
        or "0",
        2,
    )


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def hamming_components(fingerprints, radius):
    pairs = combinations(set(fingerprints), 2)
    return components(
        fingerprints,
        (pair for pair in pairs if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius),
    )


def build_archive_rows(pages, min_bytes=0):
    """Yield (page ID, payload size, payload digest, record type, original page ID) for each (ID, HTML) pair."""
    original_ids = {}
    for page_id, html in sorted(
        pages, key=lambda page: (page[0] is not None, page[0]), reverse=True
    ):
        payload = (html or "").encode()
        metadata = (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        if payload in original_ids and len(payload) >= min_bytes:
            yield *metadata, "revisit", original_ids[payload]
        else:
            original_ids[payload] = page_id
            yield *metadata, "response", None


def match_url_rule(url, rules):
    """Return the URL's host, path and longest matching rule (None if no rule matches)."""
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: len(rule.host + rule.path), default=None),
    )


def load_tiktoken_encoding(name="byte_bpe_50k.tiktoken"):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def rank_bm25(documents, queries, k):
    """Yield (query ID, rank, document ID, score) for each query's top k BM25 hits. Inputs are (ID, text) pairs."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text)
        )

    doc_term_counts = [
        (doc_id, counts)
        for doc_id, text in documents
        if (counts := Counter(tokenize(text)))
    ]
    n_docs = len(doc_term_counts)
    n_tokens = sum(counts.total() for _, counts in doc_term_counts)
    terms_by_query = {}
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    for query_id, text in queries:
        terms_by_query.setdefault(query_id, set()).update(tokenize(text))
    for query_id, terms in terms_by_query.items():
        idf, hits = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in terms
        }, []
        for doc_id, counts in doc_term_counts:
            norm, matched = (
                50 + 50 * counts.total() * n_docs // n_tokens,
                terms & counts.keys(),
            )
            score = sum(
                idf[term] * (10**9 * counts[term] // (1000 * counts[term] + 20 * norm))
                for term in matched
            )
            hits += [(-score, doc_id is None, doc_id or 0, doc_id)] * (score > 0)
        yield from (
            (query_id, rank, hit[3], -hit[0])
            for rank, hit in enumerate(sorted(hits)[:k], 1)
        )


def find_periodic_runs(sequence, min_length=6, min_exponent=4):
    """Try every period and return all periodic runs as (start, length, period), sorted by start, then period."""
    symbols = np.unique(np.array(list(sequence), object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(symbols) // min_exponent + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        long_enough = lengths >= max(min_length, min_exponent * period)
        for start, length in zip(
            starts[long_enough].tolist(), lengths[long_enough].tolist()
        ):
            period_by_span.setdefault((start, length), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def build_run_mask(size, runs):
    masked_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [pos in masked_positions for pos in range(size)]


def group_conversations(rows):
    """Group (conversation ID, turn, role, text) rows into an ordered list of (role, text) per conversation."""
    turns_by_conv = {}
    for conv_id, turn, role, text in rows:
        turns_by_conv.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def compute_chat_digests(turns):
    target_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
        len(target_text),
        sha256(target_text),
    )
