"""Small test corpora. All texts are synthetic."""

import random

from lexigrade.sources.tables import create_local_table

# Null, empty and whitespace-only texts, non-delimiting whitespace, non-ASCII scripts, and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a b c\x1cd\x85e",
    "ÉCOLE İstanbul 東京 😀",
    "nul\x00 \x7f",
]


def generate_text(seed, n_words, alphabet="etaoinshrdlu"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def documents(spark, texts, ids=None):
    rows = zip(
        range(len(texts)) if ids is None else ids, texts, range(len(texts)), strict=True
    )
    return create_local_table(
        spark, rows, "doc_id bigint, text string, row_no int"
    ).repartition(3, "row_no")


def collect_ordered_rows(df):
    return df.toArrow().sort_by("row_no").to_pylist()


def generate_overlapping_texts(seed, n_texts, tokens):
    """Generate texts with overlaps of varying length, including shared prefixes, suffixes and internal repeats."""
    rng = random.Random(seed)
    texts = [rng.choices(tokens, k=60)]
    for _ in range(n_texts):
        text = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice([*texts, text or tokens])
            start = rng.randrange(len(source))
            text += source[start : start + rng.randint(1, 40)] + rng.choices(
                tokens, k=rng.choice([0, 1, 25])
            )
        texts.append(text)
    return ["".join(text) for text in texts]
