"""Text normalisation and tokenisation."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F. Java's \s matches only ASCII whitespace.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
SPACE_CLASS = r"\t-\r\x1c-\x20\x85\p{Z}"

# Penn Treebank conventions: punctuation that is always a separate token, and clitics that are split from their word.
TREEBANK_MARKS = ";@#$%&?!()[]{}<>“”"
TREEBANK_ENDINGS = ("n't", "'ll", "'re", "'ve", "'s", "'m", "'d", "'")


def trim_white_space(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def pattern_tokens(text: Column, pattern: str) -> Column:
    """Extract all matches of ``pattern`` in order. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def whitespace_tokens(text: Column) -> Column:
    """Split text on whitespace without normalising the tokens."""
    # List the visible ASCII range first so most characters skip the Unicode lookup.
    return pattern_tokens(text, f"[!-~[^{SPACE_CLASS}]]+")


def word_tokens(text: Column) -> Column:
    """Extract runs of two or more letters, numbers or underscores, preserving case."""
    return pattern_tokens(text, r"[\p{L}\p{N}_]{2,}")


def normalize(text: Column) -> Column:
    """Lowercase the text and remove the 32 ASCII punctuation characters without inserting spaces."""
    return F.regexp_replace(F.lower(text), r"\p{Punct}+", "")


def normalized_tokens(text: Column) -> Column:
    return whitespace_tokens(normalize(text))


def treebank_tokens(text: Column) -> Column:
    """Treebank-style tokens: ``The ship didn't sail.`` gives ``The ship did n't sail .``

    Only the text's final period is detached, and commas and colons stay inside numbers. Straight double
    quotes become two backticks where they open and two apostrophes where they close.
    """
    # Normalise all whitespace to spaces so a tab can be used as a placeholder for an opening quote.
    text = F.regexp_replace(text, f"[{SPACE_CLASS}&&[^ ]]", " ")
    text = F.regexp_replace(text, r'(?<![^ (\[{<])"', "\t")
    punctuation_patterns = (
        r"\.\.\.",
        "--",
        f'[{re.escape(TREEBANK_MARKS)}"\t]',
        "[,:](?![0-9])",
        r"""\.(?=[ \t"')\]}>]*+\z)""",
    )
    text = F.regexp_replace(text, "|".join(punctuation_patterns), " $0 ")
    text = F.regexp_replace(
        text, rf"(?i)(?<=[^ ])(?:{'|'.join(TREEBANK_ENDINGS)})(?![^ ])", " $0"
    )
    text = F.replace(F.replace(text, F.lit("\t"), F.lit("``")), F.lit('"'), F.lit("''"))
    return pattern_tokens(text, "[^ ]+")
