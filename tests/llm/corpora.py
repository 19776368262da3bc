"""Generate small test corpora. All words, documents and noise are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from laketier.llm.words import WORD_PATTERN
from tests.support import frame

# Partially overlapping syllable sets for three synthetic languages.
SYLLABLES = {
    "aa": "ka to mi na ru se lo an".split(),
    "bb": "schl ung ver ich an ge berg se".split(),
    "cc": "eau qué oi lo ment an ré mi".split(),
}


def prose(random: Random, words: int, language: str = "aa") -> str:
    syllables = (
        random.choices(SYLLABLES[language], k=random.randint(1, 5))
        for _ in range(words)
    )
    return " ".join(map("".join, syllables))


def junk(random: Random, words: int) -> str:
    """Generate low-quality text with appended symbols, all caps or a single repeated word."""
    tokens = prose(random, words).split()
    variants = [
        [f"{word}$$$" for word in tokens],
        map(str.upper, tokens),
        tokens[:1] * words,
    ]
    return " ".join(random.choice(variants))


def apply_random_edits(random: Random, text: str, edits: int) -> str:
    """Apply ``edits`` random word substitutions, insertions or deletions to ``text``."""
    words = text.split()
    for _ in range(edits):
        i = random.randrange(len(words))
        words[i : i + 1] = random.choice(
            [[prose(random, 1)], [words[i], prose(random, 1)], []]
        )
    return " ".join(words)


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return frame(spark, "doc_id long, text string", rows)
