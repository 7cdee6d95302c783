"""Title text operators: tokens, words and stop-word removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.functions.text import normalize_word, split_at


def tokenize(df: DataFrame, col: str, delimiters: str, keep: list[str] | None = None,
             with_pos: bool = False, out: str = "token") -> DataFrame:
    """One row per token of ``col``: the maximal runs of non-delimiter characters.

    ``keep`` columns are carried along; ``with_pos`` adds the 1-based place of the
    token in its text. NULL text gives no rows.
    """
    keep = list(keep or [])
    tokens = split_at(col, delimiters)
    if with_pos:
        return (df.select(*keep, F.posexplode(tokens).alias("pos", out))
                .withColumn("pos", (F.col("pos") + 1).cast("int")))
    return df.select(*keep, F.explode(tokens).alias(out))


def normalize_tokens(df: DataFrame, col: str = "token", out: str = "word") -> DataFrame:
    """Replace raw tokens by words: trimmed of U+0000..U+0020, then lower-cased."""
    cols = [F.col(c) for c in df.columns if c != col]
    return df.select(*cols, normalize_word(col).alias(out))


def remove_stopwords(words: DataFrame, stopwords: DataFrame, col: str = "word") -> DataFrame:
    """Drop every row whose word equals, exactly, an entry of ``stopwords.word``.

    An anti join: a listed word removes all its occurrences, and repeated list entries
    cannot multiply rows. Spark broadcasts the list when its size is known to be small
    and shuffles both sides otherwise.
    """
    kept = words.join(stopwords.select(F.col("word").alias(col)), on=col, how="left_anti")
    return kept.select(*words.columns)


def title_words(titles: DataFrame, delimiters: str, stopwords: DataFrame | None = None,
                keep: list[str] | None = None, with_pos: bool = False) -> DataFrame:
    """Tokenise, normalise and (optionally) remove stop words: the shared word stream."""
    words = normalize_tokens(tokenize(titles, "title", delimiters, keep=keep, with_pos=with_pos))
    if stopwords is not None:
        words = remove_stopwords(words, stopwords)
    return words
