"""Word statistics over page titles.

A title is cut at the characters of a delimiter set, each piece is trimmed of
U+0000..U+0020 and lower-cased; pieces equal to an entry of a stop-word list (compared
verbatim) are dropped. Every remaining occurrence counts, the empty word included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.functions.text import normalize_word
from pagetally.operators.edits import one_edit_pairs
from pagetally.operators.relational import count_by_key, integer_summary, summary_rows, top_n
from pagetally.operators.text import normalize_tokens, remove_stopwords, title_words, tokenize
from pagetally.sources import tables


def _inputs(spark: SparkSession, tables_dir: str, delimiter_set: str, stop_list: str | None):
    titles = tables.page_titles(spark, tables_dir)
    chars = tables.delimiter_chars(spark, tables_dir, delimiter_set)
    stops = tables.stop_words(spark, tables_dir, stop_list) if stop_list is not None else None
    return titles, chars, stops


def kept_words(spark: SparkSession, tables_dir: str, delimiter_set: str = "default",
               stop_list: str = "default", keep: list[str] | None = None,
               with_pos: bool = False) -> DataFrame:
    """The stream of kept word occurrences (plus ``keep`` columns of page_titles)."""
    titles, chars, stops = _inputs(spark, tables_dir, delimiter_set, stop_list)
    return title_words(titles, chars, stops, keep=keep, with_pos=with_pos)


def title_tokens(spark: SparkSession, tables_dir: str, delimiter_set: str = "default") -> DataFrame:
    """Raw tokens of every title: ``page_id, pos, token`` (not trimmed, case kept)."""
    titles, chars, _ = _inputs(spark, tables_dir, delimiter_set, None)
    return tokenize(titles, "title", chars, keep=["page_id"], with_pos=True)


def title_words_all(spark: SparkSession, tables_dir: str, delimiter_set: str = "default") -> DataFrame:
    """Every token normalised into a word: ``page_id, pos, word`` (stop words included)."""
    return normalize_tokens(title_tokens(spark, tables_dir, delimiter_set))


def title_words_kept(spark: SparkSession, tables_dir: str, delimiter_set: str = "default",
                     stop_list: str = "default") -> DataFrame:
    """Words that are not stop words, with their token position before removal."""
    return kept_words(spark, tables_dir, delimiter_set, stop_list, keep=["page_id"], with_pos=True)


def title_count(spark: SparkSession, tables_dir: str, delimiter_set: str = "default",
                stop_list: str = "default") -> DataFrame:
    """Occurrences of each kept word: ``word, cnt``."""
    return count_by_key(kept_words(spark, tables_dir, delimiter_set, stop_list), "word")


def top_titles(spark: SparkSession, tables_dir: str, delimiter_set: str = "default",
               stop_list: str = "default", n: int = 10) -> DataFrame:
    """The ``n`` most frequent words (larger word wins a tie), in ascending ``(cnt, word)``."""
    return top_n(title_count(spark, tables_dir, delimiter_set, stop_list), "cnt", "word", n)


def top_title_statistics(spark: SparkSession, tables_dir: str, delimiter_set: str = "default",
                         stop_list: str = "default", n: int = 10) -> DataFrame:
    """Integer Mean, Sum, Min, Max and Var of the top ``n`` counts, as ``(stat, value)`` rows."""
    best = top_n(title_count(spark, tables_dir, delimiter_set, stop_list), "cnt", "word", n,
                 ascending_output=False)
    return summary_rows(integer_summary(best, "cnt"))


def word_count_summary(spark: SparkSession, tables_dir: str, delimiter_set: str = "default",
                       stop_list: str = "default") -> DataFrame:
    """The same integer statistics over the counts of all distinct kept words."""
    return summary_rows(integer_summary(title_count(spark, tables_dir, delimiter_set, stop_list), "cnt"))


def stop_word_hits(spark: SparkSession, tables_dir: str, delimiter_set: str = "default",
                   stop_list: str = "default") -> DataFrame:
    """How many word occurrences each stop-word entry removes: ``word, removed``.

    Words are counted first (partial aggregation before the shuffle); only the distinct
    words then meet the list, in an inner join that keeps listed words.
    """
    titles, chars, stops = _inputs(spark, tables_dir, delimiter_set, stop_list)
    counts = count_by_key(title_words(titles, chars, None), "word", out="removed")
    return counts.join(stops, on="word", how="inner").select("word", "removed")


def word_page_frequency(spark: SparkSession, tables_dir: str, delimiter_set: str = "default",
                        stop_list: str = "default") -> DataFrame:
    """Per kept word: ``pages`` (distinct pages whose title yields it) and ``cnt``.

    Occurrences are first counted per (word, page) -- page ids are unique per title, so
    this is map-side work plus one shuffle -- and then rolled up per word.
    """
    words = kept_words(spark, tables_dir, delimiter_set, stop_list, keep=["page_id"])
    per_page = words.groupBy("word", "page_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_page.groupBy("word").agg(F.count(F.lit(1)).alias("pages"),
                                        F.sum("_n").cast("bigint").alias("cnt"))


def title_bigram_count(spark: SparkSession, tables_dir: str, delimiter_set: str = "default",
                       stop_list: str = "default") -> DataFrame:
    """Adjacent pairs of kept words within each title, counted over all titles.

    Each kept word is paired with the next kept word of the same title (``lead`` over
    the title's words in position order); one shuffle groups a title's words, and the
    final count is aggregated map-side before its shuffle.
    """
    words = kept_words(spark, tables_dir, delimiter_set, stop_list, keep=["page_id"], with_pos=True)
    following = F.lead("word").over(Window.partitionBy("page_id").orderBy("pos"))
    pairs = (words.select(F.col("word").alias("first"), following.alias("second"))
             .where(F.col("second").isNotNull()))
    return count_by_key(pairs, ["first", "second"])


def title_length_summary(spark: SparkSession, tables_dir: str, delimiter_set: str = "default",
                         stop_list: str = "default") -> DataFrame:
    """Integer statistics of the number of kept words per non-NULL title (0 allowed)."""
    titles, chars, stops = _inputs(spark, tables_dir, delimiter_set, stop_list)
    per_title = count_by_key(title_words(titles, chars, stops, keep=["page_id"]), "page_id", out="c")
    lengths = (titles.where(F.col("title").isNotNull()).select("page_id")
               .join(per_title, on="page_id", how="left")
               .select(F.coalesce("c", F.lit(0)).alias("c")))
    return summary_rows(integer_summary(lengths, "c"))


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles held by several pages once surrounding U+0000..U+0020 and case are ignored."""
    keyed = (tables.page_titles(spark, tables_dir)
             .where(F.col("title").isNotNull())
             .select(normalize_word("title").alias("title_key"), "page_id")
             .where(F.col("title_key") != ""))
    return (keyed.groupBy("title_key")
            .agg(F.count(F.lit(1)).alias("pages"), F.min("page_id").alias("min_page_id"))
            .where(F.col("pages") >= 2))


def near_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of titles that one inserted, deleted or replaced character turns into each other,
    once surrounding U+0000..U+0020 and case are ignored: ``title_a, title_b, pages_a, pages_b``."""
    keys = (tables.page_titles(spark, tables_dir).where(F.col("title").isNotNull())
            .select(normalize_word("title").alias("text")).where(F.col("text") != "")
            .groupBy("text").agg(F.count(F.lit(1)).alias("pages")))
    named = [keys.select(F.col("text").alias(f"title_{x}"), F.col("pages").alias(f"pages_{x}")) for x in "ab"]
    pairs = one_edit_pairs(keys.select("text")).toDF("title_a", "title_b")
    return pairs.join(named[0], "title_a").join(named[1], "title_b").select("title_a", "title_b", "pages_a", "pages_b")


# --- Reference SQL (DuckDB) for the default delimiter set and stop-word list ---------------
# Used by the tests to check the jobs. DuckDB's lower() maps İ to a bare i and never
# yields the final sigma ς, so both mappings are applied before lower-casing.

# The 'default' delimiter set, written as a character class.
DEFAULT_TOKEN_RE = r"""[^ \t,;.?!\-:@\[\](){}_*/"]+"""

WORDS_CTE = f"""
WITH tok AS (
  SELECT page_id, unnest(t) AS token, generate_subscripts(t, 1)::INTEGER AS pos
  FROM (SELECT page_id, regexp_extract_all(title, '{DEFAULT_TOKEN_RE}') AS t
        FROM page_titles WHERE title IS NOT NULL)),
trimmed AS (
  SELECT page_id, pos, token,
         regexp_replace(token, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t FROM tok),
words AS (
  SELECT page_id, pos, token,
         lower(regexp_replace(replace(t, 'İ', 'i' || chr(775)), '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g')) AS word
  FROM trimmed),
stop AS (SELECT DISTINCT word FROM stop_words WHERE list_name = 'default' AND word IS NOT NULL),
kept AS (SELECT page_id, pos, word FROM words WHERE word NOT IN (SELECT word FROM stop)),
counts AS (SELECT word, count(*)::BIGINT AS cnt FROM kept GROUP BY word)
"""



def folded_sql(text: str) -> str:
    """DuckDB SQL for ``normalize_word`` of ``text``."""
    return (f"lower(regexp_replace(replace(regexp_replace({text}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), "
            "'İ', 'i' || chr(775)), '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'))")


TITLE_TOKENS_SQL = WORDS_CTE + "SELECT page_id, pos, token FROM tok"
TITLE_WORDS_SQL = WORDS_CTE + "SELECT page_id, pos, word FROM words"
TITLE_WORDS_KEPT_SQL = WORDS_CTE + "SELECT page_id, pos, word FROM kept"
TITLE_COUNT_SQL = WORDS_CTE + "SELECT word, cnt FROM counts"
TOP_TITLES_SQL = WORDS_CTE + "SELECT word, cnt FROM counts ORDER BY cnt DESC, word DESC LIMIT 10"

SUMMARY_SQL_TEMPLATE = """,
vals AS ({values}),
agg AS (SELECT count(*) AS k, sum(c) AS s, min(c) AS mn, max(c) AS mx FROM vals),
mean AS (SELECT k, s, mn, mx, CASE WHEN k > 0 THEN s // k END AS m FROM agg),
summary AS (
  SELECT k, m, s, mn, mx, (SELECT sum((c - m)::HUGEINT * (c - m)) FROM vals) // k AS v
  FROM mean WHERE k > 0)
SELECT stat, value::BIGINT AS value FROM summary,
  (SELECT unnest(['Mean', 'Sum', 'Min', 'Max', 'Var']) AS stat, unnest([m, s, mn, mx, v]) AS value)
"""


def summary_sql(prefix: str, values: str) -> str:
    """DuckDB SQL for the five integer statistics over the ``c`` column of ``values``."""
    return prefix.rstrip() + SUMMARY_SQL_TEMPLATE.format(values=values)


TOP_TITLE_STATISTICS_SQL = summary_sql(
    WORDS_CTE, "SELECT cnt AS c FROM counts ORDER BY cnt DESC, word DESC LIMIT 10")
WORD_COUNT_SUMMARY_SQL = summary_sql(WORDS_CTE, "SELECT cnt AS c FROM counts")
TITLE_LENGTH_SUMMARY_SQL = summary_sql(
    WORDS_CTE, "SELECT (SELECT count(*) FROM kept k WHERE k.page_id = p.page_id) AS c "
               "FROM page_titles p WHERE title IS NOT NULL")
STOP_WORD_HITS_SQL = WORDS_CTE + (
    "SELECT w.word, count(*)::BIGINT AS removed FROM words w JOIN stop s ON w.word = s.word GROUP BY w.word")
WORD_PAGE_FREQUENCY_SQL = WORDS_CTE + (
    "SELECT word, count(DISTINCT page_id)::BIGINT AS pages, count(*)::BIGINT AS cnt FROM kept GROUP BY word")
TITLE_BIGRAM_COUNT_SQL = WORDS_CTE + """,
seq AS (SELECT word AS first, lead(word) OVER (PARTITION BY page_id ORDER BY pos) AS second FROM kept)
SELECT first, second, count(*)::BIGINT AS cnt FROM seq WHERE second IS NOT NULL GROUP BY first, second"""
DUPLICATE_TITLES_SQL = WORDS_CTE + f""",
keys AS (SELECT page_id, {folded_sql('title')} AS title_key FROM page_titles WHERE title IS NOT NULL)
SELECT title_key, count(*)::BIGINT AS pages, min(page_id) AS min_page_id FROM keys
WHERE title_key <> '' GROUP BY title_key HAVING count(*) >= 2"""
