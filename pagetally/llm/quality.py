"""Judges texts by how far their characters and words stray from those of a language.

A reference per language holds the shares of character classes and of common words in all
texts of that language. A text is compared with every reference by the Jensen-Shannon
distance, 0 for equal shares and 1 for nothing in common, and belongs to the nearest. Few
words say little about shares, so short texts aren't judged this way. Simple rules about
length and repetition come first.

Everything is done by DataFrame functions. The judging pass shuffles nothing; the one that
counts words sends each task's counts of different words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.llm.common import WHITE_CHARS, words_of

SYMBOLS = "#*$%&|<>"
#: Unicode classes that characters are counted by, in this order; the rest is the last class.
CLASSES = ["\\p{Ll}", "[\\x20\\x09-\\x0D]", "\\p{Lu}", "\\p{N}", "\\p{P}"]


def with_classes(docs: DataFrame) -> DataFrame:
    """Adds ``classes``, how many characters of ``text`` each class has.

    One class after the other is taken out, so most patterns run over a short rest.
    """
    step = docs.withColumn("_left", F.coalesce("text", F.lit(""))).withColumn("classes", F.array().cast("array<bigint>"))
    for kind in CLASSES:
        step = (step.withColumn("_rest", F.regexp_replace("_left", f"{kind}++", ""))
                .withColumn("classes", F.array_append("classes", (F.length("_left") - F.length("_rest")).cast("bigint")))
                .withColumn("_left", F.col("_rest")))
    return step.withColumn("classes", F.array_append("classes", F.length("_left").cast("bigint"))).drop("_left", "_rest")


def learn_references(docs: DataFrame, common: float = 0.002) -> DataFrame:
    """A row per language of ``docs(text, lang)``: the shares of its character classes, and of
    each lower-cased word that makes up at least ``common`` of its words.

    At most ``1 / common`` words of a language can be so common, which bounds the result.
    Rows without language, and languages without a word, take no part.
    """
    texts = docs.where("lang IS NOT NULL").select("lang", "text")
    sums = [F.sum(F.get("classes", i)).alias(f"c{i}") for i in range(len(CLASSES) + 1)]
    classes = with_classes(texts).groupBy("lang").agg(*sums)
    chars = sum(F.col(s) for s in classes.columns[1:])
    classes = classes.where(chars > 0).select("lang", F.array(*[F.col(s) / chars for s in classes.columns[1:]]).alias("classes"))
    counts = texts.select("lang", F.explode(words_of(F.lower("text"))).alias("word")).groupBy("lang", "word").count()
    # Both uses of the counts are the same plan, so Spark counts once. The totals have a row per
    # language; broadcasting them leaves the words of a common language spread over all tasks.
    totals = F.broadcast(counts.groupBy("lang").agg(F.sum("count").alias("total")))
    often = (counts.join(totals, "lang").where(F.col("count") >= common * F.col("total"))
             .groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("word", F.col("count") / F.col("total")))).alias("words")))
    return classes.join(often, "lang", "left").select(
        "lang", "classes", F.coalesce("words", F.create_map().cast("map<string,double>")).alias("words"))


def _term(p: Column, q: Column) -> Column:
    """What one value with shares ``p`` and ``q`` adds to the divergence, in bits."""
    def half(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (p + q)) / 2).otherwise(0.0)

    return half(p) + half(q)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _distance(divergence: Column) -> Column:
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _class_distance(reference: Column) -> Column:
    shares = F.zip_with("classes", reference["classes"], lambda n, q: _term(n / F.col("_chars"), q))
    return _distance(_sum(shares))


def _word_distance(reference: Column) -> Column:
    """Over the reference's words and one value for all others. A word that the text lacks adds
    half its share; that is summed up first and then put right for the words it has."""
    listed = _sum(F.map_values(reference["words"]))
    start = F.struct(F.lit(0.0).alias("own"), (listed / 2).alias("sum"))

    def add(so_far: Column, run: Column) -> Column:
        p, q = run["times"] / F.col("n_words"), F.try_element_at(reference["words"], run["word"])
        return F.when(q.isNull(), so_far).otherwise(F.struct(
            (so_far["own"] + p).alias("own"), (so_far["sum"] + _term(p, q) - q / 2).alias("sum")))

    return _distance(F.aggregate("_runs", start, add, lambda end: end["sum"] + _term(
        F.greatest(1 - end["own"], F.lit(0.0)), F.greatest(1 - listed, F.lit(0.0)))))


def _with_repeats(docs: DataFrame, window: int) -> DataFrame:
    """Adds ``n_repeat_words``: how many words lie in a run of ``window`` words that the same
    text has at least twice. Runs are compared by a 64-bit hash.

    Only texts with such a run have their runs sorted; equal ones then stand together.
    """
    run = F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - window + 1, F.lit(0))), lambda word, i: F.xxhash64(
        word, *[F.get("_words", i + k) for k in range(1, window)]))
    found = docs.withColumn("_hashes", run)
    placed = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    found = found.withColumn("_sorted", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), placed))
    twice = F.filter("_sorted", lambda x, i: F.coalesce(x["h"] == F.get("_sorted", i - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get("_sorted", i + 1)["h"], F.lit(False)))
    found = found.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    # A run covers the words up to the next one's start; the last covers its whole length.
    covered = F.transform("_starts", lambda at, i: F.least(F.lit(window), F.get("_starts", i + 1) - at).cast("long"))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    return found.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("_hashes", "_sorted", "_starts")


def _with_common_words(docs: DataFrame, common: list[str]) -> DataFrame:
    """Adds ``_runs``, how often the text has each of the ``common`` words."""
    found = docs.withColumn("_known", F.sort_array(F.filter(F.transform("_words", F.lower), lambda w: w.isin(common))))
    found = found.withColumn("_begins", F.filter(
        F.transform("_known", lambda w, i: F.when(F.coalesce(w != F.get("_known", i - 1), F.lit(True)), i)), F.isnotnull))
    times = F.transform("_begins", lambda at, i: F.struct(
        F.get("_known", at).alias("word"), (F.coalesce(F.get("_begins", i + 1), F.size("_known")) - at).alias("times")))
    return found.withColumn("_runs", times).drop("_known", "_begins")


def judge(docs: DataFrame, references: DataFrame, least_words: int = 10, most_repeated_percent: int = 20,
          judged_words: int = 50, most_class_distance: float = 0.25, most_word_distance: float = 0.45) -> DataFrame:
    """A row per row of ``docs(doc_id, text)`` with its measures and whether it is ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated_percent``
    of them in runs of five words that the text repeats (``n_repeat_words``). Other texts with at least
    ``judged_words`` words must also come as close as ``most_class_distance`` and
    ``most_word_distance`` to one of the ``references`` (see ``learn_references``).
    ``class_distance``, ``word_distance`` and ``nearest_lang`` tell about the reference whose
    distances have the smallest sum; they are null for texts that aren't judged.

    Further columns: ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line. Null text
    counts as empty and fails. Ids may be null or repeat: every row is judged for itself.
    Without references only the simple rules decide.
    """
    known = [row.asDict() for row in references.collect()]  # a few hundred words a language
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    found = (docs.select("doc_id", "text")
             .withColumn("_words", words_of(F.col("text")))
             .withColumn("_lines", lines)
             .withColumn("n_words", F.size("_words").cast("long"))
             .withColumn("word_chars", F.length(F.translate(text, WHITE_CHARS, "")).cast("long"))
             .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
             .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")))
    found = _with_repeats(found, 5).withColumn("base_failed", (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    nearest = F.lit(None).cast("struct<sum:double,class_distance:double,word_distance:double,lang:string>")
    if known:
        found = with_classes(_with_common_words(found, sorted({w for row in known for w in row["words"]})))
        found = found.withColumn("_chars", F.length(text))
        table = F.array(*[F.struct(
            F.lit(row["lang"]).alias("lang"), F.array(*map(F.lit, row["classes"])).alias("classes"),
            F.map_from_arrays(F.array(*map(F.lit, row["words"])).cast("array<string>"),
                              F.array(*map(F.lit, row["words"].values())).cast("array<double>")).alias("words")) for row in known])
        far = F.transform(table, lambda r: F.struct(
            _class_distance(r).alias("class_distance"), _word_distance(r).alias("word_distance"), r["lang"].alias("lang")))
        closest = F.array_min(F.transform(far, lambda x: F.struct(
            (x["class_distance"] + x["word_distance"]).alias("sum"), x["class_distance"].alias("class_distance"),
            x["word_distance"].alias("word_distance"), x["lang"].alias("lang"))))
        nearest = F.when(~F.col("base_failed") & (F.col("n_words") >= judged_words), closest)
    found = found.select("doc_id", *measures, nearest.alias("_nearest"))
    strays = (F.col("_nearest.class_distance") > most_class_distance) | (F.col("_nearest.word_distance") > most_word_distance)
    return found.select("doc_id", *measures, (~F.col("base_failed") & ~F.coalesce(strays, F.lit(False))).alias("kept"),
                        "_nearest.class_distance", "_nearest.word_distance", F.col("_nearest.lang").alias("nearest_lang"))
