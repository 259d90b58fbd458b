"""Quality rules for texts: counts of simple faults and divergence from the language's usual text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most frequent words of each language whose shares make up its word histogram.
COMMON_WORDS = 30
#: A text needs so many words before its histogram of characters, or of words, is judged.
MIN_WORDS_FOR_CHARS = 50
MIN_WORDS_FOR_WORDS = 100
#: Largest Jensen-Shannon distance (0 to 1) to the language's histogram that a kept text may have.
MAX_CHAR_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.35
#: Character classes that are counted and taken out in this order; what is left is "other".
CLASSES = [r"\p{Ll}+", r"[\s\p{Z}]+", r"\p{Lu}+", r"\p{L}+", r"\p{N}+", r"[.,;:!?'\"()-]+"]

_SPACE = r"[ \t-\r]"


def quality_rules(docs: DataFrame) -> DataFrame:
    """Counts, distances and the verdict ``kept`` for every document.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored. A text fails the
    base rules (``base_failed``) if it has under 50 words, or if over half of its words lie in
    three-word windows that occur more than once in it. Of the others, a text is kept if its
    character classes and its common words are spread much as in all texts of its language.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``char_distance`` and ``word_distance`` (null for
    a text without words). A null text counts as empty and a null ``lang`` as a language of its
    own. Repeated rows give repeated result rows.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    usual = language_histograms(texts)
    words = F.array_remove(F.split("text", _SPACE + "+"), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    rows = texts.withColumn("words", words).withColumn("chars", _class_counts(F.col("text")))
    rows = rows.select(
        "doc_id", "lang", "chars", "words", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"))
    rows = _with_distances(rows, usual)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    odd_chars = (F.col("n_words") >= MIN_WORDS_FOR_CHARS) & (F.col("char_distance") > MAX_CHAR_DISTANCE)
    odd_words = (F.col("n_words") >= MIN_WORDS_FOR_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base_failed.alias("base_failed"), (~(base_failed | odd_chars | odd_words)).alias("kept"),
                       "char_distance", "word_distance")


def language_histograms(texts: DataFrame) -> DataFrame:
    """Usual histograms of each ``lang`` over all ``texts``: one row a language.

    ``char_shares`` has a share for each character class, ``common`` the most frequent words
    (ties by spelling), and ``word_shares`` their shares of all words, then that of all others.
    """
    chars = texts.select("lang", _class_counts(F.col("text")).alias("n"))
    width = len(CLASSES) + 1
    sums = chars.groupBy("lang").agg(F.array(*[F.sum(F.col("n")[i]) for i in range(width)]).alias("char_shares"))
    word = F.explode(F.split(F.lower("text"), _SPACE + "+")).alias("word")
    counts = texts.select("lang", word).where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= COMMON_WORDS)
    top = top.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("top"))
    total = counts.groupBy("lang").agg(F.sum("n").alias("all_words"))
    listed = F.aggregate("top.n", F.lit(0).cast("long"), lambda a, x: a + x)
    return sums.join(total.join(top, "lang"), "lang").select(
        "lang", "char_shares", F.col("top.word").alias("common"),
        F.concat("top.n", F.array(F.col("all_words") - listed)).alias("word_shares"))


def _with_distances(rows: DataFrame, usual: DataFrame) -> DataFrame:
    """Add ``char_distance`` and ``word_distance`` to the histograms of the row's language."""
    # One row a language, each with as many words as COMMON_WORDS at most: small at any input size.
    by_lang = {r["lang"]: r for r in usual.collect()}
    if not by_lang:
        return rows.withColumns({"char_distance": F.lit(None).cast("double"), "word_distance": F.lit(None).cast("double")})
    pick = lambda name, kind: F.create_map(*[F.lit(x) for lang, r in by_lang.items() for x in (lang, F.lit(r[name]).cast(kind))])[F.col("lang")]
    listed = sorted({word for r in by_lang.values() for word in r["common"]})
    rows = rows.withColumns({"common": pick("common", "array<string>"), "char_usual": pick("char_shares", "array<double>"),
                             "word_usual": pick("word_shares", "array<double>"),
                             "hits": F.filter(F.transform("words", F.lower), lambda w: w.isin(listed))})
    counts = F.transform("common", lambda w: F.size("hits") - F.size(F.array_remove("hits", w)))
    others = lambda n: F.array((F.col("n_words") - F.aggregate(n, F.lit(0), lambda a, x: a + x)).cast("int"))
    rows = rows.withColumn("word_counts", _bind(counts, lambda n: F.concat(n, others(n))))
    return rows.withColumns({"char_distance": jensen_shannon(F.col("chars"), F.col("char_usual")),
                             "word_distance": jensen_shannon(F.col("word_counts"), F.col("word_usual"))})


def jensen_shannon(counts: Column, usual: Column) -> Column:
    """Jensen-Shannon distance, base 2, of two arrays of counts; null if either sums to zero."""
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    shares = lambda a: _bind(total(a), lambda t: F.transform(a, lambda x: F.try_divide(x.cast("double"), t)))
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).when(x == 0, 0.0)
    terms = F.zip_with(shares(counts), shares(usual), lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    return F.sqrt(F.greatest(total(terms) / 2, total(terms) * 0))


def _class_counts(text: Column) -> Column:
    """Characters of each of ``CLASSES``, then all others; each class is looked for in what the last left."""
    def step(left: Column, classes: list[str], found: list[Column]) -> Column:
        if not classes:
            return F.array(*found, F.char_length(left))
        return _bind(F.regexp_replace(left, classes[0], ""), lambda rest: step(
            rest, classes[1:], [*found, F.char_length(left) - F.char_length(rest)]))
    return step(text, CLASSES, [])


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found more than once."""
    windows = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
    # A window next to its equal in the sorted list is a repeated one.
    equal = lambda s, i, x: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
    placed = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    repeated = lambda s: F.filter(s, lambda x, i: (equal(s, i + 1, x)) | ((i > 0) & equal(s, i - 1, x)))
    starts = lambda h: F.sort_array(F.transform(_bind(placed(h), repeated), lambda x: x["i"]))
    # Each repeated window covers three words, or as many as there are before the next one starts.
    covered = lambda at: F.aggregate(F.transform(at, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - p, F.lit(3)))),
                                     F.lit(0), lambda a, x: a + x)
    count = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_bind(starts(h), covered))
    return F.coalesce(_bind(windows, count), F.lit(0)).cast("long")


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
