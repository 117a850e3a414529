"""Reject documents whose characters and common words are unlike their language's.

References are taken from the corpus itself: how often each language uses each
kind of character, and how often each of its most common words.  A document's
own shares are compared with these by Jensen-Shannon distance.  Short documents
have too few words for that; they pass if the counting rules do.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import fresh_folder

WHITE = r"[\x20\x09-\x0D]+"
NOT_WHITE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW_WORDS = 5
# So many common words a text must lead one to expect before their absence says anything.
EXPECTED_COMMON = 10
# What stays of a text for each kind of character when all others are deleted: capitals, punctuation, symbols.
CHARACTER_KINDS = (r"[^\p{Lu}]+", r"[^.,;:!?'\"()-]+", SYMBOLS)


def words_of(text: Column) -> Column:
    """The words of a text, cut at ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")


def character_counts(text: Column, n_symbols: Column | None = None) -> Column:
    """How many characters of each kind ``text`` (without white space) has; all others are the last kind.

    ``n_symbols`` is the number of symbols, if it is known already.
    """
    known = {} if n_symbols is None else {SYMBOLS: n_symbols.cast("int")}
    kinds = [known.get(pattern, F.length(F.regexp_replace(text, pattern, ""))) for pattern in CHARACTER_KINDS]
    return F.array(*kinds, F.length(text) - reduce(Column.__add__, kinds))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once although ``use`` may name it often."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def window_hashes(words: Column) -> Column:
    """A hash of each window of five words; none if there are fewer words.

    Windows are hashed from their words' hashes.  A slice of the words would
    copy the whole text's words for each window.
    """
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    hashes = bound(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda each: F.transform(starts, lambda i: F.xxhash64(*[F.get(each, i + k) for k in range(WINDOW_WORDS)])),
    )
    return F.when(F.size(words) >= WINDOW_WORDS, hashes).otherwise(F.array().cast("array<bigint>"))


def repeated_words(windows: Column) -> Column:
    """How many words lie in a window of five words that occurs twice or more, given all windows' hashes.

    The hashes are sorted with their positions, so equal ones are neighbours;
    each position found then covers up to five words that the one before doesn't.
    """

    def alike(pairs: Column) -> Column:
        def same(x: Column, k: Column) -> Column:
            return F.coalesce(F.get(pairs, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
                F.get(pairs, k + 1)["h"] == x["h"], F.lit(False)
            )

        return F.sort_array(F.transform(F.filter(pairs, same), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        def add(so_far: Column, at: Column) -> Column:
            new = F.least(F.lit(WINDOW_WORDS), at - so_far["last"])
            return F.struct((so_far["words"] + new).alias("words"), at.alias("last"))

        none = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last"))
        return F.aggregate(starts, none, add, lambda so_far: so_far["words"])

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(bound(pairs, alike)))


def base_counts(text: Column, words: Column, windows: Column) -> dict[str, Column]:
    """The counting rules' inputs: words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_WHITE))
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(F.regexp_replace(text, SYMBOLS, "")),
        "n_dup_lines": bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        "n_repeat_words": repeated_words(windows),
    }


def language_references(docs: DataFrame, text_column: str, language_column: str, common_words: int) -> DataFrame:
    """Per language: shares of each kind of character (``kinds``) and of its most common words (``common``).

    ``common_total`` is the share of all common words together, and
    ``none_distance`` how far a text without any of them is from the language.
    Counted over every word of every text.  The table is written, so Spark
    knows its size and decides by that how to join it.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "references")
    words = docs.select(F.col(language_column).alias("language"), F.explode(words_of(F.col(text_column))).alias("word"))
    words.groupBy("language", "word").agg(F.count("*").alias("n")).write.parquet(f"{folder}/words")
    counted = spark.read.parquet(f"{folder}/words").withColumn("kinds", character_counts(F.col("word")))
    n_kinds = len(CHARACTER_KINDS) + 1
    kinds = counted.groupBy("language").agg(
        F.sum("n").alias("words"), *[F.sum(F.col("kinds")[k] * F.col("n")).alias(f"kind{k}") for k in range(n_kinds)]
    )
    lower = counted.groupBy("language", lower_word(F.col("word")).alias("word")).agg(F.sum("n").alias("n"))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "word")
    top = lower.withColumn("place", F.row_number().over(order)).where(F.col("place") <= common_words)
    common = top.groupBy("language").agg(F.array_sort(F.collect_list(F.struct("word", "n"))).alias("common"))
    characters = reduce(Column.__add__, [F.col(f"kind{k}") for k in range(n_kinds)])
    same = kinds["language"].eqNullSafe(common["language"])
    kinds.join(common, same).select(
        kinds["language"],
        F.array(*[F.col(f"kind{k}") / characters for k in range(n_kinds)]).alias("kinds"),
        F.transform("common", lambda c: c["word"]).alias("common"),
        F.transform("common", lambda c: c["n"] / F.col("words")).alias("common_shares"),
    ).withColumns(
        {
            "common_total": F.aggregate("common_shares", F.lit(0.0), lambda a, x: a + x),
            "none_distance": distance(F.transform("common_shares", lambda x: F.lit(0.0)), F.col("common_shares")),
        }
    ).coalesce(1).write.parquet(f"{folder}/references")
    return spark.read.parquet(f"{folder}/references")


def lower_word(word: Column) -> Column:
    """``word`` in lower case; most words are so already and are only looked at."""
    return F.when(word.rlike("^[a-z]+$"), word).otherwise(F.lower(word))


def occurrences(words: Column, word: Column) -> Column:
    """How often ``word`` is among ``words``, given as one text with a space on either side of each word."""
    spaced = F.concat(F.lit(" "), word, F.lit(" "))
    without = F.replace(words, spaced, F.lit(""))
    return (F.octet_length(words) - F.octet_length(without)) / F.octet_length(spaced)


def distance(shares: Column, reference: Column) -> Column:
    """The Jensen-Shannon distance (0 to 1) of two lists of shares; what they leave of 1 is a share of its own."""

    def term(p: Column, q: Column) -> Column:
        def half(x: Column) -> Column:
            return F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)

        return half(p) + half(q)

    def rest(of: Column) -> Column:
        return F.concat(of, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(of, F.lit(0.0), lambda a, x: a + x))))

    terms = F.zip_with(bound(shares, rest), bound(reference, rest), term)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)) / 2)


def assess_documents(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    common_words: int = 20,
    min_words: int = 50,
    max_kind_distance: float = 0.3,
    max_word_distance: float = 0.4,
    max_of_none_distance: float = 0.93,
) -> DataFrame:
    """``docs`` as column ``row`` with the rules' inputs and their verdict ``kept``.

    ``base_failed`` marks documents of fewer than 10 words, or with over 20% of
    their words in repeated five-word windows.  Others are kept if they have
    fewer than ``min_words`` words, or if both distances to their language,
    ``kind_distance`` and ``word_distance``, are within their limits.  Where a
    text of that length should have common words, ``word_distance`` must also
    stay below ``max_of_none_distance`` of what a text without any would have;
    text in another language or gibberish doesn't.

    Write the result before filtering on a column of it: Spark would judge
    every text again for the filter, and cut it into words anew for each window.

    A null or empty text fails.  Rows with a null language are a language of
    their own.  Repeated rows are judged alike.  An empty table gives none.
    """
    text = F.col(f"row.`{text_column}`")
    references = language_references(docs, text_column, language_column, common_words)
    cut = docs.select(F.struct("*").alias("row")).withColumn("words", words_of(text))
    cut = cut.withColumn("windows", window_hashes(F.col("words")))
    counts = base_counts(text, F.col("words"), F.col("windows"))
    counted = cut.select(
        "row", "words", *[value.cast("long").alias(name) for name, value in counts.items()]
    )
    joined = counted.join(references, F.col(f"row.`{language_column}`").eqNullSafe(references["language"]), "left")
    kind_shares = bound(
        character_counts(F.array_join("words", ""), F.col("n_symbols")), lambda n: F.transform(n, lambda x: x / F.col("word_chars"))
    )
    word_shares = bound(
        F.concat(F.lit(" "), F.lower(F.array_join("words", "  ")), F.lit(" ")),
        lambda words: F.transform("common", lambda word: occurrences(words, word) / F.col("n_words")),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    long_enough = ~F.col("base_failed") & (F.col("n_words") >= min_words)
    telling = F.col("n_words") * F.col("common_total") >= EXPECTED_COMMON
    lacks_common = telling & (F.col("word_distance") > max_of_none_distance * F.col("none_distance"))
    like_language = (
        (F.col("kind_distance") <= max_kind_distance) & (F.col("word_distance") <= max_word_distance) & ~lacks_common
    )
    return (
        joined.withColumn("base_failed", failed)
        .withColumn("kind_distance", F.when(long_enough, distance(kind_shares, F.col("kinds"))))
        .withColumn("word_distance", F.when(long_enough, distance(word_shares, F.col("common_shares"))))
        .withColumn("kept", ~F.col("base_failed") & (~long_enough | F.coalesce(like_language, F.lit(True))))
        .drop("words", "language", "kinds", "common", "common_shares", "common_total", "none_distance")
    )


def keep_good_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``assess_documents`` keeps, unchanged.

    The verdicts are written to the shared work folder with their rows.  Null
    and empty texts go.  An empty table gives none.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "verdicts")
    assess_documents(docs, **options).select("row", "kept").write.parquet(folder)
    return spark.read.parquet(folder).where("kept").select("row.*")
