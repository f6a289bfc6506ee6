"""Quality rules for documents, compiled from a threshold table into column expressions.

Every measure is a built-in expression over the document's words and lines, so
scoring is one projection over the table: nothing is shuffled and no user
function runs.  A rule names a ratio of two measures and the range it must stay
in; a document is kept if it passes every rule.  Stop words are known for languages in
Latin letters, so texts that are mostly in other letters aren't judged by theirs.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  NULL text counts as empty, and empty texts fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_SPACE = r"[\x20\x09-\x0D]+"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French, Spanish, then Italian, Portuguese, Dutch, Polish and Swedish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine im ist mit nicht sich und von zu "
    "au avec ce dans de du elle en est et il la le les par pas pour que qui sur un une "
    "con del el es las lo los no por se su y "
    "che di gli non per sono una "
    "ao com da do e em foi mais na os um uma "
    "een en het niet op te van voor zijn "
    "do i jest na nie o od po to w z za "
    "att av den det en ett för har inte med och om på som till"
).split()

# (rule, numerator, denominator, lowest, highest); None leaves a side open.
RULES = (
    ("word_length", "word_chars", "n_words", 2.0, 14.0),
    ("symbols_per_word", "n_symbols", "n_words", None, 0.1),
    ("exclamations_per_word", "n_exclamations", "n_words", None, 0.3),
    ("stop_word_share", "n_stop_words", "n_words", 0.03, None),
    ("duplicate_line_share", "n_dup_lines", "n_lines", None, 0.5),
)

# Rules that don't hold for some texts: (rule, measure, its share of ``word_chars`` from which the rule is left out).
EXEMPT = (("stop_word_share", "n_other_letters", 0.5),)

# Letters beyond Latin ones.
_OTHER_LETTER = r"[\p{L}&&[^\x00-\u024F\u1E00-\u1EFF]]"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _count_chars(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _repeated_words(hashes: Column, width: int) -> Column:
    """Words covered by windows whose hash occurs twice or more; ``hashes`` are in text order."""
    def repeated_positions(pairs: Column) -> Column:
        same = lambda p, other: F.coalesce(F.get(pairs, other)["hash"] == p["hash"], F.lit(False))
        return F.sort_array(F.transform(
            F.filter(pairs, lambda p, j: same(p, j - 1) | same(p, j + 1)), lambda p: p["at"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, j: F.least(F.lit(width), F.coalesce(F.get(starts, j + 1) - s, F.lit(width))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    pairs = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
    return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long"))
            .otherwise(_let(_let(pairs, repeated_positions), covered)))


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that rules may use, as whole numbers.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_exclamations``, ``n_stop_words``, ``n_other_letters`` (not Latin), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier line) and ``n_repeat_words``
    (words in 8-word windows that the text holds twice or more).  Existing
    columns with these names are replaced.
    """
    clean = F.coalesce(F.col(text), F.lit(""))
    words, lines, hashes = "__words", "__lines", "__hashes"
    split = df.withColumns({
        words: F.array_remove(F.split(clean, _SPACE), ""),
        lines: F.filter(F.split(clean, "\n"), lambda line: line.rlike(_NOT_SPACE)),
    })
    hashed = split.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
    span = 1
    while span < WINDOW_WORDS:  # hashes of 2, 4 and 8 words, each from two halves
        hashed = hashed.withColumn(hashes, F.zip_with(
            hashes, F.slice(hashes, span + 1, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.xxhash64(a, b)))
        span *= 2
    hashed = hashed.withColumn(hashes, F.slice(hashes, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))))
    capitalised = [w.capitalize() for w in STOP_WORDS]
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _count_chars(clean, _SYMBOLS),
        "n_exclamations": _count_chars(clean, "!"),
        "n_stop_words": F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS, *capitalised))),
        "n_other_letters": F.regexp_count(clean, F.lit(_OTHER_LETTER)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(F.col(hashes), WINDOW_WORDS),
    }
    return hashed.withColumns({k: v.cast("long") for k, v in counts.items()}).drop(words, lines, hashes)


def compile_rules(rules=RULES) -> Column:
    """Names of the rules that a measured document breaks, in table order."""
    broken = []
    for name, top, bottom, low, high in rules:
        ratio = F.col(top) / F.when(F.col(bottom) > 0, F.col(bottom))
        fails = F.lit(False)
        if low is not None:
            fails = fails | (ratio < low)
        if high is not None:
            fails = fails | (ratio > high)
        for exempt, letters, share in EXEMPT:
            if exempt == name:
                fails = fails & (F.col(letters) < share * F.col("word_chars"))
        broken.append(F.when(F.coalesce(fails, F.lit(True)), F.lit(name)))
    return F.array_compact(F.array(*broken))


def judge(df: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """Measures plus ``base_failed``, ``broken_rules`` and ``kept`` for every row."""
    measured = measure(df, text)
    base = ((F.col("n_words") < MIN_WORDS)
            | (F.lit(100) * F.col("n_repeat_words") > F.lit(MAX_REPEATED_PERCENT) * F.col("n_words")))
    return (measured.withColumns({"base_failed": base, "broken_rules": compile_rules(rules)})
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)))


def keep_good(docs: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns only, whatever their names."""
    rows = judge(docs.select(F.struct("*").alias("__row"), F.col(text).alias("__text")), "__text", rules)
    # A filter would be pushed below the measures and compute each of them many times over.
    return rows.select(F.inline(F.when(F.col("kept"), F.array("__row"))))


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                              "base_failed", "kept", "n_lines", "n_exclamations", "n_stop_words", "broken_rules")
