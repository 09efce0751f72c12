"""Phrases whose words occur together more often than apart.

Every word opens a window of itself and the words after it, as far as the
longest phrase reaches.  Only these longest windows are counted, padded with
null at the end of a piece of text.  A rollup over the window's columns then
sums the counts of all shorter phrases, so no text is cut into n-grams of each
length.

Most windows are unique, so the ones that cannot matter are cut short first.  A
pass over hashes of neighbouring words finds the pairs that are frequent enough,
another one the runs of three made of such pairs, and so on.  They are kept as
bits of tables of fixed size.  Runs that share a bit only leave a window longer
than needed; counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.common import whole_text
from eventflow.session import stored
from eventflow.sources.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
#: A phrase is dropped when a longer one around it has this percentage of its occurrences.
NESTED_PERCENT = 80
TOP = 2000

BREAK = r"[.,;:!?\x0A-\x0D]"
BLANKS = r"[\x20\x09]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Cells of 64 bits in a table of frequent runs: 8 MB, whatever the size of the corpus.
TABLE_CELLS = 1 << 20


def word_windows(docs: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``lang, w1, w2, ...``: each word of the texts with the words that follow it in its piece."""
    text = F.translate(whole_text(), _UPPER, _LOWER)
    pieces = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.explode(F.split(text, BREAK)).alias("piece"))
    words = pieces.select("lang", F.array_remove(F.split("piece", BLANKS), "").alias("words"))
    ahead = [F.slice("words", k, F.size("words")) for k in range(2, longest + 1)]
    return words.select("lang", F.inline(F.arrays_zip("words", *ahead)).alias(*[f"w{k}" for k in range(1, longest + 1)]))


def _cell(run: Column) -> Column:
    return F.shiftright(run, 6).bitwiseAND(F.lit(TABLE_CELLS - 1)).cast("int")


def _place(run: Column) -> Column:
    return run.bitwiseAND(F.lit(63)).cast("int")


def cut_short(windows: DataFrame, tables: list[Column], longest: int = LONGEST) -> DataFrame:
    """Windows that end before the first run of words that is not in its table.

    ``tables`` holds the bits of frequent runs of two words, three words, and so on.
    """
    kept, going_on = [F.col("w1")], F.lit(True)
    for last in range(2, longest + 1):
        going_on = going_on & F.col(f"w{last}").isNotNull()
        if tables:
            length = min(last, len(tables) + 1)
            run = F.xxhash64("lang", *[f"w{k}" for k in range(last - length + 1, last + 1)])
            going_on = going_on & (F.call_function("getbit", F.get(tables[length - 2], _cell(run)), _place(run)) == 1)
        kept.append(F.when(going_on, F.col(f"w{last}")).alias(f"w{last}"))
    return windows.select("lang", *kept)


def frequent_runs(windows: DataFrame, length: int, least_count: int) -> Column:
    """The bits of all runs of ``length`` words that start a window ``least_count`` times or more."""
    run = F.xxhash64("lang", *[f"w{k}" for k in range(1, length + 1)]).alias("run")
    runs = windows.where(f"w{length} is not null").groupBy(run).count().where(F.col("count") >= least_count)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), _place(F.col("run")))
    cells = runs.groupBy(_cell(F.col("run")).alias("cell")).agg(F.bit_or(bit).alias("bits"))
    numbered = F.sort_array(F.collect_list(F.struct("cell", F.coalesce("bits", F.lit(0)).alias("bits"))))
    every = windows.sparkSession.range(TABLE_CELLS).select(F.col("id").cast("int").alias("cell"))
    return stored(every.join(cells, "cell", "left").agg(numbered["bits"].alias("bits")), "frequent-runs").scalar()


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT) -> DataFrame:
    """``lang, words, phrase, f`` of all phrases of up to ``longest`` words that occur ``least_count`` times.

    The empty phrase counts all words of a language.
    """
    windows, tables = word_windows(docs, longest), []
    for length in range(2, longest):
        tables.append(frequent_runs(cut_short(windows, tables, longest), length, least_count))
    columns = [f"w{k}" for k in range(1, longest + 1)]
    counted = cut_short(windows, tables, longest).groupBy("lang", *columns).agg(F.count(F.lit(1)).alias("n"))
    summed = counted.rollup("lang", *columns).agg(F.sum("n").alias("f"), F.grouping_id().alias("summed_over"))
    words = F.array_compact(F.array(*columns))
    # A null that pads a window is not a word: such a row repeats the sum of a shorter phrase.
    whole = F.size(words) == longest - F.bit_count("summed_over")
    return summed.where((F.col("f") >= least_count) & F.col("lang").isNotNull() & whole).select(
        "lang", words.alias("words"), F.array_join(words, " ").alias("phrase"), "f")


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def _part(start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _runs(length: int) -> Column:
    """All runs of ``length`` words within a longer phrase."""
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return F.when(F.size("words") > length, F.transform(starts, lambda start: _part(start, F.lit(length)))).otherwise(
        F.array().cast("array<string>"))


def find_phrases(docs: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``longest`` words and occurs ``a >= least_count`` times.
    Cut in two, its parts occur ``l`` and ``r`` times; the score is
    ``2000000 * a / (l + r)``, rounded down, at the cut where it is lowest (the
    first of equals).  A phrase that mostly occurs within a longer one is left
    out.  ``n`` is the number of words in the language.

    A null language is ``und``; null, empty and repeated texts count as they
    are.  Without frequent phrases the result is empty.
    """
    counts = stored(phrase_counts(docs, longest, least_count), "phrase-counts")
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("f", "a")
    size = F.size("words")

    def times(name: str, part: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("first"), _part(F.col("k") + 1, size).alias("rest"))
    score = F.call_function("div", F.lit(2_000_000) * _exact("a"), _exact("l") + _exact("r"))
    scored = cuts.join(times("l", "first"), ["lang", "first"]).join(times("r", "rest"), ["lang", "rest"]).withColumn(
        "score", score.cast("bigint"))
    lowest = scored.groupBy("lang", "phrase").agg(
        F.min_by(F.struct("a", "l", "r", "score"), F.struct("score", "k")).alias("cut")).select("lang", "phrase", "cut.*")

    # The shorter phrases of two or more words within each phrase; a part drops out when a longer one is as frequent.
    inner = F.flatten(F.array(*[_runs(length) for length in range(2, longest)], F.array().cast("array<string>")))
    around = phrases.select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    nested = F.coalesce(100 * _exact("longer") >= NESTED_PERCENT * _exact("a"), F.lit(False))
    lowest = lowest.join(around, ["lang", "phrase"], "left").where(~nested)
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.join(times("n", "none").where("none = ''"), "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of all documents under ``root``."""
    return find_phrases(read_table(spark, root, "documents", ["lang", "text"]))


#: The phrases of ``documents`` in plain SQL (DuckDB dialect), counting each length on its own.
DOCUMENT_PHRASES_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
words AS (SELECT lang, list_filter(regexp_split_to_array(piece, '[\x20\x09]+'), lambda w: w <> '') AS ws FROM pieces),
starts AS (SELECT lang, ws, unnest(range(1, len(ws) + 1)) AS i FROM words),
grams AS (
  SELECT lang, k, array_to_string(ws[i:i + k - 1], ' ') AS phrase
  FROM starts, (SELECT unnest([1, 2, 3, 4]) AS k) WHERE i + k - 1 <= len(ws)),
f AS (SELECT lang, k, phrase, count(*) AS f FROM grams GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM f WHERE k = 1 GROUP BY lang),
candidates AS (SELECT lang, k, phrase, f AS a, string_split(phrase, ' ') AS ws FROM f WHERE k > 1 AND f >= 30),
cuts AS (
  SELECT lang, phrase, a, c, array_to_string(ws[1:c], ' ') AS one, array_to_string(ws[c + 1:k], ' ') AS two
  FROM candidates, (SELECT unnest([1, 2, 3]) AS c) WHERE c < k),
scored AS (
  SELECT cuts.lang, cuts.phrase, a, c, l.f AS l, r.f AS r,
         (2000000::HUGEINT * a // (l.f + r.f))::BIGINT AS score
  FROM cuts JOIN f l ON l.lang = cuts.lang AND l.phrase = one JOIN f r ON r.lang = cuts.lang AND r.phrase = two),
lowest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, c) = 1),
alone AS (
  SELECT * FROM lowest s WHERE NOT EXISTS (
    SELECT 1 FROM candidates b WHERE b.lang = s.lang AND len(b.phrase) > len(s.phrase)
      AND contains(' ' || b.phrase || ' ', ' ' || s.phrase || ' ') AND 100 * b.a >= 80 * s.a))
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM alone JOIN totals USING (lang) QUALIFY rank <= 2000
"""
