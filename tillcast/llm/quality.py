"""Line-first quality rules: clean a document line by line, then reject those that lose too much text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.session import cut_lineage

_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
#: A full line of prose ends in a closing mark of any script, or a quote or bracket behind it.
_CLOSED = r"[\p{Po}\p{Pe}\p{Pf}\p{Pi}\"&&[^,،、，#%&*@/\\]]\s*\z"
#: Lines that hold one of these phrases are page furniture.
BOILERPLATE = ("javascript", "cookie", "privacy policy", "terms of use", "terms of service", "all rights reserved",
               "licensed under", "lorem ipsum", "click here", "sign up", "subscribe")
#: Only lines of fewer words can be page furniture.
SHORT_LINE = 25
WINDOW = 5
#: Places of words in a text take the lower 22 bits.
PLACES = (1 << 22) - 1


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _count(text: Column, characters: str) -> Column:
    """Occurrences of the given ASCII characters. Taking out one at a time is far cheaper than ``translate``."""
    return sum(F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters)


def repeated_words(words: Column, places: int = PLACES) -> Column:
    """Number of words inside runs of five words that the array holds twice or more.

    Runs count as equal when 42 bits of their hashes are. Texts of more than
    ``places`` runs, whose places don't fit into the other bits, are counted by
    pairs of whole hash and place, which take longer to sort.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    runs = _bind(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))

    def covered(run_hashes: Column) -> Column:
        # One sortable number for each run: the upper bits of its hash, then its place.
        placed = F.sort_array(F.transform(
            run_hashes, lambda h, i: h.bitwiseAND(F.lit(-1 - PLACES)).bitwiseOR(i.cast("long"))))

        def same(x: Column, y: Column) -> Column:
            return (x.bitwiseXOR(y) < PLACES) & (x.bitwiseXOR(y) >= 0)

        again = _bind(placed, lambda s: F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1))))
        return total(F.transform(again, lambda x: x.bitwiseAND(F.lit(PLACES)).cast("int")))

    def covered_in_long(run_hashes: Column) -> Column:
        placed = F.sort_array(F.transform(run_hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _bind(placed, lambda s: F.filter(s, lambda x, k: F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False))
                                                 | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))))
        return total(F.transform(again, lambda x: x["i"]))

    def total(places_of_runs: Column) -> Column:
        starts = F.sort_array(places_of_runs)
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, start, lambda a, i: F.struct(
            (a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end")), lambda a: a["n"])

    counted = _bind(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), F.when(
        F.size(r) <= places, covered(r)).otherwise(covered_in_long(r))).otherwise(0))
    return F.when(F.size(words) >= WINDOW, counted).otherwise(0)


def keeps_line(line: Column) -> Column:
    """Whether a line passes the rules.

    Punctuation: under one symbol in four words and few exclamation marks. Navigation: no list of parts between bars, no long
    line without closing punctuation. Boilerplate: no short line with a known phrase.
    """
    def judged(n_words: Column) -> Column:
        symbols = (_count(line, _SYMBOLS) * 4 < n_words) & (_count(line, "!") * 4 < n_words + 4)
        closed = (n_words < 40) | line.rlike(_CLOSED)
        furniture = (n_words < SHORT_LINE) & F.lower(line).rlike("|".join(BOILERPLATE))
        return symbols & closed & ~furniture

    return _bind(_count(line, " ") + 1, judged)


def page_furniture(lines: DataFrame, pages: int) -> DataFrame:
    """(line): those lines of ``lines`` (row, line, main) that at least ``pages`` documents of different main text hold.

    A footer or a menu comes with other text on each page, while a line of a
    much copied document comes with the same text in all copies. So at least
    half of the documents that hold a line must differ in their main text.
    """
    held = lines.where("main is not null").select("row", "line", "main").distinct()
    by_text = held.groupBy("line", "main").agg(F.count("*").alias("documents"))
    return (by_text.groupBy("line").agg(F.count("*").alias("different"), F.sum("documents").alias("documents"))
            .where((F.col("different") >= pages) & (2 * F.col("different") >= F.col("documents"))).select("line"))


def _short_lines(lines: Column) -> Column:
    """Place and hash of each short line, and a hash of how the document's longest line begins, if that is another one."""
    def facts(longest: Column) -> Column:
        main = F.xxhash64(F.substring_index(longest, " ", 4))
        return F.filter(F.transform(lines, lambda line, i: F.when(_count(line, " ") + 1 < SHORT_LINE, F.struct(
            i.alias("pos"), F.xxhash64(F.trim(line, F.lit(_SPACES))).alias("line"),
            F.when(line != longest, main).alias("main")))), lambda x: x.isNotNull())

    return _bind(F.array_max(F.transform(lines, lambda s: F.struct(F.length(s).alias("n"), s.alias("line"))))["line"], facts)


def assess_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 10,
                   max_repeated: float = 0.2, min_left: float = 0.3, pages: int = 10) -> DataFrame:
    """One row per row of ``docs``: its measures, the cleaned text and the verdict.

    Lines that fail a rule are taken out first, and so is page furniture: short
    lines that come with at least ``pages`` different texts across ``docs``. A
    document is kept if it has ``min_words`` words, at most ``max_repeated`` of
    them inside repeated runs of five words, and the lines left hold at least
    ``min_left`` of the characters that aren't such furniture.

    A null or empty text has no words and is rejected. Columns of ``docs``
    other than the two named ones are not read, so their names can't clash.
    Repeated rows give repeated results; an empty table gives an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("row")).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda s: F.trim(s, F.lit(_SPACES)) != ""))
    short = cut_lineage(base.select("row", F.inline(_short_lines(F.col("lines")))), docs.sparkSession)
    furniture = (short.join(page_furniture(short, pages), "line").groupBy("row")
                 .agg(F.collect_set("pos").alias("furniture")))

    split = base.withColumn("words", F.array_remove(F.split("text", f"[{_SPACES}]+"), ""))
    measured = split.select(
        "row", "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(F.col("text"), _SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"), F.length("text").alias("n_chars"), "lines",
        # Characters of each line with its line break, 0 for lines that fail a rule.
        F.transform("lines", lambda s: F.when(keeps_line(s), F.length(s) + 1).otherwise(0)).alias("lengths"))
    # The text is needed after the join for the cleaned text alone, so it isn't shuffled for the verdicts.
    judged = measured.join(furniture, "row", "left").withColumn("furniture", F.coalesce("furniture", F.array().cast("array<int>")))

    def total(numbers: Column) -> Column:
        return F.aggregate(numbers, F.lit(0), lambda a, n: a + n)

    n_furniture = total(F.transform("furniture", lambda i: F.get("lengths", i)))
    n_left = total(F.col("lengths")) - n_furniture - 1
    left = (n_left > 0) & (n_left >= min_left * (F.col("n_chars") - n_furniture))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    clean = F.filter("lines", lambda _, i: (F.get("lengths", i) > 0) & ~F.array_contains("furniture", i))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & left).alias("kept"), F.array_join(clean, "\n").alias("clean_text"))
