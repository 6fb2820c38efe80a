"""Removal of lines that repeat across a corpus, exactly or nearly, by DataFrame operations only.

Near copies are found by the runs of words that they share. One edit of a word
changes at most as many runs as a run has words, so two lines that are alike
enough keep some runs in common, however many other lines there are. Each line
is filed under its rarest runs only, just as many that one of the common ones
must be among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillcast.llm.components import connected_components
from tillcast.session import cut_lineage, shuffles_dropped

#: Numbers of 64 bits in the filter that keeps most unshared runs from being shuffled.
FILTER_SLOTS = 1 << 20
#: Bits kept of a run's hash. Every run is shuffled once, so each byte counts; a chance match only adds a pair to compare.
RUN_BITS = 40


def _normal_words(line: Column) -> Column:
    """Lower-case words of letters; digits and punctuation only separate them."""
    return F.array_remove(F.split(F.lower(line), r"[\x00-\x60\x7B-\x7F]+"), "")


def _two_bytes_each(words: Column) -> Column:
    """The words as one UTF-16 character each, so that an edit distance between such texts counts words."""
    codes = F.transform(words, lambda w: F.hex(F.lit(0x4E00) + F.pmod(F.xxhash64(w), F.lit(20_000))))
    return F.unhex(F.array_join(codes, ""))


def _edits(n_words: str, similarity: float) -> str:
    """SQL for the number of edits by which a line may differ from another one that is no longer."""
    return f"cast({n_words} * {1 - similarity}D + 1e-9D as int)"


def run_length(min_words: int, similarity: float) -> int:
    """The longest runs of which alike lines of ``min_words`` words or more always share one.

    ``k`` edits leave one of ``k + 1`` equal parts of a line as it was. The
    parts are shortest in the shortest line, or where one more edit is allowed.
    """
    start, step = max(min_words, 1), int(1 / max(1 - similarity, 1e-3)) + 2
    return min(n // (int(n * (1 - similarity) + 1e-9) + 1) for n in range(start, start + step))


def _lines(rows: DataFrame, min_words: int) -> DataFrame:
    """Place and hash of each line with words, and its coded words if it has enough for near copies.

    Shorter lines are told apart by all their characters but case and outer
    white space, as a number may be all that differs between two of them.
    """
    split = rows.select("id", "row", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    # Exploding a list of one or none filters without splitting a line into words twice.
    worded = F.filter(F.array(_normal_words(F.col("line"))), lambda w: F.size(w) > 0)
    enough, short = F.size("words") >= min_words, F.lower(F.regexp_replace("line", r"^\s+|\s+$", ""))
    return (split.select("id", "row", "pos", "line", F.explode(worded).alias("words"))
            .select("id", "row", "pos", F.when(enough, F.xxhash64("words")).otherwise(F.xxhash64(short)).alias("line"),
                    F.when(enough, _two_bytes_each(F.col("words"))).alias("codes")))


def rare_runs(distinct: DataFrame, length: int, similarity: float) -> DataFrame:
    """(line, n, run): the runs of ``length`` words under which each line of ``distinct`` (line, codes) is filed.

    Any two alike lines have one of these in common. Lines without a possible partner are left out.
    """
    spark = distinct.sparkSession
    n = (F.octet_length("codes") / 2).cast("int")
    run = F.shiftrightunsigned(F.xxhash64(F.substring(F.col("codes"), F.col("at") * 2 + 1, F.lit(2 * length))), 64 - RUN_BITS)
    # Runs that a line may have for itself, whatever the length of the other line.
    lost = F.expr(f"array_max(transform(sequence(n, cast(n / {similarity}D as int) + 1), "
                  f"m -> {length} * {_edits('m', similarity)} - (m - n)))")
    # Worked out before the runs become rows, so once a line.
    listed = (distinct.where("codes is not null").select("line", "codes", n.alias("n"))
              .select("line", "codes", "n", (lost + length - F.col("n")).alias("spare"))
              .select("line", "codes", "n", "spare", F.explode(F.sequence(F.lit(0), F.col("n") - length)).alias("at"))
              .select("line", "n", "spare", run.alias("run")))
    shared = cut_lineage(listed.groupBy("run").agg(F.count("*").alias("times")).where("times > 1"), spark)
    of_line = W.partitionBy("line")
    # A filter of bounded size: among very many shared runs it spares less, and the join decides in any case.
    slot = F.shiftrightunsigned("run", 6).bitwiseAND(F.lit(FILTER_SLOTS - 1)).alias("slot")
    bit = F.expr("shiftleft(1L, cast(run & 63 as int))")
    bits = shared.groupBy(slot).agg(F.bit_or(bit).alias("bits"))
    likely = listed.withColumn("slot", slot).join(F.broadcast(bits), "slot").where(F.col("bits").bitwiseAND(bit) != 0)
    placed = likely.join(shared, "run").select(
        "line", "n", "spare", "run", F.count("*").over(of_line).alias("n_shared"),
        F.row_number().over(of_line.orderBy("times", "run")).alias("place"))
    return placed.where(F.col("place") - F.col("n_shared") <= F.col("spare")).select("line", "n", "run").distinct()


def _of_like_length(n: str, other_n: str, similarity: float) -> Column:
    return F.expr(f"abs({n} - {other_n}) <= {_edits(f'greatest({n}, {other_n})', similarity)}")


def neighbours(filed: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of lines that stand next to each other under a run, by length.

    They string the copies of a much varied line together, at a cost that
    grows with their number and not with its square.
    """
    under_run, me = W.partitionBy("run").orderBy("n", "line"), F.struct("line", "n")
    before = filed.select("line", "n", F.array(F.lag(me, 1).over(under_run), F.lag(me, 2).over(under_run)).alias("before"))
    beside = before.select("line", "n", F.explode("before").alias("other"))
    return beside.where(_of_like_length("n", "other.n", similarity)).select(
        F.least("line", "other.line").alias("a"), F.greatest("line", "other.line").alias("b")).distinct()


def sharing_runs(grouped: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of lines from different groups that are filed under the same run.

    ``group_a`` and ``group_b`` are the groups of the two lines; lines that are
    in one group already are not paired again.
    """
    mixed = grouped.groupBy("run").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    filed = grouped.join(mixed.select("run"), "run")
    other = filed.select("run", *[F.col(c).alias(f"other_{c}") for c in ("line", "n", "group")])
    return (filed.join(other, "run").where((F.col("group") < F.col("other_group")) & _of_like_length("n", "other_n", similarity))
            .select(F.col("line").alias("a"), F.col("other_line").alias("b"), F.col("group").alias("group_a"),
                    F.col("other_group").alias("group_b")).distinct())


def _verified(pairs: DataFrame, distinct: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` whose lines differ by few enough edits of words."""
    text = F.decode("codes", "UTF-16BE")
    compared = (pairs.join(distinct.select(F.col("line").alias("a"), text.alias("left")), "a")
                .join(distinct.select(F.col("line").alias("b"), text.alias("right")), "b"))
    # Beyond the number of edits allowed, levenshtein() stops early and returns -1.
    allowed = _edits("greatest(length(left), length(right))", similarity)
    return compared.where(F.expr(f"levenshtein(left, right, {allowed}) >= 0")).select(*pairs.columns)


def _repeated(rows: DataFrame, min_words: int, similarity: float) -> tuple[DataFrame, DataFrame]:
    """All lines of ``rows`` (id, row, text), and (line, kept): the place that stays of each repeated one."""
    spark = rows.sparkSession
    lines = cut_lineage(_lines(rows, min_words), spark)
    distinct = cut_lineage(lines.groupBy("line").agg(
        F.min(F.struct("id", "row", "pos", "codes")).alias("first"), F.count("*").alias("times")).select(
        "line", F.struct("first.id", "first.row", "first.pos").alias("first"), "times", "first.codes"), spark)

    filed = cut_lineage(rare_runs(distinct, run_length(min_words, similarity), similarity), spark)
    near = _verified(cut_lineage(neighbours(filed, similarity), spark), distinct, similarity)
    strings = cut_lineage(connected_components(near, spark), spark)

    def with_group(table: DataFrame) -> DataFrame:
        return table.join(strings, F.col("line") == F.col("node"), "left").select(
            *table.columns, F.coalesce("component", "line").alias("group"))

    strung = with_group(distinct.select("line", "first", "times"))
    across = _verified(cut_lineage(sharing_runs(cut_lineage(with_group(filed), spark), similarity), spark), distinct, similarity)
    joined = connected_components(across.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")), spark)
    grouped = strung.join(joined, F.col("group") == F.col("node"), "left").select(
        "line", "first", "times", F.coalesce("component", "group").alias("group"))
    kept = grouped.groupBy("group").agg(F.min("first").alias("kept"), F.sum("times").alias("all")).where("all > 1")
    return lines, grouped.join(kept, "group").select("line", "kept")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 8,
                        similarity: float = 0.85, drop_emptied: bool = True) -> DataFrame:
    """``docs`` with each repeated line kept only where it comes first, in the order of ids and places.

    Lines are compared by their words, without case, ASCII punctuation and digits;
    those that differ by edits of at most ``1 - similarity`` of their words
    count as repeated too, as do chains of them. Lines under ``min_words`` words
    count as repeated only if they are equal but for case and outer white space;
    lines without words are left alone. A document that loses all its words this way is dropped unless
    ``drop_emptied`` is false. Texts that are null, empty or without repeated lines stay as they
    are, and so do all other columns, whatever their names. Rows that agree in
    id and text count as one place and keep the same lines.
    """
    id_, text = F.col(id_col), F.col(text_col)
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64(id_, text).alias("row"))
    rows = docs.select(id_.alias("id"), text.alias("text"), F.xxhash64(id_, text).alias("row"))
    with shuffles_dropped(docs.sparkSession):
        lines, repeated = _repeated(rows, min_words, similarity)
    gone = (lines.join(repeated, "line").where(F.struct("id", "row", "pos") != F.col("kept"))
            .groupBy("row").agg(F.collect_set("pos").alias("gone")))

    # The text is read from the whole row after the join, so that it is shuffled once.
    whole = F.col("doc").getField(text_col)
    left = F.array_join(F.filter(F.split(whole, "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    cleaned = keyed.join(gone, "row", "left").select("doc", F.when(F.col("gone").isNull(), whole).otherwise(left).alias("text"),
                                                     F.col("gone").isNotNull().alias("cut"))
    if drop_emptied:
        cleaned = cleaned.where(~F.col("cut") | F.col("text").rlike(r"[^\s]"))
    return cleaned.select(*[F.col("text").alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns])
