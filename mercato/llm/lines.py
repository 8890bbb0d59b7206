"""Repeated and near-repeated lines, found by MinHash over character shingles.

Two lines are similar by the Jaccard similarity of their sets of nine-character
shingles.  To find similar lines, each gets a signature of MinHash keys over these
shingles; of a line with many words, those that begin a word stand for all.  The hashes
of a line are put in order once; each band of the hash range gives one key, made of the next
three hashes from its start on.

The keys are sorted once, so lines that share one stand side by side.  Each is compared
with two others of its key, one of them the line that most others are variants of, and distributed
union-find joins what is similar.  Where a key then still holds lines of several components, these
are compared as well.  Comparing
starts with a sketch of a line, its smallest hashes, which rules out nearly all dissimilar
pairs; the others are verified exactly.

The lines of a crowded key meet by their rarest shingles instead: two similar lines must
have one of these in common, while the shingles of a template that many different lines share
are common ones.  One line of each component stays: the first in the order of documents.  All
steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.components import connected_components
from mercato.llm.frames import document_texts, release_unused
from mercato.session import materialize

SHINGLE = 9  # characters
THRESHOLD = 0.8
BANDS, ROWS = 9, 3  # a pair at the threshold shares a key with a chance of 1 - (1 - 0.8 ** 3) ** 9 = 0.998
FEW_WORDS = 40  # lines with fewer get their keys from all shingles, longer ones from those that begin a word
MOST_COMPARED = 16  # lines of a key that are all compared with each other; more meet by their rarest shingles
SKETCH = 32  # smallest hashes of a line, by their upper halves; similar lines share about 28 of them, and hardly ever fewer than half
MOST_BROADCAST = 1 << 20  # ids of lines to compare; a million take about 85 MB on an executor
_STARTS = [(i << 64) // BANDS - (1 << 63) for i in range(BANDS)]

# Hashes of all runs of nine characters, four bytes each; a shorter line is one run
_RUNS = (f"transform(array(encode({{line}}, 'UTF-32')), w -> transform(sequence(1, greatest(octet_length(w) - {4 * SHINGLE - 1}, 1), 4),"
         f" p -> xxhash64(substring(w, p, {4 * SHINGLE}))))[0]")

# The same of the runs that begin a word, if these are many enough to stand for all; no line end is special
_KEY_RUNS = (r"transform(array(regexp_extract_all({line}, '(?s)(?<!\\S)(?=(\\S.{{8}}))', 1)), w -> if(size(w) >= "
             + str(FEW_WORDS) + ", transform(w, x -> xxhash64(x)), " + _RUNS + "))[0]")


def document_lines(documents: DataFrame) -> DataFrame:
    """Every line with its place, counted from 0: ``doc_id, text_hash, line_no, line``."""
    return document_texts(documents).select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("line_no", "line"))


def _keys(lines: DataFrame) -> DataFrame:
    """The keys of each line, one per row: ``line_id, key``."""
    marked = lines.select("line_id", F.sort_array(F.concat(
        F.array_distinct(F.expr(_KEY_RUNS.format(line="line"))), F.array(*map(F.lit, _STARTS)))).alias("marked"))
    begin = marked.select("line_id", "marked", *[
        F.array_position("marked", start).cast("int").alias(f"from_{i}") for i, start in enumerate(_STARTS)])
    following = lambda i, step: F.get("marked", F.col(f"from_{i}") + step)
    # An empty band is followed by the start of the next, or by nothing.
    return begin.select("line_id", F.array(*[
        F.when(following(i, 0) != end, F.xxhash64(*[following(i, step) for step in range(ROWS)]))
        for i, end in enumerate([*_STARTS[1:], _STARTS[0]])]).alias("keys"))


def _shared_keys(lines: DataFrame) -> DataFrame:
    """The keys that several different lines have, with these lines: ``key, line_id``.

    Few lines are like others, so nearly all keys end here, after their only shuffle.
    """
    # Unlike explode, this adds no filter on the keys, which would move below them and compute them twice.
    keys = _keys(lines).select("line_id", F.explode_outer("keys").alias("key")).where("key IS NOT NULL")
    beside = Window.partitionBy("key").orderBy("line_id")
    return materialize(keys.select("key", "line_id", F.lag("line_id").over(beside).alias("before"),
                                   F.lead("line_id").over(beside).alias("after"))
                       .where("before != line_id OR after != line_id").select("key", "line_id").distinct())


def _may_be_similar(a: str, b: str, threshold: float) -> str:
    """Whether two lines can be similar, by their numbers of shingles and their sketches."""
    return f"""least({a}.size, {b}.size) >= {threshold} * greatest({a}.size, {b}.size) AND
        2 * size(array_intersect({a}.sketch, {b}.sketch)) >= least(size({a}.sketch), size({b}.sketch))"""


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs of lines ``a, b`` that are similar by all their shingles.

    Leave ``sketch`` out of ``texts`` if the sketches of the pairs have been compared: they are as long as a line.
    """
    side = lambda x: texts.select(F.col("line_id").alias(x), F.struct(texts.drop("line_id").columns).alias(f"of_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    if "sketch" in texts.columns:
        both = both.where(_may_be_similar("of_a", "of_b", threshold))
    runs = [F.expr(_RUNS.format(line=f"of_{x}.line")) for x in "ab"]
    # Written before it is filtered: a filter would move below and compute the sets again.
    common = materialize(both.select("a", "b", F.size(F.array_intersect(*runs)).alias("common"),
                                     F.expr("of_a.size + of_b.size").alias("total")))
    return common.where(F.col("common") >= threshold * (F.col("total") - F.col("common"))).select("a", "b")


def _pairs_by_rare_shingles(lines: DataFrame, threshold: float) -> DataFrame:
    """All pairs of lines of different components that can be similar: ``a, b``.

    ``lines`` has ``line_id, component, line``.  Similar lines have so many shingles in
    common that some of these are among the rarest of both.  Where the first of them stands in
    the order of rarity bounds how many can follow, and so the size of the other line.  Shingles
    that only one component has come first and match nothing.  So a line with many words of its own
    meets no other line of its template.  A pair is made once, under the first shingle both have; the
    earlier ones are told apart by 32 bits.
    """
    among, of_line = Window.partitionBy("shingle"), Window.partitionBy("line_id")
    shingles = (lines.select("line_id", "component", F.array_distinct(F.expr(_RUNS.format(line="line"))).alias("runs"))
                .select("line_id", "component", F.size("runs").alias("size"), F.explode_outer("runs").alias("shingle")))
    several = lambda frame: (frame.withColumn("low", F.min("component").over(among))
                             .withColumn("high", F.max("component").over(among)).where("low != high").drop("low", "high"))
    rare_first = of_line.orderBy("n", "shingle")
    prefix = (several(shingles.withColumn("n", F.count("*").over(among)))
              .withColumn("rank", F.row_number().over(rare_first) + F.col("size") - F.count("*").over(of_line))
              .where(f"rank <= size - ceil(size * {threshold}) + 1")
              .withColumn("earlier", F.collect_list(F.shiftright("shingle", 32).cast("int")).over(
                  rare_first.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("largest", F.expr(f"(1 + size - rank) * {(1 + threshold) / threshold}D - size + 1e-6D")))
    # Lines too small or too large for all others with the shingle go before any are paired.
    prefix = materialize(several(prefix.withColumn("smallest", F.min("size").over(among)).where("largest >= smallest"))
                         .select("shingle", "line_id", "component", "size", "largest", "earlier"))
    a, b = (prefix.toDF("shingle", x, f"part_{x}", f"size_{x}", f"largest_{x}", f"earlier_{x}") for x in "ab")
    return a.join(b, "shingle").where("part_a < part_b AND size_a <= largest_b AND size_b <= largest_a"
                                      " AND NOT arrays_overlap(earlier_a, earlier_b)").select("a", "b")


def _similar_lines(lines: DataFrame, threshold: float) -> DataFrame:
    """Verified links that join all similar lines that share a key: ``a, b``."""
    shared = _shared_keys(lines)
    release_unused(lines.sparkSession)
    # A line that others vary has more of their keys than any of them.
    common = shared.join(shared.groupBy("key").agg(F.count("*").alias("n")), "key").groupBy("line_id").agg(F.sum("n").alias("met"))
    wanted = materialize(common)
    if wanted.count() <= MOST_BROADCAST:  # else the text of every line is shuffled
        wanted = F.broadcast(wanted)
    runs = F.sort_array(F.array_distinct(F.expr(_RUNS.format(line="line"))))
    half = lambda h: F.shiftright(h, 32).cast("int")
    texts = materialize(lines.select("line_id", "line").join(wanted, "line_id", "left_semi").dropDuplicates(["line_id"])
                        .select("line_id", "line", F.transform(F.array(runs), lambda r: F.struct(
                            F.size(r).alias("size"), F.transform(F.slice(r, 1, SKETCH), half).alias("sketch")))[0].alias("of"))
                        .select("line_id", "line", "of.*"))

    # The most central line of a key and the one before: every pair of up to three lines.
    in_key = Window.partitionBy("key").orderBy(F.desc("met"), "line_id")
    met = (shared.join(wanted, "line_id")
           .select("line_id", F.first("line_id").over(in_key).alias("first"), F.lag("line_id").over(in_key).alias("before"))
           .select("line_id", F.explode(F.array("first", "before")).alias("other")).where("other != line_id"))
    links = _verified(met.select(F.least("other", "line_id").alias("a"), F.greatest("other", "line_id").alias("b")).distinct(),
                      texts, threshold)
    parts = connected_components(links).toDF("line_id", "component")
    release_unused(lines.sparkSession)

    members = materialize(shared.join(parts, "line_id", "left").withColumn("component", F.coalesce("component", "line_id")))
    unsettled = members.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"),
                                           F.max("component").alias("high")).where("n > 3 AND low != high")
    small = members.join(unsettled.where(F.col("n") <= MOST_COMPARED).select("key"), "key").join(
        texts.select("line_id", F.struct("size", "sketch").alias("of")), "line_id")
    a, b = small.alias("a"), small.alias("b")
    pairs = a.join(b, F.expr("a.key = b.key AND a.component < b.component AND "
                             + _may_be_similar("a.of", "b.of", threshold))).selectExpr("a.line_id AS a", "b.line_id AS b")
    crowd = members.join(unsettled.where(F.col("n") > MOST_COMPARED).select("key"), "key", "left_semi").select(
        "line_id", "component").distinct().join(texts.select("line_id", "line"), "line_id")
    pairs = materialize(pairs.union(_pairs_by_rare_shingles(crowd, threshold)).distinct())
    release_unused(lines.sparkSession)
    return parts.toDF("a", "b").union(_verified(pairs, texts.drop("sketch"), threshold))


def repeated_lines(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The lines to remove from each document: ``doc_id, text_hash, n_lines, removed``.

    ``removed`` lists the numbers, from 0, of lines that are equal or similar to
    a line kept elsewhere.  Kept is the line of the smallest document, and of
    its lines the first; documents without id come last.  Blank lines are never
    removed.  ``documents`` needs ``doc_id`` and ``text``; other columns are
    ignored.  A null text is one blank line.  Rows with equal id and text are one
    document and give one row.

    Equal lines are recognised by a 64-bit hash.
    """
    lines = document_lines(documents).where(F.col("line").rlike(r"\S")).withColumn("line_id", F.xxhash64("line"))
    parts = connected_components(_similar_lines(lines, threshold)).toDF("line_id", "component")
    release_unused(documents.sparkSession)
    order = F.expr("coalesce(cast(doc_id AS decimal(20,0)), 9223372036854775808BD) * 2147483648BD + line_no")  # nulls last
    placed = materialize(lines.select("doc_id", "text_hash", "line_no", "line_id").join(parts, "line_id", "left").select(
        "doc_id", "text_hash", "line_no", F.coalesce("component", "line_id").alias("component"))).withColumn("place", order)
    first = materialize(placed.groupBy("component").agg(F.min("place").alias("first"), F.max("place").alias("last"))
                        .where("first != last"))
    removed = (placed.join(first, "component").where("place != first").groupBy("doc_id", "text_hash")
               .agg(F.sort_array(F.collect_set("line_no")).alias("removed")))
    whole = document_texts(documents).select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(
        F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("bigint").alias("n_lines")).distinct()
    same = whole["doc_id"].eqNullSafe(removed["doc_id"]) & (whole["text_hash"] == removed["text_hash"])
    return whole.join(removed, same, "left").select(
        whole["doc_id"], whole["text_hash"], "n_lines", F.coalesce("removed", F.expr("cast(array() AS array<int>)")).alias("removed"))


def drop_repeated_lines(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without the lines that :func:`repeated_lines` finds, with all their columns.

    A document goes if nothing but white space is left of it; one from which
    nothing was removed stays, empty or not.
    """
    kept = F.expr("filter(transform(concat(removed, array(int(n_lines))), (x, i) ->"
                  " struct(coalesce(get(removed, i - 1) + 1, 0) AS low, x AS high)), r -> r.high > r.low)")
    found = repeated_lines(documents, threshold).where(F.size("removed") > 0).select(
        F.struct("doc_id", "text_hash", kept.alias("runs")).alias("_repeats"))
    same = (documents["doc_id"].cast("bigint").eqNullSafe(found["_repeats.doc_id"])
            & (F.xxhash64(documents["text"].cast("string")) == found["_repeats.text_hash"]))
    rest = F.expr("array_join(transform(array(split(text, '\\n', -1)), l -> transform("
                  "_repeats.runs, r -> array_join(slice(l, r.low + 1, r.high - r.low), '\\n')))[0], '\\n')")
    return (documents.join(found, same, "left")
            .withColumn("text", F.when(F.col("_repeats").isNull(), F.col("text")).otherwise(rest))
            .where("_repeats IS NULL OR text RLIKE '\\\\S'").drop("_repeats"))
