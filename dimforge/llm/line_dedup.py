"""Removal of multi-line passages that a corpus repeats, in DataFrame operations alone.

A text is read as lines; sentences end a line too, so passages pasted into a paragraph are
seen. A rolling hash tells where the corpus repeats itself. It runs over chunks of two or
more neighbouring lines: from every line on, and up to every line, the fewest that are long
enough together. These cover each line of a repeated passage, however short the line is, and
nothing beside it. Chunks depend on their own lines, not on where in a document they stand.
They are compared byte by byte before anything is removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.plans.storage import discard, stage

#: Passages count from so many characters on; shorter ones repeat by chance.
LEAST_CHARS = 60
#: Lines looked at first for a chunk's end; only where these are too short together are more looked at.
FEW_LINES = (3, 8, 20)
#: Marks the cuts between lines; texts that hold it themselves are cut by a pattern.
CUT = "\x01"
#: Documents sent to every task as ids, at most; more are found by a shuffled join.
BROADCAST_IDS = 1_000_000


def lines(text: str) -> Column:
    """The text cut after each line break and each sentence; joined, the parts give the text again."""
    ends = F.col(text)
    for end in ("\n", ". ", "! ", "? "):
        ends = F.replace(ends, F.lit(end), F.lit(end + CUT))
    # Plain replacement takes less time than the pattern.
    return F.when(F.contains(text, F.lit(CUT)), F.split(text, r"(?<=\n)|(?<=[.!?] )")).otherwise(F.split(ends, CUT))


def _bare(line: Column) -> Column:
    """A line without the white space around it."""
    return F.trim(F.replace(line, F.lit("\n"), F.lit("")))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """Work out `value` once and use it many times in `body`; the optimizer would repeat it."""
    return F.get(F.transform(F.array(value), body), 0)


def _mark(bare: Column) -> Column:
    """A line's hash, with its length in the last six bits; a line of LEAST_CHARS counts like any longer one.

    Every line counts with one character for its end, so it has the same length wherever it stands.
    """
    return F.xxhash64(bare).bitwiseAND(F.lit(-64)).bitwiseOR(F.least(F.length(bare) + 1, F.lit(LEAST_CHARS)))


def _chars(mark: Column) -> Column:
    return mark.bitwiseAND(F.lit(63))


def _chunks(docs: DataFrame) -> DataFrame:
    """Document, place, number of lines and rolling hash of every chunk.

    All of it is worked out inside the document's array of marks, in time linear in its lines,
    so only finished chunks become rows.
    """
    def rolled(line: Column, step: int) -> Column:
        """1000 times the fewest lines that are long enough, from this one on or back, plus their characters."""
        def add(total: Column, k: Column) -> Column:
            more = _chars(F.get("_marks", line + step * k)) + 1000
            return F.when((total < 2000) | (total % 1000 < LEAST_CHARS), total + more).otherwise(total)

        def look(total: Column, begin: int, *ends: int) -> Column:
            """Add lines up to the first of `ends`, and on to the next only if that is not enough."""
            steps = F.array(*(F.lit(k) for k in range(begin, ends[0])))
            return _bound(F.aggregate(steps, total, add), lambda sum_: F.when(sum_ % 1000 >= LEAST_CHARS, sum_).when(
                sum_.isNotNull(), look(sum_, *ends) if len(ends) > 1 else F.lit(None)))

        return look(F.lit(0).cast("bigint"), 0, *FEW_LINES, LEAST_CHARS)

    def chunk(begin: Column, size: Column) -> Column:
        return F.struct(begin.alias("place"), size.alias("size"), F.xxhash64(F.slice("_marks", begin + 1, size)).alias("chunk"))

    def from_line(line: Column) -> Column:
        return _bound(rolled(line, 1), lambda total: F.when(total.isNotNull(), chunk(line, (total / 1000).cast("int"))))

    def up_to_line(line: Column) -> Column:
        # A chunk that is too short without its last line, or has two lines, is also one from a line on.
        two = _chars(F.get("_marks", line)) + _chars(F.get("_marks", line - 1))
        return F.when(two < LEAST_CHARS, _bound(rolled(line, -1), lambda total: F.when(
            total % 1000 - _chars(F.get("_marks", line)) >= LEAST_CHARS,
            chunk(line + 1 - (total / 1000).cast("int"), (total / 1000).cast("int")))))

    marks = docs.select("_id", "_print", F.transform(F.transform(lines("_text"), _bare), _mark).alias("_marks"))
    places = F.sequence(F.lit(0), F.size("_marks") - 1)
    # The outer form keeps the optimizer from working the chunks out once more to filter by them.
    found = F.flatten(F.transform(places, lambda line: F.array(from_line(line), up_to_line(line))))
    return marks.select("_id", "_print", F.inline_outer(found)).where("chunk is not null")


def _compared(at: str, parts: Column) -> Column:
    """Each line of a document's repeated chunks once, with its counterpart in the chunk's first occurrence."""
    def own_lines(chunk: Column, k: Column) -> Column:
        before = F.get(F.col(at), k - 1)
        done = F.when(before["first"] == chunk["first"], before["place"] + before["size"])
        begin, end = F.greatest(chunk["place"], done), chunk["place"] + chunk["size"]
        return F.when(begin < end, F.transform(F.sequence(begin, end - 1), lambda line: F.struct(
            chunk["source"]["_id"].alias("_from"), chunk["source"]["_print"].alias("_from_print"),
            (chunk["source"]["place"] + line - chunk["place"]).alias("_from_line"), line.alias("_line"),
            F.get(parts, line).alias("_bytes")))).otherwise(F.array())

    return F.flatten(F.transform(F.col(at), own_lines))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                             removed: str = "removed_chars") -> DataFrame:
    """Take out every passage of two or more lines and LEAST_CHARS characters that stands elsewhere in the corpus too.

    The occurrence in the document with the smallest key, and there the first, stays. Adds
    `removed`, the number of characters taken out; all rows and other columns stay. A null
    text stays null. Rows that repeat both key and text are one document and are treated
    alike; so are those that repeat a text without a key. A null key comes after all others.
    """
    columns = [c for c in docs.columns if c != removed]
    spark = docs.sparkSession
    # The other columns travel in one struct, so that none can clash with those added here.
    docs = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns if c != text)).alias("_row"), F.col(f"`{key}`").alias("_id"),
                       F.col(f"`{text}`").alias("_text"), F.xxhash64(F.col(f"`{text}`")).alias("_print"))
    rolled, rolled_path = stage(_chunks(docs), "lines")
    often = rolled.groupBy("chunk").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("chunk")
    shared, shared_path = stage(rolled.join(often, "chunk"), "lines")
    discard(spark, rolled_path)

    first = shared.groupBy("chunk").agg(F.min(F.struct(F.col("_id").isNull().alias("last"), "_id", "place", "_print")).alias("first"))
    same_row = F.col("_id").eqNullSafe(F.col("first._id"))
    is_first = same_row & (F.col("_print") == F.col("first._print")) & (F.col("place") == F.col("first.place"))
    source = F.struct("first._id", "first._print", "first.place")
    chunks = (shared.join(first, "chunk")
              # In a row of equal lines, a chunk that overlaps the first one is part of what stays.
              .where(is_first | ~(same_row & (F.col("place") < F.col("first.place") + F.col("size"))))
              .groupBy("_id", "_print")
              .agg(F.sort_array(F.collect_set(F.struct(is_first.alias("first"), "place", "size", source.alias("source")))).alias("_at")))
    places, places_path = stage(chunks, "lines")
    discard(spark, shared_path)

    left, right = docs.alias("l"), places.alias("r")
    same = F.col("l._print").eqNullSafe(F.col("r._print")) & F.col("l._id").eqNullSafe(F.col("r._id"))
    ids, _ = stage(places.select("_id", "_print"), "lines")
    marked = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    in_marked = docs["_print"].eqNullSafe(marked["_print"]) & docs["_id"].eqNullSafe(marked["_id"])
    touched, touched_path = stage(docs.join(marked, in_marked, "left_semi").alias("l").join(right, same).select("l.*", "_at"), "lines")
    discard(spark, places_path)

    # Compare the bytes: a line that differs from its counterpart, though their hashes are equal, stays.
    pairs = touched.select("_id", "_print", F.inline_outer(_bound(lines("_text"), lambda parts: _compared("_at", parts))))
    counterpart = ["_from", "_from_print", "_from_line"]
    texts = pairs.select(*counterpart, _bare(F.col("_bytes")).alias("_bytes")).distinct()
    differing, _ = stage(texts.groupBy(*counterpart).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "lines")
    if differing.isEmpty():
        touched = touched.withColumn("_stay", F.array().cast("array<int>"))
    else:
        p, d = pairs.alias("p"), differing.alias("d")
        stay = (p.join(d, F.col("p._from").eqNullSafe(F.col("d._from")) & (F.col("p._from_print") == F.col("d._from_print"))
                       & (F.col("p._from_line") == F.col("d._from_line")))
                .groupBy("p._id", "p._print").agg(F.collect_set("_line").alias("_stay")).alias("s"))
        touched = touched.alias("t").join(stay, F.col("t._id").eqNullSafe(F.col("s._id")) & (F.col("t._print") == F.col("s._print")),
                                          "left").select("t.*", F.coalesce("_stay", F.array().cast("array<int>")).alias("_stay"))

    again = F.filter("_at", lambda at: ~at["first"])
    gone = F.array_except(F.flatten(F.transform(again, lambda at: F.sequence(at["place"], at["place"] + at["size"] - 1))), F.col("_stay"))
    cleaned = _bound(lines("_text"), lambda parts: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), gone), lambda k: F.get(parts, k)), ""))
    done = touched.select("_row", "_text", F.when(F.size(again) == 0, F.col("_text")).otherwise(cleaned).alias("_new"))
    rest = docs.join(marked, in_marked, "left_anti").select("_row", "_text", F.col("_text").alias("_new"))
    return rest.unionByName(done).select(
        *(F.col("_new").alias(c) if c == text else F.col("_row").getField(c).alias(c) for c in columns),
        F.coalesce(F.length("_text") - F.length("_new"), F.lit(0)).alias(removed))
