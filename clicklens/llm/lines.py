"""Remove lines that repeat an earlier line, exactly or with one word changed.

Lines are compared in lower case without outer blanks.  Exact repeats of any
length meet on a hash of the line.  For the rest, every line emits its deletion
neighbourhood: the hash of the line and of each version with one word left out.  Lines within one
word of each other (one replaced, added or missing) share such a version; the
two lines are then compared word by word and the later one is removed.

Emitting a key per word for every line would outweigh the text, so lines first
show that they share a half with another line: one changed word leaves the
first or the last half of a line as it was, so no pair is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.texts import WHITE_SPACE, word_array
from clicklens.session import new_output_dir

# In shorter lines, one word is too much of the line for a near match; exact repeats have no minimum.
MIN_WORDS = 6
# Scripts written without blanks: each character counts as a word.  All of them lie in this range.
_UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
_UNSPACED_RANGE = r"[\x{E00}-\x{10FFFF}]"
RUN = 256


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line", "text"))


def _spaced(text: Column) -> Column:
    """The words of a line with single blanks between them and none outside."""
    words = F.when((F.length(text) < F.octet_length(text)) & text.rlike(_UNSPACED_RANGE),
                   F.regexp_replace(text, _UNSPACED, " $1 ")).otherwise(text)
    for other in "\t\x0b\x0c\r":
        words = F.replace(words, F.lit(other), F.lit(" "))
    return F.trim(F.when(words.contains("  "), F.regexp_replace(words, " +", " ")).otherwise(words))


def _half_keys(words: Column, n: Column) -> Column:
    """Hashes of the first and last half of a line of ``n`` words, at its own and at one less word's length."""
    part = lambda k: F.call_function("substring_index", words, F.lit(" "), k.cast("int"))
    return F.array_distinct(F.array(*[
        F.xxhash64(F.lit(side), part(sign * F.floor((n - less) / 2)))
        for side, sign in (("first", 1), ("last", -1)) for less in (0, 1)]))


def _running(values: Column, start: Column) -> Column:
    """``start`` combined with the values up to each place."""
    return F.aggregate(values, F.struct(F.array().cast("array<long>").alias("all"), start.alias("last")),
                       lambda s, v: F.struct(F.array_append(s["all"], s["last"].bitwiseXOR(v)).alias("all"),
                                             s["last"].bitwiseXOR(v).alias("last")), lambda s: s["all"])


def _combined(values: Column) -> Column:
    """The combination of the values up to each place, in runs so that the effort stays near the line's length."""
    zero = F.lit(0).cast("long")
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / RUN).cast("int")),
                       lambda r: F.slice(values, r * RUN + 1, F.lit(RUN)))
    ends = _running(F.transform(runs, lambda run: F.aggregate(run, zero, lambda x, v: x.bitwiseXOR(v))), zero)
    return F.flatten(F.transform(runs, lambda run, r: _running(run, F.when(r > 0, F.get(ends, r - 1)).otherwise(zero))))


def _variants(here: Column, moved: Column) -> Column:
    """Keys of a line: itself (``w``), each version less one word (``d``), and those with the gap's place (``s``).

    A key combines every word's hash with its place, so equal keys mean equal
    words in equal order.  ``here`` combines the words up to each place, and
    ``moved`` does with every word one place further to the front.
    """
    n = F.size(here)
    less = lambda i: (F.when(i > 1, F.get(here, i - 2)).otherwise(F.lit(0).cast("long"))
                      .bitwiseXOR(F.get(moved, n - 1)).bitwiseXOR(F.get(moved, i - 1)))
    key = lambda kind, cut, value: F.struct(F.lit(kind).alias("kind"), cut.cast("int").alias("cut"), value.alias("key"))
    shorter = F.transform(F.sequence(F.lit(1), n), lambda i: F.struct(i.alias("i"), less(i).alias("key")))
    return F.concat(F.array(key("w", F.lit(0), F.get(here, n - 1))),
                    F.transform(shorter, lambda v: key("d", v.i, v.key)),
                    F.transform(shorter, lambda v: key("s", v.i, F.xxhash64(v.i, v.key))))


def _without(words: Column, cut: Column) -> Column:
    """The words less the one at ``cut``, counted from 1; all of them for 0."""
    return F.when(cut == 0, words).otherwise(
        F.concat(F.slice(words, F.lit(1), cut - 1), F.slice(words, cut + 1, F.size(words))))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id, line, kept_doc_id, kept_line, edits``: lines to remove and the earliest line each repeats.

    Lines are numbered from 0; earlier means a smaller document id, then line.
    ``edits`` is 0 for equal lines and 1 for lines at most one word apart.  A line that
    has an earlier neighbour goes even if that neighbour goes too.  Lines under
    ``min_words`` words are compared for equality only.  Blank lines, null texts
    and rows without an id are left alone;
    repeated rows of one document are read as one.
    """
    words = F.col("words")
    place = F.struct("doc_id", "line")
    plain = F.trim(F.lower("text"), F.lit(WHITE_SPACE))
    hashed = (_lines(docs, id_col, text_col).filter(F.length(F.trim("text", F.lit(WHITE_SPACE))) > 0)
              .select("doc_id", "line", plain.alias("text"))
              .select("doc_id", "line", "text", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")))
    n = F.length("words") - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1
    filled = (hashed.select("doc_id", "line", "a", "b", _spaced(F.col("text")).alias("words"))
              .select("doc_id", "line", "a", "b", "words", n.alias("n"))
              .select("doc_id", "line", "a", "b", F.when(F.col("n") >= min_words, _half_keys(words, F.col("n"))).alias("halves")))
    folder = new_output_dir(docs.sparkSession, "distinct_lines")
    (filled.groupBy("a", "b").agg(F.min(F.struct("doc_id", "line", "halves")).alias("kept"), F.count("*").alias("n"))
     .select("a", "b", "n", "kept.*").write.parquet(folder))
    first = docs.sparkSession.read.parquet(folder)

    repeats = first.filter(F.col("n") > 1).select(
        "a", "b", F.col("doc_id").alias("kept_doc_id"), F.col("line").alias("kept_line"))
    exact = (hashed.drop("text").join(repeats, ["a", "b"])
             .filter(place != F.struct("kept_doc_id", "kept_line"))
             .select("doc_id", "line", "kept_doc_id", "kept_line", F.lit(0).alias("edits")))

    halves = first.select("doc_id", "line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).filter(F.col("n") > 1).select("half")
    wanted = (halves.join(shared, "half").groupBy("doc_id").agg(F.collect_set("line").alias("wanted")))
    near = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(wanted, "doc_id")
            .select("doc_id", "wanted", F.posexplode(F.split("text", "\n")).alias("line", "text"))
            .filter(F.array_contains("wanted", F.col("line")))
            .select("doc_id", "line", F.lower("text").alias("text")).distinct())
    folder = new_output_dir(docs.sparkSession, "similar_lines")
    near.write.parquet(folder)
    near = docs.sparkSession.read.parquet(folder).select("doc_id", "line", F.split(_spaced(F.col("text")), " ").alias("words"))
    at = lambda shift: F.transform("words", lambda w, i: F.xxhash64(w, i - shift))
    keys = (near.select("doc_id", "line", _combined(at(0)).alias("here"), _combined(at(1)).alias("moved"))
            .select("doc_id", "line", F.explode(_variants(F.col("here"), F.col("moved"))).alias("v"))
            .select("doc_id", "line", "v.*"))
    earliest = lambda kind: F.min(F.when(F.col("kind") == kind, F.struct("doc_id", "line", "cut"))).alias(kind)
    groups = (keys.groupBy("key").agg(F.count("*").alias("n"), earliest("w"), earliest("d"), earliest("s"))
              .filter(F.col("n") > 1).drop("n"))
    mate = F.when(F.col("kind") == "w", F.least("w", "d")).when(F.col("kind") == "d", F.col("w")).otherwise(F.col("s"))
    pairs = (keys.join(groups, "key").select("doc_id", "line", "cut", mate.alias("mate"))
             .filter(F.struct("mate.doc_id", "mate.line") < place)
             .select("doc_id", "line", "cut", F.col("mate.doc_id").alias("kept_doc_id"),
                     F.col("mate.line").alias("kept_line"), F.col("mate.cut").alias("kept_cut")).distinct())
    kept_words = near.select(F.col("doc_id").alias("kept_doc_id"), F.col("line").alias("kept_line"),
                             F.col("words").alias("kept_words"))
    one_word = (pairs.join(near, ["doc_id", "line"]).join(kept_words, ["kept_doc_id", "kept_line"])
                .filter(_without(words, F.col("cut")) == _without(F.col("kept_words"), F.col("kept_cut")))
                .groupBy("doc_id", "line").agg(F.min(F.struct("kept_doc_id", "kept_line")).alias("kept"))
                .select("doc_id", "line", "kept.*", F.lit(1).alias("edits")))
    return exact.unionByName(one_word)


def remove_lines(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """The documents without their repeated lines; those of which no word is left are dropped.

    Documents without repeated lines stay as they are, empty ones included.
    """
    gone = repeats.groupBy("doc_id").agg(F.collect_set("line").alias("_gone"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    return (docs.join(gone, "doc_id", "left")
            .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept))
            .filter(F.col("_gone").isNull() | (F.size(word_array(F.col("text"))) > 0)).drop("_gone"))
