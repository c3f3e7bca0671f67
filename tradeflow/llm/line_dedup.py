"""Remove lines that repeat, exactly or up to a few edits, across documents.

Two lines within ``MAX_EDITS`` edits must agree on one of ``MAX_EDITS`` + 1
segments of the shorter line: each edit can spoil one segment at most. So each
line is indexed under its segments, and probes the index of every length it
could match with the substrings that an alignment of that few edits allows.
Lines that meet in the index are compared by edit distance, computed in a band
as wide as the edits allowed. Short lines, which so many edits can turn into
others, only count as repeated when they are equal. Everything runs as Spark
SQL expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.few_matches import join_few
from tradeflow.llm.links import link_buckets
from tradeflow.session import materialize

#: Edits (a character put in, left out or replaced) that leave a line the same.
MAX_EDITS = 2
#: Shorter lines repeat only lines equal to them: a few edits can change what
#: a short line says.
LEAST_CHARS = 60
#: Shorter lines with fewer words are left alone: brackets, names and headings
#: recur in honest texts.
LEAST_WORDS = 5
#: Scripts without spaces between words; each character counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
#: Letters whose counts tell most different lines apart.
LETTERS = ascii_lowercase


def _segment_keys(line: Column, length: Column) -> Column:
    """The index entries of a line: its own segments, and for every shorter
    length the substrings that could be a segment of a line of that length.

    Segment ``i`` can have moved by at most ``i`` places, as there is room for
    one edit in each segment before it, and likewise counted from the end.
    """
    segments = MAX_EDITS + 1
    keys = []
    for shorter in range(MAX_EDITS + 1):
        other = length - shorter
        size, longer = F.floor(other / segments), other % segments
        for i in range(segments):
            # The last segments take the characters left over by the division.
            extra = F.greatest(F.lit(i - segments) + longer, F.lit(0))
            width = size + F.when(longer >= segments - i, 1).otherwise(0)
            for move in range(max(-i, shorter - (MAX_EDITS - i)), min(i, shorter + MAX_EDITS - i) + 1):
                start = (size * i + extra + move + 1).cast("int")
                keys.append(F.xxhash64(other.cast("int"), F.lit(i), F.substring(line, start, width.cast("int"))))
    return F.array(*keys)


def _letter_counts(line: Column) -> Column:
    """How often each of the ``LETTERS`` stands in a line."""
    return F.array(*(F.char_length(line) - F.char_length(F.replace(line, F.lit(letter), F.lit("")))
                     for letter in LETTERS))


def _counts_allow(a: Column, b: Column) -> Column:
    """Whether letter counts leave two lines within ``MAX_EDITS``: an edit
    changes one count by one, or, where it replaces a letter, two."""
    apart = reduce(add, (F.abs(a[at] - b[at]) for at in range(len(LETTERS))))
    return apart <= 2 * MAX_EDITS


def _lines(docs: DataFrame) -> DataFrame:
    words = rf"(?:(?:[{UNSPACED}]|[^\s{UNSPACED}]++)\s*+){{{LEAST_WORDS}}}"
    return (docs.where("doc_id is not null")
            .select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
            .where((F.char_length("line") >= LEAST_CHARS) | F.col("line").rlike(words))
            .withColumn("id", F.xxhash64("line")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that repeat an earlier one: ``doc_id``, ``line_no`` (from 0) and
    the place of the first line of their group, ``first_doc_id`` and
    ``first_line_no``. Earlier means a smaller ``doc_id``, then ``line_no``.

    A line is known by a 64-bit hash of its text.
    """
    lines = _lines(docs.select("doc_id", "text"))
    # The only pass over all texts; what follows reads the columns it needs.
    length = F.char_length("line")
    places = materialize(lines.select("id", "doc_id", "line_no", F.when(
        length >= LEAST_CHARS, _segment_keys(F.col("line"), length)).alias("buckets")))

    at = F.struct("doc_id", "line_no")
    copies = materialize(places.groupBy("id").agg(F.count("*").alias("count"), F.min(at).alias("first"))
                         .where("count > 1").select("id", "first"))
    # Each different line enters the index once, however many copies it has.
    different = (join_few(places.where("buckets is not null"), copies, "id", "left")
                 .where(F.col("first").isNull() | (at == F.col("first"))).select("id", "buckets"))

    def load(ids: DataFrame) -> DataFrame:
        return (join_few(lines, ids, "id", "left_semi").groupBy("id").agg(F.any_value("line").alias("payload"))
                .withColumn("traits", _letter_counts(F.col("payload"))))

    near = link_buckets(different, load, lambda a, b: F.levenshtein(a, b, MAX_EDITS) >= 0, _counts_allow)
    # Lines that occur once and have no near match are not looked at again.
    often = materialize(copies.select("id").join(near, "id", "full")
                        .select("id", F.coalesce("component", "id").alias("component")))
    repeated = materialize(join_few(places.select("id", at.alias("at")), often, "id", "inner").select("component", "at"))
    firsts = repeated.groupBy("component").agg(F.min("at").alias("first"))
    return (repeated.join(firsts, "component").where("at != first")
            .select("at.doc_id", "at.line_no", F.col("first.doc_id").alias("first_doc_id"),
                    F.col("first.line_no").alias("first_line_no")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Take out every line that repeats an earlier one; the first one stays.

    All columns are kept; ``text`` loses the repeated lines, and
    ``n_lines`` and ``n_repeated`` (both bigint) are added or replaced. Lines
    under ``LEAST_CHARS`` characters go only if they equal an earlier one and
    have ``LEAST_WORDS`` words. Null and empty texts and rows without ``doc_id``
    stay as they are. Rows that share a ``doc_id`` are taken for one
    document: a line is never a repetition of itself in a repeated row.
    """
    docs = docs.drop("n_lines", "n_repeated")
    repeated = materialize(repeated_lines(docs).groupBy("doc_id")
                           .agg(F.collect_set("line_no").alias("_repeated")))
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_repeated"))
    shorter = F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")
    count = F.coalesce(F.size("_repeated"), F.lit(0))
    return (join_few(docs, repeated, "doc_id", "left").select(
        *(F.when(F.col("_repeated").isNotNull(), shorter).otherwise(F.col("text")).alias("text")
          if name == "text" else F.col(name) for name in docs.columns),
        F.when(F.col("text").isNotNull(), F.size(lines)).otherwise(0).cast("bigint").alias("n_lines"),
        F.greatest(count, F.lit(0)).cast("bigint").alias("n_repeated")))
