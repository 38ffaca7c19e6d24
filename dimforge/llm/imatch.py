"""I-Match fingerprints over randomised lexicons.

The lexicon holds the terms of medium document frequency: common terms say little about
a document and rare ones are easily lost. A document's fingerprint hashes the sorted
distinct terms it shares with the lexicon and, besides, with many random subsets of it.
An edit changes only the hashes of those subsets that hold a changed term, so the share
of equal hashes tells how alike two documents are. The subsets come in several sizes,
from a quarter of the lexicon to a thousandth, for texts of any length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.tables import stored

#: Subsets of the lexicon: (a subset holds one term in so many, number of such subsets).
SUBSETS = ((1, 1), (4, 4), (16, 16), (64, 16), (256, 16), (1024, 16))
DIGITS = 6
EMPTY = "-" * DIGITS


def terms(text: Column) -> Column:
    """Distinct lower-case words of a text."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != ""))


def code(term: Column) -> Column:
    return F.xxhash64(F.lit(3), term)


def lexicon(docs: DataFrame, low: float = 0.005, high: float = 0.05) -> DataFrame:
    """(term, code) of the terms found in between low and high of all documents.

    It holds at most (mean distinct terms of a document) / low terms, however many
    documents there are, so it can be broadcast.
    """
    found = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    n = docs.count()
    return found.where(F.col("count").between(math.ceil(low * n), math.floor(high * n))).select(
        "term", code(F.col("term")).alias("code")
    )


def _subsets(codes: Column, one_in: int, count: int) -> Column:
    """The terms of the first ``count`` of ``one_in`` random subsets."""
    number = lambda c: F.shiftright(c, 7).bitwiseAND(F.lit(one_in - 1).cast("long"))
    # Terms of other subsets go first, so that each subset only looks through the rest.
    near = codes if count == one_in else F.filter(codes, lambda c: number(c) < count)
    ids = F.array(*(F.lit(i).cast("long") for i in range(count)))
    return F.flatten(F.transform(F.array(near), lambda rest: F.transform(ids, lambda i: F.filter(rest, lambda c: number(c) == i))))


def _hashes(codes: Column) -> Column:
    """Hashes of a document's sorted terms, one for each subset; a text without terms has only the first."""
    digits = lambda h: F.lower(F.substring(F.lpad(F.hex(h), 16, "0"), 1, DIGITS))
    parts = F.concat(*(_subsets(codes, one_in, count) for one_in, count in SUBSETS))
    return F.transform(parts, lambda part, i: F.when((F.size(part) > 0) | (i == 0), digits(F.xxhash64(part))).otherwise(EMPTY))


def _fingerprint(codes: Column, all_codes: Column) -> Column:
    """Hashes of a text's lexicon terms, all empty if it has none, and of all its terms."""
    none = F.array_repeat(F.lit(EMPTY), sum(count for _, count in SUBSETS))
    by_lexicon = F.when(F.size(codes) > 0, _hashes(codes)).otherwise(none)
    return F.struct(by_lexicon.alias("lexicon"), _hashes(all_codes).alias("all"))


def compare(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints: by lexicon terms if both texts have some, else by all terms."""
    in_lexicon = (a["lexicon"][0] != EMPTY) & (b["lexicon"][0] != EMPTY)
    return F.when(in_lexicon, likeness(a["lexicon"], b["lexicon"])).otherwise(likeness(a["all"], b["all"]))


def likeness(a: Column, b: Column) -> Column:
    """How alike two lists of hashes are, from 0 to 1.

    The share of equal hashes among those that have terms on either side, taken at the
    subset size that shows the most; a size counts only if enough of its subsets have terms.
    """
    shares, start = [(F.element_at(a, 1) == F.element_at(b, 1)).cast("double")], 2
    for _, count in SUBSETS[1:]:
        pairs = F.arrays_zip(F.slice(a, start, count).alias("a"), F.slice(b, start, count).alias("b"))
        with_terms = F.size(F.filter(pairs, lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY)))
        equal = F.size(F.filter(pairs, lambda p: (p["a"] == p["b"]) & (p["a"] != EMPTY)))
        shares.append(F.when(with_terms >= 4, equal / with_terms).otherwise(0.0))
        start += count
    return F.greatest(*shares)


def _range_of(key: Column, cuts: list[int]) -> Column:
    """Number of cuts at or below the key, found in two steps of about sqrt(len(cuts)) comparisons."""
    if not cuts:
        return F.lit(0)
    width = math.isqrt(len(cuts)) + 1
    blocks = [cuts[i : i + width] for i in range(0, len(cuts), width)]
    block = F.size(F.filter(F.array(*(F.lit(b[0]).cast("long") for b in blocks)), lambda c: c <= key))
    table = F.array(*(F.array(*(F.lit(c).cast("long") for c in b)) for b in blocks))
    return F.when(key.isNull() | (block == 0), 0).otherwise(
        (block - 1) * width + F.size(F.filter(F.element_at(table, F.greatest(block, F.lit(1))), lambda c: c <= key))
    )


def with_next(docs: DataFrame) -> DataFrame:
    """Rows in ranges of ascending doc_id, each range followed by the first row of the next one.

    Returns range, closing, doc_id, text, next_text. A row marked closing only stands for
    "the row after the range" and is dropped in the end; the last range is closed by the
    table's first row. This finds every row's successor with one shuffle and no global sort.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = [i / parts for i in range(1, parts)]
    found, lowest, nulls = rows.agg(
        F.percentile_approx("doc_id", points, 20 * parts), F.min("doc_id"), F.count_if(F.col("doc_id").isNull())
    ).first()
    cuts = sorted(set(found or []))
    placed = rows.select(
        "*", _range_of(F.col("doc_id"), cuts).alias("own"), _range_of(F.try_subtract("doc_id", F.lit(1)), cuts).alias("before")
    )
    own, before = F.col("own"), F.col("before")
    mark = lambda where, closing: F.struct(where.cast("int").alias("range"), F.lit(closing).alias("closing"))
    first = rows.where(F.col("doc_id").isNull() if nulls else F.col("doc_id") == F.lit(lowest)).orderBy("text").limit(1)
    dealt = placed.select(
        F.explode(F.when(own != before, F.array(mark(own, False), mark(before, True))).otherwise(F.array(mark(own, False)))).alias("at"),
        "doc_id",
        "text",
    ).union(first.select(mark(F.lit(len(cuts)), True).alias("at"), "doc_id", "text"))
    return dealt.select("at.*", "doc_id", "text").withColumn("next_text", F.lead("text").over(in_order()))


def in_order():
    return Window.partitionBy("range").orderBy("closing", "doc_id", "text")


def compare_edited(docs: DataFrame, low: float = 0.005, high: float = 0.05) -> DataFrame:
    """Fingerprint every text and a copy with its last quarter replaced, and compare them.

    The last floor(n_chars / 4) characters give way to the first as many of the next text
    in ascending doc_id (after the last, the first text). Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next: likeness to
    the edited text and to the next text.

    Null texts count as empty. Rows without doc_id come first, equal ids are ordered by
    text; both are kept. A fingerprint also holds hashes of all terms, by which texts without
    any term of the lexicon are compared. Equal texts have equal fingerprints. Other columns of docs are ignored.
    """
    known = stored(lexicon(docs, low, high), "lexicon")
    text = F.col("text")
    n, tail = F.char_length(text), F.floor(F.char_length(text) / 4).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), n - tail), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), tail))
    rows = with_next(docs).select("range", "closing", "doc_id", "text", n.cast("long").alias("n_chars"), edited.alias("edited"))
    rows = rows.select(
        "range", "closing", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        terms(text).alias("own"), terms(F.col("edited")).alias("other"),
    )
    word = lambda term, side, own, other: F.struct(term.alias("term"), F.lit(side).alias("side"), own.alias("own"), other.alias("other"))
    none = F.lit(None).cast("array<long>")
    tagged = lambda c, side: F.transform(c, lambda w: word(w, side, none, none))
    all_codes = lambda c: F.sort_array(F.transform(c, code))
    # Keeps every row, and brings the codes of all its terms.
    no_term = F.array(word(F.lit(None).cast("string"), 0, all_codes(F.col("own")), all_codes(F.col("other"))))
    rows = rows.select(
        "range", "closing", "doc_id", "n_chars", "edited_sha256", F.monotonically_increasing_id().alias("row"),
        F.concat(
            no_term, tagged(F.array_intersect("own", "other"), 3), tagged(F.array_except("own", "other"), 1), tagged(F.array_except("other", "own"), 2)
        ).alias("words"),
    )
    words = rows.withColumn("word", F.explode("words")).drop("words")
    keys = ["range", "row", "closing", "doc_id", "n_chars", "edited_sha256"]
    codes = lambda side: F.sort_array(F.collect_list(F.when(F.col("word.side").bitwiseAND(side) != 0, F.col("code"))))
    whole = lambda side: F.first(f"word.{side}", ignorenulls=True)
    marked = lambda side: _fingerprint(F.col(side), F.col(f"{side}_all")).alias(side)
    prints = (
        words.join(F.broadcast(known), F.col("word.term") == F.col("term"), "left")
        .where("code is not null or word.side = 0")
        .groupBy(*keys)
        .agg(codes(1).alias("own"), codes(2).alias("other"), whole("own").alias("own_all"), whole("other").alias("other_all"))
        .select(*keys, marked("own"), marked("other"))
    )
    order = Window.partitionBy("range").orderBy("closing", "doc_id", "row")
    own, other, following = F.col("own"), F.col("other"), F.col("following")
    return (
        prints.withColumn("following", F.lead("own").over(order))
        .where(~F.col("closing"))
        .select(
            "doc_id", "n_chars", "edited_sha256",
            F.concat_ws("", "own.lexicon", "own.all").alias("fingerprint"), F.concat_ws("", "other.lexicon", "other.all").alias("edited_fingerprint"),
            compare(own, other).alias("near_edited"), compare(own, following).alias("near_next"),
        )
    )
