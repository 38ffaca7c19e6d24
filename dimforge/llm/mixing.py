"""Mix sources to target weights by Poisson replication.

Every document of a source is repeated a Poisson-distributed number of times whose
mean is the source's repetition rate: target share of the mix divided by its present
share. The draw inverts the Poisson distribution at a uniform number hashed from the
document's id, so it needs no state, and a rerun or a lost task repeats it exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.tables import stored


def poisson_cdf(rate: Column) -> Column:
    """Array of P(X <= k) for k = 0, 1, ... up to where the tail is below double precision."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")

    def add(done: Column, k: Column) -> Column:
        log_p = done["log_p"] + F.ln(rate / k)
        return F.struct(log_p.alias("log_p"), F.array_append(done["cdf"], F.element_at(done["cdf"], -1) + F.exp(log_p)).alias("cdf"))

    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("cdf"))
    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda done: done["cdf"])).otherwise(
        F.array(F.lit(1.0))
    )


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) from a 64-bit hash of the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def repetition_rates(
    docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.7, epochs: float = 1.0
) -> DataFrame:
    """(source, rate): how often each source's documents are repeated on average.

    weights are the sources' shares of the mixed text, in any unit; a source that is not
    named gets none. Without weights, a source of b bytes gets the weight b ** exponent,
    which lifts small sources. epochs is the size of the mix relative to the input.
    A source whose texts are all empty keeps each document once.
    """
    sizes = stored(docs.groupBy("source").agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size")), "source-sizes")
    if weights is None:
        weight = F.pow("size", F.lit(exponent))
    else:
        named = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else None
        weight = F.lit(0.0) if named is None else F.coalesce(named[F.coalesce("source", F.lit(""))], F.lit(0.0))
    weight = F.when(F.col("size") > 0, weight).otherwise(0.0)
    total, all_weights = sizes.agg(F.sum("size"), F.sum(weight)).first()
    if not all_weights:
        return sizes.select("source", F.lit(1.0 if weights is None else 0.0).alias("rate"))
    share = weight / F.lit(float(all_weights))
    return sizes.select("source", F.when(F.col("size") > 0, share * F.lit(epochs * float(total)) / F.col("size")).otherwise(1.0).alias("rate"))


def mix(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.7,
    epochs: float = 1.0,
    seed: int = 17,
    copy_column: str | None = "copy",
) -> DataFrame:
    """The mixed corpus in random order: the columns of docs and copy (1, 2, ... per document).

    copy_column names the added column; one of docs with that name is replaced. With None
    nothing is added or replaced. Null is a source like any other. Rows with
    equal doc_id get equal counts; a row without doc_id is drawn by its text. Texts may
    be null or empty. An empty table stays empty.
    """
    rates = stored(
        repetition_rates(docs, weights, exponent, epochs).select("source", poisson_cdf(F.col("rate")).alias("cdf")), "source-rates"
    )
    key = F.coalesce(F.col("row.doc_id").cast("string"), F.concat(F.lit("text:"), F.coalesce("row.text", F.lit(""))))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns if c != copy_column)).alias("row"))
    drawn = rows.join(rates, F.col("row.source").eqNullSafe(F.col("source"))).select(
        "row", F.xxhash64(F.lit(seed), key).alias("key"), F.size(F.filter("cdf", lambda p: p <= uniform(F.lit(seed), key))).alias("copies")
    )
    copies = drawn.where("copies > 0").select("row", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    place = F.xxhash64("key", "copy")
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("row.*", *([F.col("copy").alias(copy_column)] if copy_column else []))
