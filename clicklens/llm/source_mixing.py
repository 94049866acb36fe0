"""Mix the sources of a corpus to target weights by Poisson replication.

Each text is repeated a random number of times whose mean is its source's
target repetition rate. The number comes from inverting the Poisson
distribution at a hash of doc_id, so a rerun draws the same mixture and no
task needs to know about another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from clicklens.llm.frames import small_side, stored

#: A larger repetition rate is split into equal parts of at most this size.
LARGEST_RATE = 500


def source_rates(docs: DataFrame, target: Column | str = "sqrt(characters)",
                 total_characters: int | None = None) -> DataFrame:
    """One row per source: its size in `characters`, `share` of the mixture and repetition `rate`.

    `target` is the weight of a source as an expression over `source`,
    `characters` and `texts`; null, negative and zero weights leave a source
    out. The mixture holds about `total_characters`, by default as many as
    `docs`. Texts without a source form a source of their own (null). A source
    without characters has rate 0.
    """
    weight = F.expr(target) if isinstance(target, str) else target
    sizes = (docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("characters"),
                                        F.count("*").alias("texts"))
             .withColumn("weight", F.greatest(F.coalesce(weight.cast("double"), F.lit(0.0)), F.lit(0.0))))
    sizes = stored(sizes.where("characters > 0"), "source-sizes")
    whole = sizes.agg(F.sum("weight"), F.sum("characters")).first()
    size = float(total_characters if total_characters is not None else whole[1] or 0)
    return (sizes.withColumn("share", F.col("weight") / F.lit(float(whole[0] or 1.0)))
            .withColumn("rate", F.col("share") * F.lit(size) / F.col("characters")))


def _uniform(seed: int, *columns: Column | str) -> Column:
    """A number above 0 and below 1 that follows from the columns and the seed."""
    return (F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))


def poisson_count(rate: Column, uniform: Column) -> Column:
    """The number k whose Poisson distribution function first reaches `uniform`.

    Beyond `LARGEST_RATE`, where exp(-rate) comes close to vanishing, several
    counts of equal smaller rates are added up, which is a Poisson count, too.
    The second and later ones take their numbers from a hash of `uniform`.
    """
    # State: steps so far, probability of exactly that many, and of at most that many.
    def inverted(rate: Column, uniform: Column) -> Column:
        # State: steps so far, probability of exactly that many, and of at most that many.
        start = F.struct(F.lit(0).alias("k"), F.exp(-rate).alias("p"), F.exp(-rate).alias("below"))

        def step(state: Column, k: Column) -> Column:
            p = state["p"] * rate / k
            return F.when(state["below"] >= uniform, state).otherwise(
                F.struct(k.cast("int").alias("k"), p.alias("p"), (state["below"] + p).alias("below")))

        steps = F.sequence(F.lit(1), (rate + 12 * F.sqrt(rate) + 12).cast("int"))
        return F.aggregate(steps, start, step, lambda state: state["k"])

    parts = F.ceil(rate / LARGEST_RATE).cast("int")
    added = F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda total, part: total + inverted(
        rate / parts, F.when(part == 1, uniform).otherwise(_uniform(0, uniform, part))))
    return F.when(rate <= 0, F.lit(0)).when(rate <= LARGEST_RATE, inverted(rate, uniform)).otherwise(added)


def mixed_sources(docs: DataFrame, target: Column | str = "sqrt(characters)",
                  total_characters: int | None = None, seed: int = 17) -> DataFrame:
    """`docs` with each text repeated to meet the target weights, in random order.

    `docs` has doc_id, text and source; all its columns are returned. Rows are
    dealt to partitions and ordered within them by a hash, so any part of the
    result is a fair sample of the mixture. Rows repeating a doc_id are
    repeated alike; texts without a doc_id share one draw per text. See
    `source_rates` for missing sources and weights.
    """
    rates = source_rates(docs, target, total_characters).select(F.col("source").alias("rated"), "rate")
    draw = _uniform(seed, F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")))
    drawn = docs.select(F.struct("*").alias("doc"), "source", "doc_id", draw.alias("draw"))
    return (drawn.join(small_side(rates), F.col("source").eqNullSafe(F.col("rated")))
            .withColumn("copies", poisson_count(F.col("rate"), F.col("draw")))
            .where("copies > 0")
            .select("doc", "doc_id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .withColumn("place", F.xxhash64("doc_id", "copy", F.lit(seed + 1)))
            .repartition("place").sortWithinPartitions("place")
            .select("doc.*"))
