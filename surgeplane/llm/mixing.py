"""Entropy balancing: document rates that meet word targets per source,
rounded into whole copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeplane.llm.tables import WORD_PATTERN, bucket_count, group_key, numbered, read_corpus, row_hash, stored

#: Most copies of one document, and of a source's words, in the mix.
MAX_COPIES = 3
#: Relative weights of the sources in name order, repeating.
WEIGHTS = (1, 2, 3)

_STEPS = 40
_TOLERANCE = 1e-6


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per source: its words, and its target.

    Targets share out all words by weight.  A source's target stops at
    ``max_copies`` times its words and the excess goes to the others by weight
    until no target is above its limit: sources are capped in order of limit
    over weight, for as long as that ratio is below what an even share of the
    remaining words would give.
    """
    every = Window.orderBy(F.col("__null"), F.col("__source"))
    repeating = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("__order", F.lit(len(weights))) + 1)
    ordered = (
        sizes.groupBy("__source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
        .withColumn("__null", F.col("__source") == "-")
        .withColumn("__order", (F.row_number().over(every) - 1).cast("int"))
        .withColumn("__weight", repeating)
        .withColumn("__limit", (F.col("source_size") * max_copies).cast("double"))
        .withColumn("__ratio", F.col("__limit") / F.col("__weight"))
    )
    by_ratio = Window.orderBy("__ratio", "__order")
    earlier, onward = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("__limit").over(earlier), F.lit(0.0))
    level = ordered.withColumn("__level", left / F.sum("__weight").over(onward))
    # The level at the first source that is not capped is the common one.
    free = F.min(F.when(F.col("__ratio") > F.col("__level"), F.struct("__ratio", "__order", "__level"))).over(everything)
    return level.withColumn("__common", free["__level"]).select(
        "__source", "source_size",
        F.when(F.col("__common").isNull(), F.col("__limit"))
        .otherwise(F.least(F.col("__limit"), F.col("__common") * F.col("__weight"))).alias("target"),
    )


def balance(cells: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """The tilt of each source that makes its expected words equal its target.

    The rates minimise the relative entropy to taking every document once,
    with rates kept below ``max_copies``, under one word constraint per source.
    The dual is convex with one multiplier per source; a document of ``size``
    words then has odds tilted by ``exp(tilt * size / scale)``.  Each Newton
    step is one aggregate over the size counts; steps that leave the known
    bracket are replaced by its middle.
    """
    word_mean = F.sum(F.col("docs") * F.col("size") * F.col("size")) / F.sum(F.col("docs") * F.col("size"))
    state = cells.groupBy("__source").agg(
        word_mean.alias("scale"), F.lit(0.0).alias("tilt"), F.lit(-1e9).alias("low"), F.lit(1e9).alias("high"), F.lit(1.0).alias("gap")
    )
    state = stored(state, "mixing-tilt")
    rate, words = _rate(max_copies), F.col("docs") * F.col("size")
    slope = rate * (1 - rate / max_copies) * F.col("size") / F.col("scale")
    for _ in range(_STEPS):
        sums = cells.join(state, "__source").groupBy("__source", "scale", "tilt", "low", "high").agg(
            (F.sum(words * rate) - F.first("target")).alias("excess"), F.sum(words * slope).alias("slope"), F.first("target").alias("target")
        )
        bracketed = sums.withColumns({
            "low": F.when(F.col("excess") <= 0, F.col("tilt")).otherwise(F.col("low")),
            "high": F.when(F.col("excess") >= 0, F.col("tilt")).otherwise(F.col("high")),
        })
        # No step goes farther than this while one side of the bracket is open.
        reach = 2 * (1 + F.abs("tilt"))
        lowest, highest = F.greatest("low", F.col("tilt") - reach), F.least("high", F.col("tilt") + reach)
        newton = F.col("tilt") - F.col("excess") / F.greatest("slope", F.lit(1e-300))
        step = F.when((newton > lowest) & (newton < highest), newton).otherwise((lowest + highest) / 2)
        gap = F.abs("excess") / F.greatest("target", F.lit(1.0))
        state = stored(
            bracketed.select("__source", "scale", step.alias("tilt"), "low", "high", gap.alias("gap")), "mixing-tilt"
        )
        if (state.agg(F.max("gap")).head()[0] or 0.0) < _TOLERANCE:
            break
    return state.select("__source", "scale", "tilt")


def _rate(max_copies: int):
    odds = F.exp(F.least(F.col("tilt") * F.col("size") / F.col("scale"), F.lit(500.0)))
    return max_copies * odds / (max_copies - 1 + odds)


def _whole_copies(cells: DataFrame, max_copies: int) -> DataFrame:
    """Whole copies per source and size: ``copies`` for the cell's ``docs``.

    Running totals of the expected copies, from the largest size down, are
    rounded; this misses the target by half the largest document at most.
    Three passes then add or take single copies, largest first, that fit in
    what is missing, each of which at least halves it while any copy fits.
    """
    down = Window.partitionBy("__source").orderBy(F.desc("size"))
    upto = down.rowsBetween(Window.unboundedPreceding, 0)
    earlier = down.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("__source")
    limit = F.col("docs") * max_copies
    out = cells.withColumn("__sum", F.floor(F.sum("expected").over(upto) + 0.5)).withColumn(
        "copies", F.least(limit, F.greatest(F.lit(0), F.col("__sum") - F.lag("__sum", 1, 0).over(down)))
    )
    for _ in range(3):
        missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(whole)
        room = F.when(F.col("size") > F.abs("__missing"), 0).when(F.col("__missing") > 0, limit - F.col("copies")).otherwise(F.col("copies"))
        left = F.abs("__missing") - F.coalesce(F.sum(F.col("__room") * F.col("size")).over(earlier), F.lit(0))
        step = F.greatest(F.lit(0), F.least(F.col("__room"), F.floor(F.col("__left") / F.col("size"))))
        out = (
            out.withColumn("__missing", missing).withColumn("__room", room).withColumn("__left", left)
            .withColumn("copies", F.col("copies") + F.signum("__missing").cast("long") * step)
        )
    return out.select("__source", "size", "copies", "source_size", "target")


def mix_to_targets(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    weights=WEIGHTS,
    max_copies: int = MAX_COPIES,
    seed: int = 20260302,
) -> DataFrame:
    """Adds ``mix_size`` (the document's words), ``mix_source_size``,
    ``mix_target`` and ``mix_copies`` to every document.

    Rates depend on source and size only, so all of the solving runs on one row
    per source and distinct size; the copies of such a cell are then dealt to
    its documents in a seeded order.  Documents without words are taken once.  A
    null source is a source of its own and comes last.  Repeated rows count as
    documents of their own; an empty table gives an empty result.  Existing
    ``mix_*`` columns are replaced.
    """
    docs = docs.drop("mix_size", "mix_source_size", "mix_target", "mix_copies")
    sized = docs.withColumns({
        "mix_size": F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long"),
        "__source": group_key(F.col(source)),
    })
    sizes = stored(
        sized.groupBy("__source", F.col("mix_size").alias("size")).agg(F.count(F.lit(1)).alias("docs")), "mixing-sizes"
    )
    targets = stored(source_targets(sizes, weights, max_copies), "mixing-targets")
    cells = sizes.filter("size > 0").join(targets, "__source")
    tilted = cells.join(balance(cells, max_copies), "__source")
    full = F.col("target") >= F.col("source_size") * max_copies * (1 - 1e-9)
    expected = F.when(full, F.lit(float(max_copies))).otherwise(_rate(max_copies)) * F.col("docs")
    copies = _whole_copies(tilted.withColumn("expected", expected), max_copies)
    empty = sizes.filter("size = 0").join(targets, "__source").select(
        "__source", "size", F.col("docs").alias("copies"), "source_size", "target"
    )
    solved = copies.unionByName(empty).select(
        "__source", F.col("size").alias("mix_size"), F.col("copies").alias("__copies"),
        F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"),
    )

    rows = sizes.agg(F.sum("docs")).head()[0] or 0
    dealt = numbered(
        sized.withColumn("__hash", row_hash(docs, seed)).withColumn(
            "__bucket", F.pmod("__hash", F.lit(bucket_count(rows)))
        ),
        ["__source", "mix_size"], "__bucket", ["__hash"], "__rank", "__docs",
    )
    extra = (F.col("__rank") < F.expr("__copies % __docs")).cast("long")
    return dealt.join(solved, ["__source", "mix_size"]).select(
        *docs.columns, "mix_size", "mix_source_size", "mix_target",
        (F.expr("__copies div __docs") + extra).cast("int").alias("mix_copies"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document repeated as often as it is taken, with
    the columns of ``docs``."""
    mixed = mix_to_targets(docs, **options)
    return mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("mix_copies")))).select(*docs.columns)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's
    words and target."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_to_targets(docs).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_copies") * F.col("mix_size")).alias("taken"),
    )
