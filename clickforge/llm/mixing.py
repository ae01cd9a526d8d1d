"""Mixing of text sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots. Slot ``i`` takes the ``i``-th point of the golden-ratio
sequence, and the cumulative shares of the sources map that point to a source: after any
number of slots each source has had its share, to within a few slots. Each source is an
endless stream of its shuffled documents, cut into blocks of equally many words; the n-th
slot of a source takes the n-th block of its stream. A source that is asked for more than
it holds starts over, three times at most. Each source's last block is cut where its words
reach the target; sources that the schedule leaves short get their last slots after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.llm.common import table
from clickforge.operators.encoding import dense_codes

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
SLOTS = 1 << 20
CELLS = 1 << 14   # parts of [0, 1) by which points find their sources
_GOLDEN = (5 ** 0.5 - 1) / 2
_LOW = 1 << 20
_GOLDEN_HIGH = (((5 ** 0.5 - 1) / 2) * _LOW) % 1.0
_SHARDS = 4096


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """``sizes`` with a weight per source: ``weights`` in turn by code point, null last."""
    numbered = dense_codes(sizes.withColumn("__none", F.col("source").isNull()), ["__none", "source"], "__n")
    pick = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("__n") % len(weights))
    return numbered.withColumn("weight", pick).drop("__n", "__none")


def targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to (source, source_size, weight): shares of all words by weight.

    A source gets ``max_epochs`` times its size at most; what is over goes to the others by
    weight, again and again until none is above. Each turn is one small aggregate.
    """
    cap = F.col("source_size") * float(max_epochs)
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words per unit of weight
    while True:
        full = F.col("weight") * level >= cap
        row = sizes.agg(F.sum(F.when(full, cap)).alias("fixed"),
                        F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not row.open:
            break
        new = (total - (row.fixed or 0.0)) / row.open
        if new <= level * (1 + 1e-12):
            break
        level = new
    return sizes.withColumn("target", F.least(F.col("weight") * F.lit(level), cap))


def schedule(shares: DataFrame, slots: int) -> DataFrame:
    """(slot, source, turn): the source of each slot, and how often it had one before.

    ``shares`` has (source, target). Turns are counted in two steps, inside runs of slots
    and over the runs, so that no source's slots meet in one task.
    """
    numbered = dense_codes(shares.where("target > 0").withColumn("__none", F.col("source").isNull()),
                           ["__none", "source"], "__n").select("source", "target", "__n")
    # Ranges of the sources on [0, 1): one row per source with a share, and so few that a window holds them all.
    order = Window.orderBy("__n")
    end = F.sum("target").over(order) / F.sum("target").over(Window.partitionBy())
    bounds = numbered.withColumn("end", end).select(
        "__n", F.lag("end", 1, 0.0).over(order).alias("low"), F.when(F.lead("__n").over(order).isNotNull(), F.col("end")).otherwise(1.0).alias("high"))
    # A point meets only the ranges that reach into its cell.
    cell = lambda point: F.least(F.floor(point * CELLS), F.lit(CELLS - 1))
    bounds = bounds.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    i = F.col("slot")
    # i times the golden ratio modulo 1, in two parts so that doubles stay exact enough.
    point = (F.floor(i / _LOW) * F.lit(_GOLDEN_HIGH) % 1.0 + i % _LOW * F.lit(_GOLDEN)) % 1.0
    drawn = (shares.sparkSession.range(slots).withColumnRenamed("id", "slot").withColumn("point", point).withColumn("cell", cell(F.col("point")))
             .join(bounds, "cell").where("low <= point and point < high").select("slot", "__n", F.floor(i / 16384).alias("run")))
    per_run = drawn.groupBy("__n", "run").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("__n").orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    per_run = per_run.select("__n", "run", F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("__n", "run").orderBy("slot")) - 1
    return (drawn.withColumn("inside", inside).join(per_run, ["__n", "run"])
            .join(numbered.select("__n", "source"), "__n")
            .select("slot", "source", (F.col("before") + F.col("inside")).alias("turn")))


def shuffled_streams(docs: DataFrame, seed: int = 17) -> DataFrame:
    """Adds (start, place): each document's first word in its source's shuffled stream.

    Documents are ordered by a seeded hash. Starts are running sums within one of 4,096
    hash ranges plus the sum of the ranges before, so a hot source is spread over tasks.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    placed = docs.withColumn("__h", order).withColumn("__shard", F.shiftrightunsigned("__h", 52))
    per_shard = placed.groupBy("source", "__shard").agg(F.sum("size").alias("__words"))
    ahead = F.sum("__words").over(Window.partitionBy("source").orderBy("__shard")
                                  .rowsBetween(Window.unboundedPreceding, -1))
    per_shard = per_shard.select(F.col("source").alias("__source"), F.col("__shard").alias("__s"),
                                 F.coalesce(ahead, F.lit(0)).alias("__ahead"))
    own = Window.partitionBy("source", "__shard").orderBy("__h", "doc_id", "size")
    inside = F.coalesce(F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (placed.withColumns({"__inside": inside, "place": F.row_number().over(own)})
            .join(per_shard, F.col("source").eqNullSafe(F.col("__source")) & (F.col("__shard") == F.col("__s")))
            .withColumn("start", F.col("__ahead") + F.col("__inside"))
            .drop("__inside", "__ahead", "__source", "__s", "__h"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                  max_epochs: int = MAX_EPOCHS, slots: int = SLOTS) -> tuple[DataFrame, DataFrame]:
    """(mix, documents) of (doc_id, source, text).

    ``mix`` has a row per slot and document piece: (slot, source, doc_id, from_word,
    n_words). ``documents`` has (doc_id, size, source_size, target, taken), a row per input
    row. ``slots`` bounds the schedule's length: blocks hold all words over ``slots``, one
    word at least. Slots after the schedule may leave out numbers. Null sources are one source, null texts have no words; rows that repeat
    each other are documents of their own. An empty table gives empty results.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                        .cast("long").alias("size")).checkpoint()
    sizes = cyclic_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    shares = targets(sizes, max_epochs).checkpoint()
    total = shares.agg(F.sum("source_size")).first()[0] or 0
    block = max(1, -(-total // slots))
    slots = -(-total // block)
    turns = schedule(shares, slots).checkpoint()
    streams = shuffled_streams(sized).checkpoint()

    size, wanted, turn = F.col("source_size"), F.col("wanted"), F.col("turn")
    blocks = F.ceil(size / block)
    sizes_of = shares.select(F.col("source").alias("__from"), "source_size", "target", F.round("target").cast("long").alias("wanted"))
    # Turns that bring a source to its target, and those that the schedule doesn't have.
    numbered = dense_codes(shares.where("target > 0").withColumn("__none", F.col("source").isNull()), ["__none", "source"], "__n")
    had = turns.groupBy(F.col("source").alias("__had")).agg(F.count(F.lit(1)).alias("had"))
    needed = F.floor((wanted - 1) / size) * blocks + F.floor((wanted - 1) % size / block) + 1
    late = (numbered.select("source", "__n").join(sizes_of, F.col("source").eqNullSafe(F.col("__from")))
            .join(had, F.col("source").eqNullSafe(F.col("__had")) & F.col("had").isNotNull(), "left")
            .withColumns({"had": F.coalesce("had", F.lit(0)).cast("long"), "needed": needed.cast("long")})
            .where("wanted > 0 and needed > had").withColumn("turn", F.explode(F.sequence("had", F.col("needed") - 1)))
            .select((slots + (turn - F.col("had")) * shares.count() + F.col("__n")).alias("slot"), "source", "turn"))
    before = F.floor(turn / blocks) * size + turn % blocks * block
    drawn = (turns.unionByName(late).join(sizes_of, F.col("source").eqNullSafe(F.col("__from")))
             .withColumn("words", F.least(wanted - before, F.lit(block))).where("words > 0")
             .select("slot", "source", (turn % blocks).alias("block"), "words"))
    pieces = (streams.where("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block),
                                                        F.floor((F.col("start") + F.col("size") - 1) / block))))
              .withColumn("from_word", F.greatest(F.col("block") * block - F.col("start"), F.lit(0)))
              .withColumn("n_words", F.least((F.col("block") + 1) * block - F.col("start"), F.col("size"))
                          - F.col("from_word"))
              .withColumn("ahead", F.col("start") + F.col("from_word") - F.col("block") * block))
    right = pieces.withColumnsRenamed({"source": "__source", "block": "__block"})
    same = F.col("source").eqNullSafe(F.col("__source")) & (F.col("block") == F.col("__block"))
    used = F.least(F.col("n_words"), F.col("words") - F.col("ahead"))  # a cut block ends inside its pieces
    mix = (drawn.join(right, same & (F.col("ahead") < F.col("words")))
           .select("slot", "source", "doc_id", "from_word", used.alias("n_words")))

    uses = drawn.groupBy("source", "block", "words").agg(F.count(F.lit(1)).alias("uses"))
    row = ["source", "__shard", "place"]
    taken = (uses.join(right, same & (F.col("ahead") < F.col("words"))).groupBy(*row).agg(F.sum(F.col("uses") * used).alias("taken"))
             .withColumnsRenamed({c: f"__t_{c}" for c in row}))
    matched = [F.col(c).eqNullSafe(F.col(f"__t_{c}")) for c in row]
    documents = (streams.join(taken, matched[0] & matched[1] & matched[2], "left")
                 .join(sizes_of, F.col("source").eqNullSafe(F.col("__from")))
                 .select("doc_id", "source", "size", F.col("source_size").cast("long"), "target",
                         F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
    return mix, documents


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document: (doc_id, size, source_size, target, taken, source)."""
    _, documents = mix_documents(table(spark, folder, "documents"))
    return documents.select("doc_id", "size", "source_size", "target", "taken", "source")
