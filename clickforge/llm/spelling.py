"""Groups of spelling variants: words that differ by one letter, led by the most frequent.

Two words differ by one replaced letter if they are equal without the letter at one place, and
by an added letter if one of them without a letter is the other. So each word meets its near
words under the word itself and under what is left of it without each of its letters. A group
holds no more words than there are ways to add a letter to its key, and is counted, not paired.
Very long words would have too many keys; they meet by equal halves instead.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickforge.session import new_work_dir

SHORTEST_WORD, RAREST_WORD = 5, 3
LONG_WORD = 64               # letters from which words meet by halves
HELD_WORDS = 1 << 18         # distinct words that a task counts before it sends them on
# Words are runs of A-Z, a-z and the Latin-1 letters from U+00C0 on, the signs between them included.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in Latin-1, with A-Z lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = Counter()

    def sent() -> pa.RecordBatch:
        rows = [(w.decode("latin-1"), n) for w, n in total.items() if len(w) >= SHORTEST_WORD]
        total.clear()
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column("text"):
            total.update(words_of(text.as_py()))
            if len(total) > HELD_WORDS:
                yield sent()
    yield sent()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of the words of at least five letters that occur three times or more."""
    return docs.select("text").mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= RAREST_WORD)


def _near_short(words: DataFrame) -> DataFrame:
    """(word, n_near, best) of words of up to ``LONG_WORD`` letters; a word can have several rows."""
    keys = (words.where(F.length("word") <= LONG_WORD)
            .select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("place"))
            .withColumn("key", F.expr("if(place = 0, word, concat(left(word, place - 1), substr(word, place + 1)))")))
    # Without either of two equal letters in a row, a word leaves the same key: only the first one counts.
    shorter = F.expr("place = 1 or place > 1 and substr(word, place, 1) != substr(word, place - 1, 1)")
    item, same_key = F.struct((-F.col("n")).alias("less"), F.col("word").alias("near")), Window.partitionBy("key")
    met = keys.withColumn("shorter", shorter).select(
        "*", F.max(F.when(F.col("place") == 0, F.col("n"))).over(same_key).alias("key_n"),
        F.count(F.when(F.col("shorter"), 1)).over(same_key).alias("n_longer"),
        F.min(F.when(F.col("shorter"), item)).over(same_key).alias("longer")).where("place > 0 or n_longer > 0")

    same_place = Window.partitionBy("key", "place")
    ranked = same_place.orderBy(F.desc("n"), "word")
    found = met.select(
        "*", (F.count(F.lit(1)).over(same_place) - 1).alias("n_replaced"),
        F.when(F.row_number().over(ranked) == 1, F.lead(item).over(ranked)).otherwise(F.first(item).over(ranked)).alias("replaced"))
    is_key, has_key = F.col("place") == 0, F.col("shorter") & F.col("key_n").isNotNull()
    own = F.struct((-F.col("key_n")).alias("less"), F.col("key").alias("near"))
    return found.select(
        "word", (F.col("n_replaced") + F.when(is_key, F.col("n_longer")).when(has_key, 1).otherwise(0)).alias("n_near"),
        F.least("replaced", F.when(is_key, F.col("longer")).when(has_key, own)).alias("best")).where("n_near > 0")


def _near_long(words: DataFrame) -> DataFrame:
    """The same for pairs with a word of more than ``LONG_WORD`` letters: one half of the shorter is in both."""
    size = F.length("word")
    halves = F.explode(F.array_distinct(F.array(F.floor(size / 2), F.floor((size - 1) / 2)))).alias("half")
    sides = F.expr("explode(array(xxhash64(half, 'first', left(word, int(half))), xxhash64(half, 'last', right(word, int(half)))))")
    keys = words.where(size >= LONG_WORD).select("word", "n", halves).select("word", "n", sides.alias("key"))
    pairs = keys.join(keys.withColumnsRenamed({"word": "near", "n": "near_n"}), "key").where(
        (F.greatest(size, F.length("near")) > LONG_WORD) & (F.levenshtein("word", "near", 1) == 1))
    return pairs.select("word", "near", "near_n").distinct().select(
        "word", F.lit(1).alias("n_near"), F.struct((-F.col("near_n")).alias("less"), "near").alias("best"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) of the words (word, n) with others exactly one edit apart.

    ``best`` is the most frequent of these, the first in code-point order of equals, as (less: its -n, near).
    """
    return _near_short(words).union(_near_long(words)).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of (word, form). A form is twice as frequent, so chains are short."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        next_up = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        joined = roots.join(next_up, "root", "left").select("word", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")).checkpoint()
        roots = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each frequent word of the column ``text``.

    ``form`` is the most frequent word one edit away, if it occurs at least twice as often; of
    equally frequent ones, the first in code-point order. ``root`` follows forms to the last. Null
    and empty texts have no words; repeated rows count each time.
    """
    folder = new_work_dir(docs.sparkSession, "spelling")
    word_counts(docs).write.parquet(folder)
    words = docs.sparkSession.read.parquet(folder)
    near = near_words(words)
    led = -F.col("best.less") >= 2 * F.col("n")
    found = (words.join(near, "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, F.col("best.near")).alias("form"),
                     F.when(led, -F.col("best.less")).alias("form_n")).checkpoint())
    return (found.join(_roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
