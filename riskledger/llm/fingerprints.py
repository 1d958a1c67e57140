"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a
text's word shingles.  Equal texts have equal sketches, sketches of parts
merge into the sketch of the whole, and two sketches estimate resemblance,
containment and the number of distinct shingles.  Everything is a Spark SQL
expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
#: Hashes are whole numbers of so many bits.
HASH_BITS = 48


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``words`` words; a shorter text is one shingle.

    NULL, empty and blank texts have none.
    """
    tokens = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = F.transform(tokens, lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        each = F.transform(
            F.sequence(F.lit(1), F.size(h) - (words - 1)),
            lambda i: F.xxhash64(*[F.element_at(h, i + j) for j in range(words)]),
        )
        return F.when(F.size(h) >= words, each).when(F.size(h) > 0, F.array(F.xxhash64(h)))

    # Binding the hashes as a lambda's argument keeps them from being computed again for every use.
    found = F.element_at(F.transform(F.array(hashed), runs), 1)
    return F.coalesce(
        F.transform(found, lambda x: F.shiftrightunsigned(x, 64 - HASH_BITS)), F.array().cast("array<bigint>")
    )


def bottom_k(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """The ``k`` smallest distinct hashes, ascending."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def sketch(text: Column | str, k: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text; an empty array if it has no word."""
    text = F.col(text) if isinstance(text, str) else text
    return bottom_k(shingle_hashes(text, words), k)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together."""
    return bottom_k(F.concat(a, b), k)


def merge_groups(df: DataFrame, keys: Sequence[str], sketch_col: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One merged sketch per key: (keys, sketch).

    Hashes are ranked one by one, so every task sends on ``k`` of them per
    key at most, however many parts a key has.  Keys that have only empty
    sketches get an empty one.
    """
    single = df.select(*keys, F.explode_outer(sketch_col).alias("_h")).distinct()
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("_h").asc_nulls_last()))
    return (
        single.withColumn("_rank", rank)
        .where(F.col("_rank") <= k)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_h")).alias("sketch"))
    )


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all of both texts, 0 to 1.

    Two texts without words resemble each other fully.
    """
    both = F.slice(F.sort_array(F.array_union(a, b)), 1, k)
    common = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(a) + F.size(b) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    largest = F.element_at(a, -1) / F.lit(float(1 << HASH_BITS))
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / largest)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too, 0 to 1; 1 for an empty ``a``."""
    union = distinct_shingles(merge(a, b, k), k)
    share = resemblance(a, b, k) * union / distinct_shingles(a, k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), share))


def as_text(a: Column) -> Column:
    """The sketch as one string of fixed-width hexadecimal hashes."""
    digits = HASH_BITS // 4
    return F.array_join(F.transform(a, lambda x: F.lpad(F.lower(F.hex(x)), digits, "0")), "")
