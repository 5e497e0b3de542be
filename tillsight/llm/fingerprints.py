"""FracMinHash (scaled MinHash) document sketches, built from native column expressions.

A sketch is the sorted array of all shingle hashes in the lowest ``1 / scale`` of the hash range. Each shingle is
sampled independently of the rest of its document, so sketches grow with text length, merge by union, and estimate
containment between texts of very different sizes. A text with no hash in that range keeps its minimum hash, so
short texts remain distinguishable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.columns import WHITESPACE_PATTERN, let, text_or_empty

SCALE = 8
SHINGLE_WORDS = 5
_MAX_HASH = 2**63 - 1


def with_sketches(
    docs: DataFrame,
    *,
    text_col: str = "text",
    sketch_col: str = "sketch",
    scale: int = SCALE,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add a sketch of each document's lowercased ``width``-word shingles, without a shuffle.

    Shorter texts form a single shingle; null, empty and blank texts get an empty sketch. Identical texts get
    identical sketches. All rows and columns are preserved, except that an existing ``sketch_col`` is overwritten.
    """

    def hash_shingles(word_hashes: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return F.xxhash64(
                *[F.get(word_hashes, start + offset) for offset in range(width)]
            ).bitwiseAND(_MAX_HASH)

        starts = F.sequence(F.lit(0), F.greatest(F.size(word_hashes) - width, F.lit(0)))
        return F.when(
            F.size(word_hashes) > 0, F.transform(starts, hash_shingle_at)
        ).otherwise(F.array())

    words = F.array_remove(
        F.split(F.lower(text_or_empty(text_col)), WHITESPACE_PATTERN), ""
    )
    hashes = let(F.transform(words, lambda word: F.xxhash64(word)), hash_shingles)
    return docs.withColumn(sketch_col, downsample_sketch(hashes, scale))


def downsample_sketch(sketch: Column | str, scale: int) -> Column:
    """Downsample a sketch to a coarser ``scale``, equivalent to sketching the same text at that scale."""
    if scale < 1:
        raise ValueError(f"the scale must be at least 1, not {scale}")

    def filter_by_threshold(hashes: Column) -> Column:
        threshold = F.greatest(F.lit(_MAX_HASH // scale), F.array_min(hashes))
        return let(
            threshold,
            lambda max_hash: F.filter(hashes, lambda value: value <= max_hash),
        )

    return F.sort_array(F.array_distinct(let(sketch, filter_by_threshold)))


def merge_sketches(
    left: Column | str, right: Column | str, scale: int = SCALE
) -> Column:
    """Return the sketch of the union of both texts' shingles."""
    return downsample_sketch(F.concat(left, right), scale)


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``. An empty text is only contained in an empty one."""
    fraction = F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))
    return F.coalesce(fraction, (F.size(reference) == 0).cast("double"))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Returns 1 if both are empty."""
    return containment(F.array_union(left, right), F.array_intersect(left, right))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Format a sketch as a string of 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )
