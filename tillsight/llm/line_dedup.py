"""Remove boilerplate lines shared by many distinct sites. Repetition within a single site is ignored."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.columns import to_keyed_rows, let, quoted_col, row_key
from tillsight.operators.joins import lookup
from tillsight.sources.workspace import materialize

# Estimates within this many standard errors of the threshold are replaced by exact counts.
_SKETCH_ERROR_MARGIN = 6
_TRIM_CHARS = " \t\r\f\v"


def remove_boilerplate_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = 5,
    sketch_bits: int = 12,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and compared after trimming whitespace; blank lines are always kept. With
    ``keep_first``, each line is kept in the lowest-id document that contains it, so one copy of a widely duplicated
    article is retained.

    Every row is returned, and duplicate rows get the same result. Null and empty texts are unchanged and have zero
    lines. A null site doesn't count towards ``min_sites``, but its documents are still cleaned. A document with a
    null id never counts as first. Other columns pass through unless their names collide with the two count columns.
    """
    # Compute the key in a separate projection. Alongside the explode, the whole text would be hashed once per line.
    split_docs = docs.select(
        row_key(id_col, text_col),
        quoted_col(site_col).cast("string"),
        _split_lines(quoted_col(text_col)),
    )
    lines = split_docs.toDF("key", "site", "lines").select(
        "key", "site", F.posexplode("lines").alias("place", "line")
    )
    trimmed = F.btrim("line", F.lit(_TRIM_CHARS))
    lines = materialize(
        lines.filter(trimmed != "").withColumn("line", F.xxhash64(trimmed))
    ).withColumn("id", F.col("key.id"))

    boilerplate = lookup(
        lines,
        find_boilerplate_lines(lines, min_sites, sketch_bits),
        "line",
        spread_by="key",
        how="inner",
    )
    if keep_first:
        boilerplate = boilerplate.filter(
            F.col("id").isNull() | (F.col("id") != F.col("first_id"))
        )
    positions_to_remove = materialize(
        boilerplate.groupBy("key").agg(F.collect_set("place").alias("unwanted"))
    )

    def rebuild_text(doc_lines: Column) -> Column:
        positions = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), "unwanted"
        )
        return F.array_join(F.transform(positions, lambda pos: doc_lines[pos]), "\n")

    text = F.col("row")[text_col]
    counts = {
        "n_lines": F.when(text != "", F.size(_split_lines(text))),
        "n_removed": F.array_size("unwanted"),
    }
    columns = {
        name: F.col("row")[name] for name in docs.columns if name.lower() not in counts
    }
    columns[text_col] = F.when(F.col("unwanted").isNull(), text).otherwise(
        let(_split_lines(text), rebuild_text)
    )
    columns |= {
        name: F.zeroifnull(count).cast("long") for name, count in counts.items()
    }
    rows = to_keyed_rows(docs, id_col, text_col).join(
        positions_to_remove, "key", "left"
    )
    return rows.select([value.alias(name) for name, value in columns.items()])


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each line that occurs on at least ``min_sites`` sites, with its ``first_id``.

    Expects ``line``, ``site`` and ``id`` columns. Each task builds a HyperLogLog sketch of a line's sites with
    ``2 ** sketch_bits`` registers, and the aggregation merges the sketches, so a line on millions of sites takes a
    few kilobytes. Exact distinct counts are computed only where the estimate is too close to the threshold.
    """
    margin = _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    site_count = F.col("sites")
    first_id = F.min("id").alias("first_id")
    # The sketch skips empty strings, so add a prefix to count sites with an empty name.
    prefixed_site = F.concat(F.lit("/"), F.col("site").cast("string"))
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(prefixed_site, sketch_bits)
    ).alias("sites")
    candidates = materialize(
        lines.groupBy("line")
        .agg(estimate, first_id)
        .filter(site_count >= min_sites - margin)
    )

    borderline = candidates.filter(site_count <= min_sites + margin).select("line")
    grouped = lookup(lines, borderline, "line", spread_by="id", how="inner").groupBy(
        "line"
    )
    confirmed = grouped.agg(F.count_distinct("site").alias("sites"), first_id).filter(
        site_count >= min_sites
    )
    return materialize(
        candidates.filter(site_count > min_sites + margin).unionByName(confirmed)
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")
