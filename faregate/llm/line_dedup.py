"""Remove boilerplate lines that appear on many sites, such as cookie notices and share prompts.

Raw line frequency is a poor signal because one site may repeat its own line a million times, so
boilerplate is identified by distinct site count. A HyperLogLog sketch per line estimates that count
in bounded memory, and Spark merges the sketches during aggregation. Exact counts are computed only
for lines whose estimate is close to the threshold. All steps use native Spark expressions.
"""

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from faregate.llm.corpus import join_results, row_key, text_or_empty
from faregate.sources.scratch import materialize

MIN_SITES = 5
SKETCH_BITS = 12

# Estimates within this many standard errors (plus one site) of the threshold need an exact count.
_MARGIN_STD_ERRORS = 6
_WHITE_SPACE = " \t\v\f\r"


def remove_boilerplate_lines(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines from `text` that appear on at least `min_sites` distinct sites.

    Adds or replaces `removed_lines`, the zero-based numbers of the removed lines. Lines are split
    on U+000A and compared by 64-bit hash, ignoring leading and trailing whitespace. Blank lines
    and all rows are preserved, even if a row's text ends up empty. Null text becomes an empty
    string. Rows with a null site count as one site, and duplicate rows do not affect the count.
    """
    lines = materialize(hash_lines(docs, site_col))
    boilerplate = lines.join(
        find_boilerplate_lines(lines, min_sites, sketch_bits), "line_hash"
    )
    removed_by_row = boilerplate.groupBy("row").agg(
        sort_array(collect_set("number")).alias("removed_lines")
    )
    removed_indices = coalesce("removed_lines", array().cast("array<int>"))

    def rebuild_text(all_lines):
        retained_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), removed_indices
        )
        return array_join(transform(retained_indices, lambda idx: all_lines[idx]), "\n")

    # Bind the lines to a lambda argument so the text is split once, not once per retained line.
    cleaned_text = transform(array(split(text_or_empty(), "\n")), rebuild_text)[0]
    text = when(size(removed_indices) > 0, cleaned_text).otherwise(text_or_empty())
    return join_results(docs, removed_by_row).withColumns(
        {"text": text, "removed_lines": removed_indices}
    )


def hash_lines(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return the `row` key, hashed `site`, line `number` and `line_hash` of each non-blank line."""
    texts = docs.select(
        row_key().alias("row"), xxhash64(site_col).alias("site"), "text"
    )
    exploded = posexplode(split(text_or_empty(), "\n")).alias("number", "line")
    trimmed = btrim(col("line").cast("binary"), lit(_WHITE_SPACE.encode()))
    lines = texts.select("row", "site", exploded).filter(length(trimmed) > 0)
    return lines.select("row", "site", "number", xxhash64(trimmed).alias("line_hash"))


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each `line_hash` from `hash_lines` that appears on at least `min_sites` sites.

    `sites` holds the distinct site count, and `exact` is false if that count is an estimate.
    """
    if min_sites < 2:
        raise ValueError("a line is only shared if at least two sites have it")
    error_margin = 1 + min_sites * _MARGIN_STD_ERRORS * 1.04 / sqrt(1 << sketch_bits)
    site_count = col("sites")
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    estimates = lines.groupBy("line_hash").agg(estimate.alias("sites"))
    candidates = materialize(estimates.filter(site_count >= min_sites - error_margin))
    is_above_margin = site_count >= min_sites + error_margin
    exact_counts = (
        lines.join(candidates.filter(~is_above_margin), "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("sites"), lit(True).alias("exact"))
    )
    approx_counts = candidates.filter(is_above_margin).withColumn("exact", lit(False))
    return materialize(
        approx_counts.union(exact_counts.filter(site_count >= min_sites))
    )
