"""Parsers for the link graph's text formats: adjacency lists and the page index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    posexplode_outer,
    split,
    substring_index,
    when,
)

from leadtime.sources.tables import read_line_table

_PAGE_ID_PATTERN = "[0-9]{1,18}"
_ENTRY_PATTERN = f"'{_PAGE_ID_PATTERN}': [1-9][0-9]{{0,8}}"
# The possessive quantifier avoids deep recursion when matching lines with thousands of entries.
_ADJACENCY_LINE_PATTERN = (
    rf"^{_PAGE_ID_PATTERN}\t\{{(?:{_ENTRY_PATTERN}(?:, {_ENTRY_PATTERN})*+)?\}}\z"
)
_INDEX_LINE_PATTERN = rf"^[^\t]*+\t{_PAGE_ID_PATTERN}(?:\t|\z)"


def is_adjacency_line(line: Column) -> Column:
    """Return whether the line exactly matches the format ``id<TAB>{'id': count, ...}``."""
    return coalesce(line.rlike(_ADJACENCY_LINE_PATTERN), lit(False))


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that do not match the adjacency list format."""
    return lines.filter(~is_adjacency_line(col("line")))


def parse_link_entries(lines: DataFrame, keep_malformed: bool = False) -> DataFrame:
    """Parse well-formed adjacency lines into one ``(src, dst, weight, starts_line)`` row per entry.

    An empty adjacency list produces one row with null ``dst``, since its page still exists. With
    ``keep_malformed``, each malformed line produces one row whose ``src`` is also null.
    """
    line = col("line")
    if keep_malformed:
        lines = lines.select(when(is_adjacency_line(line), line).alias("line"))
    else:
        lines = lines.filter(is_adjacency_line(line))
    parsed = lines.select(
        substring_index(line, "\t", 1).try_cast("bigint").alias("src"),
        btrim(substring_index(line, "\t", -1), lit("{}")).alias("body"),
    )
    entries = when(col("body") != "", split("body", ","))
    return parsed.select(
        "src", posexplode_outer(entries).alias("place", "entry")
    ).select(
        "src",
        substring_index(substring_index("entry", "'", 2), "'", -1)
        .try_cast("bigint")
        .alias("dst"),
        substring_index("entry", " ", -1).try_cast("bigint").alias("weight"),
        (coalesce("place", lit(0)) == 0).alias("starts_line"),
    )


def read_link_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the link file in ``data_dir`` and parse it with ``parse_link_entries``."""
    return parse_link_entries(read_line_table(spark, data_dir, "link_lines"))


def parse_title_entries(lines: DataFrame) -> DataFrame:
    """Parse ``title<TAB>id`` lines into ``(page_id, title)`` rows, ignoring extra fields."""
    page_id = substring_index(substring_index("line", "\t", 2), "\t", -1)
    return lines.filter(col("line").rlike(_INDEX_LINE_PATTERN)).select(
        page_id.try_cast("bigint").alias("page_id"),
        substring_index("line", "\t", 1).alias("title"),
    )


def deduplicate_page_titles(entries: DataFrame) -> DataFrame:
    """Keep one title per page, choosing the first in code point order."""
    return entries.groupBy("page_id").agg(F.min("title").alias("title"))
