"""Boilerplate removal: drop lines that occur on too large a fraction of a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    size,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from airledger.functions.literals import double
from airledger.llm.frames import (
    with_join_hint,
    aggregate_groups,
    salted_join,
    unused_column_name,
)
from airledger.operators.grouping import aggregate
from airledger.session import checkpoint

_TRIM_CHARS = " \t\r\v\f"


def _extract_host(address: Column) -> Column:
    address = address.cast("string")
    return coalesce(
        when(address.contains("://"), lower(try_parse_url(address, lit("HOST")))),
        address,
    )


def _hash_lines(text: Column) -> Column:
    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(_TRIM_CHARS)))
    return transform(trimmed, lambda line: when(line != "", xxhash64(line)))


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``site_line`` hash of each boilerplate line, with its page count as ``group_size``."""
    page_lines = pages.selectExpr(
        "site", "explode(array_distinct(lines)) AS line"
    ).filter("line IS NOT NULL")
    line_counts = aggregate(page_lines, ["site", "line"], "count(*) AS n_pages").filter(
        f"n_pages >= {min_pages}"
    )
    with_site_totals = salted_join(
        line_counts, aggregate_groups(pages, ["site"]), "site", "line"
    )
    frequent = with_site_totals.filter(f"n_pages / group_size > {double(max_ratio)}")
    return checkpoint(
        frequent.selectExpr(
            "xxhash64(site, line) AS site_line", "n_pages AS group_size"
        )
    )


def remove_boilerplate(
    docs: DataFrame,
    max_ratio: float = 0.02,
    min_pages: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    count_col: str = "n_dropped_lines",
) -> DataFrame:
    """Remove boilerplate lines from each text and add a count of removed lines, preserving all rows and columns.

    A line is boilerplate for a host if it occurs on more than ``max_ratio`` of the host's pages and on at least
    ``min_pages`` of them, which protects small sites. It is then removed from all pages of that host. ``host_col``
    contains a host name or a URL. Lines are split on line feeds and compared with surrounding whitespace trimmed.
    Blank lines are retained, and retained lines are preserved byte for byte.

    Only line hashes are aggregated and joined. The texts are joined to their edits once, without being shuffled if
    the edits are small enough to broadcast.

    Pages with a null host are treated as one site. A null text counts as a page and stays null; a page containing
    only boilerplate becomes empty. Duplicate rows count as separate pages. Ids may be null or duplicated. An
    existing ``count_col`` column is replaced.
    """
    text = col(text_col)
    site = xxhash64(_extract_host(col(host_col)))
    page_key = struct(
        xxhash64(id_col).alias("id"), xxhash64(site, text).alias("content")
    )
    pages = checkpoint(
        docs.select(
            page_key.alias("page"), site.alias("site"), _hash_lines(text).alias("lines")
        )
    )

    page_lines = pages.selectExpr(
        "page", "site", "posexplode(lines) AS (place, line)"
    ).filter("line IS NOT NULL")
    page_lines = page_lines.selectExpr(
        "page", "place", "xxhash64(site, line) AS site_line"
    )
    boilerplate = salted_join(
        page_lines,
        _find_boilerplate_lines(pages, max_ratio, min_pages),
        "site_line",
        "page",
    )
    key_col, positions_col, lines_col = (
        unused_column_name(docs, name) for name in ("_page", "_places", "_lines")
    )
    edits = checkpoint(
        aggregate(
            boilerplate,
            [f"page AS {key_col}"],
            f"collect_set(place) AS {positions_col}",
        )
    )

    has_boilerplate = col(positions_col).isNotNull()
    joined = docs.join(with_join_hint(edits), page_key == col(key_col), "left")
    # Wrap the split in a generator so that it is evaluated once per page, not once per retained line.
    joined = joined.withColumn(
        lines_col, explode(array(when(has_boilerplate, split(text, "\n"))))
    )
    retained_lines = f"transform(array_except(sequence(0, size({lines_col}) - 1), {positions_col}), place -> {lines_col}[place])"
    return joined.withColumns(
        {
            text_col: when(
                has_boilerplate, array_join(expr(retained_lines), "\n")
            ).otherwise(text),
            count_col: when(has_boilerplate, size(positions_col))
            .otherwise(0)
            .cast("bigint"),
        }
    ).drop(key_col, positions_col, lines_col)
