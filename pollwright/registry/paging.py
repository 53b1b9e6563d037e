"""Pagination of the sorted endpoint list for the admin grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.operators.numbering import number_rows

DEFAULT_SORT_COLUMN = "appname"

_DIRECTIONS = {"asc": F.asc_nulls_last, "desc": F.desc_nulls_last}
# Pages within this many leading rows use a top-N query to avoid a full sort.
_MAX_TOP_N_ROWS = 10_000


def paginate(
    endpoints: DataFrame,
    sort_column: str | None = None,
    direction: str = "asc",
    page_size: int = 10,
    page: int | None = None,
) -> DataFrame:
    """Add each row's page number and position in the page, the totals and the navigation flags.

    Nulls sort last, and id and doc_id break ties. If ``page`` is set, only that page is returned.
    """
    sort_column = sort_column or DEFAULT_SORT_COLUMN
    if sort_column not in endpoints.columns:
        raise ValueError(f"unknown sort column '{sort_column}'")
    if direction not in _DIRECTIONS:
        raise ValueError(f"direction must be asc or desc, not '{direction}'")
    if page_size < 1 or (page is not None and page < 1):
        raise ValueError("page size and page must be at least 1")

    sort_keys = [_DIRECTIONS[direction](sort_column), F.col("id"), F.col("doc_id")]
    if page is not None and page * page_size <= _MAX_TOP_N_ROWS:
        top_rows = endpoints.orderBy(*sort_keys).limit(page * page_size)
        numbered = number_rows(top_rows, sort_keys, "_row")[0]
        row_count = endpoints.count()
    else:
        numbered, row_count = number_rows(endpoints, sort_keys, "_row")
    total_pages = -(-row_count // page_size)
    paged = numbered.selectExpr(
        *endpoints.columns,
        f"_row div {page_size} + 1 AS page",
        f"int(_row % {page_size} + 1) AS row_in_page",
        f"{row_count}L AS records",
        f"{total_pages}L AS total_pages",
    ).selectExpr("*", "page < total_pages AS has_next", "page > 1 AS has_previous")
    return paged if page is None else paged.where(F.col("page") == page)
