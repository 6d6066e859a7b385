"""Search, sort and paginate a published catalog without rereading the feed.

``catalog_dir`` is the output folder of any refresh (with links inline or in blocks), one of its runs, or a catalog
file. If it is omitted, a catalog is published first. The first request to a newly published catalog builds its
read-optimized copy, unless ``index_published_catalog`` has already done so. See ``serving.catalog.ReadingCopy`` for
details, including ``copy_dir``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trialweave.functions.text import empty_to_null, null_to_empty
from trialweave.operators.display import VIEW_COLUMNS
from trialweave.plans.publishing import refresh
from trialweave.plans.publishing.view import SAVED_SEARCHES
from trialweave.schema import ROW_ORDER
from trialweave.serving.catalog import LINKS_COLUMN, ReadingCopy, Request
from trialweave.workspace import new_shared_path

SAVED_REQUESTS = (
    Request(),
    Request("approved TRIAL", "clinical_name", descending=True),
    Request('"kinase inhibitor" nct0', "affinity_html"),
)
SAVED_PAGES = (
    Request(page=0),
    Request("approved TRIAL", "clinical_name", descending=True, page=1),
    Request("\N{GREEK SMALL LETTER SIGMA}", "compound_name", page=0),
    Request('", nct1" wxct', "n_links", descending=True, page=0),
)


def browse_published_catalog(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    search: str | None = None,
    sort_by: str | None = None,
    descending: bool = False,
    page: int | None = None,
    size: int = 25,
    copy_dir: str | None = None,
) -> DataFrame:
    """Search, sort and paginate the view of a published catalog, reading only its files.

    ``search`` works as in ``search_rows``. ``sort_by`` names a view column, which is compared ignoring tags and
    case; ties keep catalog order. If ``search``, ``sort_by`` and ``descending`` are all omitted, the saved requests run.

    Returns the matching view rows, or only those on the zero-based ``page``, each with its ``request_no``, its
    one-based position ``place``, its ``page_no`` and the request's ``n_matches``. A row's links are returned in a
    single cell, so use ``browse_catalog_in_blocks`` for pages with a link list over 2 GB.
    """
    requests = _resolve_requests(SAVED_REQUESTS, search, sort_by, descending, page)
    reading_copy = _get_reading_copy(
        spark, catalog_dir, copy_dir, data_dir, links_in_blocks=False
    )
    results = reading_copy.with_link_cells(
        reading_copy.place(requests, size)
    ).withColumn(LINKS_COLUMN, empty_to_null(LINKS_COLUMN))
    return results.select(
        "request_no", "place", "page_no", "n_matches", ROW_ORDER, *VIEW_COLUMNS
    )


def browse_catalog_in_blocks(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    search: str | None = None,
    sort_by: str | None = None,
    descending: bool = False,
    page: int | None = None,
    size: int = 25,
    copy_dir: str | None = None,
) -> DataFrame:
    """Search, sort and paginate a catalog whose link lists are too large for a cell, returning all links in blocks.

    Requests work as in ``browse_published_catalog``, but each returns one page, by default the first, and may also
    sort by ``n_links``. Search terms may match in different blocks of a row's links, or span block boundaries.

    Returns one row per catalog row on the page and ``block_no``. Concatenating the blocks in order gives the full
    list of ``n_links`` links. A row without links appears once, with no block. A page past the end has no rows.
    """
    requests = _resolve_requests(SAVED_PAGES, search, sort_by, descending, page)
    reading_copy = _get_reading_copy(
        spark, catalog_dir, copy_dir, data_dir, links_in_blocks=True
    )
    results = reading_copy.with_link_blocks(reading_copy.place(requests, size))
    links_index = VIEW_COLUMNS.index(LINKS_COLUMN)
    display_cols = (*VIEW_COLUMNS[:links_index], "n_links", *VIEW_COLUMNS[links_index:])
    return results.select(
        "request_no",
        "place",
        "block_no",
        "page_no",
        "n_matches",
        ROW_ORDER,
        *display_cols
    )


def search_published_catalog(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    searches: Sequence[str] = SAVED_SEARCHES,
    copy_dir: str | None = None,
) -> DataFrame:
    """Search a published catalog using its stored trigram index instead of a full scan.

    Returns the same hits as ``search_rows``. A rare term, such as a trial ID, reads only a few files regardless of
    how many links the catalog has.
    """
    reading_copy = _get_reading_copy(
        spark, catalog_dir, copy_dir, data_dir, links_in_blocks=False
    )
    hits = reading_copy.search(searches).join(reading_copy.rows, ROW_ORDER)
    display_cols = (
        null_to_empty(col_name).alias(col_name)
        for col_name in ("compound_name", "drug_status")
    )
    return hits.select("search_no", ROW_ORDER, *display_cols)


def index_published_catalog(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    copy_dir: str | None = None,
) -> DataFrame:
    """Prebuild a newly published catalog's read-optimized copy and search index, to avoid a slow first request.

    Reruns reuse the existing copy. Returns the index vocabulary: each ``gram`` with ``n_passages``, the number of
    text passages that contain it and that a search for it has to read.
    """
    reading_copy = _get_reading_copy(
        spark, catalog_dir, copy_dir, data_dir, links_in_blocks=True
    )
    return reading_copy.index.grams.select("gram", "n_passages")


def _resolve_requests(
    requests: Sequence[Request],
    search: str | None,
    sort_by: str | None,
    descending: bool,
    page: int | None,
) -> list[Request]:
    """Build a request from any search or sort options, or fall back to ``requests``. Apply ``page`` to all, if given."""
    default = requests[0]
    if search is not None or sort_by or descending:
        requests = [
            Request(search or "", sort_by or default.sort_by, descending, default.page)
        ]
    return [
        request if page is None else request._replace(page=page) for request in requests
    ]


def _get_reading_copy(
    spark: SparkSession,
    catalog_dir: str | None,
    copy_dir: str | None,
    data_dir: str,
    links_in_blocks: bool,
) -> ReadingCopy:
    if catalog_dir is None:
        catalog_dir = new_shared_path(spark, "output")
        publish = (
            refresh.refresh_catalog_in_blocks
            if links_in_blocks
            else refresh.refresh_catalog
        )
        publish(spark, data_dir, catalog_dir)
    return ReadingCopy.of(spark, catalog_dir, copy_dir)
