"""Derived columns and search for the published catalog view. These operators do not shuffle unless noted."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialweave.functions.citations import (
    LABEL_STYLES,
    citation_key,
    citation_label,
    citation_tokens,
)
from trialweave.functions.markup import visible_text
from trialweave.functions.measurements import (
    measurement_html,
    measurement_pairs,
    nanomolar,
)
from trialweave.functions.search import contains_all_terms, search_terms
from trialweave.functions.text import empty_to_null, named, null_to_empty
from trialweave.operators.ordering import ordered_join
from trialweave.schema import NULL_PLACEHOLDER, ROW_ORDER, require_columns

# URL templates; the placeholder is replaced with the compound's identifier.
LINK_TEMPLATES = {
    "structure_url": "https://chem.example/image/imgsrv.fcgi?cid={}",
    "identifier_url": "https://chem.example/compound/{}",
}
VENDOR_SEARCH_TEMPLATE = "https://chem.example/compound/{}#section=Chemical-Vendors"

# The host that marks a provider as a vendor link, and the label of each kind of provider.
VENDOR_HOST = "stock.example"
PROVIDER_LABELS = {
    "vendor": "ZINC Vendors",
    "named": "provider:{}",
    "fallback": "Pubchem Vendors",
}

# User-facing catalog columns, in display order.
VISIBLE_COLUMNS = (
    "compound_name",
    "clinical_name",
    "clinical_provider",
    "drug_status",
    "pubchem",
    "other_names",
    "affinity_type",
    "affinity_nm",
    "human_target",
    "viral_bait",
    "mechanism",
    "trials_html",
    "refs",
)

# Separates cells in the search text. Two spaces prevent an ordinary phrase from matching across cells.
CELL_SEPARATOR = "  "

# The thirteen columns of the published view.
VIEW_COLUMNS = (
    "compound_name",
    "structure_url",
    "clinical_name",
    "clinical_provider",
    "drug_status",
    "identifier_url",
    "other_names",
    "affinity_html",
    "human_target",
    "viral_bait",
    "mechanism",
    "trials_html",
    "ref_keys",
)


def pair_measurements(
    df: DataFrame, types_col: str = "affinity_type", values_col: str = "affinity_nm"
) -> DataFrame:
    """Explode to one row per affinity value, adding ``pos``, ``measure``, ``affinity`` and ``entry_html``."""
    pairs = F.posexplode(measurement_pairs(named(types_col), named(values_col)))
    exploded = (
        df.select("*", pairs.alias("pos", "_pair")).select("*", "_pair.*").drop("_pair")
    )
    return exploded.withColumn(
        "entry_html", measurement_html(F.col("measure"), F.col("affinity"))
    )


def extract_numeric_measurements(catalog: DataFrame) -> DataFrame:
    """Return measurements that have a type and a plain numeric value, which is added as ``value_nm``."""
    measurements = pair_measurements(catalog).withColumn(
        "value_nm", nanomolar("affinity")
    )
    return measurements.filter((F.col("measure") != "") & F.col("value_nm").isNotNull())


def summarize_measurements(
    pairs: DataFrame, key: str = ROW_ORDER, sep: str = ", "
) -> DataFrame:
    """Aggregate ``pair_measurements`` output into one ``affinity_html`` per catalog row ``key``. Requires a shuffle."""
    return pairs.groupBy(named(key)).agg(
        ordered_join(F.col("entry_html"), ["pos"], sep).alias("affinity_html")
    )


def explode_references(
    df: DataFrame, col: str = "refs", styles: Sequence[str] = LABEL_STYLES
) -> DataFrame:
    """Explode to one row per citation, adding ``pos``, ``ref_key`` and a ``label_<style>`` column per style."""
    token, position = F.col("_token"), F.col("pos")
    exploded = df.select(
        "*", F.posexplode(citation_tokens(named(col))).alias("pos", "_token")
    )
    labels = {
        f"label_{style}": citation_label(token, position, style) for style in styles
    }
    return exploded.withColumns({"ref_key": citation_key(token), **labels}).drop(
        "_token"
    )


def classify_providers(
    df: DataFrame,
    provider_col: str = "biochemical_provider",
    id_col: str = "pubchem",
    vendor_host: str = VENDOR_HOST,
    search_template: str = VENDOR_SEARCH_TEMPLATE,
) -> DataFrame:
    """Add ``kind``, ``label`` and ``url`` for a vendor link, a named provider, or a fallback search by identifier."""
    provider = empty_to_null(named(provider_col))

    def build_info(kind: str, url: Column) -> Column:
        label = _fill_template(PROVIDER_LABELS[kind], provider)
        return F.struct(
            F.lit(kind).alias("kind"), label.alias("label"), url.alias("url")
        )

    provider_info = (
        F.when(
            provider.isNull(),
            build_info(
                "fallback",
                _fill_template(search_template, empty_to_null(named(id_col))),
            ),
        )
        .when(provider.contains(vendor_host), build_info("vendor", provider))
        .otherwise(build_info("named", F.lit(None).cast("string")))
    )
    return df.withColumn("_offer", provider_info).select("*", "_offer.*").drop("_offer")


def fill_display_names(
    df: DataFrame,
    preferred: str = "clinical_name",
    fallback: str = "compound_name",
    placeholder: str = NULL_PLACEHOLDER,
) -> DataFrame:
    """Fill the ``preferred`` column from ``fallback`` where it is null, empty or equal to ``placeholder``."""
    name = named(preferred)
    return df.withColumn(
        preferred, F.when(~name.isin("", placeholder), name).otherwise(named(fallback))
    )


def derive_links(
    df: DataFrame,
    id_col: str = "pubchem",
    templates: Mapping[str, str] = LINK_TEMPLATES,
) -> DataFrame:
    """Add one address column per template; all are null for a row without an identifier."""
    identifier = empty_to_null(named(id_col))
    return df.withColumns(
        {
            name: _fill_template(template, identifier)
            for name, template in templates.items()
        }
    )


def catalog_view(
    enriched: DataFrame,
    keys: Sequence[str] = (ROW_ORDER,),
    templates: Mapping[str, str] = LINK_TEMPLATES,
) -> DataFrame:
    """Return ``keys`` and the published columns of a refreshed catalog. Empty strings become null, as in its export."""
    require_columns(enriched, (*keys, *VISIBLE_COLUMNS), "the enriched catalog")
    visible = enriched.select(
        *keys, *(empty_to_null(name).alias(name) for name in VISIBLE_COLUMNS)
    )
    affinity_entries = F.transform(
        measurement_pairs("affinity_type", "affinity_nm"),
        lambda pair: measurement_html(pair["measure"], pair["affinity"]),
    )
    list_cols = {
        "affinity_html": empty_to_null(F.array_join(affinity_entries, "<br/>")),
        "ref_keys": empty_to_null(
            F.array_join(F.transform(citation_tokens("refs"), citation_key), ", ")
        ),
    }
    return (
        derive_links(fill_display_names(visible), templates=templates)
        .withColumns(list_cols)
        .select(*keys, *VIEW_COLUMNS)
    )


def search_rows(
    df: DataFrame, query: str, cols: Sequence[str] = VISIBLE_COLUMNS
) -> DataFrame:
    """Return rows whose visible text contains every word and double-quoted phrase in ``query``, ignoring case."""
    return run_searches(df, [query], cols).drop("search_no")


def run_searches(
    df: DataFrame, queries: Sequence[str], cols: Sequence[str] = VISIBLE_COLUMNS
) -> DataFrame:
    """Run several ``search_rows`` queries in one pass; ``search_no`` is the 1-based index of the matching query."""
    text = F.lower(
        F.concat_ws(
            CELL_SEPARATOR, *(visible_text(null_to_empty(named(name))) for name in cols)
        )
    )
    searches = enumerate(map(search_terms, queries), start=1)
    hits = [
        F.when(contains_all_terms(F.col("_text"), terms), search_no)
        for search_no, terms in searches
    ]
    matched = df.withColumn("_text", text).withColumn(
        "search_no", F.explode(F.array(*hits).cast("array<int>"))
    )
    return matched.filter(F.col("search_no").isNotNull()).drop("_text")


def _fill_template(template: str, value: Column) -> Column:
    """Substitute ``value`` for the ``{}`` placeholder in ``template``, if any; substituting null yields null."""
    prefix, placeholder, suffix = template.partition("{}")
    return (
        F.concat(F.lit(prefix), value, F.lit(suffix))
        if placeholder
        else F.lit(template)
    )
