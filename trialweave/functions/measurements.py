"""Column functions for affinity measurements, stored in the catalog as parallel lists of types and values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialweave.functions.text import null_to_empty, split_positional

# HTML subscript replacements for measurement type labels.
SUBSCRIPTS = {"50": "<sub>50</sub>", "Ki": "K<sub>i</sub>", "KD": "K<sub>D</sub>"}


def measurement_pairs(types: Column | str, values: Column | str) -> Column:
    """Return one ``(measure, affinity)`` struct per value. Extra values use the first type; extra types are dropped."""
    type_list = split_positional(types, ", ")
    pairs = F.zip_with(
        type_list,
        split_positional(values, ", "),
        lambda measure, value: F.struct(
            F.coalesce(measure, F.get(type_list, 0)).alias("measure"),
            value.alias("affinity"),
        ),
    )
    return F.filter(pairs, lambda pair: pair["affinity"].isNotNull())


def measurement_html(measure: Column, affinity: Column) -> Column:
    """A pair as it is displayed, such as ``IC<sub>50</sub> = 12``."""
    label = null_to_empty(measure)
    for plain, html in SUBSCRIPTS.items():
        label = F.replace(label, F.lit(plain), F.lit(html))
    return F.concat(label, F.lit(" = "), affinity)


def nanomolar(affinity: Column | str) -> Column:
    """Parse a plain decimal such as ``1,200`` as a double, returning null for bounds, ranges and free text."""
    digits = F.replace(affinity, F.lit(","), F.lit(""))
    return F.when(digits.rlike(r"\A[0-9]+([.][0-9]+)?\z"), digits.try_cast("double"))
