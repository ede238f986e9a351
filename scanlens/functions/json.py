"""JSON text as variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Stands behind a text in an array. The parser ignores what follows a closing bracket, so a text that holds one loses it.
END_MARK = "end of text 7c1f0b52e9a84d36"


def single_json_value(text: Column) -> Column:
    """The JSON value of a text as a variant; null if there is none, more than one, or anything else after it."""
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))), "$", "array<variant>")
    whole = (F.size(values) == 2) & (F.try_variant_get(F.get(values, 1), "$", "string") == END_MARK)
    return F.when(whole, F.get(values, 0))
