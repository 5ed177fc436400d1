"""JSON text in the conventional ``json.dumps`` layout.

Objects that are stored as text keep their keys in the order given and use
', ' and ': ' as separators, e.g. '{"N": "3"}'.  Variants sort keys, so the
source text is re-read with ``get_json_object`` (which keeps key order and
emits compact JSON) and the separators are widened token by token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal, a run of other characters, or a separator.
# The repeat gives nothing back, so long strings need no deep recursion.
_TOKENS = r'"(?:[^"\\]|\\.)*+"|[^",:]+|[,:]'


def spaced(compact_json: Column) -> Column:
    """Widen the separators of compact JSON text outside string literals."""
    tokens = F.regexp_extract_all(compact_json, F.lit(_TOKENS), 0)
    return F.array_join(
        F.transform(tokens, lambda t: F.when(t == ":", F.lit(": ")).when(t == ",", F.lit(", ")).otherwise(t)),
        "",
    )


def value_text(source_text: Column, path: str) -> Column:
    """Compact JSON text of the value at a JSON path of the source text, key order kept."""
    return F.get_json_object(source_text, path)
