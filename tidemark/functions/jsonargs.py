"""Job arguments and settings carried as JSON text.

Requests carry their parameters as one JSON object of strings.  Parsing
goes through VARIANT so that malformed text, non-object JSON and fields of
the wrong JSON type can be told apart without failing the whole job.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma-separated list of single-quoted SQL string literals ('' is one
# quote inside a literal); blanks around items are ignored; may be empty.
# Possessive repetition never goes back, so long lists and items need no stack.
_ITEM_BODY = r"'([^']*+(?:''[^']*+)*+)'"
_ITEM = _ITEM_BODY.replace("([", "[", 1).replace("*+)'", "*+'")
SQL_STRING_LIST_PATTERN = rf"\s*+(?:{_ITEM}\s*+(?:,\s*+{_ITEM}\s*+)*+)?+"


def json_object_text(**fields: Column) -> Column:
    """Serialise named columns as one JSON object, keeping NULLs as JSON null."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]),
                     {"ignoreNullFields": "false"})


def parse_json_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is a JSON object; NULL for malformed or non-object JSON."""
    v = F.try_parse_json(text)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def string_field(obj: Column, name: str) -> Column:
    """Field ``name`` of a JSON object VARIANT when it is a JSON string, else NULL."""
    path = f"$.{name}"
    value = F.variant_get(obj, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING",
                  F.try_variant_get(obj, path, "string"))


def sql_string_list(text: Column) -> Column:
    """Parse ``'OP', 'FI'`` style text to array<string>; NULL when malformed.

    Empty (or blank) text gives an empty array.  Items keep their listed
    order and case; a doubled quote inside an item becomes one quote.
    """
    items = F.regexp_extract_all(text, F.lit(_ITEM_BODY), 1)
    unescaped = F.transform(items, lambda x: F.replace(x, F.lit("''"), F.lit("'")))
    return F.when(text.rlike(rf"\A{SQL_STRING_LIST_PATTERN}\z"), unescaped)


def parse_sql_string_list(text: str) -> list[str]:
    """Driver-side parser of one job argument in the same grammar.

    Raises ``ValueError`` for malformed text.
    """
    if re.fullmatch(SQL_STRING_LIST_PATTERN, text) is None:
        raise ValueError(f"not a list of quoted SQL strings: {text!r}")
    return [m.replace("''", "'") for m in re.findall(_ITEM_BODY, text)]


def load_job_argument(text: str, field: str) -> str:
    """The string ``field`` of a job's one JSON argument; missing or non-text fails."""
    params = json.loads(text)
    if not isinstance(params, dict):
        raise ValueError("job argument must be a JSON object")
    if field not in params:
        raise KeyError(f"job argument has no field {field!r}")
    value = params[field]
    if not isinstance(value, str):
        raise ValueError(f"job argument field {field!r} must be text")
    return value
