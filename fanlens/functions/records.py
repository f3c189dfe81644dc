"""JSON record parsing for catalogue pages and export lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fanlens.schemas import GAME_RECORD_SCHEMA


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for null, empty or whitespace-only text."""
    return _col(c).isNull() | _col(c).rlike(r"^\s*$")


def is_json_object(c: Column | str) -> Column:
    """True when the whole text is one JSON object (``{}`` included).

    Parsers stop at the end of the first value. So the text is read as the only item
    of a list, in an object with one more field after the list. Whatever else the text
    holds adds an item or a field, or hides the one behind it.
    """
    around = F.from_json(F.concat(F.lit('{"text":['), _col(c), F.lit('],"follows":0}')), "map<string,string>")
    text = F.element_at(F.map_values(around), 1)
    return F.coalesce((F.array_join(F.map_keys(around), ",") == "text,follows")
                      & text.startswith("[{") & (F.json_array_length(text) == 1), F.lit(False))


def parse_game_record(c: Column | str) -> Column:
    """The game record in a JSON object text as a struct of text fields.

    Text that is not a JSON object gives a struct whose fields are all null.
    """
    parsed = F.from_json(_col(c), GAME_RECORD_SCHEMA)
    empty = F.struct(*[F.lit(None).cast("string").alias(f.name)
                       for f in GAME_RECORD_SCHEMA.fields])
    return F.when(is_json_object(c), parsed).otherwise(empty)


def variant_kind(v: Column) -> Column:
    """JSON type of a variant value: OBJECT, ARRAY, STRING, a number type or
    VOID (JSON null)."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def resolved_id(record: Column, entry_key: Column) -> tuple[Column, Column]:
    """The game id of a record entry, as text, and whether it came from the key.

    The record's ``appid`` as text (a number and its digit text agree). When it
    is absent, null, empty text or the number 0 (or false), the entry key is used instead:
    as an integer's digits if it is one, else as it is.
    """
    appid = F.try_variant_get(record, "$.appid", "variant")
    text = F.try_variant_get(record, "$.appid", "string")
    kind = variant_kind(appid)
    is_number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE",
                          "FLOAT")
    # Missing: absent, JSON null, empty text, or a value equal to the number 0
    # (which includes JSON false).
    missing = (appid.isNull() | (kind == "VOID")
               | ((kind == "STRING") & (text == ""))
               | (is_number & (F.try_variant_get(record, "$.appid", "double") == 0))
               | ((kind == "BOOLEAN") & (text == "false")))
    key_text = F.trim(entry_key)
    key_as_int = F.when(key_text.rlike(r"^[+-]?[0-9]+\z"),
                        key_text.try_cast("bigint").cast("string"))
    return F.when(missing, F.coalesce(key_as_int, entry_key)).otherwise(text), missing
