"""Expressions that parse CSV fields, numbers and JSON from untrusted text."""

from string import ascii_lowercase, ascii_uppercase

from flowsift.functions.numeric import finite
from flowsift.functions.sql import text

_UNSIGNED_DECIMAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = rf"\A *+[+-]?{_UNSIGNED_DECIMAL} *+\z"
_FLOAT = rf"(?i)\A *+[+-]?(?:{_UNSIGNED_DECIMAL}|nan|inf|infinity) *+\z"
# Matches a field and its trailing comma. Possessive quantifiers prevent a regex stack overflow on long fields.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Field types from narrowest to widest; each includes the ones before it.
FIELD_KINDS = ("empty", "integer", "float", "text")


def parse_csv_fields(line: str) -> str:
    """Split a CSV line into any number of fields. Quoted fields may contain commas and quotes escaped by doubling."""
    is_quoted = (
        """length(field) > 1 AND startswith(field, '"') AND endswith(field, '"')"""
    )
    unescaped = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    matches = f"regexp_extract_all(concat({line}, ','), {text(_CSV_FIELD)}, 1)"
    unquoted = f"transform({matches}, field -> if({is_quoted}, {unescaped}, field))"
    return f"""if(contains({line}, '"'), {unquoted}, split({line}, ',', -1))"""


def ascii_lower(expression: str) -> str:
    """Lowercase ASCII letters only. Spark's ``lower`` spends seconds loading Unicode tables on first use."""
    return f"translate({expression}, '{ascii_uppercase}', '{ascii_lowercase}')"


def parse_decimal(field: str) -> str:
    """Parse a finite decimal number, allowing surrounding spaces. Return null for anything else."""
    return f"if({field} RLIKE {text(_DECIMAL)}, {finite(f'try_cast({field} AS double)')}, NULL)"


def infer_field_kind(field: str) -> str:
    """Return the index in :data:`FIELD_KINDS` of the narrowest type that can represent the field."""
    return f"""CASE WHEN trim({field}) = '' THEN 0
                    WHEN {field} RLIKE {text(_INTEGER)} THEN 1
                    WHEN {field} RLIKE {text(_FLOAT)} THEN 2
                    ELSE 3 END"""


def parse_json_object(document: str) -> str:
    """Parse a JSON object into a map of top-level keys to variants; null unless the text is exactly one object.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is wrapped
    in an array ending with a sentinel, which the parser only reaches if nothing else follows the object.
    """
    sentinel = f"md5({document})"
    wrapped = f"""concat('[', {document}, ',{{"', {sentinel}, '":0}}]')"""
    items = f"from_json({wrapped}, 'array<map<string,variant>>', map('allowSingleQuotes', 'false'))"
    is_complete = (
        f"items -> size(items) = 2 AND map_contains_key(get(items, 1), {sentinel})"
    )
    return f"get(get(filter(array({items}), {is_complete}), 0), 0)"


def parse_json_number(variant: str) -> str:
    """Return a finite JSON number as a double, or null for anything else, including numeric strings and booleans."""
    is_number = (
        f"left(schema_of_variant({variant}), 6) IN ('BIGINT', 'DECIMA', 'DOUBLE')"
    )
    return f"if({is_number}, {finite(f'try_cast({variant} AS double)')}, NULL)"
