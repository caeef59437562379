"""JSON expressions for cases where plain `from_json` is too lenient or loses information."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from themeloom.functions.evaluation import let

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Possessive quantifiers keep matching linear and avoid stack overflows on long documents.
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# In well-formed JSON, a quote between a word character and a colon can only be the end of a key.
_FLOAT_FIELD = r'"(?<=\w")\s*+:\s*+(-?[0-9]++[.eE][0-9.eE+-]*+|-0)'
_QUOTED_BRACE = r'"(?:\{|\\u007[bB])'
_QUOTE_BEFORE_ZERO_OR_MINUS = r'"(?=[0-]|\\u00(?:30|2[dD]))'
_BRACKET_OR_CONTENT = rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|"{_STRING_CONTENT}")++'
_CONTAINER_FIELD = r":\s*+[\[{]"


def parse_strict_object(text: Column, schema: str) -> Column:
    """Parse `text` if it is exactly one well-formed JSON object; otherwise return null.

    `from_json` stops after the first value and ignores trailing content. Wrapping the text in an
    array that ends with a sentinel forces the parser to consume every character. The sentinel
    is a hash of the text, so the input cannot spoof it.
    """

    def parse(text: Column, sentinel: Column) -> Column:
        wrapped = concat(lit("["), text, lit(',{"end_of_text":'), sentinel, lit("}]"))
        return let(
            from_json(wrapped, f"ARRAY<STRUCT<{schema}, end_of_text BIGINT>>", _STRICT),
            lambda values: when(
                (size(values) == 2) & (get(values, 1).end_of_text == sentinel),
                get(values, 0),
            ),
        )

    return let(text, lambda text: parse(text, xxhash64(text)))


def disambiguate_zeros(document: Column) -> Column:
    """Rewrite values that would be mistaken for the number 0 when read as strings, without affecting JSON validity.

    These are strings such as "0", and numbers that underflow a double.
    """
    may_underflow = (
        document.contains("e-")
        | document.contains("E-")
        | document.contains("." + "0" * 20)
    )
    rescaled = regexp_replace(
        regexp_replace(document, "([eE]-)[0-9]++", r"$1\0"), r"\.0++", ".0"
    )
    return regexp_replace(
        when(may_underflow, rescaled).otherwise(document),
        _QUOTE_BEFORE_ZERO_OR_MINUS,
        '"_',
    )


def is_number_zero(value: Column) -> Column:
    """Check whether a value read as a string after `disambiguate_zeros` is 0 in any notation. False for null."""
    return value.isNotNull() & value.rlike(r"\A-?0(\.0+)?([eE][+-]?[0-9]+)?\z")


def quote_containers(document: Column, depth: int) -> Column:
    """Replace each object or array at `depth` with a string of its raw text. The document root is at depth 1.

    Spark re-serializes these values when reading them as strings, which changes whitespace and rounds numbers. To
    avoid this, the document is first encoded as nested arrays of raw text tokens. Spark's parser then matches the
    brackets without altering the content, in one linear pass per level.
    """

    def reassemble(array: Column, remaining_depth: int) -> Column:
        if not remaining_depth:
            escaped = regexp_extract_all(array, lit(f'"({_STRING_CONTENT})"'))
            return concat(lit('"'), array_join(escaped, ""), lit('"'))

        def reassemble_part(part: Column) -> Column:
            return when(
                part.startswith('["'), reassemble(part, remaining_depth - 1)
            ).otherwise(part)

        return array_join(
            transform(from_json(array, "ARRAY<STRING>"), reassemble_part), ""
        )

    tokens = to_json(regexp_extract_all(document, lit(_BRACKET_OR_CONTENT), 0))
    return reassemble(
        regexp_replace(regexp_replace(tokens, r'"[\[{]"', "[$0"), r'"[\]}]"', "$0]"),
        depth,
    )


def quote_nested_fields(document: Column, path: str) -> Column:
    """Apply `quote_containers` to the record fields at the dotted `path`, only in the rare documents that need it."""
    path_depth = len(path.split("."))
    has_extra_containers = regexp_count(document, lit(_CONTAINER_FIELD)) > path_depth
    return when(
        has_extra_containers, quote_containers(document, path_depth + 3)
    ).otherwise(document)


def quote_floats(document: Column) -> Column:
    """Quote non-integer numeric fields to preserve their original formatting when read as strings.

    Spark would otherwise round-trip them through a double: 1.50 would become 1.5, and 0.0001 would become 1.0E-4.
    """
    return regexp_replace(document, _FLOAT_FIELD, '":"$1"')


def array_elements(
    document: Column, schema: str, path: str, preserve_raw: bool = False
) -> Column:
    """Extract the elements of the array at the dotted `path` as strings. Only objects start with a brace.

    String elements are decoded, so one that starts with a brace would be mistaken for an object. The
    rare documents that may contain one are parsed again with those braces masked, to null out such elements.
    Objects keep their exact text only when `preserve_raw` is set.
    """

    def parse_array(text: Column) -> Column:
        value = from_json(
            quote_containers(text, path.count(".") + 3) if preserve_raw else text,
            schema,
        )
        for field in path.split("."):
            value = value[field]
        return value

    def nullify_object_like_string(element: Column, masked: Column) -> Column:
        return when(masked.startswith("{") | ~element.startswith("{"), element)

    elements = parse_array(document)
    validated = zip_with(
        elements,
        parse_array(regexp_replace(document, _QUOTED_BRACE, '"_')),
        nullify_object_like_string,
    )
    return when(
        document.contains('"{') | document.contains('"\\u007'), validated
    ).otherwise(elements)


def field_type(json_object: Column, field: str) -> Column:
    """Return the JSON type of an object's top-level field, or "null" if the field is absent."""
    return _infer_json_type(
        from_json(_tag_strings(json_object), f"s{field} STRING")[f"s{field}"]
    )


def field_types(json_object: Column) -> Column:
    """Return an object's top-level fields as (field_name, json_type), keeping the last occurrence of each key."""
    entries = map_entries(from_json(_tag_strings(json_object), "MAP<STRING, STRING>"))

    def describe_field(entry: Column, position: Column) -> Column:
        name = substr(entry["key"], lit(2))
        return struct(
            name.alias("field_name"),
            position.alias("place"),
            _infer_json_type(entry["value"]).alias("json_type"),
        )

    def deduplicate_by_name(fields: Column) -> Column:
        return F.filter(
            fields,
            lambda field, i: ~field.field_name.eqNullSafe(
                get(fields, i + 1).field_name
            ),
        )

    unique_fields = let(
        sort_array(transform(entries, describe_field)), deduplicate_by_name
    )
    return transform(unique_fields, lambda field: field.dropFields("place"))


def _tag_strings(document: Column) -> Column:
    """Prefix every string, including keys, with "s" so a value's JSON type can be inferred from its text."""
    return regexp_replace(document, f'"({_STRING_CONTENT})"', '"s$1"')


def _infer_json_type(tagged: Column) -> Column:
    first_char = substring(tagged, 1, 1)
    return (
        when(tagged.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
