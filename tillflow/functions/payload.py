"""JSON parsing and serialization for message payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tillflow.schemas import STRING, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MEMBERS_TYPE = MapType(STRING, STRING)
_NODES_TYPE = ArrayType(build_schema(path=STRING, json=STRING))
_SENTINEL_FIELD = "_seal"

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Numbers that the parser reformats: those with a fraction or an exponent, and -0.
_LOSSY_NUMBER_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0"
)
# In JSON a quote after a letter or digit can only close a string, so this never matches inside one.
_MEMBER_NUMBER_PATTERN = (
    rf'"(?=\s*+:\s*+[-\d])(?<=\w")(?<!"quantity")\s*+:\s*+({_LOSSY_NUMBER_PATTERN})'
)

_TYPE_BY_FIRST_CHARACTER = {
    "'": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def payload_text(payload: Column) -> Column:
    """Decode the payload as a string, or return null if it is not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def payload_digest(payload: Column) -> Column:
    """Return the 32-byte SHA-256 digest used to compare payloads."""
    return F.unhex(F.sha2(payload, 256))


def to_payload(fields: Column) -> Column:
    """Serialize a struct to UTF-8 JSON, including null fields."""
    return F.to_json(fields, {"ignoreNullFields": "false"}).cast("binary")


def parse_padded(text: Column, schema: StructType | MapType) -> Column:
    """Parse ``text`` as the first element of a two-element array; extract it with ``unwrap_padded``.

    ``from_json`` ignores trailing content after a top-level value, but rejects it inside an array.
    The second element is a sentinel with a hash of the text, so the input can't close the array early.
    """
    element_type = (
        build_schema(schema, **{_SENTINEL_FIELD: STRING})
        if isinstance(schema, StructType)
        else schema
    )
    padded = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":"'),
        _sentinel_value(text),
        F.lit('"}]'),
    )
    return F.from_json(padded, ArrayType(element_type), _STRICT_JSON_OPTIONS)


def unwrap_padded(padded: Column, text: Column) -> Column:
    """Extract the value parsed by ``parse_padded``, or null unless ``text`` was exactly one object."""
    return F.when(
        (F.size(padded) == 2) & (padded[1][_SENTINEL_FIELD] == _sentinel_value(text)),
        padded[0],
    )


def quote_numbers(text: Column) -> Column:
    """Quote numeric field values that parsing would otherwise reformat.

    ``from_json`` parses fractions as doubles: 12.50 becomes 12.5 and 0.0001 becomes 1.0E-4.
    The ``quantity`` field stays numeric, and invalid JSON stays invalid.
    """
    return F.regexp_replace(text, _MEMBER_NUMBER_PATTERN, '":"$1"')


def json_schema_key(text: Column) -> Column:
    """Return a key that two JSON strings share only if their field names and types match."""
    suffix = F.concat(
        F.lit(f',"{_SENTINEL_FIELD}'), _sentinel_value(text), F.lit('":0}')
    )
    schema = F.schema_of_variant(
        F.try_parse_json(F.concat(F.lit('{"value":'), text, suffix))
    )
    return F.coalesce(
        F.replace(schema, _sentinel_value(text), F.lit("`")), F.sha2(text, 256)
    )


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string with an apostrophe, so that "17" and 17 differ when read as text."""
    return F.regexp_replace(text, _JSON_STRING_PATTERN, '"\'$1"')


def flatten_json(text: Column) -> Column:
    """Flatten a nested JSON object into an array of its string, number and boolean leaves.

    Each struct has ``field_path`` and, depending on type, ``text_value``, ``number_value`` or
    ``flag_value``. Array elements share the array's path, and duplicate keys keep their last value.
    """

    def expand_one_level(nodes: Column, _: Column) -> Column:
        has_containers = F.exists(nodes, lambda node: is_container(node.json))
        return F.when(
            has_containers, F.flatten(F.transform(nodes, _expand_node))
        ).otherwise(nodes)

    def to_typed_leaf(node: Column) -> Column:
        json_type = _json_type(node.json)
        # A number that overflows a double is read as "Infinity", including the quotes.
        number = F.btrim(node.json, F.lit('"')).cast("double")
        return F.struct(
            node.path.alias("field_path"),
            F.when(json_type == "string", _unmark_string(node.json)).alias(
                "text_value"
            ),
            F.when(json_type == "number", number).alias("number_value"),
            F.when(json_type == "boolean", node.json == "true").alias("flag_value"),
        )

    max_depth_steps = F.array_repeat(F.lit(0), F.regexp_count(text, F.lit(r"[{\[]")))
    root = F.array(
        _make_node(F.lit(None), mark_strings(F.ltrim(text, F.lit(" \t\r\n"))))
    ).cast(_NODES_TYPE)
    leaves = F.aggregate(max_depth_steps, root, expand_one_level)
    return F.transform(
        F.filter(leaves, lambda node: node.json.isNotNull()), to_typed_leaf
    )


def is_container(value: Column) -> Column:
    """Check whether a value read as text starts like a JSON object or array."""
    return value.startswith("{") | value.startswith("[")


def member_types(marked_members: Column) -> Column:
    """Return an array of (field_name, json_type) for a map parsed after ``mark_strings``.

    Duplicate keys appear once, with the type of their last value.
    """
    names = F.reverse(F.map_keys(marked_members))
    values = F.reverse(F.map_values(marked_members))

    def describe_member(name: Column) -> Column:
        last_value = F.element_at(values, F.array_position(names, name).cast("int"))
        return F.struct(
            _unmark_string(name).alias("field_name"),
            _json_type(last_value).alias("json_type"),
        )

    return F.transform(F.array_distinct(names), describe_member)


def _json_type(marked_value: Column) -> Column:
    json_type = F.when(marked_value.isNull(), "null")
    for character, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(marked_value.startswith(character), type_name)
    return json_type.otherwise("number")


def _sentinel_value(text: Column) -> Column:
    return F.hex(F.xxhash64(text))


def _unmark_string(string: Column) -> Column:
    return F.substr(string, F.lit(2))


def _make_node(path: Column, marked_json: Column) -> Column:
    return F.struct(path.alias("path"), marked_json.alias("json"))


def _expand_node(node: Column) -> Column:
    """Return an array of the node's children, or of the node itself if it is a scalar."""

    def expand_members(reversed_entries: Column) -> Column:
        def make_member_node(name: Column) -> Column:
            last_entry = F.element_at(
                reversed_entries,
                F.array_position(reversed_entries.key, name).cast("int"),
            )
            return _make_node(
                F.concat_ws(".", node.path, _unmark_string(name)), last_entry.value
            )

        return F.transform(F.array_distinct(reversed_entries.key), make_member_node)

    # Bind the entries to a lambda argument so the object is parsed once, not once per member.
    entries = F.reverse(F.map_entries(F.from_json(node.json, _MEMBERS_TYPE)))
    elements = F.from_json(node.json, ArrayType(STRING))
    return (
        F.when(
            node.json.startswith("{"),
            F.reverse(F.transform(F.array(entries), expand_members)[0]),
        )
        .when(
            node.json.startswith("["),
            F.transform(elements, lambda element: _make_node(node.path, element)),
        )
        .otherwise(F.array(node))
    )
