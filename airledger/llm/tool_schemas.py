"""JSON Schema validation of tool arguments, as Spark expressions over variant columns."""

import json
import operator
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    forall,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    size,
    to_json,
    transform,
)

Schema = Mapping | bool
SchemaCheck = Callable[[Column, Schema], Column]

# Patterns that match the start of each type's canonical JSON text.
_JSON_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": r"^[-\d]",
}
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
    "minProperties": ("object", operator.ge),
    "maxProperties": ("object", operator.le),
}
_VALUE_KEYWORDS = {"type", "enum", "const", "pattern", *_BOUND_KEYWORDS}
_CONTAINER_KEYWORDS = {
    "required",
    "properties",
    "additionalProperties",
    "items",
    "uniqueItems",
}
_COMPOSITION_KEYWORDS = {"allOf", "anyOf", "oneOf", "not", "$ref"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$comment",
    "$defs",
    "definitions",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def _any_of(conditions) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def _has_type(value: Column, type_name: str) -> Column:
    if type_name == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1).eqNullSafe(0)
    return to_json(value).rlike(_JSON_TYPE_PATTERNS[type_name])


def _json_equals(value: Column, constant: object) -> Column:
    return to_json(value) == to_json(parse_json(lit(json.dumps(constant))))


def _resolve_json_pointer(root: Schema, pointer: str) -> Schema:
    """Return the subschema referenced by a JSON Pointer such as ``#/$defs/place``."""
    document, *segments = pointer.split("/")
    subschema = root if document == "#" else None
    for segment in segments:
        subschema = (
            subschema.get(segment.replace("~1", "/").replace("~0", "~"))
            if isinstance(subschema, Mapping)
            else None
        )
    if subschema is None:
        raise ValueError(f"{pointer} names no part of the schema")
    return subschema


def _build_composition_checks(
    value: Column, schema: Mapping, conforms: SchemaCheck
) -> list[Column]:
    """Build checks for the composition keywords, which apply subschemas to the value itself."""
    checks = [conforms(value, subschema) for subschema in schema.get("allOf", ())]
    if "anyOf" in schema:
        checks.append(
            _any_of(conforms(value, subschema) for subschema in schema["anyOf"])
        )
    if "oneOf" in schema:
        checks.append(
            sum(
                (
                    conforms(value, subschema).cast("int")
                    for subschema in schema["oneOf"]
                ),
                lit(0),
            )
            == 1
        )
    if "not" in schema:
        checks.append(~conforms(value, schema["not"]))
    return checks


def _build_value_checks(
    value: Column, schema: Mapping, conforms: SchemaCheck
) -> list[Column]:
    """Build checks for the keywords that constrain the value's type, content, bounds, items and properties."""
    fields = value.try_cast("map<string, variant>")
    items = value.try_cast("array<variant>")
    text = value.try_cast("string")
    number = value.try_cast("double")
    bound_operands = {
        "number": number,
        "string": length(text),
        "array": size(items),
        "object": size(fields),
    }
    checks = []

    def add_check_for_type(type_name: str, check: Column) -> None:
        checks.append(~_has_type(value, type_name) | check)

    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        checks.append(_any_of(_has_type(value, type_name) for type_name in type_names))
    if "const" in schema:
        checks.append(_json_equals(value, schema["const"]))
    if "enum" in schema:
        checks.append(_any_of(_json_equals(value, choice) for choice in schema["enum"]))
    for keyword, (type_name, compare) in _BOUND_KEYWORDS.items():
        if keyword in schema:
            add_check_for_type(
                type_name, compare(bound_operands[type_name], schema[keyword])
            )
    if "pattern" in schema:
        add_check_for_type("string", text.rlike(schema["pattern"]))
    if "items" in schema:
        add_check_for_type(
            "array", forall(items, lambda item: conforms(item, schema["items"]))
        )
    if schema.get("uniqueItems"):
        add_check_for_type(
            "array",
            size(array_distinct(transform(items, lambda item: to_json(item))))
            == size(items),
        )
    for key in schema.get("required", ()):
        add_check_for_type("object", map_contains_key(fields, key))
    properties = schema.get("properties", {})
    for key, subschema in properties.items():
        add_check_for_type(
            "object", ~map_contains_key(fields, key) | conforms(fields[key], subschema)
        )
    if "additionalProperties" in schema:
        additional_values = map_values(
            map_filter(fields, lambda key, _: ~key.isin(list(properties)))
        )
        add_check_for_type(
            "object",
            forall(
                additional_values,
                lambda item: conforms(item, schema["additionalProperties"]),
            ),
        )
    return checks


def _conforms_to_schema(
    value: Column, schema: Schema, root: Schema, followed: tuple[str, ...]
) -> Column:
    if isinstance(schema, bool):
        return lit(schema)
    if (
        unsupported := set(schema)
        - _VALUE_KEYWORDS
        - _CONTAINER_KEYWORDS
        - _COMPOSITION_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    conforms = partial(_conforms_to_schema, root=root, followed=followed)
    checks = [
        *_build_value_checks(value, schema, conforms),
        *_build_composition_checks(value, schema, conforms),
    ]
    if (pointer := schema.get("$ref")) is not None:
        if pointer in followed:
            raise ValueError(f"{pointer} is defined in terms of itself")
        checks.append(
            _conforms_to_schema(
                value, _resolve_json_pointer(root, pointer), root, (*followed, pointer)
            )
        )
    return reduce(operator.and_, checks, lit(True)).eqNullSafe(True)


def conforms_to_schema(value: Column, schema: Schema) -> Column:
    """Return a boolean column indicating whether a variant conforms to a JSON Schema.

    Raises ``ValueError`` if the schema uses an unsupported keyword or contains a ``$ref`` that is external,
    unresolvable or circular.
    """
    return _conforms_to_schema(value, schema, schema, ())
