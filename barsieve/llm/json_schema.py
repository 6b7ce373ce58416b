"""Validate JSON values against JSON Schemas. Schemas with unknown keywords are rejected."""

import operator
import re
from collections.abc import Callable, Generator, Iterator, Mapping
from fractions import Fraction
from urllib.parse import unquote

from barsieve.llm.json_values import canonical, parse, get_referenced_call_id

Schema = Mapping | bool

# Yields (value, subschema, path) requests, receives their violations, and returns its own.
Checks = Generator[tuple[object, Schema, str], list[str], list[str]]

# Maps each JSON Schema type to the Python types of its parsed values.
TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each keyword without a subschema to the type it applies to and its predicate.
KEYWORD_VALIDATORS = {
    "enum": (None, lambda value, allowed: canonical(value) in map(canonical, allowed)),
    "const": (None, lambda value, expected: canonical(value) == canonical(expected)),
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "multipleOf": (
        "number",
        lambda value, divisor: Fraction(str(value)) % Fraction(str(divisor)) == 0,
    ),
    "minLength": ("string", lambda value, n: len(value) >= n),
    "maxLength": ("string", lambda value, n: len(value) <= n),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, n: len(value) >= n),
    "maxItems": ("array", lambda value, n: len(value) <= n),
    "uniqueItems": (
        "array",
        lambda items, enabled: not enabled or _are_distinct(items),
    ),
    "minProperties": ("object", lambda value, n: len(value) >= n),
    "maxProperties": ("object", lambda value, n: len(value) <= n),
}

# Keywords that hold a single subschema, a list of subschemas or a map of subschemas, followed by
# annotation-only keywords.
SINGLE_SCHEMA_KEYWORDS = (
    "items additionalItems contains additionalProperties propertyNames not if then else"
)
SCHEMA_LIST_KEYWORDS = "prefixItems allOf anyOf oneOf"
SCHEMA_MAP_KEYWORDS = "properties patternProperties $defs definitions"
ANNOTATION_KEYWORDS = (
    "$schema $id $comment title description default examples format deprecated"
)


class Validator:
    """Validates values against one schema.

    Only local `$ref`s are supported. A `$ref` cycle on the same value is reported as a violation.
    """

    def __init__(self, schema: Schema):
        self._root = parse(canonical(schema))
        pending, seen = [self._root], set()
        for subschema in pending:
            if not isinstance(subschema, bool) and id(subschema) not in seen:
                seen.add(id(subschema))
                pending += self._subschemas(subschema)

    def violations(self, value: object) -> list[str]:
        """Return a `<path> <keyword>` entry for each violation, at any nesting depth.

        References to call results satisfy every schema except `false`.
        """
        stack = {(id(self._root), "$"): self._checks(value, self._root, "$")}
        result = None
        while stack:
            try:
                child, schema, path = next(reversed(stack.values())).send(result)
            except StopIteration as stop:
                result = stop.value
                stack.popitem()
            else:
                result = [f"{path} $ref"] if (id(schema), path) in stack else None
                stack.setdefault((id(schema), path), self._checks(child, schema, path))
        return result

    def _subschemas(self, schema: object) -> Iterator[Schema]:
        if not isinstance(schema, dict):
            raise ValueError(f"{schema!r} is not a schema")
        for keyword, value in schema.items():
            if keyword == "$ref":
                yield self._target(value)
            elif keyword in SCHEMA_MAP_KEYWORDS.split():
                yield from value.values()
            elif keyword in f"{SINGLE_SCHEMA_KEYWORDS} {SCHEMA_LIST_KEYWORDS}".split():
                yield from value if isinstance(value, list) else [value]
            elif keyword not in (
                *KEYWORD_VALIDATORS,
                "type",
                "required",
                *ANNOTATION_KEYWORDS.split(),
            ):
                raise ValueError(f"the schema keyword {keyword} is not supported")
        if not set(_allowed_types(schema)) <= set(TYPES):
            raise ValueError(f"{schema['type']} is not a type")
        for pattern in (
            schema.get("pattern", ""),
            *schema.get("patternProperties", ()),
        ):
            re.compile(pattern)

    def _target(self, reference: str) -> Schema:
        document, *tokens = unquote(reference).split("/")
        try:
            target = {"#": self._root}[document]
            for token in tokens:
                name = token.replace("~1", "/").replace("~0", "~")
                target = target[int(name) if isinstance(target, list) else name]
        except (LookupError, TypeError) as error:
            raise ValueError(f"{reference} is not a place in this schema") from error
        return target

    def _checks(self, value: object, schema: Schema, path: str) -> Checks:
        if schema is False:
            return [f"{path} false"]
        if schema is True or get_referenced_call_id(value) is not None:
            return []
        if not any(type(value) in TYPES[name] for name in _allowed_types(schema)):
            return [f"{path} type"]
        errors = [
            f"{path} {keyword}"
            for keyword in schema
            if keyword in KEYWORD_VALIDATORS
            and not _satisfies_keyword(
                value, schema[keyword], *KEYWORD_VALIDATORS[keyword]
            )
        ]
        if isinstance(value, list):
            errors += yield from _check_items(value, schema, path)
        if isinstance(value, dict):
            errors += yield from _check_properties(value, schema, path)
        if "$ref" in schema:
            errors += yield value, self._target(schema["$ref"]), path
        return errors + (yield from _check_combinators(value, schema, path))


def _allowed_types(schema: Mapping) -> list[str]:
    allowed = schema.get("type", list(TYPES))
    return [allowed] if isinstance(allowed, str) else allowed


def _are_distinct(items: list) -> bool:
    return len(set(map(canonical, items))) == len(items)


def _satisfies_keyword(
    value: object, constraint: object, json_type: str | None, predicate: Callable
) -> bool:
    return (json_type and type(value) not in TYPES[json_type]) or predicate(
        value, constraint
    )


def _check_items(items: list, schema: Mapping, path: str) -> Checks:
    prefix_schemas = schema.get("prefixItems", [])
    item_schema = schema.get("items", True)
    if isinstance(item_schema, list):
        prefix_schemas = item_schema
        item_schema = schema.get("additionalItems", True)
    errors = []
    contains_satisfied = "contains" not in schema
    for i, item in enumerate(items):
        item_path = f"{path}[{i}]"
        errors += (
            yield item,
            prefix_schemas[i] if i < len(prefix_schemas) else item_schema,
            item_path,
        )
        contains_satisfied = contains_satisfied or not (
            yield item,
            schema["contains"],
            item_path,
        )
    return errors if contains_satisfied else [*errors, f"{path} contains"]


def _check_properties(members: dict, schema: Mapping, path: str) -> Checks:
    errors = [
        f"{path}.{key} required"
        for key in schema.get("required", ())
        if key not in members
    ]
    props = schema.get("properties", {})
    pattern_props = schema.get("patternProperties", {})
    for key, member in members.items():
        member_path = f"{path}.{key}"
        subschemas = [props[key]] if key in props else []
        subschemas += [
            subschema
            for pattern, subschema in pattern_props.items()
            if re.search(pattern, key)
        ]
        if "propertyNames" in schema and (
            yield key,
            schema["propertyNames"],
            member_path,
        ):
            errors.append(f"{member_path} propertyNames")
        if not subschemas and schema.get("additionalProperties") is False:
            errors.append(f"{member_path} additionalProperties")
            continue
        for subschema in subschemas or [schema.get("additionalProperties", True)]:
            errors += yield member, subschema, member_path
    return errors


def _check_combinators(value: object, schema: Mapping, path: str) -> Checks:
    errors = []
    for subschema in schema.get("allOf", ()):
        errors += yield value, subschema, path
    for keyword in sorted(schema.keys() & {"anyOf", "oneOf"}):
        n_matches = 0
        for subschema in schema[keyword]:
            n_matches += not (yield value, subschema, path)
        if n_matches == 0 or (n_matches > 1 and keyword == "oneOf"):
            errors.append(f"{path} {keyword}")
    if "not" in schema and not (yield value, schema["not"], path):
        errors.append(f"{path} not")
    if "if" in schema:
        branch = "else" if (yield value, schema["if"], path) else "then"
        errors += yield value, schema.get(branch, True), path
    return errors
