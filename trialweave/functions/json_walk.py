"""Arrow UDFs for searching schemaless JSON.

This is the only per-row step that runs outside the JVM: Spark's JSON paths do not support recursive descent, and
its variant type sorts object keys, which loses document order.
"""

import json
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TYPE_NAMES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}
_CONTAINERS = frozenset((dict, list))
_JSON_TOKEN_PATTERN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|[^"{}\[\]]+|.', re.DOTALL)

_STRING_LIST_TYPE = pa.list_(pa.string())
_OBJECT_TYPE = pa.struct(
    {"pointer": pa.string(), "types": _STRING_LIST_TYPE, "texts": _STRING_LIST_TYPE}
)
_SEARCH_RESULT_TYPE = pa.struct(
    {"depth": pa.int32(), "objects": pa.list_(_OBJECT_TYPE)}
)
_VALUE_TYPE = pa.struct(
    {"text": pa.string(), "literal": pa.string(), "items": _STRING_LIST_TYPE}
)
_PATH_COUNTS_TYPE = pa.list_(
    pa.struct({"json_path": pa.string(), "value_type": pa.string(), "n": pa.int64()})
)


def is_json_document(doc: Column | str) -> Column:
    """Check whether ``doc`` is a single well-formed JSON object or array."""
    return _make_json_udf(lambda text: _parse(text) is not None, pa.bool_())(doc)


def find_objects(doc: Column | str, keys: Sequence[str]) -> Column:
    """Return a struct of the document's nesting ``depth`` and the ``objects`` containing any of ``keys``.

    Objects are listed in document order. Each has an RFC 6901 ``pointer`` and two arrays
    parallel to ``keys``: ``types`` (null for missing keys) and ``texts`` (null for non-string values).
    Both struct fields are null unless ``doc`` is a single well-formed object or array.
    """
    return _make_json_udf(partial(_search_objects, tuple(keys)), _SEARCH_RESULT_TYPE)(
        doc
    )


def find_texts(doc: Column | str, keys: Sequence[str]) -> Column:
    """Return only the ``texts`` of each object matched by ``find_objects``, or null for an invalid document.

    Faster than ``find_objects`` because matches can be collected during parsing.
    """
    return _make_json_udf(
        partial(_collect_texts, tuple(keys)), pa.list_(_STRING_LIST_TYPE)
    )(doc)


def find_values_under(
    doc: Column | str, key: str, paths: Mapping[str, Sequence[str]]
) -> Column:
    """Extract the named ``paths`` from each object stored under ``key`` at any depth, in document order.

    Each value is a struct with at most one field set: ``text`` for a string, ``literal`` for the source text of a
    number or boolean, or ``items`` for the strings in an array. Returns null unless ``doc`` is a well-formed document.
    """
    return_type = pa.list_(pa.struct({name: _VALUE_TYPE for name in paths}))
    return _make_json_udf(
        partial(_collect_values_under, key, list(paths.values())), return_type
    )(doc)


def path_counts(doc: Column | str) -> Column:
    """Count the document's values by path and type. Paths are formatted like ``$.a[].b``."""
    return _make_json_udf(_count_paths, _PATH_COUNTS_TYPE)(doc)


def pointer_step(key: str | int) -> str:
    """Format ``key`` as an escaped RFC 6901 JSON Pointer segment."""
    return "/" + str(key).replace("~", "~0").replace("/", "~1")


def _make_json_udf(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    def walk_json(docs: pa.Array) -> pa.Array:
        return pa.array([func(doc) for doc in docs.to_pylist()], return_type)

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and parse documents twice.
    return F.arrow_udf(walk_json, from_arrow_type(return_type)).asNondeterministic()


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


class _NumberLiteral(str):
    """A JSON number preserved as its source text."""


def _make_decoder(
    object_hook: Callable[[dict], dict] | None = None, number: type = float
) -> json.JSONDecoder:
    return json.JSONDecoder(
        object_hook=object_hook,
        parse_int=number,
        parse_float=number,
        parse_constant=_reject_constant,
    )


def _parse(doc: str | None, number: type = float) -> dict | list | None:
    decoder = _make_decoder(number=number)
    try:
        try:
            root = decoder.decode(doc or "")
        except RecursionError:
            root = _decode_iteratively(doc, decoder)
    except ValueError:
        return None
    return root if isinstance(root, (dict, list)) else None


def _decode_iteratively(doc: str, decoder: json.JSONDecoder) -> object:
    """Decode JSON of any depth one container at a time, using ``[n]`` as a placeholder for the n-th one decoded."""
    stack, decoded = [[]], []
    for token in _JSON_TOKEN_PATTERN.findall(doc):
        if token in ("{", "["):
            stack.append([])
        stack[-1].append(token)
        if token in ("}", "]") and len(stack) > 1:
            node = decoder.decode("".join(stack.pop()))
            for key, value in list(
                node.items() if type(node) is dict else enumerate(node)
            ):
                if type(value) is list:
                    node[key] = decoded[int(value[0])]
            stack[-1].append(f"[{len(decoded)}]")
            decoded.append(node)
    if len(stack) > 1:
        raise ValueError("a bracket is never closed")
    return decoded[int(decoder.decode("".join(stack[0]))[0])]


def _walk_containers(
    root: dict | list, format_key: Callable[[str | int], str]
) -> Iterator[tuple[str, int, dict | list]]:
    """Yield ``(path, depth, node)`` for every object and array in pre-order (document order)."""
    stack = [("", 1, root)]
    while stack:
        path, depth, node = entry = stack.pop()
        yield entry
        members = node.items() if type(node) is dict else enumerate(node)
        children = [
            (path + format_key(key), depth + 1, child)
            for key, child in members
            if type(child) in _CONTAINERS
        ]
        stack += reversed(children)


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with U+FFFD. JSON escapes can produce them, but UTF-8 cannot encode them."""
    return (
        text
        if text.isascii()
        else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    )


def _get_string_values(node: dict, keys: tuple[str, ...]) -> list[str | None]:
    return [
        _replace_lone_surrogates(value) if type(value) is str else None
        for value in map(node.get, keys)
    ]


def _collect_texts(keys: tuple[str, ...], doc: str | None) -> list[list] | None:
    matches = []

    def collect_match(node: dict) -> dict:
        if not node.keys().isdisjoint(keys):
            matches.append(node)
        return node

    try:
        is_document = (
            type(_make_decoder(collect_match).decode(doc or "")) in _CONTAINERS
        )
    except ValueError:
        return None
    except RecursionError:
        is_document = False
    # The object hook runs in post-order, which equals document order as long as no match is nested in another.
    if is_document and not any(
        type(value) in _CONTAINERS for node in matches[1:] for value in node.values()
    ):
        return [_get_string_values(node, keys) for node in matches]
    _, objects = _search_objects(keys, doc)
    return objects and [texts for _, _, texts in objects]


def _search_objects(keys: tuple[str, ...], doc: str | None) -> tuple:
    if (root := _parse(doc)) is None:
        return None, None
    max_depth, objects = 0, []
    for pointer, depth, node in _walk_containers(root, pointer_step):
        if depth > max_depth:
            max_depth = depth
        if type(node) is dict and not node.keys().isdisjoint(keys):
            types = [
                _TYPE_NAMES[type(node[key])] if key in node else None for key in keys
            ]
            objects.append(
                (
                    _replace_lone_surrogates(pointer),
                    types,
                    _get_string_values(node, keys),
                )
            )
    return max_depth, objects


def _collect_values_under(
    key: str, paths: list[Sequence[str]], doc: str | None
) -> list[tuple] | None:
    if (root := _parse(doc, _NumberLiteral)) is None:
        return None
    suffix = pointer_step(key)
    matches = (
        node
        for pointer, _, node in _walk_containers(root, pointer_step)
        if pointer.endswith(suffix)
    )
    return [
        tuple(_get_value_at_path(node, path) for path in paths)
        for node in matches
        if type(node) is dict
    ]


def _get_value_at_path(node: object, path: Sequence[str]) -> tuple:
    for key in path:
        node = node.get(key) if type(node) is dict else None
    literal = (
        str(node)
        if type(node) is _NumberLiteral
        else json.dumps(node) if type(node) is bool else None
    )
    items = (
        [_replace_lone_surrogates(item) for item in node if type(item) is str]
        if type(node) is list
        else None
    )
    return _replace_lone_surrogates(node) if type(node) is str else None, literal, items


def _format_path_segment(key: str | int) -> str:
    return "[]" if type(key) is int else f".{key}"


def _count_paths(doc: str | None) -> list[tuple]:
    if (root := _parse(doc)) is None:
        return []
    path_types = [("$", type(root))]
    for path, _, node in _walk_containers(root, _format_path_segment):
        if type(node) is dict:
            path_types += [
                (f"${path}.{key}", type(value)) for key, value in node.items()
            ]
        else:
            path_types += [(f"${path}[]", type(value)) for value in node]
    return [
        (_replace_lone_surrogates(path), _TYPE_NAMES[type_], n)
        for (path, type_), n in Counter(path_types).items()
    ]
