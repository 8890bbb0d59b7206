"""Tool calls of conversations: linked to their results, ordered, validated, as canonical JSON.

Calls and results meet in a join on the conversation and the id of the call, so a
conversation of any length is spread over tasks.  Calls that need the results of
others are ordered topologically, in rounds: each round places the calls all of
whose needs are placed.  Arguments are checked against the JSON schema of the
tool.  All steps are DataFrame expressions.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import materialize

ID = ["conv_id", "call_id"]

# Conditions on ``v``, a variant, by which it is of a JSON schema type
_NUMBER = "schema_of_variant({v}) RLIKE '^(BIGINT|DOUBLE|DECIMAL|FLOAT)'"
_TYPES = {
    "string": "schema_of_variant({v}) = 'STRING'", "boolean": "schema_of_variant({v}) = 'BOOLEAN'",
    "null": "schema_of_variant({v}) = 'VOID'", "array": "schema_of_variant({v}) LIKE 'ARRAY%'",
    "object": "schema_of_variant({v}) LIKE 'OBJECT%'", "number": _NUMBER,
    "integer": f"({_NUMBER} AND try_variant_get({{v}}, '$', 'double') % 1 = 0)",
}
# Keywords that limit a value: the type they apply to and the condition that breaks them
_LIMITS = {
    "minimum": ("number", "try_variant_get({v}, '$', 'double') < {x}"), "maximum": ("number", "try_variant_get({v}, '$', 'double') > {x}"),
    "exclusiveMinimum": ("number", "try_variant_get({v}, '$', 'double') <= {x}"),
    "exclusiveMaximum": ("number", "try_variant_get({v}, '$', 'double') >= {x}"),
    "minLength": ("string", "length(try_variant_get({v}, '$', 'string')) < {x}"),
    "maxLength": ("string", "length(try_variant_get({v}, '$', 'string')) > {x}"),
    "pattern": ("string", "NOT try_variant_get({v}, '$', 'string') RLIKE {x}"),
    "minItems": ("array", "size(try_variant_get({v}, '$', 'array<variant>')) < {x}"),
    "maxItems": ("array", "size(try_variant_get({v}, '$', 'array<variant>')) > {x}"),
}
_HANDLED = {"type", "enum", "const", "properties", "required", "additionalProperties", "items"}
_ANNOTATIONS = {"title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly", "format", "$schema", "$id",
                "$comment", "$defs", "definitions"}
_NONE = "cast(array() AS array<string>)"

# JSON text cut into strings, numbers and the rest, and put together with every number in one form
_TOKENS = r"""'"(?:[^"\\\\]|\\\\.)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+'"""
_SAME_NUMBERS = f"""array_join(transform(regexp_extract_all({{json}}, {_TOKENS}, 0), t -> CASE
    WHEN NOT t RLIKE '^-?[0-9]' THEN t
    WHEN abs(try_cast(t AS double)) < 1e37 AND try_cast(t AS double) % 1 = 0 THEN string(try_cast(t AS decimal(38,0)))
    ELSE string(try_cast(t AS double)) END), '')"""


def _quote(value) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" if isinstance(value, str) else f"{value!r}D"


def _is_option(v: str, option) -> str:
    if isinstance(option, (int, float)) and not isinstance(option, bool):
        return f"({_NUMBER.format(v=v)} AND try_variant_get({v}, '$', 'double') = {_quote(option)})"
    return f"to_json({v}) = to_json(parse_json({_quote(json.dumps(option))}))"


def _faults(schema, v: str, path: str = "", depth: int = 0) -> str:
    """SQL for the list of faults of the variant ``v``, which stands at ``path`` of the arguments."""
    if isinstance(schema, bool):
        return _NONE if schema else f"array({_quote('unexpected ' + path)})"
    if not isinstance(schema, dict):
        return f"array({_quote('unreadable schema ' + path)})"
    name, inner, prefix = path or "arguments", f"v{depth + 1}", f"{path}." if path else ""
    fault = lambda condition, text: f"if(coalesce({condition}, false), array({_quote(text)}), {_NONE})"
    every = lambda values, rule, at: f"coalesce(flatten(transform({values}, {inner} -> {_faults(rule, inner, at, depth + 1)})), {_NONE})"
    unknown = sorted(schema.keys() - _HANDLED - _LIMITS.keys() - _ANNOTATIONS)
    found = [f"array({_quote(f'unsupported {word} {name}')})" for word in unknown]
    given, properties = f"try_variant_get({v}, '$', 'map<string, variant>')", schema.get("properties", {})
    found += [fault(f"NOT map_contains_key({given}, {_quote(r)})", f"missing {prefix}{r}") for r in schema.get("required", [])]
    if "type" in schema:
        kinds = schema["type"] if isinstance(schema["type"], list) else [schema["type"]]
        found += [f"array({_quote(f'unsupported type {k} {name}')})" for k in kinds if k not in _TYPES]
        fits = " OR ".join([_TYPES[k].format(v=v) for k in kinds if k in _TYPES] or ["true"])
        found.append(fault(f"NOT ({fits})", f"wrong type {name}"))
    for word, options in (("enum", schema.get("enum")), ("const", [schema["const"]] if "const" in schema else None)):
        if options is not None:
            found.append(fault(f"NOT ({' OR '.join([_is_option(v, x) for x in options] or ['false'])})", f"{word} {name}"))
    for word in sorted(_LIMITS.keys() & schema.keys()):
        kind, broken = _LIMITS[word]
        found.append(fault(f"{_TYPES[kind].format(v=v)} AND {broken.format(v=v, x=_quote(schema[word]))}", f"{word} {name}"))
    for key, rule in sorted(properties.items()):
        found.append(every(f"filter(array(try_element_at({given}, {_quote(key)})), x -> x IS NOT NULL)", rule, prefix + key))
    if "items" in schema:
        found.append(every(f"try_variant_get({v}, '$', 'array<variant>')", schema["items"], f"{path}[]"))
    if "additionalProperties" in schema:
        other = f"map_filter({given}, (k, x) -> NOT array_contains(array({', '.join(map(_quote, properties)) or _quote('')}), k))" \
            if properties else given
        rule = schema["additionalProperties"]
        found.append(every(f"map_values({other})", rule, f"{prefix}*") if rule is not False else
                     f"coalesce(transform(map_keys({other}), k -> concat({_quote('unexpected ' + prefix)}, k)), {_NONE})")
    return f"concat({', '.join(found)})" if found else _NONE


def call_levels(needs: DataFrame) -> DataFrame:
    """Topological level of each call: ``conv_id, call_id, level``.

    ``needs`` has one row per call and ``needs``, the ids of the calls of the same
    conversation whose results it uses.  Level 0 needs none.  A call on a cycle,
    or behind one, has no row; neither has one that needs an unknown call.  The
    number of rounds is the length of the longest chain.
    """
    pending = materialize(needs.select(*ID).distinct())
    edges = materialize(needs.select(*ID, F.explode("needs").alias("need")).distinct())
    placed, level = [], 0
    while True:
        free = materialize(pending.join(edges, ID, "left_anti"))
        if free.isEmpty():
            return reduce(DataFrame.union, placed, free.withColumn("level", F.lit(level)))
        placed.append(free.withColumn("level", F.lit(level)))
        pending = materialize(pending.join(free, ID, "left_anti"))
        edges = materialize(edges.join(free.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left_anti"))
        level += 1


def _argument_errors(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Add ``errors``: how the arguments of each call depart from the schema of its tool."""
    errors = F.when(F.expr("NOT coalesce(schema_of_variant(parsed) LIKE 'OBJECT%', false)"), F.array(F.lit("arguments are no object")))
    names = {}
    for tool, schema in tools.where("name IS NOT NULL").groupBy(F.col("name").cast("string")).agg(
            F.min(F.col("parameters").cast("string"))).collect():
        names.setdefault(schema, []).append(tool)
    for schema, held in names.items():
        try:
            rule = json.loads(schema or "{}")
        except ValueError:
            rule = None
        errors = errors.when(F.col("name").isin(held), F.expr(_faults(rule, "parsed")))
    known = F.coalesce(F.col("name").isin([tool for held in names.values() for tool in held]), F.lit(False))
    return calls.withColumn("errors", F.when(~known, F.array(F.lit("unknown tool"))).otherwise(errors))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call: ``conv_id, call_id, turn, level, errors, message``.

    ``calls`` has ``conv_id, turn, call_id, name, arguments`` (JSON) and ``needs``
    (ids of other calls, or null), ``results`` has ``conv_id, call_id, content``,
    ``tools``, a small table, has ``name`` and ``parameters`` (a JSON schema);
    other columns are ignored.  Sorted by ``level, turn, call_id``, every call of a conversation
    comes after those it needs.  ``message`` is the call with its result in
    canonical JSON: keys sorted, no white space, and numbers of equal value written alike: whole ones
    below 10**37 as digits, others as the nearest double.

    ``errors`` is empty for a valid call.  It names faults of the arguments, a
    missing or repeated result, an id used by several calls and needs that can't
    be met, for which ``level`` is null.  Equal rows count once; of several
    results the first in text order is linked.  Calls without conversation or
    id are linked with nothing.
    """
    calls = materialize(calls.select(
        F.col("conv_id"), F.col("call_id").cast("string"), F.col("turn").cast("bigint"), F.col("name").cast("string"),
        F.col("arguments").cast("string"), F.array_sort(F.coalesce("needs", F.array().cast("array<string>"))).alias("needs")).distinct())
    named = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL")
    uses = named.groupBy(*ID).agg(F.count("*").alias("n_calls"))
    answers = results.select("conv_id", F.col("call_id").cast("string"), F.col("content").cast("string")).distinct().groupBy(
        *ID).agg(F.min("content").alias("content"), F.count("*").alias("n_results"))
    linked = (named.join(uses, ID).join(answers, ID, "left").join(call_levels(named), ID, "left")
              .unionByName(calls.where("conv_id IS NULL OR call_id IS NULL"), allowMissingColumns=True))
    checked = _argument_errors(linked.withColumn("parsed", F.try_parse_json("arguments")), tools)
    fault = lambda condition, text: F.when(condition, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    message = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("content"), F.col("call_id").alias("id"), F.col("name")))
    return checked.withColumn("message", message).select(
        "conv_id", "call_id", "turn", "level",
        F.concat("errors", fault(F.col("n_results").isNull(), "no result"), fault(F.col("n_results") > 1, "several results"),
                 fault(F.col("n_calls") > 1, "repeated id"), fault(F.col("level").isNull(), "needs can't be met")).alias("errors"),
        F.expr(_SAME_NUMBERS.format(json="message")).alias("message"))
