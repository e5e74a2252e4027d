"""Linking tool calls of chats with their results, as canonical JSON in dependency order."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.tasks import map_batches
from claimforge.session import run_dir

KEY = ["conv_id", "call_id"]
_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
          "integer": int, "number": (int, float)}


#: Keywords of JSON schemas that are checked, and those that only describe.
CHECKED = {"type", "enum", "const", "properties", "required", "additionalProperties", "items", "minItems", "maxItems",
           "minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "minLength", "maxLength", "pattern", "anyOf"}
DESCRIBING = {"$schema", "$id", "$comment", "title", "description", "default", "examples", "deprecated"}


def check_schema(schema: dict) -> None:
    """Raise ValueError if a schema, or one inside it, holds what ``violations`` can't check."""
    unknown = schema.keys() - CHECKED - DESCRIBING
    kinds = schema.get("type", [])
    unknown |= {f"type {kind}" for kind in ([kinds] if isinstance(kinds, str) else kinds)} - {f"type {k}" for k in _TYPES}
    if unknown:
        raise ValueError(f"not supported in tool schemas: {', '.join(sorted(unknown))}")
    extra = schema.get("additionalProperties")
    for inner in [*schema.get("properties", {}).values(), *schema.get("anyOf", []), schema.get("items"), extra]:
        if isinstance(inner, dict):
            check_schema(inner)


def _is(value, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    if kind == "integer" and isinstance(value, float):
        return value.is_integer()
    return isinstance(value, _TYPES[kind])


def _bounds(value, schema: dict, path: str) -> list[str]:
    """Broken limits of a number, or of the length of a text or list."""
    if isinstance(value, bool) or not isinstance(value, (int, float, str, list)):
        return []
    if isinstance(value, (int, float)):
        size, low, high = value, "minimum", "maximum"
    else:
        size = len(value)
        low, high = ("minLength", "maxLength") if isinstance(value, str) else ("minItems", "maxItems")
    broken = [low] if size < schema.get(low, size) else []
    broken += [high] if size > schema.get(high, size) else []
    if isinstance(value, (int, float)):
        broken += [name for name, ok in (("exclusiveMinimum", operator.gt), ("exclusiveMaximum", operator.lt))
                   if name in schema and not ok(value, schema[name])]
    if isinstance(value, str) and "pattern" in schema and not re.search(schema["pattern"], value):
        broken.append("pattern")
    return [f"{path}: breaks {name}" for name in broken]


def violations(value, schema: dict, path: str = "$") -> list[str]:
    """Where ``value`` breaks a JSON schema (the keywords of ``CHECKED``)."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, kind) for kind in kinds):
        return [f"{path}: not {' or '.join(kinds)}"]
    same = canonical(value)
    out = [f"{path}: not in enum"] if "enum" in schema and same not in map(canonical, schema["enum"]) else []
    out += [f"{path}: not the constant"] if "const" in schema and same != canonical(schema["const"]) else []
    if "anyOf" in schema and all(violations(value, one, path) for one in schema["anyOf"]):
        out.append(f"{path}: fits none of anyOf")
    out += _bounds(value, schema, path)
    if isinstance(value, dict):
        known, extra = schema.get("properties", {}), schema.get("additionalProperties", True)
        out += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name, item in sorted(value.items()):
            if name in known:
                out += violations(item, known[name], f"{path}.{name}")
            elif extra is False:
                out.append(f"{path}.{name}: unknown")
            elif isinstance(extra, dict):
                out += violations(item, extra, f"{path}.{name}")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            out += violations(item, schema["items"], f"{path}[{i}]")
    return out


def escaped(text: str) -> str:
    """``text`` with lone surrogates, which UTF-8 can't hold, as JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value) -> str:
    """JSON with sorted keys and no blanks, so that equal values have equal texts."""
    return escaped(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def read_arguments(text: str | None, schema: dict | None) -> tuple[object, list[str]]:
    """The arguments of a call, and what is wrong with them; no text can make this fail."""
    try:
        value = json.loads(text or "null")
        canonical(value)  # refuses NaN and infinity, which aren't JSON
        return value, [escaped(error) for error in violations(value, schema)] if schema else []
    except ValueError:
        return None, ["$: not JSON"]
    except RecursionError:
        return None, ["$: nested too deeply"]


def levels(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 without needs, else one more than the highest level needed.

    ``needs`` (conv_id, call_id, needed) holds known calls only. A round settles one level of
    all conversations at once, so there are as many rounds as the longest chain of needs.
    Calls in or behind a cycle get no row.
    """
    spark = calls.sparkSession
    folder = run_dir(spark, "tool-calls")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    open_ = written(needs, "needs")
    settled = written(calls.select(KEY).distinct().join(open_, KEY, "left_anti")
                      .withColumn("level", F.lit(0)), "level-0")
    done, level = settled, 0
    while not settled.isEmpty() and not open_.isEmpty():
        level += 1
        met = settled.select("conv_id", F.col("call_id").alias("needed"))
        rest = written(open_.join(met, ["conv_id", "needed"], "left_anti").select(open_.columns),
                       f"needs-{level}")
        settled = written(open_.select(KEY).distinct().join(rest, KEY, "left_anti")
                          .withColumn("level", F.lit(level)), f"level-{level}")
        done, open_ = done.unionByName(settled), rest
    return done


def link(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Every call and every result, linked by conv_id and call_id, to be read by level, then call_id.

    ``calls``: conv_id, call_id, name, arguments (JSON text) and needs (ids of calls whose
    results it uses). ``results``: conv_id, call_id, content. ``schemas``: JSON schema by tool.
    Returns conv_id, call_id, level, status, errors and json, the canonical text of the call with its
    result. Status is the first that holds of: repeated_id (of several calls), no_call, cycle
    (or behind one), unknown_tool, bad_arguments, no_result, many_results, ok.

    A call has one row, or one for each of its results; a result without a call has its own.
    Calls that share an id share its level and its only result. If such an id has several
    results, nothing tells whose they are, so calls and results get rows of their own. Rows
    without conv_id or call_id can't be linked and count as no_result or no_call. Unknown needs
    are ignored. Other columns are not read. Arguments that are no JSON, or nested too deeply to
    be read, count as bad ones and are null in ``json``. A schema with keywords that can't be
    checked raises ValueError at once.
    """
    for schema in schemas.values():
        check_schema(schema)
    known = calls.select(KEY).dropna().distinct()
    needs = (calls.select(*KEY, F.explode("needs").alias("needed")).distinct()
             .join(known.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"], "left_semi")
             .select(*KEY, "needed"))
    n_calls = calls.select(KEY).dropna().groupBy(KEY).agg(F.count("*").alias("n_calls"))
    n_results = results.select(KEY).dropna().groupBy(KEY).agg(F.count("*").alias("n_results"))
    made = (calls.select(*KEY, "name", "arguments", F.lit(True).alias("called"))
            .join(n_calls, KEY, "left").join(n_results, KEY, "left").join(levels(known, needs), KEY, "left"))
    given = results.select(*KEY, "content").join(n_calls, KEY, "left").join(n_results, KEY, "left")
    clear = F.coalesce((F.col("n_calls") == 1) | (F.col("n_calls") > 1) & (F.col("n_results") == 1), F.lit(False))
    rows = (made.join(given.where(clear).select(*KEY, "content"), KEY, "left")
            .unionByName(given.where(~clear).withColumn("called", F.lit(False)), allowMissingColumns=True)
            .select(*KEY, "level", "name", "arguments", "content", "n_calls", "n_results", "called"))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            out = []
            for row in part.to_pylist():
                schema = schemas.get(row["name"])
                value, errors = read_arguments(row["arguments"], schema if row["called"] else None)
                status = ("repeated_id" if (row["n_calls"] or 0) > 1 else "no_call" if not row["called"]
                          else "cycle" if row["level"] is None
                          and None not in (row["conv_id"], row["call_id"])
                          else "unknown_tool" if schema is None else "bad_arguments" if errors
                          else "no_result" if not row["n_results"] else "many_results"
                          if row["n_results"] > 1 else "ok")
                text = canonical({"id": row["call_id"], "name": row["name"], "arguments": value,
                                  "result": row["content"]})
                out.append((status, errors, text))
            status, errors, text = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:3], pa.array(status, pa.string()),
                 pa.array(errors, pa.list_(pa.string())), pa.array(text, pa.string())],
                [*part.schema.names[:3], "status", "errors", "json"])

    kinds = dict(rows.dtypes)
    return rows.transform(map_batches, run, f"conv_id {kinds['conv_id']}, call_id {kinds['call_id']}, level int, "
                                "status string, errors array<string>, json string")
