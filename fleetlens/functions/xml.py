"""XML field access on top of ``from_xml``.

Exported records and events are XML text.  Each report parses a record once
with a minimal schema of its own, then reads typed fields from the parsed
struct.  Three rules keep bad input from spreading:

* every element is parsed as an array, so a repeated element keeps its first
  occurrence (a scalar field would keep the last one);
* every leaf is parsed as a string and converted with ``try_cast``, so one
  non-numeric value nulls only its own field;
* malformed XML parses to all-NULL fields and the row is kept.

A spec is a dict: a key starting with ``@`` is an attribute, ``#text`` is an
element's own text, any other key is a child element whose value is ``None``
(a text leaf) or a nested spec.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()


def _field_name(key: str) -> str:
    if key.startswith("@"):
        return "_" + key[1:]
    if key == "#text":
        return "_VALUE"
    return key


def xml_schema(spec: dict) -> T.StructType:
    """``StructType`` for ``from_xml`` from a field spec (see module docs)."""
    fields = []
    for key, sub in spec.items():
        name = _field_name(key)
        if key.startswith("@") or key == "#text":
            dtype = S
        elif sub is None:
            dtype = T.ArrayType(S)
        else:
            dtype = T.ArrayType(xml_schema(sub))
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def parse_xml(col, spec: dict) -> Column:
    """Parse XML text against a spec; malformed text gives a struct of NULLs."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_xml(c, xml_schema(spec), {"ignoreSurroundingSpaces": "false"})


def xfirst(parsed: Column, path: str) -> Column:
    """First occurrence of ``a/b/@c`` (or ``a/b``) below the parsed root, as text."""
    col = parsed
    for part in path.split("/"):
        if part.startswith("@"):
            col = col.getField("_" + part[1:])
        elif part == "#text":
            col = col.getField("_VALUE")
        else:
            col = F.get(col.getField(part), 0)
    return col


def xcount(parsed: Column, path: str) -> Column:
    """Number of elements at the last step of ``path`` (0 when the parent is missing)."""
    parent, _, leaf = path.rpartition("/")
    base = xfirst(parsed, parent) if parent else parsed
    return F.coalesce(F.array_size(base.getField(leaf)), F.lit(0))


def xwhere(parsed: Column, path: str, attr: str, value: str) -> Column:
    """First element at ``path`` whose attribute ``attr`` equals ``value`` (NULL if none)."""
    parent, _, leaf = path.rpartition("/")
    base = xfirst(parsed, parent) if parent else parsed
    key = "_" + attr.lstrip("@")
    return F.get(F.filter(base.getField(leaf), lambda e: e.getField(key) == F.lit(value)), 0)


def typed(col: Column, dtype: str) -> Column:
    """``try_cast`` text to a type; unconvertible text gives NULL."""
    return col.try_cast(dtype)


def xml_time(col: Column) -> Column:
    """ISO-8601 text such as ``2026-03-01T23:12:01.672Z`` as a zoneless timestamp."""
    return F.regexp_replace(col, r"(Z|[+-]\d\d:\d\d)$", "").try_cast("timestamp_ntz")


# Event envelope: event/@name,@package,@timestamp with named data and action entries.
def event_spec(value: dict | None = None) -> dict:
    """Spec of an extended event; ``value`` describes elements nested in data values."""
    entry_value = {"#text": None, **(value or {})} if value else None
    entry = {"@name": None, "value": entry_value, "text": None}
    return {"@name": None, "@package": None, "@timestamp": None,
            "data": entry, "action": {"@name": None, "value": None, "text": None}}


def event_entry(parsed: Column, name: str, kind: str = "data") -> Column:
    """First ``data`` (or ``action``) entry with the given name."""
    return F.get(F.filter(parsed.getField(kind), lambda e: e.getField("_name") == F.lit(name)), 0)


def event_value(parsed: Column, name: str, kind: str = "data", nested: bool = False) -> Column:
    """Text of the entry's ``value`` (first occurrence).

    ``nested`` is for events parsed with an ``event_spec(value=...)`` whose
    values are structs; their own text is then read from ``#text``.
    """
    first = F.get(event_entry(parsed, name, kind).getField("value"), 0)
    return first.getField("_VALUE") if nested else first


def event_nested(parsed: Column, name: str, path: str) -> Column:
    """Element nested in the value of the named data entry, e.g. ``system/@latchWarnings``."""
    return xfirst(F.get(event_entry(parsed, name).getField("value"), 0), path)


def event_text(parsed: Column, name: str, kind: str = "data") -> Column:
    """Text label (``text``) of the entry (first occurrence)."""
    return F.get(event_entry(parsed, name, kind).getField("text"), 0)


# SQL-text forms of the accessors.  A wide typed table builds all of its fields as
# SQL text and projects them with one ``selectExpr``, which costs a single call
# to the JVM instead of several per field.

def sql_ident(name: str) -> str:
    """A quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str) -> str:
    """A quoted SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def xfirst_sql(root: str, path: str) -> str:
    """SQL for :func:`xfirst` below the parsed struct column ``root``."""
    expr = sql_ident(root)
    for part in path.split("/"):
        if part.startswith("@"):
            expr = f"{expr}.{sql_ident('_' + part[1:])}"
        elif part == "#text":
            expr = f"{expr}.`_VALUE`"
        else:
            expr = f"get({expr}.{sql_ident(part)}, 0)"
    return expr


def xcount_sql(root: str, path: str) -> str:
    """SQL for :func:`xcount`."""
    parent, _, leaf = path.rpartition("/")
    base = xfirst_sql(root, parent) if parent else sql_ident(root)
    return f"coalesce(array_size({base}.{sql_ident(leaf)}), 0)"


def xwhere_sql(root: str, path: str, attr: str, value: str, field: str | None = None) -> str:
    """SQL for :func:`xwhere`, optionally reading one field of the element found."""
    parent, _, leaf = path.rpartition("/")
    base = xfirst_sql(root, parent) if parent else sql_ident(root)
    key = sql_ident("_" + attr.lstrip("@"))
    expr = f"get(filter({base}.{sql_ident(leaf)}, e -> e.{key} = {sql_literal(value)}), 0)"
    return f"{expr}.{sql_ident(field)}" if field else expr


def event_entry_sql(root: str, name: str, kind: str = "data") -> str:
    return f"get(filter({sql_ident(root)}.{sql_ident(kind)}, e -> e.`_name` = {sql_literal(name)}), 0)"


def event_value_sql(root: str, name: str, kind: str = "data", nested: bool = False) -> str:
    first = f"get({event_entry_sql(root, name, kind)}.`value`, 0)"
    return f"{first}.`_VALUE`" if nested else first


def event_text_sql(root: str, name: str, kind: str = "data") -> str:
    return f"get({event_entry_sql(root, name, kind)}.`text`, 0)"


def event_nested_sql(root: str, name: str, path: str) -> str:
    """SQL for an element nested in the value of the named data entry."""
    expr = f"get({event_entry_sql(root, name)}.`value`, 0)"
    for part in path.split("/"):
        if part.startswith("@"):
            expr = f"{expr}.{sql_ident('_' + part[1:])}"
        else:
            expr = f"get({expr}.{sql_ident(part)}, 0)"
    return expr


def typed_sql(expr: str, dtype: str, alias: str) -> str:
    """``try_cast`` SQL with an alias (strings are passed through)."""
    body = expr if dtype == "string" else f"try_cast({expr} AS {dtype})"
    return f"{body} AS {sql_ident(alias)}"
