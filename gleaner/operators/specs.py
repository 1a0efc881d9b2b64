"""User-defined field extraction driven by a table of ordered selectors.

A rule set (``spec``) names output fields; each field is an ordered list of
selectors.  A selector picks the first node in document order with its tag
(``#text`` for any text piece) that passes a test on one attribute, or on the
node's text when no attribute is named:

``any``       always (with an attribute: the attribute is present)
``contains``  substring
``regex``     a match anywhere

``ignore_case`` folds Unicode case.  A selector that finds no node falls
through to the next.  The value is the node's text or a named attribute,
with every occurrence of ``strip_prefix`` removed and cut to ``max_chars``.

The rule table is small configuration: it is read on the driver (after a
size check) and compiled into one ``select`` of native expressions over the
node array, so every page is parsed once for all fields of all rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.functions import nodes as N
from gleaner.operators.html import parse_nodes

MAX_RULES = 10_000
TESTS = ("any", "contains", "regex")


@dataclass(frozen=True)
class Selector:
    field: str
    priority: int
    tag: str
    attr: str | None
    test: str
    pattern: str | None
    ignore_case: bool
    value: str
    strip_prefix: str | None = None
    max_chars: int | None = None
    rule_id: int = 0


def read_specs(field_specs: DataFrame, spec: str) -> dict[str, list[Selector]]:
    """Selectors of rule set ``spec`` per field; fields in rule order."""
    rows = field_specs.where(F.col("spec") == spec).limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"rule set {spec!r} has more than {MAX_RULES} selectors")
    sels = sorted((Selector(r["field"], r["priority"], r["tag"], r["attr"], r["test"], r["pattern"],
                            bool(r["ignore_case"]), r["value"], r["strip_prefix"], r["max_chars"],
                            r["rule_id"]) for r in rows),
                  key=lambda s: (s.priority, s.rule_id))
    first_rule: dict[str, int] = {}
    for s in sels:
        first_rule[s.field] = min(first_rule.get(s.field, s.rule_id), s.rule_id)
    fields = sorted(first_rule, key=lambda f: first_rule[f])
    return {f: [s for s in sels if s.field == f] for f in fields}


def _test(sel: Selector, subject: Column) -> Column:
    if sel.test == "any":
        return F.lit(True)
    if sel.pattern is None:
        return F.lit(False)
    if sel.test == "contains":
        if sel.ignore_case:
            return F.lower(subject).contains(sel.pattern.lower())
        return subject.contains(sel.pattern)
    if sel.test == "regex":
        return subject.rlike(("(?iU)" if sel.ignore_case else "(?U)") + sel.pattern)
    raise ValueError(f"unknown test {sel.test!r}; expected one of {TESTS}")


def selector_predicate(sel: Selector):
    """Column predicate over a node for one selector."""
    def pred(n: Column) -> Column:
        kind = N.is_text(n) if sel.tag == "#text" else N.is_element(n, sel.tag)
        subject = n["text"] if sel.attr is None else N.attr(n, sel.attr)
        return kind & F.coalesce(_test(sel, subject), F.lit(False))
    return pred


def selector_value(sel: Selector, node: Column) -> Column:
    v = node["text"] if sel.value == "text" else N.attr(node, sel.value)
    if sel.strip_prefix:
        v = F.replace(v, F.lit(sel.strip_prefix), F.lit(""))
    if sel.max_chars is not None:
        v = F.substring(v, 1, int(sel.max_chars))
    return v


def field_column(node_cols: list[Column], selectors: list[Selector]) -> Column:
    """First selector that found a node gives the value; NULL if none did.

    ``node_cols`` hold each selector's node, staged in an earlier projection
    so that every selector scans the node array once.
    """
    out = None
    for node, sel in zip(node_cols, selectors):
        val = selector_value(sel, node)
        out = F.when(node.isNotNull(), val) if out is None else out.when(node.isNotNull(), val)
    return out if out is not None else F.lit(None).cast("string")


def spec_tags(rules: dict[str, list[Selector]]) -> tuple[list[str], bool, list[str]]:
    """Element tags, whether text pieces are needed, and attributes read."""
    sels = [s for group in rules.values() for s in group]
    tags = sorted({s.tag.lower() for s in sels if s.tag != "#text"})
    text = any(s.tag == "#text" for s in sels)
    attrs = {s.attr.lower() for s in sels if s.attr} | {s.value.lower() for s in sels if s.value != "text"}
    return tags, text, sorted(attrs)


def extract_fields(pages: DataFrame, rules: dict[str, list[Selector]],
                   keys: tuple[str, ...] = ("filename", "id"),
                   more_tags: tuple[str, ...] = (), more_attrs: tuple[str, ...] = (),
                   extra_nodes: dict | None = None, extra=None,
                   readable_only: bool = True) -> DataFrame:
    """One row per page: keys plus one column per field.

    Pages without html are skipped, or kept with NULL fields when
    ``readable_only`` is False.  ``extra_nodes`` stages more node columns from
    the same array and ``extra`` turns them into more output columns (e.g. a
    phone rule), so the page is still parsed once.
    """
    tags, text, attrs = spec_tags(rules)
    src = pages.select(*keys, "html")
    if readable_only:
        src = src.where(F.col("html").isNotNull())
    parsed = parse_nodes(src, tags=sorted(set(tags) | set(more_tags)), text=text,
                         attrs=sorted(set(attrs) | set(more_attrs)))
    ns = F.col("nodes")
    staged_nodes = {}
    names: dict[str, list[str]] = {}
    for i, (f, sels) in enumerate(rules.items()):
        names[f] = []
        for j, sel in enumerate(sels):
            name = f"_n{i}_{j}"
            staged_nodes[name] = N.first(ns, selector_predicate(sel))
            names[f].append(name)
    staged_nodes.update(extra_nodes or {})
    staged = parsed.withColumns(staged_nodes) if staged_nodes else parsed
    cols = [field_column([F.col(n) for n in names[f]], sels).alias(f) for f, sels in rules.items()]
    if extra is not None:
        cols += extra()
    return staged.select(*keys, *cols)
