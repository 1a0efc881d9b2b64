"""Tolerant HTML tokenizer: one page in, a flat list of nodes out.

This is the only place where page markup is handled in Python.  It runs inside
Spark tasks (see :func:`gleaner.operators.html.parse_nodes`) and produces, in
document order, the elements and text pieces a job asked for.  Selection and
extraction then happen in Spark Column expressions over the node array.

Tree rules follow the common forgiving-parser behaviour: tag and attribute
names are lower-cased, entities are decoded, void tags are empty, an end tag
closes everything back to its most recent opener, stray end tags are ignored,
the last of repeated attributes wins, and token-list attributes (``class``,
``rel`` ...) are normalised to single-space separated tokens.

Node fields:

``pos``      position among all tokens of the page (0-based, document order)
``end_pos``  position of the last token inside the element (= ``pos`` for
             text and empty elements); node m lies inside element e when
             ``e.pos < m.pos <= e.end_pos``
``kind``     ``element``; ``text`` (ordinary text), ``data`` (script or style
             content) or ``comment`` for text pieces
``tag``      element name, or ``#text`` for every text piece
``attrs``    attribute map of an element, NULL for text pieces
``text``     for an element, its ordinary text pieces each stripped and joined
             with nothing (script, style and comment text left out; a script or
             style element gives its own content); for a text piece, the piece
             stripped
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "menuitem", "meta", "param", "source", "track", "wbr", "basefont", "bgsound",
    "command", "frame", "image", "isindex", "nextid", "spacer",
})
TOKEN_LIST_ATTRS = frozenset({"class", "rel", "rev", "accept-charset", "headers",
                              "accesskey", "dropzone"})
RAW_TEXT_TAGS = frozenset({"script", "style"})
_LONG_REFERENCE = re.compile("&#(?:([xX])([0-9a-fA-F]{1000,})|([0-9]{1000,}))")


class _Tokenizer(HTMLParser):
    def __init__(self, keep_tags: frozenset[str] | None, keep_text: bool,
                 keep_attrs: frozenset[str] | None = None,
                 text_classes: frozenset[str] | None = None):
        super().__init__(convert_charrefs=True)
        self.keep_tags = keep_tags
        self.keep_attrs = keep_attrs
        self.keep_text = keep_text
        self.text_classes = text_classes
        self.nodes: list[dict] = []
        # open elements: [tag, node dict or None, index into pieces, raw text parts]
        self.stack: list[list] = []
        self.pieces: list[str] = []
        self.pos = 0
        self.buf: list[str] = []

    # -- helpers ---------------------------------------------------------
    def _keep(self, tag: str) -> bool:
        return self.keep_tags is None or tag in self.keep_tags

    def _flush(self) -> None:
        if not self.buf:
            return
        data = "".join(self.buf)
        self.buf = []
        raw = bool(self.stack) and self.stack[-1][0] in RAW_TEXT_TAGS
        stripped = data.strip()
        if raw:
            self.stack[-1][3].append(data)
        elif stripped:
            self.pieces.append(stripped)
        if self.keep_text:
            self.nodes.append({"pos": self.pos, "end_pos": self.pos,
                               "kind": "data" if raw else "text", "tag": "#text",
                               "attrs": None, "text": stripped})
        self.pos += 1

    def _close(self, entry: list) -> None:
        tag, node, start, raw = entry
        if node is not None:
            node["end_pos"] = self.pos - 1
            if self.text_classes is not None and self.text_classes.isdisjoint(
                    dict(node["attrs"]).get("class", "").split()):
                return
            if tag in RAW_TEXT_TAGS:
                node["text"] = "".join(raw).strip()
            else:
                node["text"] = "".join(self.pieces[start:])

    def _attrs(self, attrs: list[tuple[str, str | None]]) -> list[tuple[str, str]]:
        out: dict[str, str] = {}
        keep = self.keep_attrs
        for k, v in attrs:
            if keep is not None and k not in keep:
                continue
            v = "" if v is None else v
            if k in TOKEN_LIST_ATTRS:
                v = " ".join(v.split())
            out[k] = v
        return list(out.items())

    def updatepos(self, i: int, j: int) -> int:
        # line and column bookkeeping serves only error positions, not used here
        return j

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # the parser knows a few kinds of '<![...' only; any other is a comment up to '>'
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)

    # -- parser callbacks --------------------------------------------------
    def handle_starttag(self, tag, attrs):
        self._flush()
        node = None
        if self._keep(tag):
            node = {"pos": self.pos, "end_pos": self.pos, "kind": "element",
                    "tag": tag, "attrs": self._attrs(attrs), "text": ""}
            self.nodes.append(node)
        self.pos += 1
        if tag not in VOID_TAGS:
            self.stack.append([tag, node, len(self.pieces), []])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self._close(self.stack.pop())

    def handle_endtag(self, tag):
        self._flush()
        if tag in VOID_TAGS:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                while len(self.stack) > i:
                    self._close(self.stack.pop())
                return

    def handle_data(self, data):
        self.buf.append(data)

    def handle_comment(self, data):
        self._flush()
        if self.keep_text:
            self.nodes.append({"pos": self.pos, "end_pos": self.pos, "kind": "comment",
                               "tag": "#text", "attrs": None, "text": data.strip()})
        self.pos += 1

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()

    def finish(self) -> list[dict]:
        self.close()
        self._flush()
        while self.stack:
            self._close(self.stack.pop())
        return self.nodes


def tokenize(html: str, tags: frozenset[str] | None = None, text: bool = True,
             attrs: frozenset[str] | None = None,
             text_classes: frozenset[str] | None = None) -> list[dict]:
    """Nodes of one page.

    ``tags`` limits the elements returned (all when None), ``text`` says
    whether text pieces are returned and ``attrs`` which attributes are kept
    (all when None).  With ``text_classes`` only elements of those classes get
    their text (``class`` must be kept), so nested elements don't repeat a page's
    text.  Structure is always tracked in full, so positions and element text do
    not depend on what is returned.
    """
    def nodes(markup: str) -> list[dict]:
        t = _Tokenizer(tags, text, attrs, text_classes)
        t.feed(markup)
        return t.finish()

    try:
        return nodes(html)
    except ValueError:  # Python reads no number of thousands of digits; ten show as well that there is no such character
        return nodes(_LONG_REFERENCE.sub(lambda m: f"&#{m[1] or ''}{(m[2] or m[3]).lstrip('0')[:10] or 0}", html))
