"""A small HTML tree builder and selector matcher, used inside Spark tasks.

Built on the standard library's ``html.parser`` tokenizer. It adds what the
tokenizer leaves out and field extraction needs:

* a stack of open elements with the implicit closing rules browsers apply to
  paragraphs, list items, table cells and rows, nested anchors and void
  elements;
* comments and script/style text are neither elements nor text nodes;
* text runs on until the tree changes: an element, an end tag that closes one
  or a comment ends a text node, a tag that browsers ignore does not;
* what stands inside ``title`` and ``textarea`` is text, whatever it looks like;
* attribute values are decoded with the attribute rules of the HTML standard
  (``&region=0`` stays as written, ``&amp;`` becomes ``&``) and the first of
  duplicate attributes wins.

Selectors are small structured values (:class:`Match`), so there is no
selector language to parse. Supported tests: tag, class token, exact
attribute value, attribute presence, some direct text node equal to a value,
an ancestor matching another :class:`Match`, and direct children matching
other :class:`Match` values.
"""

from __future__ import annotations

import html as _html
import re
from dataclasses import dataclass, field
from html.entities import html5 as _ENTITIES
from html.parser import HTMLParser

VOID = frozenset(
    "area base basefont bgsound br col embed frame hr img input keygen link "
    "meta param source track wbr".split()
)
# Start tags that close an open <p> (HTML standard, "in body" insertion mode).
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup "
    "hr main menu nav ol p pre search section summary table ul li dd dt "
    "listing plaintext xmp".split()
)
# Elements that bound "button scope" when looking for an open <p>.
SCOPE_BOUNDARY = frozenset(
    "applet caption html table td th marquee object template button".split()
)
TABLE_SCOPE = frozenset("html table template".split())
# Elements whose end tag is not matched across (HTML standard "special").
SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body "
    "br button caption center col colgroup dd details dir div dl dt embed "
    "fieldset figcaption figure footer form frame frameset h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html iframe img input keygen li link listing main "
    "marquee menu meta nav noembed noframes noscript object ol p param "
    "plaintext pre script search section select source style summary table "
    "tbody td template textarea tfoot th thead title tr track ul wbr xmp".split()
)
FORMATTING = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
RAW_TEXT = frozenset(["script", "style"])
# Elements that hold only text, in which character references count.
PLAIN_TEXT = frozenset(["title", "textarea"])
# Table-part start tags that browsers ignore when no table is open.
TABLE_PARTS = frozenset("caption col colgroup tbody td tfoot th thead tr".split())
# Start tags that may close other elements or be ignored.
MOVES_OTHERS = CLOSES_P | TABLE_PARTS | {"a"}

_ATTR = re.compile(
    r"""([^\s/>"'=<][^\s/>"'=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
_TAGNAME = re.compile(r"<\s*[^\s/>]+")
# Most tags have plain names and values in double quotes. This takes one with the text before it.
_PLAIN = re.compile(
    r'''([^<]*)<(?:/([A-Za-z][A-Za-z0-9]*)|([A-Za-z][A-Za-z0-9]*)((?:[ \n]+[A-Za-z][A-Za-z0-9_:-]*="[^"]*")*))>'''
)
_PLAIN_ATTR = re.compile(r'([A-Za-z][A-Za-z0-9_:-]*)="([^"]*)"')
_PLAIN_END = re.compile(r"</([A-Za-z][A-Za-z0-9]*)>")
_NAMED = re.compile(r"&([A-Za-z][A-Za-z0-9]*;?)")
_NUMERIC = re.compile(r"&#(?:[xX][0-9A-Fa-f]+|[0-9]+);?")


def _named_in_attr(m: re.Match) -> str:
    name = m.group(1)
    if name.endswith(";") and name in _ENTITIES:
        return _ENTITIES[name]
    bare = name.rstrip(";")
    for k in range(len(bare), 1, -1):
        prefix = bare[:k]
        if prefix in _ENTITIES:
            rest = name[k:]
            after = rest[:1] or m.string[m.end() : m.end() + 1]
            if after == "=" or after.isalnum():
                return m.group(0)
            return _ENTITIES[prefix] + rest
    return m.group(0)


def unescape_attribute(value: str) -> str:
    """Decode character references in an attribute value (HTML standard rules)."""
    if "&" not in value:
        return value
    value = _NUMERIC.sub(lambda m: _html.unescape(m.group(0)), value)
    return _NAMED.sub(_named_in_attr, value)


def parse_attributes(start_tag_text: str) -> dict[str, str | None]:
    """Attributes of a raw start tag, first occurrence wins, values decoded."""
    m = _TAGNAME.match(start_tag_text)
    body = start_tag_text[m.end() if m else 1 :]
    if body.endswith(">"):
        body = body[:-1]
    attrs: dict[str, str | None] = {}
    for am in _ATTR.finditer(body):
        name = am.group(1).lower()
        if name in attrs:
            continue
        if am.group(2) is not None:
            val = am.group(2)
        elif am.group(3) is not None:
            val = am.group(3)
        elif am.group(4) is not None:
            val = am.group(4)
        else:
            val = ""
        attrs[name] = unescape_attribute(val)
    return attrs


class Text:
    __slots__ = ("order", "value")

    def __init__(self, order: int, value: str):
        self.order = order
        self.value = value


class Element:
    __slots__ = ("tag", "attrs", "parent", "children", "order")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None", order: int):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children: list = []
        self.order = order

    def classes(self) -> list[str]:
        c = self.attrs.get("class")
        return c.split() if c else []

    def direct_texts(self):
        return [c for c in self.children if isinstance(c, Text)]

    def child_elements(self):
        return [c for c in self.children if isinstance(c, Element)]

    def all_text(self, line_break: str = "") -> str:
        """All text inside the element, with ``line_break`` for each ``br``."""
        out: list[str] = []
        stack = [self]
        # Depth-first in document order.
        while stack:
            node = stack.pop()
            if isinstance(node, Text):
                out.append(node.value)
            elif node.tag == "br":
                out.append(line_break)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = (*RAW_TEXT, *PLAIN_TEXT)

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None, -1)
        self.stack: list[Element] = [self.root]
        self.elements: list[Element] = []
        self._text: list[str] = []
        self._order = 0

    # -- text handling -------------------------------------------------
    def _flush(self):
        if self._text:
            value = "".join(self._text)
            self._text = []
            top = self.stack[-1]
            if top.tag in RAW_TEXT:
                return
            if top.tag in PLAIN_TEXT:
                value = _html.unescape(value)
            top.children.append(Text(self._order, value))
            self._order += 1

    def handle_data(self, data):
        self._text.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()

    # -- stack helpers -------------------------------------------------
    def _in_scope(self, tags, boundary) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in tags:
                return i
            if t in boundary:
                return -1
        return -1

    def _pop_to(self, index: int):
        self._flush()
        del self.stack[index:]

    def _close_p(self):
        i = self._in_scope(("p",), SCOPE_BOUNDARY)
        if i > 0:
            self._pop_to(i)

    # -- tags ----------------------------------------------------------
    def updatepos(self, i, j):
        # Line numbers are not needed.
        return j

    def parse_starttag(self, i):
        # Goes on over the texts and plain tags that follow, up to one that needs the full tokenizer.
        end = i
        while m := _PLAIN.match(self.rawdata, end):
            text, closed, opened, attrs = m.groups()
            tag = (closed or opened).lower()
            if opened and tag in self.CDATA_CONTENT_ELEMENTS:
                break
            if text:
                self._text.append(_html.unescape(text) if "&" in text else text)
            if closed:
                self.handle_endtag(tag)
            else:
                attr_map = {}
                if attrs:
                    for k, v in _PLAIN_ATTR.findall(attrs):
                        attr_map.setdefault(k.lower(), unescape_attribute(v) if "&" in v else v)
                self._open(tag, attr_map)
            end = m.end()
        return end if end > i else super().parse_starttag(i)

    def parse_endtag(self, i):
        m = _PLAIN_END.match(self.rawdata, i) if self.cdata_elem is None else None
        if not m:
            return super().parse_endtag(i)
        self.handle_endtag(m[1].lower())
        return m.end()

    def handle_starttag(self, tag, attrs):
        raw = self.get_starttag_text() or ""
        if "&" in raw:
            attr_map = parse_attributes(raw)
        else:
            attr_map = {}
            for k, v in attrs:
                if k not in attr_map:
                    attr_map[k] = "" if v is None else v
        self._open(tag, attr_map)

    def _make_room(self, tag) -> bool:
        """Close what ``tag`` closes implicitly; False if browsers ignore it here."""
        if tag in TABLE_PARTS and not any(el.tag == "table" for el in reversed(self.stack)):
            return False
        self._flush()
        if tag in CLOSES_P:
            self._close_p()
        if tag == "li":
            i = self._in_scope(("li",), SCOPE_BOUNDARY | {"ul", "ol"})
            if i > 0:
                self._pop_to(i)
        elif tag in ("dd", "dt"):
            i = self._in_scope(("dd", "dt"), SCOPE_BOUNDARY | {"dl"})
            if i > 0:
                self._pop_to(i)
        elif tag in ("td", "th"):
            i = self._in_scope(("td", "th"), TABLE_SCOPE)
            if i > 0:
                self._pop_to(i)
        elif tag == "tr":
            i = self._in_scope(("tr", "td", "th"), TABLE_SCOPE)
            if i > 0:
                j = self._in_scope(("tr",), TABLE_SCOPE)
                self._pop_to(j if j > 0 else i)
        elif tag in ("tbody", "thead", "tfoot"):
            i = self._in_scope(("tbody", "thead", "tfoot", "tr", "td", "th"), TABLE_SCOPE)
            if i > 0:
                self._pop_to(i)
        elif tag == "a":
            i = self._in_scope(("a",), SCOPE_BOUNDARY)
            if i > 0:
                self._pop_to(i)
        return True

    def _open(self, tag, attr_map):
        if tag in MOVES_OTHERS:
            if not self._make_room(tag):
                return
        elif self._text:
            self._flush()
        parent = self.stack[-1]
        el = Element(tag, attr_map, parent, len(self.elements))
        parent.children.append(el)
        self.elements.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        # In HTML a trailing slash does not close a non-void element.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.stack[-1].tag == tag:
            if self._text:
                self._flush()
            self.stack.pop()
            return
        if tag in VOID:
            return
        if tag == "p":
            self._close_p()
            return
        if tag in ("td", "th", "tr", "table", "tbody", "thead", "tfoot"):
            i = self._in_scope((tag,), TABLE_SCOPE)
            if i > 0:
                self._pop_to(i)
            return
        if tag in SPECIAL or tag in FORMATTING:
            # Closes what is open inside it too, such as a paragraph, but never a table cell.
            i = self._in_scope((tag,), SCOPE_BOUNDARY | {"ul", "ol"} if tag == "li" else SCOPE_BOUNDARY)
            if i > 0:
                self._pop_to(i)
            return
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                self._pop_to(i)
                return
            if t in SPECIAL:
                return

    def close(self):
        super().close()
        self._flush()


def parse_html(text: str | None) -> list[Element]:
    """Parse a document; returns its elements in document order."""
    b = _TreeBuilder()
    if text:
        b.feed(text)
    b.close()
    return b.elements


def release(elements: list[Element]) -> None:
    """Take a document that is no longer needed apart, so that its memory is free at once.

    Elements and their parents refer to each other, so they would otherwise stay
    until the garbage collector's next full run, with those of many more pages.
    """
    for el in elements:
        el.parent = None
        el.children.clear()


@dataclass(frozen=True)
class Match:
    """One element test. All given parts must hold."""

    tag: str | None = None
    class_token: str | None = None
    attrs: tuple = ()  # ((name, exact value), ...)
    has_attrs: tuple = ()  # (name, ...)
    direct_text: str | None = None  # some direct text node equals this
    ancestor: "Match | None" = None  # some ancestor matches
    children: tuple = ()  # each needs some direct child element matching it

    def test(self, el: Element) -> bool:
        if self.tag is not None and el.tag != self.tag:
            return False
        if self.class_token is not None and self.class_token not in el.classes():
            return False
        for name, value in self.attrs:
            if el.attrs.get(name) != value:
                return False
        for name in self.has_attrs:
            if name not in el.attrs:
                return False
        if self.direct_text is not None and not any(
            t.value == self.direct_text for t in el.direct_texts()
        ):
            return False
        for child in self.children:
            if not any(child.test(c) for c in el.child_elements()):
                return False
        if self.ancestor is not None:
            p = el.parent
            while p is not None and p.tag != "#document":
                if self.ancestor.test(p):
                    break
                p = p.parent
            else:
                return False
            if p is None or p.tag == "#document":
                return False
        return True


@dataclass(frozen=True)
class Field:
    """One output column: what to match and what to take from the matches.

    output: ``"text"`` the first direct text node (document order) over all
    matching elements; ``"attr:NAME"`` an attribute value of matching elements
    that have it; ``"all_text"`` all text inside each matching element;
    ``"all_text:SEP"`` the same with SEP for each ``br``; ``"tag|NAME|..."`` each
    matching element that has one of the named attributes, as its tag and their
    values ('' for a missing one) between bars. ``many`` returns every value as an array instead of the
    first one. ``resolve`` (attribute outputs only) adds ``<name>_target``,
    the value resolved against the page's base URL.
    """

    name: str
    match: Match
    output: str = "text"
    many: bool = False
    resolve: bool = False
    stop_on_empty: bool = False  # first value '' means no value (no later fallback)
    extra: dict = field(default_factory=dict, compare=False, hash=False)


def tag_index(elements: list[Element]) -> dict[str, list[Element]]:
    """Elements by tag, each list in document order."""
    index: dict[str, list[Element]] = {}
    for el in elements:
        index.setdefault(el.tag, []).append(el)
    return index


def evaluate(elements: list[Element], f: Field, index: dict[str, list[Element]] | None = None):
    """Evaluate one field over a parsed document.

    ``index`` (from ``tag_index``) lets a selector with a tag look only at
    elements of that tag.
    """
    pool = elements
    if index is not None and f.match.tag is not None:
        pool = index.get(f.match.tag, [])
    matches = [el for el in pool if f.match.test(el)]
    if f.output == "text":
        texts = []
        for el in matches:
            texts.extend(el.direct_texts())
        texts.sort(key=lambda t: t.order)
        values = [t.value for t in texts]
    elif f.output.startswith("attr:"):
        name = f.output[5:]
        values = [el.attrs[name] for el in matches if name in el.attrs]
    elif f.output.partition(":")[0] == "all_text":
        values = [el.all_text(f.output.partition(":")[2]) for el in matches]
    elif f.output.startswith("tag|"):
        names = f.output.split("|")[1:]
        matches = [el for el in matches if not el.attrs.keys().isdisjoint(names)]
        values = ["|".join([el.tag, *(el.attrs.get(n, "") for n in names)]) for el in matches]
    else:
        raise ValueError(f"unknown output {f.output!r}")
    if f.many:
        return values
    if not values:
        return None
    if f.stop_on_empty and values[0] == "":
        return None
    return values[0]


def base_href(elements: list[Element]) -> str | None:
    """href of the first base element that has one."""
    for el in elements:
        if el.tag == "base" and "href" in el.attrs:
            return el.attrs["href"]
    return None
