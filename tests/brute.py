"""Brute-force reading of the extraction rules, in plain Python.

Written independently of the library: a small DOM tree built with
``html.parser``, tree walks instead of node arrays, and the rules with
Python's own ``re`` patterns.  Used by the tests to check the Spark jobs on
the sample tables.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem",
        "meta", "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame",
        "image", "isindex", "nextid", "spacer"}
LISTS = {"class", "rel", "rev", "accept-charset", "headers", "accesskey", "dropzone"}


class El:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, attrs, parent, []


class Txt:
    def __init__(self, text, kind):
        self.text, self.kind = text, kind


class Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = El("#root", {}, None)
        self.cur = self.root
        self.pending = []

    def flush(self):
        if self.pending:
            kind = "data" if self.cur.tag in ("script", "style") else "text"
            self.cur.children.append(Txt("".join(self.pending), kind))
            self.pending = []

    def handle_starttag(self, tag, attrs):
        self.flush()
        d = {}
        for k, v in attrs:
            v = v or ""
            d[k] = " ".join(v.split()) if k in LISTS else v
        el = El(tag, d, self.cur)
        self.cur.children.append(el)
        if tag not in VOID:
            self.cur = el

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.cur = self.cur.parent

    def handle_endtag(self, tag):
        self.flush()
        if tag in VOID:
            return
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node is not self.root:
            self.cur = node.parent

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self.flush()
        self.cur.children.append(Txt(data, "comment"))

    def handle_decl(self, decl):
        self.flush()


def parse(html):
    b = Builder()
    b.feed(html)
    b.close()
    b.flush()
    return b.root


def walk(node):
    for c in node.children:
        yield c
        if isinstance(c, El):
            yield from walk(c)


def text_of(el):
    if el.tag in ("script", "style"):
        return "".join(c.text for c in el.children if isinstance(c, Txt)).strip()
    parts = []
    for n in walk(el):
        if isinstance(n, Txt) and n.kind == "text":
            s = n.text.strip()
            if s:
                parts.append(s)
    return "".join(parts)


def find(root, tag, pred=lambda e: True):
    for n in walk(root):
        if isinstance(n, El) and n.tag == tag and pred(n):
            return n
    return None


# ---- listing rules ----------------------------------------------------------------

KEYWORDS = ["улица", "проспект", "переулок", "бульвар", "шоссе", "тупик", "микрорайон", "мкр",
            "район", "квартал", "площадь", "набережная", "аллея", "проезд", "жилой комплекс", "жк",
            "ул.", "пр.", "пр-т", "көшесі", "даңғылы", "шағын ауданы"]


def head(root, html):
    t = find(root, "title")
    d = find(root, "meta", lambda e: e.attrs.get("name") == "description")
    o = find(root, "meta", lambda e: e.attrs.get("property") == "og:description")
    c = find(root, "link", lambda e: "canonical" in e.attrs.get("rel", "").split())
    og = o.attrs.get("content", "") if o is not None else None
    if not og:
        m = re.search(r"""property=["']og:description["']\s+content=["']([^"']+)["']""", html)
        og = m.group(1) if m else None
    return {"title": text_of(t).strip() if t is not None else None,
            "description": d.attrs.get("content", "") if d is not None else None,
            "og_description": og,
            "url": c.attrs.get("href") if c is not None else None}


def split_title(title):
    if not title:
        return None, None
    t = re.sub(r"\s*[—–-]\s*ГорКарта$", "", title, flags=re.IGNORECASE)
    parts = [p.strip() for p in t.split(",")]
    if len(parts) == 1:
        return parts[0], None
    for i in range(1, len(parts)):
        low = parts[i].lower()
        if any(k in low for k in KEYWORDS):
            return parts[0], ", ".join(parts[i:])
    return parts[0], (", ".join(parts[-2:]) if len(parts) >= 3 else parts[-1])


def grab(pattern, text, flags=0):
    m = re.search(pattern, text, flags)
    return m.group(1) if m else None


def desc_metrics(d):
    if not d:
        return dict.fromkeys(("rating", "reviews", "photos", "check"))
    check = grab(r"[Чч]ек\s*(\d+(?:\s*\d+)*)\s*(?:тнг|тг|₸)", d)
    rating = grab(r"[Оо]ценка\s*(\d+[.,]\d+)", d)
    reviews = grab(r"(\d+(?:\s*\d+)*)\s*отзыв", d)
    return {"rating": rating.replace(",", ".") if rating else None,
            "reviews": reviews.replace(" ", "") if reviews else None,
            "photos": grab(r"(\d+)\s*фото", d),
            "check": check.replace(" ", "") + " тнг" if check else None}


def og_metrics(o):
    if not o:
        return dict.fromkeys(("rating", "reviews", "photos", "check"))
    rating = grab(r"[Оо]ценка\s*(\d+[.,]\d+)", o)
    check = grab(r"[Чч]ек\s*(\d+)\s*(?:тнг|тг)", o)
    return {"rating": rating.replace(",", ".") if rating else None,
            "reviews": grab(r"(\d+)\s*отзыв", o),
            "photos": grab(r"(\d+)\s*фото", o),
            "check": check + " тнг" if check else None}


def categories(d):
    if not d:
        return None
    raw = grab(r"как доехать\.\s*([^.]+)", d, re.IGNORECASE)
    if raw is None:
        return None
    items = [p.strip() for p in raw.split(",") if p.strip()][:5]
    return ", ".join(items) or None


def phone_raw(root):
    a = find(root, "a", lambda e: e.attrs.get("href", "").startswith("tel:"))
    if a is None:
        return None
    return a.attrs["href"].replace("tel:", "").strip() or None


def phone_digits(root):
    a = find(root, "a", lambda e: "tel:" in e.attrs.get("href", ""))
    if a is None:
        return None
    v = a.attrs["href"].replace("tel:", "")
    for ch in "+-() ":
        v = v.replace(ch, "")
    return v or text_of(a)


PLACEHOLDERS = {"name": "Неизвестно", "address": "Не указано", "phone": "Не указано",
                "rating": "Нет рейтинга", "reviews": "0", "photos": "0", "avg_check": "Не указано",
                "categories": "Кафе", "url": ""}


def listing_row(html):
    root = parse(html)
    h = head(root, html)
    name, address = split_title(h["title"])
    m = {k: og_metrics(h["og_description"])[k] or desc_metrics(h["description"])[k]
         for k in ("rating", "reviews", "photos", "check")}
    row = {"name": name, "address": address, "phone": phone_raw(root), "rating": m["rating"],
           "reviews": m["reviews"], "photos": m["photos"], "avg_check": m["check"],
           "categories": categories(h["description"]), "url": h["url"]}
    return {k: (v if v not in (None, "") else PLACEHOLDERS[k]) for k, v in row.items()}


def decode(content):
    try:
        text = bytes(content).decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text.replace("\r\n", "\n").replace("\r", "\n")


def listing_table(manifests, archive):
    """manifests: rows (id, filename, ...); archive: rows (path, content)."""
    best = {}
    for path, content in archive:
        name = path.rsplit("/", 1)[-1]
        if name not in best or path > best[name][0]:
            best[name] = (path, content)
    out = {}
    for mid, filename in manifests:
        if filename not in best:
            continue
        html = decode(best[filename][1])
        if html is None:
            continue
        out[mid] = dict(listing_row(html), id=mid, filename=filename)
    return out


# ---- rule-driven fields ----------------------------------------------------------------

def run_spec(root, selectors):
    for s in selectors:
        node = None
        for n in walk(root):
            if s["tag"] == "#text":
                if not isinstance(n, Txt):
                    continue
                subject = n.text.strip()
            else:
                if not isinstance(n, El) or n.tag != s["tag"].lower():
                    continue
                subject = text_of(n) if s["attr"] is None else n.attrs.get(s["attr"].lower())
            if subject is None:
                continue
            if s["test"] == "any":
                ok = True
            elif s["test"] == "contains":
                ok = (s["pattern"].lower() in subject.lower()) if s["ignore_case"] else s["pattern"] in subject
            else:
                flags = re.IGNORECASE if s["ignore_case"] else 0
                cands = [subject] + (subject.split(" ") if s["attr"] in LISTS else [])
                ok = any(re.search(s["pattern"], c, flags) for c in cands)
            if ok:
                node = n
                break
        if node is None:
            continue
        if isinstance(node, Txt):
            v = node.text.strip()
        else:
            v = text_of(node) if s["value"] == "text" else node.attrs.get(s["value"])
        if v is not None and s["strip_prefix"]:
            v = v.replace(s["strip_prefix"], "")
        if v is not None and s["max_chars"] is not None:
            v = v[: s["max_chars"]]
        return v
    return None


def page_state(html, url):
    if html is None:
        return [], None, 1, "end"
    root = parse(html)
    links = [urljoin(url, e.attrs["href"]) for e in walk(root)
             if isinstance(e, El) and e.tag == "a" and "/firm/" in e.attrs.get("href", "")]
    pager = next((e for e in walk(root) if isinstance(e, El)
                  and "pgr-x1" in e.attrs.get("class", "").split()), None)
    ui = 1
    if pager is None:
        return links, (links[0] if links else None), ui, "end"
    inner = [e for e in walk(pager) if isinstance(e, El)]
    act = next((e for e in inner if "pgr-on" in e.attrs.get("class", "").split()), None)
    if act is not None:
        t = text_of(act).strip()
        if t and all(c in "0123456789" for c in t):
            ui = int(t)
    if any(e.tag == "a" and "pgr-num" in e.attrs.get("class", "").split()
           and text_of(e).strip() == str(ui + 1) for e in inner):
        action = "numbered"
    else:
        btns = [e for e in inner if {"pgr-btn", "pgr-btn-off"} & set(e.attrs.get("class", "").split())]
        if not btns:
            action = "end"
        else:
            b = btns[1] if len(btns) >= 2 else btns[0]
            action = "end" if "pgr-btn-off" in b.attrs.get("class", "").split() else "forward"
    return links, (links[0] if links else None), ui, action


def cut_and_number(snapshots, caps, limit=3, default_cap=500):
    """snapshots: rows (crawl_id, seq, url, html), repeats allowed; caps:
    {crawl_id: max_pages or None}.  Returns (kept {(crawl, seq): reason},
    numbered [(crawl, id, url)])."""
    pages = {}
    for crawl, seq, url, html in snapshots:
        pages.setdefault(crawl, {})[seq] = page_state(html, url)
    kept, links = {}, []
    for crawl in sorted(pages):
        cap = caps.get(crawl) or default_cap
        seqs = sorted(pages[crawl])
        prev, repeat, stop = None, 0, None
        for i, seq in enumerate(seqs):
            first = pages[crawl][seq][1]
            repeat = repeat + 1 if i > 0 and first is not None and first == prev else 0
            prev = first
            reason = ("stall" if repeat >= limit else "end" if pages[crawl][seq][3] == "end"
                      else "cap" if seq >= cap else None)
            if reason:
                stop = (seq, reason)
                break
        for seq in seqs:
            if stop is None or seq < stop[0] or (seq == stop[0] and stop[1] != "stall"):
                kept[(crawl, seq)] = stop[1] if stop else "exhausted"
                links += [(crawl, u) for u in pages[crawl][seq][0]]
    return kept, [(c, i + 1, u) for i, (c, u) in enumerate(links)]
