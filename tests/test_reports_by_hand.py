"""Reports and end-to-end jobs against plain Python over the sample tables."""

from __future__ import annotations

import glob
import os
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import mean
from types import SimpleNamespace

import duckdb
import pytest

from gleaner.functions.markup import tokenize
from gleaner.plans import catalog as C
from gleaner.plans import collect as CO
from gleaner.plans.repair import repair_archive, repaired_archive
from gleaner.sources.tables import Harvest
from gleaner.sources.urllist import read_url_files
from tests import brute

MISSING = {"phone": "Не указано", "rating": "Нет рейтинга", "avg_check": "Не указано"}


@pytest.fixture(scope="module")
def sample(data_dir):
    """The sample folder read without Spark: pages, listing rows, crawls, links and responses."""
    folder = f"{data_dir}/sf0.01"

    def rows(table, columns):
        return duckdb.connect().sql(f"SELECT {columns} FROM '{folder}/{table}.parquet'").fetchall()

    files = {}
    for path, modified, content in rows("page_archive", "path, modified_at, content"):
        name = path.rsplit("/", 1)[-1]
        if name not in files or path > files[name].path:
            files[name] = SimpleNamespace(path=path, modified=modified, html=brute.decode(content), size=len(content))
    manifests = rows("manifests", "id, filename, url, quick_name")
    listing = brute.listing_table([m[:2] for m in manifests], [
        (p, c) for p, c in rows("page_archive", "path, content")])
    snaps = rows("result_snapshots", "crawl_id, seq, url, html")
    kept, links = brute.cut_and_number(snaps, dict(rows("searches", "crawl_id, max_pages")))
    responses = {(r[0], r[1]): r[2:] for r in rows(
        "responses", "url, attempt, final_url, http_status, body, error, response_id")}
    return SimpleNamespace(folder=folder, rows=rows, files=files, manifests=manifests, listing=listing,
                           snaps=snaps, kept=kept, links=links, responses=responses)


def found(row, field):
    return row[field] != MISSING[field]


def numbers(row):
    check = row["avg_check"].removesuffix(" тнг")
    return (Decimal(row["rating"]).quantize(Decimal("0.01")) if found(row, "rating") else None,
            int(check) if found(row, "avg_check") and check.isascii() and check.isdigit() else None)


def table(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_meta_tags_and_counts(spark, sample):
    expected, pages, tags = [], defaultdict(set), Counter()
    for name, f in sample.files.items():
        if f.html is None or not (name.startswith("cafe_") and name.endswith(".html") and name[5:-5].isdigit()):
            continue
        metas = [e for e in brute.walk(brute.parse(f.html)) if isinstance(e, brute.El) and e.tag == "meta"]
        keyed = [(e.attrs.get("property") or e.attrs.get("name"), e) for e in metas]
        for i, (key, e) in enumerate((k, e) for k, e in keyed if k):
            expected.append((name, int(name[5:-5]), i + 1, key, e.attrs.get("content", "")[:100], len(metas)))
            pages[key].add(name)
            tags[key] += 1
    assert table(C.meta_tags(spark, sample.folder)) == sorted(expected, key=str)
    assert table(C.meta_key_counts(spark, sample.folder)) == sorted(((k, len(pages[k]), n) for k, n in tags.items()), key=str)


def test_html_nodes(spark, sample):
    got = Counter((r.source, r.page) for r in C.html_nodes(spark, sample.folder).collect())
    snaps = {(c, s): h for c, s, _, h in sample.snaps if h is not None}
    assert {p.split("#")[0] for s, p in got if s == "result_snapshots"} <= {c for c, _ in snaps}
    for (c, s), h in list(snaps.items())[:20]:
        elements = sum(isinstance(e, brute.El) for e in brute.walk(brute.parse(h)))
        nodes = tokenize(h)
        assert got["result_snapshots", f"{c}#{s}"] == len(nodes)
        assert sum(n["kind"] == "element" for n in nodes) in (elements, elements - 1)  # the tree may count its root


def test_stale_names(spark, sample):
    got = {r.id: r for r in C.validate_manifest_names(spark, sample.folder).collect()}
    for i, name, _, quick in sample.manifests:
        page = sample.files.get(name)
        if page is None or page.html is None:
            assert i not in got
            continue
        heading = brute.grab(r"(?is)<h1[^>]*>(.*?)</h1>", page.html)
        now = brute.re.sub(r"<[^>]+>", "", heading).strip() if heading is not None else "Неизвестно"
        assert (i in got) == (now != quick), (i, now, quick)


def test_listing_reports(spark, sample):
    rows = sample.listing
    first = [tuple(rows[i][c] for c in ("id", "name", "address", "phone", "rating")) for i in sorted(rows)[:5]]
    assert [tuple(r) for r in C.preview_listings(spark, sample.folder).collect()] == first
    counts = tuple(sum(found(r, f) for r in rows.values()) for f in MISSING)
    assert tuple(C.listing_coverage(spark, sample.folder).first()) == (len(rows), *counts)
    typed = {r.id: (r.rating, r.check_amount) for r in C.listing_numeric(spark, sample.folder).collect()}
    assert typed == {i: numbers(r) for i, r in rows.items()}
    folders = defaultdict(list)
    for r in rows.values():
        folders[sample.files[r["filename"]].path.split("/")[-2]].append(r)
    assert table(C.archive_folder_coverage(spark, sample.folder)) == sorted(
        ((k, len(v), *(sum(found(r, f) for r in v) for f in MISSING)) for k, v in folders.items()), key=str)


def test_categories(spark, sample):
    rated = defaultdict(list)
    for r in sample.listing.values():
        html = sample.files[r["filename"]].html
        if brute.categories(brute.head(brute.parse(html), html)["description"]):
            for c in {c.lower() for c in r["categories"].split(", ")}:
                rated[c].append(numbers(r)[0])
    assert dict(map(tuple, C.category_counts(spark, sample.folder).collect())) == {c: len(v) for c, v in rated.items()}
    for r in C.category_rating_summary(spark, sample.folder).collect():
        known = [float(x) for x in rated[r.category] if x is not None]
        assert (r.n_rows, r.n_rated) == (len(rated[r.category]), len(known))
        assert r.avg_rating == (pytest.approx(mean(known)) if known else None)


def test_venues(spark, sample):
    venues = defaultdict(list)
    for r in sample.listing.values():
        if r["url"]:
            venues[r["url"]].append(r)
    latest = {u: max(v, key=lambda r: (sample.files[r["filename"]].modified, r["id"])) for u, v in venues.items()}
    assert {r.url: r.asDict() for r in C.venue_latest(spark, sample.folder).collect()} == latest
    assert table(C.venue_occurrences(spark, sample.folder)) == sorted(
        ((u, len(v), min(r["id"] for r in v), max(r["id"] for r in v), len({r["name"] for r in v}))
         for u, v in venues.items()), key=str)
    changes = set()
    for u, v in venues.items():
        for k, field in ((0, "rating"), (1, "check")):
            values = {r["id"]: numbers(r)[k] for r in v if numbers(r)[k] is not None}
            if len(set(values.values())) > 1:
                changes.add((u, field, len(set(values.values())), min(values), max(values),
                             values[min(values)], values[max(values)]))
    assert {tuple(r) for r in C.venue_changes(spark, sample.folder).collect() if r.field != "reviews"} == changes
    directory = {r.url: r for r in C.venue_directory(spark, sample.folder).collect()}
    assert set(directory) == set(venues)
    for u, v in venues.items():
        with_phone = [r for r in v if found(r, "phone")]
        newest = max(with_phone, key=lambda r: (sample.files[r["filename"]].modified, r["id"]), default={"phone": None})
        assert (directory[u].phone, directory[u].n_pages) == (newest["phone"], len(v))


def test_business_groups(spark, sample):
    groups, by_key = {i: i for i in sample.listing}, defaultdict(list)
    for i, r in sample.listing.items():
        phone = brute.re.sub("[^0-9]", "", r["phone"])
        for key in [("url", r["url"])] * bool(r["url"]) + [("phone", phone[-10:])] * (len(phone) >= 10):
            by_key[key].append(i)
    changed = True
    while changed:
        changed = False
        for ids in by_key.values():
            least = min(groups[i] for i in ids)
            changed |= any(groups[i] != least for i in ids)
            groups.update(dict.fromkeys(ids, least))
    assert dict(map(tuple, C.business_groups(spark, sample.folder).collect())) == groups


def test_check_quantiles(spark, sample):
    amounts = defaultdict(list)
    for r in sample.listing.values():
        if numbers(r)[1] is not None:
            city = r["address"].split(",")[-1].strip() if r["address"] != "Не указано" else None
            amounts[city].append(numbers(r)[1])
    rows = C.approx_check_quantiles(spark, sample.folder).collect()
    assert {r.city: r.n for r in rows} == {c: len(v) for c, v in amounts.items()}
    for r in rows:
        values = sorted(amounts[r.city])
        assert [r.p25, r.p50, r.p75] == [values[-(-len(values) * k // 4) - 1] for k in (1, 2, 3)]


def test_url_list_sketches(spark, sample):
    urls = defaultdict(list)
    for r in C.read_url_list(spark, sample.folder).collect():
        urls[r.list_id].append(r.url)
    for r in C.approx_distinct_venues(spark, sample.folder).collect():
        assert r.n_rows == len(urls[r.list_id])
        assert r.est_distinct == pytest.approx(len(set(urls[r.list_id])), rel=0.05, abs=1)
    every = Counter(u for v in urls.values() for u in v)
    heavy = {u: n for u, n in every.items() if n >= 0.01 * sum(every.values())}
    assert {r.url: tuple(r)[1] for r in C.approx_top_venues(spark, sample.folder).collect()} == heavy


def fetched(sample, url):
    """(attempts, final_url, accepted) of a harvested link with one retry."""
    for attempt in (1, 2):
        final, status, *_ = sample.responses.get((url, attempt), (None, None))
        if status == 200 and "/firm/" in (final or ""):
            return attempt, final, True
    return 2, final, False


def test_crawl_jobs(spark, sample):
    states = {(c, s): brute.page_state(h, u) for c, s, u, h in sample.snaps}
    assert table(C.top_links(spark, sample.folder)) == sorted(
        ((c, s, i, u) for (c, s), p in states.items() for i, u in enumerate(p[0][:3])), key=str)
    for r in C.crawl_report(spark, sample.folder).collect():
        kept = [states[k] for k in sample.kept if k[0] == r.crawl_id]
        links = [u for p in kept for u in p[0]]
        assert (r.pages_seen, r.pages_kept, r.n_links, r.distinct_urls, r.empty_pages) == (
            sum(c == r.crawl_id for c, _ in states), len(kept), len(links), len(set(links)), sum(not p[0] for p in kept))
    times = {(c, s): t for c, s, t in sample.rows("result_snapshots", "crawl_id, seq, epoch_us(captured_at)")}
    visits, gaps = defaultdict(list), []
    for c, s in sorted(sample.kept):
        visits[c].append(s)
    for c, seqs in visits.items():
        own = [(c, b, a, times[c, b] - times[c, a]) for a, b in zip(seqs, seqs[1:])]
        gaps += [(*g, i + 1) for i, g in enumerate(sorted(own, key=lambda g: (-g[3], g[1])))]
    assert table(C.crawl_timing(spark, sample.folder)) == sorted(gaps, key=str)


def test_venue_presence(spark, sample):
    searches = {c: (b, t) for c, b, t in sample.rows("searches", "crawl_id, base_url, started_at")}
    crawls, listed = defaultdict(set), defaultdict(set)
    for c, _, url in sample.links:
        if c in searches:
            base, started = searches[c]
            crawls[base].add((started, c))
            listed[base, url].add((started, c))
    assert table(C.venue_presence(spark, sample.folder)) == sorted(
        ((b, u, min(v)[1], max(v)[1], len(v), max(v) == max(crawls[b])) for (b, u), v in listed.items()), key=str)


def test_collected_links_and_written_lists(spark, sample, tmp_dir):
    h = Harvest(spark, sample.folder)
    out = CO.collect_and_download(spark, h.result_snapshots, h.searches, h.responses, tmp_dir)
    results = {r.id: r for r in out["results"].collect()}
    assert len(results) == len(sample.links)
    for crawl, i, url in sample.links:
        attempts, final, ok = fetched(sample, url)
        r = results[i]
        assert (r.crawl_id, r.attempts, r.final_url, r.status == "success") == (crawl, attempts, final, ok)
        assert r.url == (final if ok and attempts == 2 else url)
    lists = defaultdict(list)
    for path in sorted(glob.glob(f"{tmp_dir}/lists/*/part-*")):
        with open(path, encoding="utf-8") as f:
            lists[os.path.basename(os.path.dirname(path)).split("=")[1]] += f.read().splitlines()
    expected = defaultdict(list)
    for crawl, i, url in sample.links:
        expected[crawl].append(f"{i}. {url}")
    assert lists == expected
    assert {r.id for r in out["manifest"].collect()} == {i for _, i, u in sample.links if fetched(sample, u)[2]}
    assert table(C.redirect_report(spark, sample.folder)) == sorted(
        ((i, u, fetched(sample, u)[1], fetched(sample, u)[0]) for _, i, u in sample.links
         if fetched(sample, u)[2] and fetched(sample, u)[1] != u), key=str)


def test_search_to_listing(spark, sample):
    expected = {}
    for _, i, url in sample.links:
        attempts, _, ok = fetched(sample, url)
        if ok:
            expected[i] = brute.listing_row(sample.responses[url, attempts][2])["name"]
    assert {r.id: r.name for r in C.search_to_listing(spark, sample.folder).collect()} == expected


def test_retry_yield(spark, sample):
    asked, won = Counter(), Counter()
    for r in C.read_url_list(spark, sample.folder).collect():
        for attempt in (2, 3):
            _, status, _, error, *_ = sample.responses.get((r.url, attempt - 1), (None, None, None, None))
            if status is not None and status < 400:
                break
            reason = ("no_response" if (r.url, attempt - 1) not in sample.responses else f"http_{status}" if status
                      else "timeout" if error == "timeout" else "connection")
            now = sample.responses.get((r.url, attempt), (None, None))[1]
            for key in (reason, "all"):
                asked[attempt, key] += 1
                won[attempt, key] += now is not None and now < 400
    assert table(C.retry_yield(spark, sample.folder)) == sorted(
        ((*k, n, won[k], won[k] / n) for k, n in asked.items()), key=str)


def test_profile_jobs(spark, sample):
    fields = {r.filename: r for r in C.body_fields(spark, sample.folder).collect()}
    rows = {r.id: r for r in C.profile_table(spark, sample.folder).collect()}
    readable = {i: n for i, n, *_ in sample.manifests if n in sample.files and sample.files[n].html is not None}
    assert set(rows) == set(readable)
    for i, name in readable.items():
        assert rows[i].phone == (brute.phone_digits(brute.parse(sample.files[name].html)) or "Не указано")
        if name in fields:
            assert rows[i].website == (fields[name].website if fields[name].website is not None else "Не указано")
    cover = C.profile_coverage(spark, sample.folder).first()
    assert tuple(cover) == (len(rows), *(sum(r[c] != p for r in rows.values()) for c, p in (
        ("phone", "Не указано"), ("rating", "Нет рейтинга"), ("website", "Не указано"))))
    typed = {r.id: r for r in C.profile_numeric(spark, sample.folder).collect()}
    for i, r in rows.items():
        assert typed[i].rating == (None if r.rating == "Нет рейтинга" else Decimal(r.rating.replace(",", ".")))
    user = {r.filename: r for r in C.user_fields_table(spark, sample.folder).collect()}
    plain = {r.filename: r for r in C.reextract_fields(spark, sample.folder).collect()}
    assert len(user) == len(readable)
    assert all(user[n].route_id == (plain[n].route_id if plain[n].route_id is not None else "Не указано")
               for n in user if n in plain)


def test_repaired_pages_complete_the_archive(spark, sample, tmp_dir):
    h = Harvest(spark, sample.folder)
    first = {r.id: r for r in repair_archive(spark, h.manifests, h.page_archive, h.responses, f"{tmp_dir}/a").collect()}
    reason = {i: "missing" if n not in sample.files else "undecodable" if sample.files[n].html is None else "empty"
              for i, n, *_ in sample.manifests
              if n not in sample.files or sample.files[n].html is None or not sample.files[n].size}
    assert {i: r.reason for i, r in first.items()} == reason
    whole = repaired_archive(spark, h.page_archive, f"{tmp_dir}/a")
    again = repair_archive(spark, h.manifests, whole, h.responses, f"{tmp_dir}/b").collect()
    assert {r.id for r in again} == {i for i, r in first.items() if r.status == "failed"}


def test_lists_in_text_files(spark, tmp_dir):
    with open(f"{tmp_dir}/Ночной%20кафе+1.txt", "wb") as f:
        f.write("1. https://a.example/firm/1\r\n# note\r2. https://a.example/firm/2\n\n3.x\n4. https://a.example/firm/1".encode())
    open(f"{tmp_dir}/empty.txt", "wb").close()
    assert table(read_url_files(spark, tmp_dir)) == [
        ("Ночной кафе+1", 1, "https://a.example/firm/1"), ("Ночной кафе+1", 2, "https://a.example/firm/2"),
        ("Ночной кафе+1", 4, "https://a.example/firm/1")]
