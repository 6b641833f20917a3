"""Car listings: the page parser on hand-made pages, and the offer statistics
against plain versions computed from the extracted rows."""

from __future__ import annotations

import glob
import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from fleetledger.functions.microdata import extract_items
from fleetledger.plans import listings as L
from fleetledger.session import session_settings

PROPS = tuple(p for _, p in L.CAR_FIELDS)

# Made-up pages for the test: odd markup the stored pages may hold.
PAGE = (
    '<html><body>'
    '<span itemscope itemtype="http://schema.org/Car">'
    '<meta itemprop="brand" content="Alfa &amp; Co"><meta itemprop="name" content="One" />'
    '<span itemprop="vehicleEngine" itemscope><meta itemprop="name" content="engine">'
    '<meta itemprop="enginePower" content="150 л.с."><meta itemprop="engineDisplacement" content="1.6 LTR">'
    '</span><span itemprop="offers" itemscope itemtype="http://schema.org/Offer">'
    '<meta itemprop="url" content="https://x.test/offer/15"><meta itemprop="price" content="100;5">'
    '</span></span>'
    '<div itemscope itemtype="http://schema.org/Car"><meta itemprop="brand" content="div item"></div>'
    '<span itemscope itemtype="https://schema.org/Car"><meta itemprop="brand" content="https item"></span>'
    '<span itemscope itemtype="http://schema.org/Car"><span><meta itemprop="name" content="engine first">'
    '</span><meta itemprop="name" content="car second"><meta itemprop="price" content="">'
    '</span>'
    '</body></html>'
)


def test_parser_keeps_span_items_in_order():
    items = extract_items(PAGE, L.CAR_TYPE, PROPS)
    assert len(items) == 2
    first = dict(zip(PROPS, items[0]))
    assert first["brand"] == "Alfa & Co"
    assert first["name"] == "One"
    assert first["enginePower"] == "150 л.с."
    assert first["url"] == "https://x.test/offer/15"
    assert first["color"] is None
    second = dict(zip(PROPS, items[1]))
    # The first meta in document order wins, nested ones included.
    assert second["name"] == "engine first"
    assert second["price"] == ""
    assert extract_items(None, L.CAR_TYPE, PROPS) == []


def test_extract_cars_on_spark(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, PAGE)], "page_id bigint, html string")
    rows = sorted(L.extract_cars(pages).collect())
    assert [(r.page_id, r.item_no) for r in rows] == [(1, 1), (1, 2), (3, 1), (3, 2)]
    r = rows[0]
    assert (r.power, r.engine_displacement, r.price) == ("150", "1.6 LTR", "100;5")


@pytest.fixture(scope="module")
def observed(spark):
    root = data_root("sf0.001")
    obs = L.observations(spark, root)
    return root, [r.asDict() for r in obs.collect()]


def _order(o):
    return (o["fetched_at"], o["page_id"], -o["item_no"])


def test_dedup_matches_plain_python(spark, observed):
    root, obs = observed
    want = {}
    for o in obs:
        if o["href"] is None:
            continue
        cur = want.get(o["href"])
        n = (cur[1] if cur else 0) + 1
        best = o if cur is None or _order(o) > _order(cur[0]) else cur[0]
        want[o["href"]] = (best, n)
    got = {r.href: r for r in L.listing_dedup(spark, root).collect()}
    assert set(got) == set(want)
    for href, (best, n) in want.items():
        g = got[href]
        assert (g.page_id, g.price, g.name, g.sightings) == (best["page_id"], best["price"], best["name"], n)


def test_price_changes_match_plain_python(spark, observed):
    root, obs = observed
    seen = sorted((o for o in obs if o["href"] is not None and o["price"] is not None),
                  key=lambda o: (o["href"], o["fetched_at"], o["page_id"], o["item_no"]))
    want = []
    for prev, cur in zip(seen, seen[1:]):
        if prev["href"] == cur["href"] and prev["price"] != cur["price"]:
            want.append((cur["href"], prev["price"], cur["price"], prev["fetched_at"], cur["fetched_at"]))
    got = [tuple(r) for r in L.listing_price_changes(spark, root).collect()]
    assert sorted(got) == sorted(want)


def _offers(spark, root):
    return [r.asDict() for r in L.listing_dedup(spark, root).collect()
            if r.price is not None and r.price.isascii() and r.price.isdigit()]


def test_price_by_model_matches_plain_python(spark):
    root = data_root("sf0.001")
    groups = {}
    for o in _offers(spark, root):
        groups.setdefault((o["brand"], o["name"], o["year"]), []).append(int(o["price"]))
    got = {(r.brand, r.name, r.year): r for r in L.listing_price_by_model(spark, root).collect()}
    assert set(got) == set(groups)
    for k, prices in groups.items():
        prices.sort()
        n = len(prices)
        lower_median = prices[(n + 1) // 2 - 1]
        g = got[k]
        assert (g.offers, g.min_price, g.max_price, g.median_price) == (n, prices[0], prices[-1], lower_median)
        assert math.isclose(g.mean_price, sum(prices) / n)


def test_approx_quantiles_within_rank_error(spark):
    root = data_root("sf0.01")
    groups = {}
    for o in _offers(spark, root):
        groups.setdefault(o["brand"], []).append(int(o["price"]))
    got = {r.brand: r for r in L.approx_listing_price_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for brand, prices in groups.items():
        n = len(prices)
        assert got[brand].offers == n
        for q, v in ((0.1, got[brand].p10), (0.5, got[brand].p50), (0.9, got[brand].p90)):
            below = sum(p < v for p in prices)
            upto = sum(p <= v for p in prices)
            slack = math.ceil(0.01 * n)
            assert v in prices
            assert below <= math.ceil(q * n) + slack and upto >= math.ceil(q * n) - slack


def test_export_writes_legacy_csv(spark, tmp_path):
    root = data_root("sf0.001")
    out = str(tmp_path / "export")
    rows = L.listing_export(spark, root, out, first=1, last=3)
    pages = spark.read.parquet(f"{root}/listing_pages.parquet")
    in_range = {r.page_id for r in pages.collect()
                if r.url.split("page=")[-1].isdigit() and 1 <= int(r.url.split("page=")[-1]) < 3}
    got = rows.collect()
    assert {r.page_id for r in got} <= in_range and got
    text = b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{out}/part-*"))).decode("cp1251")
    lines = text.split("\r\n")
    assert lines[0] == ";".join(L.CSV_HEADER)
    body = [ln for ln in lines if ln and ln != lines[0]]
    assert len(body) == len(got)
    # Rerunning replaces the earlier output instead of adding to it.
    L.listing_export(spark, root, out, first=1, last=3)
    again = b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{out}/part-*"))).decode("cp1251")
    assert again.count("\r\n") == text.count("\r\n")


def test_export_quotes_only_when_needed(spark, tmp_path):
    df = spark.createDataFrame([("a;b", 'say "hi"', None, "plain", "", "x", "y", "z", "w", "1")],
                               ", ".join(f"{c} string" for c in L.FIELD_NAMES))
    out = str(tmp_path / "quoted")
    L.write_listing_csv(df, out)
    text = b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{out}/part-*"))).decode("cp1251")
    body = [ln for ln in text.split("\r\n") if ln and ln != ";".join(L.CSV_HEADER)]
    assert body == ['"a;b";"say ""hi""";;plain;;x;y;z;w;1']


def test_unmappable_characters_are_counted(spark, tmp_path):
    # A made-up row with a character the Cyrillic code page lacks.
    df = spark.createDataFrame([("Лада", "✓ check"), ("Лада", "ok")], "brand string, name string")
    for c in L.FIELD_NAMES[2:]:
        df = df.withColumn(c, df.brand)
    out = str(tmp_path / "lossy")
    assert L.write_counting_lossy(df.select(*L.FIELD_NAMES), out) == 1
    text = b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{out}/part-*"))).decode("cp1251")
    assert "? check" in text


def _mix_by_hand(offers):
    groups, brands = {}, {}
    for o in offers:
        key = (o["brand"], o["fuel_type"], o["transmission"])
        g = groups.setdefault(key, [0, []])
        g[0] += 1
        p = o["price"]
        if p is not None and p.isascii() and p.isdigit():
            g[1].append(int(p))
        brands[o["brand"]] = brands.get(o["brand"], 0) + 1
    return {k: (n, n / brands[k[0]], len(ps), sum(ps) / len(ps) if ps else None)
            for k, (n, ps) in groups.items()}


def _assert_mix(got_rows, expected):
    got = {(r.brand, r.fuel_type, r.transmission): r for r in got_rows}
    assert set(got) == set(expected)
    for k, (n, share, priced, mean) in expected.items():
        g = got[k]
        assert (g.offers, g.priced) == (n, priced), k
        assert math.isclose(g.share, share), k
        assert (g.mean_price is None) if mean is None else math.isclose(g.mean_price, mean), k


def test_offer_mix_on_odd_rows(spark):
    cols = ["brand", "fuel_type", "transmission", "price"]
    # Made-up offers: NULL keys, a price with text, a price in non-ASCII digits, a pair with no priced offer.
    rows = [("Nissan", "Бензин", "механическая", "350000"), ("Nissan", "Бензин", "механическая", "410000"),
            ("Nissan", "Бензин", "автоматическая", "договорная"), ("Nissan", None, "механическая", "300000"),
            (None, "Дизель", None, "500000"), (None, "Дизель", None, None),
            ("Lada", "Бензин", "механическая", "١٢٣"), ("Lada", "Бензин", "механическая", "120000")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    _assert_mix(L.offer_mix(df).collect(), _mix_by_hand([dict(zip(cols, r)) for r in rows]))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_listing_mix_matches_plain_python(spark, scale):
    root = data_root(scale)
    offers = [r.asDict() for r in L.listing_dedup(spark, root).collect()]
    _assert_mix(L.listing_mix(spark, root).collect(), _mix_by_hand(offers))


def _table(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in L.FIELD_NAMES))


def test_export_reads_back_as_sent(spark, tmp_path):
    # Made-up fields with everything that CSV or the code page could change.
    rows = [("a;b", 'q"x"', " lead", "trail ", "", "\r", "\n", "\r\n", "é😀", "\t"), (None,) * 10, ("",) * 10, L.CSV_HEADER,
            ('"', "'", "\\", '\\"', "#", "-", "NULL", "\u00a0", "a\nb\rc", "0")]
    got = {tuple(r)[:10]: tuple(r)[10:] for r in L.export_round_trip(_table(spark, rows), str(tmp_path / "out")).collect()}
    assert got == {(*rows[0][:4], None, *rows[0][5:8], "??", "\t"): (1, 1, 2), rows[1]: (2, 2, 0), rows[3]: (1, 1, 0), rows[4]: (1, 1, 0)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_listings_survive_the_export(spark, scale):
    got = L.listing_export_round_trip(spark, data_root(scale)).collect()
    listings = [r.asDict() for r in L.all_listings(spark, data_root(scale)).collect()]
    held = lambda ch: ch.encode("cp1251", "replace") != b"?" or ch == "?"
    want = {}
    for item in listings:
        values = [item[c] or "" for c in L.FIELD_NAMES]
        n, lost = want.get(key := tuple("".join(ch if held(ch) else "?" for ch in v) or None for v in values), (0, 0))
        want[key] = n + 1, lost + sum(not held(ch) for v in values for ch in v)
    assert {tuple(r)[:10]: (r.listings, r.lost_characters) for r in got} == want
    assert all(r.file_rows == r.listings for r in got)


def test_prices_too_long_for_a_long_still_count(spark):
    prices = ["5", "007", "9" * 25, "1" * 60, "-1", "٣", None]
    offers = _table(spark, [("b", "n", None, None, str(i), None, None, None, None, p) for i, p in enumerate(prices)])
    r = L.price_stats(L.priced_offers(offers), ["brand"]).first()
    assert (r.offers, r.min_price, r.max_price, r.median_price) == (4, 5, None, 7) and math.isclose(r.mean_price, (1e37 + 1e25) / 4)
    r = L.price_stats(L.priced_offers(offers.where("href < 2")), ["brand"]).first()
    assert (r.offers, r.max_price, r.mean_price) == (2, 7, 6.0)


def test_a_task_holds_the_items_of_a_few_pages():
    html = '<span itemtype="http://schema.org/Car"><meta itemprop="brand" content="A"></span>' * 2
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(250)), "html": [html] * 249 + [None]})
    props = tuple(p for _, p in L.CAR_FIELDS)
    parts = list(L._parse_pages(L.CAR_TYPE, props)(iter([pages])))
    assert [p.num_rows for p in parts] == [200, 200, 98]
    assert parts[2].column("page_id").to_pylist()[:3] == [200, 200, 201] and parts[2].column("item_no").to_pylist()[:2] == [1, 2]


def test_pages_reach_the_parser_a_few_at_a_time(spark, tmp_path, monkeypatch):
    # Pages made up for the test. The parser is replaced by one that tells how many pages it was handed.
    columns = L.LISTING_SCHEMA.fieldNames()

    def count_pages(*_):
        def parse(batches):
            for b in batches:
                yield pa.RecordBatch.from_arrays([pa.array([b.num_rows], pa.int64()), pa.array([1], pa.int32()),
                                                  *[pa.array([None], pa.string()) for _ in columns[2:]]], names=columns)
        return parse

    monkeypatch.setattr(L, "_parse_pages", count_pages)
    (spark.range(250).selectExpr("id as page_id", "'u' as url", "timestamp'2022-01-01' as fetched_at", "'' as html")
     .coalesce(1).write.parquet(f"{tmp_path}/listing_pages.parquet"))
    before = [spark.conf.get(k, None) for k in L.PAGE_SETTINGS]
    handed = [r.page_id for r in L.car_listings(spark, str(tmp_path)).collect()]
    assert sum(handed) == 250 and max(handed) <= L.PAGES_AT_ONCE
    assert [spark.conf.get(k, None) for k in L.PAGE_SETTINGS] == before


def test_a_task_groups_the_cars_of_one_small_file(spark, monkeypatch):
    monkeypatch.setitem(L.PAGE_SETTINGS, "spark.sql.files.maxRecordsPerFile", "10")
    cars = L.observations(spark, data_root("sf0.001"))
    with session_settings(spark, L.CAR_SETTINGS):
        held = [r["count"] for r in cars.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == cars.count() > 10 >= max(held)


def test_each_part_of_the_checked_export_is_small(spark, monkeypatch, tmp_path):
    monkeypatch.setitem(L.PAGE_SETTINGS, "spark.sql.files.maxRecordsPerFile", "10")
    records = L.listing_export_round_trip(spark, data_root("sf0.001"), str(tmp_path / "out"))
    parts = L.read_listing_csv(spark, str(tmp_path / "out")).groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in parts) <= 10
    assert sum(r["count"] for r in parts) == records.agg(F.sum("listings")).first()[0] + 1
