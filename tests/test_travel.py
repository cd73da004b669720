"""Flights from a hub, nearest cities, question threads and museum CSV, against plain versions."""

from __future__ import annotations

import csv
import math
import random
from collections import defaultdict

from kiln.plans import flat, qa_site, travel


def test_fewest_steps(spark):
    rng = random.Random(1)
    edges = [(g, rng.randrange(40), rng.randrange(40)) for g in "ab" for _ in range(60)] + [("c", i, i + 1) for i in range(12)] + [("c", 0, 1)]
    got = travel.fewest_steps(spark.createDataFrame(edges, "g string, source int, target int"), spark.createDataFrame([("a", 0), ("b", 1), ("c", 0)], "g string, node int"), ["g"])
    onward = defaultdict(set)
    for g, a, b in edges:
        onward[g, a].add(b)
    want = {}
    for g, start in (("a", 0), ("b", 1), ("c", 0)):
        layer, steps = {start}, 0
        while layer:
            want |= {(g, n): steps for n in layer}
            layer, steps = {m for n in layer for m in onward[g, n] if (g, m) not in want}, steps + 1
    assert {(r.g, r.node): r.steps for r in got.collect()} == want and want["c", 12] == 12


def km(a, b):
    (p, q), (r, s) = ([math.radians(x) for x in c] for c in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2)))


def test_nearest_places(spark):
    rng = random.Random(2)
    points = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)] + [(60, 10.0, 179.99), (61, 89.9, 0.0), (62, None, 1.0), (63, -45.0, -100.0)]
    places = [(i, f"p{i}", rng.uniform(0, 60), rng.uniform(-20, 60)) for i in range(50)] + [
        (50, "over the line", 10.0, -179.99), (52, "pole", 89.9, 180.0), (7, None, 10.0, -179.99), (7, "b", 10.0, -179.99), (None, "no id", 10.0, 179.99), (1, "nowhere", None, 0.0)]
    point, place = "i int, latitude double, longitude double", "id int, name string, latitude double, longitude double"
    got = {r.i: r.nearest for r in travel.nearest_places(spark.createDataFrame(points, point), spark.createDataFrame(places, place)).collect()}
    known = [p for p in places if p[0] is not None and p[2] is not None]
    for i, lat, lon in points:
        if lat is None:
            assert got[i] is None
        else:
            best = min(known, key=lambda p: (round(km((lat, lon), p[2:]), 6), p[0], p[1] is None, p[1] or ""))
            assert (got[i].id, got[i].name) == best[:2] and abs(got[i].distance_km - km((lat, lon), best[2:])) < 1e-6
    assert got[60].name == "b" and got[61].name == "pole"
    none = travel.nearest_places(spark.createDataFrame(points, point), spark.createDataFrame([], place))
    assert none.filter("nearest is null").count() == len(points)


def test_threads(spark, tmp_path):
    # Made-up posts, comments and users.
    files = {"Posts.xml": ['Id="1" PostTypeId="1" AcceptedAnswerId="3" OwnerUserId="9" Title="T" Body="a &lt;b" Tags="&lt;x&gt;&lt;y&gt;"', 'Id="3" PostTypeId="2" ParentId="1" Score="5" OwnerUserId="8" Body="yes"',
                           'Id="2" PostTypeId="2" ParentId="1" Body="no"', 'Id="2" PostTypeId="2" ParentId="1" Body="again"', 'Id="4" PostTypeId="2" ParentId="77"', 'Id="5" PostTypeId="1"', 'PostTypeId="1"'],
             "Comments.xml": ['Id="2" PostId="1" Text="second"', 'Id="1" PostId="1" Text="first"', 'Id="3" PostId="3" Text="on 3"', 'Id="4" PostId="99" Text="lost"'], "Users.xml": ['Id="9" DisplayName="Ann"']}
    rows = [("s", f, i, f"  <row {r} />") for f, rs in files.items() for i, r in enumerate(rs, 1)]
    spark.createDataFrame(rows, "site string, file string, line_no bigint, line string").write.parquet(str(tmp_path / "qa_xml_lines.parquet"))
    got = [tuple(r) for r in qa_site.qa_thread_documents(spark, str(tmp_path)).orderBy("question_id").collect()]
    assert got == [("s", 1, "T", "a <b", "Ann", ["x", "y"], ["first", "second"], [(2, None, None, False, "no", []), (3, None, 5, True, "yes", ["on 3"])]),
                   ("s", 5, None, None, None, [], [], [])]


def test_museum_csv_reads_back(spark, sf001):
    got = flat.export_museum_import_csv(spark, sf001).filter("table_name = 'artists'").orderBy("dataset", "record_no").collect()
    want = flat.museum_records(spark, sf001, "Artists.csv").drop("_short", "_long").orderBy("dataset", "record_no").collect()
    back = [next(csv.reader([r.record], strict=True)) if "\n" not in r.record else next(csv.reader(r.record.splitlines(keepends=True))) for r in got]
    assert len(got) > 100 and back == [[v or "" for v in r[2:]] for r in want] and not any('""' == f for r in got for f in r.record.split(","))
