import datetime as dt
import json

from velostar import schemas
from velostar.operators import networks


def _catalog(spark):
    def doc(*entries):
        return json.dumps({"networks": list(entries)})

    def net(nid, name="N", country="US", company=("Op",), **loc):
        entry = {"id": nid, "name": name,
                 "location": {"latitude": 51.5074, "longitude": -0.1278, "city": "C", "country": country, **loc}}
        if company is not None:
            entry["company"] = list(company)
        return entry

    no_loc = {"id": "noloc", "name": "X"}
    # Catalogue fetches made up for the test, including a failed fetch and a broken body.
    rows = [
        (1, dt.datetime(2026, 3, 2), 200, doc(net("a"), net("b", country="us"), no_loc, net("c", company=()))),
        (2, dt.datetime(2026, 3, 3), 503, "<html>error</html>"),
        (3, dt.datetime(2026, 3, 4), 200, doc(net("a", name="A2"), net("c", company=("Op", "Two")),
                                              net("d", country="GB", company=None),
                                              net("d", name="dup", country="GB"))),
        (4, dt.datetime(2026, 3, 5), 200, "{bad"),
        (5, dt.datetime(2026, 3, 6), 200, doc(net("a"), net("d", country="GB", company=None))),
    ]
    return spark.createDataFrame(rows, schemas.CATALOG_TABLE_SCHEMA)


def test_dimension_from_latest_good_document(spark):
    dim = {r.network_id: r for r in networks.network_dimension(_catalog(spark)).collect()}
    assert set(dim) == {"a", "d"}
    assert dim["a"].latitude == 51.5074 and dim["a"].company == "Op"
    assert dim["d"].company is None


def test_flatten_keeps_all_entries(spark):
    flat = networks.flatten_catalog(_catalog(spark)).collect()
    assert len(flat) == 4 + 4 + 2
    noloc = [r for r in flat if r.network_id == "noloc"][0]
    assert noloc.country is None and noloc.company is None and noloc.company_count is None
    c = [r for r in flat if r.network_id == "c" and r.doc_id == 1][0]
    assert c.company is None and c.company_count == 0


def test_changes_between_fetches(spark):
    got = sorted((r.doc_id, r.prev_doc_id, r.network_id, r.change)
                 for r in networks.catalog_changes(_catalog(spark)).collect())
    assert got == [
        (3, 1, "a", "renamed"), (3, 1, "b", "removed"), (3, 1, "c", "company_changed"),
        (3, 1, "d", "added"), (3, 1, "noloc", "removed"),
        (5, 3, "a", "renamed"), (5, 3, "c", "removed"),
    ]


def test_history_versions(spark):
    hist = sorted((r.network_id, r.network_name, r.valid_from, r.valid_to, r.is_current)
                  for r in networks.network_history(_catalog(spark)).collect())
    d = dt.datetime
    assert ("a", "N", d(2026, 3, 2), d(2026, 3, 4), False) in hist
    assert ("a", "A2", d(2026, 3, 4), d(2026, 3, 6), False) in hist
    assert ("a", "N", d(2026, 3, 6), None, True) in hist
    assert ("b", "N", d(2026, 3, 2), d(2026, 3, 4), False) in hist
    assert ("d", "N", d(2026, 3, 4), None, True) in hist
