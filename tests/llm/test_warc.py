"""Archives: exact round trips, and salvage of deliberately damaged ones."""

from __future__ import annotations

import gzip

from emporium.llm import warc
from emporium.session import scratch_location


def test_round_trip(spark):
    pages = [(3, "http://a/é\r\nX: y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (4, "u", ""), (5, "u", "WARC/1.0\r\n\r\n" * 9)]
    folder = scratch_location(spark, "archives-test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r["record_id"]: r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == 5
    assert {k: (r["record_type"], r["refers_to"], r["payload_bytes"]) for k, r in got.items()} == {
        "urn:page:1": ("response", None, 9), "urn:page:3": ("revisit", "urn:page:1", 9), "urn:page:2": ("response", None, 0),
        "urn:page:4": ("revisit", "urn:page:2", 0), "urn:page:5": ("response", None, 9 * 12),
    }
    assert bytes(got["urn:page:1"]["payload"]).decode() == "<p>é</p>"


def test_salvage():
    """The damage is made up: noise, a flipped byte, and a cut-off end."""
    records = [warc.make_record(f"urn:page:{i}", "u", bytes([65 + i]) * 5000) for i in range(5)]
    broken = records[2].replace(b"CCC", b"CCX", 1)
    for packed in (True, False):
        pack = gzip.compress if packed else bytes
        parts = [b"noise", pack(records[0]), pack(records[1]), pack(broken), pack(records[3]), pack(records[4])[:-9]]
        rows = list(warc.salvage(b"".join(parts)))
        assert [r["record_id"] for r in rows if r["record_type"] != "gap"] == ["urn:page:0", "urn:page:1", "urn:page:3"]
        assert rows[0] | {"record_type": "gap"} == {"start": 0, "end": 5, "record_type": "gap"}
        assert sum(r["end"] - r["start"] for r in rows if r["record_type"] == "gap") == len(parts[0] + parts[3] + parts[5])
    assert list(warc.salvage(b"")) == []
