import hashlib
import io
import zipfile

from cimeter.llm import web_archive as wa


def test_round_trip_with_revisits_and_odd_pages(spark, monkeypatch):
    long, longer = "<p>é</p>" * 200, "x" * 300_000
    html = [long, long, "short", "short", None, "", longer, "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n" + long, long]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a.b/{i}\r\nX: 1", h, "mine") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, digest string")
    got = {r["page_id"]: r for r in wa.archive_round_trip(pages).collect()}
    assert set(got) == set(range(len(html)))
    for i, text in enumerate(html):
        payload = (text or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", 8) if i in (0, 1) else ("response", None))
    assert wa.archive_round_trip(pages.limit(0)).count() == 0


def test_nameless_pages(spark):
    pages = spark.createDataFrame([(None, None, "a" * 2000), (None, None, "a" * 2000)], "page_id long, url string, html string")
    assert {tuple(r)[3:] for r in wa.archive_round_trip(pages).collect()} == {("response", None)}


def test_directory_of_large_and_commented_archives(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 3)  # makes the writer add ZIP64 records
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 40)
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as archive:
        for i in range(9):
            archive.writestr(f"m{i}", f"content {i}" * i)
        archive.writestr("packed", "z" * 999, zipfile.ZIP_DEFLATED)
        archive.comment = b"PK comment" * 50
    found = wa.member_ranges(raw, len(raw.getvalue()))
    assert {name: raw.getvalue()[at:at + n].decode() for name, (at, n) in found.items()} == {f"m{i}": f"content {i}" * i for i in range(9)}
