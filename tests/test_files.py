from __future__ import annotations

import hashlib
import io
import os
import zipfile

import pyarrow.parquet as pq

from trailflow.operators import archives
from trailflow.plans import files
from trailflow.sources.objects import fetch_with


def _stored(root: str) -> dict[str, bytes]:
    out = {}
    for folder, _, names in os.walk(root):
        for name in names:
            path = os.path.join(folder, name)
            with open(path, "rb") as fh:
                out[os.path.relpath(path, root)] = fh.read()
    return out


def _zip(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)
    return buf.getvalue()


def test_zip_entries_cases(spark):
    nested = _zip([("inner.txt", b"x")])
    good = _zip([("d/", b""), ("d/a.csv", b"h\n1"), ("../up.txt", b"u"), ("d/a.csv", b"again"), ("n.zip", nested), ("e.txt", b"")])
    # made-up archives for the test: a good one, junk bytes, a truncated copy, an empty zip, no bytes
    rows = [(1, good), (2, b"not a zip"), (3, good[:40]), (4, _zip([])), (5, b"")]
    df = spark.createDataFrame(rows, "archive_id bigint, content binary")
    entries = archives.zip_entries(df, ["archive_id"])
    assert sorted(r.archive_id for r in archives.unreadable(entries, ["archive_id"]).collect()) == [2, 3, 5]
    out = archives.expand_to_prefix(entries, "p/", ["archive_id", "member_index"]).collect()
    got = sorted((r.member_index, r.member_name, r.target_key, r.n_bytes, r.written) for r in out)
    assert got == [
        (1, "d/a.csv", "p/d/a.csv", 3, False),
        (2, "../up.txt", "p/../up.txt", 1, False),
        (3, "d/a.csv", "p/d/a.csv", 5, True),
        (4, "n.zip", "p/n.zip", len(nested), True),
        (5, "e.txt", "p/e.txt", 0, True),
    ]
    sha = {r.member_index: r.sha256 for r in out}
    assert sha[4] == hashlib.sha256(nested).hexdigest()


def test_csv_lines_parse_and_quarantine(spark):
    # made-up export lines for the test, including malformed ones
    text = b"customer_id,session,hitnumber,screen_name\n1,s,1,Home\n\nx,s,2,Home\n2,s,3\n3,s,+4,Login,extra\n4,,5,Caf\xc3\xa9\r\n"
    df = spark.createDataFrame([(7, 0, text)], "archive_id bigint, member_index int, member binary")
    good, bad = archives.csv_lines(df, ["archive_id", "member_index"], files.HIT_EXPORT_FIELDS)
    parsed = sorted((r.line_no, r.customer_id, r.session, r.hitnumber, r.screen_name) for r in good.collect())
    assert parsed == [(1, "1", "s", "1", "Home"), (3, "x", "s", "2", "Home"), (6, "4", "", "5", "Café")]
    assert sorted(r.line_no for r in bad.collect()) == [4, 5]


def test_fetch_with_function(spark):
    reqs = spark.createDataFrame([(1, "https://a/x"), (2, "ftp://b/y"), (3, " http://c/z ")], "request_id bigint, url string")

    def fake(url):
        return (200, url.encode(), None) if "a/" in url else (404, None, None)

    got = sorted(tuple(r) for r in fetch_with(reqs, fake).select("request_id", "status", "body").collect())
    assert got == [(1, 200, bytearray(b"https://a/x")), (2, None, None), (3, 404, None)]


def test_download_stores_exact_bodies(spark, sf01, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    report = files.download_to_buckets(spark, sf01, store).collect()
    req = pq.read_table(f"{sf01}/fetch_requests.parquet").to_pandas()
    remote = pq.read_table(f"{sf01}/remote_files.parquet").to_pandas().set_index("url")
    assert len(report) == len(req)
    stored = {(r.bucket, r.key): r for r in report if r.stored}
    assert len(stored) == sum(1 for r in report if r.stored)
    objects = _stored(store)
    assert set(objects) == {f"{b}/{k}" for b, k in stored}
    by_id = req.set_index("request_id")
    for (bucket, key), r in stored.items():
        body = remote.loc[by_id.loc[r.request_id, "url"], "body"]
        assert objects[f"{bucket}/{key}"] == body
        assert r.n_bytes == len(body)
    for r in report:
        assert (r.error is None) == r.stored


def test_unzip_and_load_hits(spark, sf01, scratch_dir):
    out = files.unzip_archives(spark, sf01, f"{scratch_dir}/store", f"{scratch_dir}/q").collect()
    written = [r for r in out if r.written]
    objects = _stored(f"{scratch_dir}/store")
    assert set(objects) == {r.target_key for r in written}
    for r in written:
        assert hashlib.sha256(objects[r.target_key]).hexdigest() == r.sha256
    quarantined = spark.read.parquet(f"{scratch_dir}/q").collect()
    arch = pq.read_table(f"{sf01}/archives.parquet").to_pandas()
    bad = set()
    for row in arch.itertuples():
        try:
            with zipfile.ZipFile(io.BytesIO(row.content)) as zf:
                for info in zf.infolist():
                    zf.read(info)
        except Exception:
            bad.add(row.archive_id)
    assert {r.archive_id for r in quarantined} == bad
    hits = files.archive_hit_rows(spark, sf01, f"{scratch_dir}/hq")
    assert hits.count() > 0
    members = files.downloaded_archive_members(spark, sf01)
    assert set(members.columns) == {"request_id", "member_index", "member_name", "n_bytes", "sha256"}
    members.collect()


def _readable_entries(blob):
    try:
        with zipfile.ZipFile(io.BytesIO(blob)) as zf:
            return [(i, info, zf.read(info)) for i, info in enumerate(zf.infolist())]
    except Exception:
        return None


def test_archive_hits_match_a_python_reading(spark, sf01, scratch_dir):
    import re

    expected = []
    for row in pq.read_table(f"{sf01}/archives.parquet").to_pylist():
        entries = _readable_entries(row["content"])
        if entries is None:
            continue
        for index, info, data in entries:
            if info.is_dir() or not info.filename.endswith(".csv"):
                continue
            lines = data.decode("utf-8", errors="replace").split("\n")
            for no, line in enumerate(lines[1:], start=1):
                line = line[:-1] if line.endswith("\r") else line
                if line == "":
                    continue
                fields = line.split(",")
                if len(fields) != 4:
                    continue
                cust, sess, num, screen = fields
                if not (re.fullmatch(r"[+-]?[0-9]+", cust) and re.fullmatch(r"[+-]?[0-9]+", num)):
                    continue
                c, n = int(cust), int(num)
                if not (-(2**63) <= c < 2**63 and -(2**63) <= n < 2**63):
                    continue
                expected.append((row["archive_id"], index, no, c, sess, n, screen))
    got = [tuple(r) for r in files.archive_hit_rows(spark, sf01, f"{scratch_dir}/q").collect()]
    assert sorted(got) == sorted(expected)


def test_downloaded_members_match_a_python_reading(spark, sf01):
    requests = pq.read_table(f"{sf01}/fetch_requests.parquet").to_pylist()
    served = {r["url"]: r for r in pq.read_table(f"{sf01}/remote_files.parquet").to_pylist()}
    expected = []
    for req in requests:
        url = req["url"]
        if not url.strip().startswith(("http://", "https://")):
            continue
        resp = served.get(url)
        if resp is None or resp["status"] != 200 or resp["body"] is None:
            continue
        entries = _readable_entries(resp["body"])
        for index, info, data in entries or []:
            if not info.is_dir():
                expected.append((req["request_id"], index, info.filename, info.file_size, hashlib.sha256(data).hexdigest()))
    got = [tuple(r) for r in files.downloaded_archive_members(spark, sf01).collect()]
    assert expected and sorted(got) == sorted(expected)


def test_remote_exports_are_read_from_stored_archives(spark, tmp_path):
    # Made-up downloads for the test: one archive with several members, one with a damaged member,
    # one cut off, and bytes that aren't UTF-8.
    head = b"customer_id,session,hitnumber,screen_name\n"

    def archive(**named: bytes) -> bytes:
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as zf:
            for name, data in named.items():
                zf.writestr(name.replace("_", "."), data)
        return out.getvalue()

    good = archive(a_csv=head + b"1,s,1,Home\n\n2,s,x,Home\n3,\xff,1,Home\n", b_txt=b"4,s,1,Home", c_csv=head + "5,s,2,�\r\n".encode())
    damaged = archive(a_csv=head + b"6,s,1,Home\n", b_txt=b"plain text").replace(b"plain text", b"plain tex!")
    bodies = {"https://h/1": good, "https://h/2": damaged, "https://h/3": good[:60], "https://h/4": b""}
    requests = [(k, url, "same.bin" if k == 5 else None, "b") for k, url in enumerate([*bodies, "https://h/1", "https://h/1", "https://gone/"])]
    requests[4] = (4, "https://h/1", "dir/x", "c")
    fields = "request_id bigint, url string, object_key string, bucket string, requested_at timestamp_ntz"
    rows = [(*r, None) for r in requests]
    spark.createDataFrame(rows, fields).write.parquet(str(tmp_path / "fetch_requests.parquet"))

    def fetch(url):
        return (200, bodies[url], None) if url in bodies else (None, None, "unreachable")

    store, bad = str(tmp_path / "store"), str(tmp_path / "bad")
    found = files.remote_exports(spark, str(tmp_path), store, bad, fetch).collect()
    lines = [(0, 1, 1, "s", 1, "Home"), (2, 1, 5, "s", 2, "�")]
    keys = [("b", "1"), ("b", "same.bin"), ("c", "dir/x")]
    assert sorted(map(tuple, found)) == sorted((*key, *line) for key in keys for line in lines)
    rejected = spark.read.parquet(bad).select("bucket", "key", "member_index", "line_no").collect()
    assert sorted(map(tuple, rejected)) == sorted((*key, 0, at) for key in keys for at in (3, 4))
    assert (tmp_path / "store" / "b" / "2").read_bytes() == damaged
    assert (tmp_path / "store" / "b" / "4").read_bytes() == b""
    report = spark.read.parquet(f"{store}_report").where("not stored").collect()
    assert [(r.request_id, r.error) for r in report] == [(6, "unreachable")]
