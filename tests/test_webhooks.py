"""Webhook decoding and event extraction against a plain-Python model."""

from __future__ import annotations

import hashlib
import hmac
import json
import urllib.parse

import pyarrow.parquet as pq
import pytest
from buildlens.sources import deliveries as d
from buildlens.sources.tables import read_tables


def model_decode(row):
    body = row["body"]
    if len(body) > 25 * 1024 * 1024:
        return False, "too_large", None
    try:
        if row["content_type"].startswith("application/x-www-form-urlencoded"):
            payload = json.loads(urllib.parse.parse_qs(body.decode())["payload"][0])
        else:
            payload = json.loads(body.decode("utf-8"))
    except (KeyError, ValueError, UnicodeDecodeError):
        return False, "not_json", None
    if not isinstance(payload, dict):
        return False, "not_object", None
    return True, None, payload


def model_push(row, p):
    forge, et = row["forge"], row["event_type"]
    if not ((forge in ("github", "gitea") and et == "push") or (forge == "gitlab" and et == "Push Hook")):
        return None
    ref, after = p.get("ref") or "", p.get("after") or ""
    if not ref.startswith("refs/heads/") or not after or after == "0" * 40:
        return None
    if forge == "github" and p.get("deleted"):
        return None
    commits = p.get("commits") or []
    if forge == "github":
        msg = (p.get("head_commit") or {}).get("message")
    elif forge == "gitlab":
        msg = next((c.get("message") for c in commits if c.get("id") == after), None)
    else:
        msg = next((c.get("message") for c in commits[:2] if c.get("message") is not None), None)
    repo = p.get("project" if forge == "gitlab" else "repository") or {}
    rid = repo.get("id")
    return (row["seq"], "change", forge, None if rid is None else str(rid), ref[len("refs/heads/"):], after, msg)


@pytest.fixture(scope="module")
def rows(small):
    return pq.read_table(f"{small}/deliveries.parquet").to_pylist()


@pytest.fixture(scope="module")
def decoded(spark, small):
    return d.decode_deliveries(read_tables(spark, small).deliveries).cache()


def test_decode_matches_model(decoded, rows):
    got = {r.seq: r for r in d.decoded_rows(decoded).collect()}
    assert len(got) == len(rows)
    for row in rows:
        ok, reason, payload = model_decode(row)
        g = got[row["seq"]]
        assert (g.ok, g.reason) == (ok, reason), row["seq"]
        if ok:
            assert json.loads(g.json) == payload


def test_push_matches_model(decoded, rows):
    want = set()
    for row in rows:
        ok, _, p = model_decode(row)
        if ok and (e := model_push(row, p)):
            want.add(e)
    got = {
        (r.seq, r.kind, r.forge, r.forge_repo_id, r.branch, r.commit_sha, r.commit_message)
        for r in d.push_events(decoded).collect()
    }
    assert got == want


def test_rerun_build_id_only_for_digits(decoded):
    for r in d.rerun_events(decoded).collect():
        assert r.kind == "rerun"
        assert r.build_id is None or r.build_id >= 0


def test_pr_events_kinds(decoded):
    for r in d.pr_events(decoded).collect():
        assert r.kind in ("change", "pr_closed")
        assert (r.commit_message == "") == (r.kind == "change")


def test_signatures(spark):
    # Made-up keys and bodies for the test.
    body = b'{"repository": {"id": 7}}'
    gh = "sha256=" + hmac.new(b"k1", body, hashlib.sha256).hexdigest()
    gt = hmac.new(b"repo-key", body, hashlib.sha256).hexdigest()
    long_key = b"x" * 100
    gh_long = "sha256=" + hmac.new(long_key, body, hashlib.sha256).hexdigest()
    df = spark.createDataFrame(
        [(1, "github", gh, body), (2, "github", gh.upper(), body), (3, "gitea", gt, body),
         (4, "gitea", gt, b'{"repository": {"id": 8}}'), (5, "gitlab", "tok", body),
         (6, "gitlab", "", body), (7, "github", gh_long, body)],
        "seq long, forge string, signature string, body binary",
    ).withColumn("content_type", d.F.lit("application/json"))
    dec = d.decode_deliveries(df)
    got = {r.seq: r.valid for r in d.verify_signatures(spark, dec, b"k1", "tok", {"7": "repo-key"}).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: True, 6: False, 7: False}
    got_long = {r.seq: r.valid for r in d.verify_signatures(spark, dec, long_key).collect()}
    assert got_long[7] and not got_long[1]
    none = {r.seq: r.valid for r in d.verify_signatures(spark, dec).collect()}
    assert not any(none.values())


def test_form_bodies(spark):
    # Made-up form bodies for the test.
    payload = urllib.parse.quote_plus(json.dumps({"a": "b c"}))
    df = spark.createDataFrame(
        [(1, b"x=1&payload=" + payload.encode()), (2, b"x=1"), (3, b"payload=%5B1%5D")],
        "seq long, body binary",
    ).withColumn("content_type", d.F.lit("application/x-www-form-urlencoded"))
    got = {r.seq: (r.ok, r.reason, r.json) for r in d.decoded_rows(d.decode_deliveries(df)).collect()}
    assert got[1][0] and json.loads(got[1][2]) == {"a": "b c"}
    assert got[2] == (False, "not_json", None)
    assert got[3] == (False, "not_object", None)


def test_dedupe_model(spark, rows, small):
    horizon = 24 * 3600 * 1_000_000
    want = {}
    seen = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        ts = int(r["received_at"].timestamp() * 1_000_000)
        g = r["guid"]
        want[r["seq"]] = bool(g) and g in seen and ts - seen[g] <= horizon
        if g:
            seen[g] = max(seen.get(g, ts), ts)
    got = {r.seq: r.duplicate for r in d.dedupe_deliveries(read_tables(spark, small).deliveries).collect()}
    assert got == want
