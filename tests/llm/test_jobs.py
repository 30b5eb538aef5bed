"""The jobs over whole tables against plain Python, on the smallest tables and on those with odd rows."""

import hashlib
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from roamlens.llm import jobs
from tests.llm.test_centroids import brute_force as clusters
from tests.llm.test_privacy import expected as personal_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RULES = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}


@pytest.fixture(params=["sf0001", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


def rows(source, table, *columns):
    return [tuple(r.values()) for r in pq.read_table(f"{source}/{table}.parquet", columns=list(columns)).to_pylist()]


def ordered(values):
    return sorted(values, key=repr)


def test_personal_data(spark, source):
    want = []
    for doc_id, text in rows(source, "documents", "doc_id", "text"):
        spans = personal_spans(text)
        counts = Counter(kind for kind, _, _ in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        want.append((doc_id, *(counts[k] for k in ("email", "ip", "card", "phone")), hashlib.sha256(listed.encode()).hexdigest()))
    found = jobs.personal_data(spark, source).collect()
    assert ordered(tuple(r)[:6] for r in found) == ordered(want)
    for r in found:
        base = [s for s in r.spans.split(",") if s and not s.startswith("term:")]
        assert hashlib.sha256(",".join(base).encode()).hexdigest() == r.base_sha256


def test_judged_texts(spark, source):
    want = []
    for doc_id, text in rows(source, "documents", "doc_id", "text"):
        text = text or ""
        words = WORD.findall(text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    found = jobs.judged_texts(spark, source).collect()
    assert ordered(tuple(r)[:7] for r in found) == ordered(want)
    assert not any(r.kept and r.base_failed for r in found)


def test_judged_urls(spark, source):
    want = []
    for page_id, url in rows(source, "pages", "page_id", "url"):
        _, found, rest = (url or "").partition("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups() if found else ("", "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(h + p), h + p, v) for (h, p), v in RULES.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule = max(fits, default=(0, None, None))
        want.append((page_id, host, path, rule[1], rule[2]))
    found = jobs.judged_urls(spark, source).collect()
    assert ordered((r.page_id, r.host, r.path, r.rule, r.verdict if r.rule else None) for r in found) == ordered(want)
    assert {r.verdict for r in found} <= {"allow", "block"}


def test_equal_documents(spark, source):
    groups = {}
    for doc_id, text in rows(source, "documents", "doc_id", "text"):
        groups.setdefault(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""), []).append(doc_id)
    want = [(i, max(ids), len(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids]
    found = jobs.equal_documents(spark, source).collect()
    assert ordered((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == ordered(want)
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_clustered_vectors(spark, source):
    complete = [(i, v, None) for i, v in rows(source, "embeddings", "vec_id", "embedding")]
    found = {r.vec_id: tuple(r)[1:] for r in jobs.clustered_vectors(spark, source).collect()}
    want = clusters(complete, k=16, rounds=3, scale=64, length=64)
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    assert found == {i: (*values, digest(centroid)) for i, (*values, centroid) in want.items()}
