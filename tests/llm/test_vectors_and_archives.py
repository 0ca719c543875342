"""Nearest neighbours against brute force, and web archives as an exact round trip."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sprintscope.llm import web_archives
from sprintscope.llm.neighbours import nearest_neighbours
from sprintscope.llm.web_archives import archived_pages, read_archives, record_offsets, write_archives


def test_neighbours_recall_order_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    vectors = [(k, (centres[k % 20] + rng.normal(size=16) * 0.3).tolist()) for k in range(3000)]
    vectors += [(k, vectors[7][1]) for k in range(3000, 3100)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [None, *[1.0] * 15]), (5060, [float("nan")] * 16), (5080, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    ids, matrix = np.array([v[0] for v in vectors]), np.array([v[1] for v in vectors])
    hits = wanted = 0
    for q in ids[ids % 20 == 0]:
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21)) and [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        score = (matrix * matrix[ids == q][0]).sum(1)
        best = [i for i in ids[np.lexsort((ids, -score))] if i != q][:20]
        hits, wanted = hits + len({r.vec_id for r in own} & set(best)), wanted + 20
    assert hits >= 0.9 * wanted and len({r.query_id for r in found}) * 20 == wanted
    assert nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_queries_in_small_leaves_still_find_enough(spark):
    rng = np.random.default_rng(2)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rng.normal(size=(3000, 8)))], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=500, recall=0.01).groupBy("query_id").count().collect()
    assert len(found) == 60 and {r["count"] for r in found} == {500}


def test_a_page_without_id_keeps_its_archive_readable(spark, tmp_path):
    # Made-up pages.
    rows = [(None, "u", "first"), (1, "u", "x" * 200), (None, "u", "x" * 200), (2, "u", "last")]
    spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1).write.parquet(f"{tmp_path}/pages.parquet")
    found = archived_pages(spark, str(tmp_path)).collect()
    assert sorted((r.page_id or 0, r.payload_bytes) for r in found) == [(0, 5), (0, 200), (1, 200), (2, 4)]


@pytest.mark.parametrize("listed", [web_archives.BROADCAST_PAYLOADS, 0])
def test_archives_return_every_page(spark, tmp_path, monkeypatch, listed):
    monkeypatch.setattr(web_archives, "BROADCAST_PAYLOADS", listed)
    # Made-up pages; some contain text that looks like the start of a record.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = [None, "", "short", "short", "é" * 80, "é" * 80, f"<p>{fake * 3}</p>" + "x" * 90, fake, "\r\n\r\n" * 40, "x" * 300_000]
    pages = spark.createDataFrame([(k, None if k == 3 else f"http://example.com/{k}\r\nX: y", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    write_archives(pages.coalesce(2), f"{tmp_path}/a")
    found = {int(r.record_id[10:-1]): r for r in read_archives(spark, f"{tmp_path}/a").collect()}
    assert sorted(found) == list(range(len(html)))
    for k, h in enumerate(html):
        data = (h or "").encode()
        assert (found[k].payload_bytes, found[k].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert found[k].payload == (None if k == 5 else data)
    assert found[5].record_type == "revisit" and found[5].refers_to == "<urn:page:4>"
    assert sum(r.record_type == "revisit" for r in found.values()) == 1
    write_archives(pages.limit(0), f"{tmp_path}/b")
    assert read_archives(spark, f"{tmp_path}/b").count() == 0


def test_a_file_that_starts_elsewhere_has_no_records():
    assert record_offsets(b"x WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n") == []
