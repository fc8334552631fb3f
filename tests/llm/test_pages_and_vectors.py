"""Pages, archives and vectors against plain versions, on small made-up rows."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from tessera.llm import embeddings, html_text, warc


def test_page_layout():
    page = """<title>no</title><p>one <b>two</p><ul><li>x<li>y<ol start=3><li>k</ol></ul>
        <table><tr><td>a<td>long<tr><th>ccc<td>d</table><div hidden>no</div><p style="display:none">no<p>a&amp;b<br>c
        <script>if (a</b) "</p>"</script><!-- no --><pre>  kept
    so</pre>"""
    assert html_text.page_text(page).split("\n") == [
        "one two", "", "- x", "- y", "  3. k", "", "a    long", "ccc  d", "", "a&b", "c", "", "  kept", "    so",
    ]
    assert html_text.page_text(None) == html_text.page_text("") == ""
    assert html_text.page_text("<div>" * 5000 + "deep<td>") == "deep"


def test_drawings_and_form_fields_show_their_text():
    page = """a <svg width="1"/> b<svg viewBox="0 0 9 9"><title>no</title>no<path d="M0"/><g><text x=1>Jan</text><text>F<tspan>eb</tspan></text></g>
        <defs><text>no</text></defs><foreignObject><p>in</p></foreignObject></svg>
        <p>c <select><option>one<option hidden>no<optgroup label="more"><option label="two">no</select> d
        <textarea>x &lt;b>
  y</textarea><textarea hidden>no</textarea><textarea></textarea> e<svg><path><p>f"""
    assert [line for line in html_text.page_text(page).split("\n") if line] == [
        "a b", "Jan", "Feb", "in", "c", "one", "more", "two", "d", "x <b>", "  y", "e", "f",
    ]


def test_archives_are_a_round_trip(spark):
    long = "<p>ü" + "x" * 200
    rows = [(3, "u", long), (1, None, long), (2, "u", "short"), (4, "u", "short"), (5, "u\r\nX: y", None), (6, "u", "\r\n\r\n" * 60)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {int(r.record_id): r for r in warc.archive_pages(pages).collect()}
    assert len(found) == 6 and found[3].record_type == "revisit" and found[3].refers_to == "1"
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r.payload is None if page_id == 3 else r.payload == payload
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_truncated_archive_is_refused():
    import gzip
    import io

    data = gzip.compress(warc.warc_record("1", "u", "response", None, "d", b"abc", 3))
    assert len(list(warc.split_records(warc.inflate(io.BytesIO(data))))) == 1
    with pytest.raises(ValueError):
        list(warc.split_records(warc.inflate(io.BytesIO(data[:-12]))))


@pytest.mark.parametrize("shard", [8192, 150])
def test_vector_links_match_a_full_scan(spark, monkeypatch, shard):
    monkeypatch.setattr(embeddings, "SHARD_VECTORS", shard)
    chosen = np.random.default_rng(1)
    centres = chosen.standard_normal((60, 16))
    vectors = np.repeat(centres, 8, 0) + chosen.standard_normal((480, 16)) * 0.25
    labels = np.arange(480) % 2
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[1][1], None), (904, [None] * 16, 0)]
    frame = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    root = np.arange(480)
    for _ in range(480):
        root = np.minimum(root, np.where(links, root, 999).min(1))
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(frame).collect()}
    assert len(found) == 485 and all(found[i].n_links == 0 and found[i].kept for i in range(900, 905))
    wrong = sum(found[i].n_links != links[i].sum() for i in range(480))
    assert wrong <= 5 and sum(found[i].component_id != root[i] for i in range(480)) <= 5


def test_equal_vectors_are_all_linked():
    chosen = np.random.default_rng(2)
    vectors = chosen.standard_normal((8192, 32))
    copies = chosen.permutation(np.setdiff1d(np.arange(8192), np.arange(0, 8192, 64)))[:60]  # none that the audit samples
    vectors[copies] = vectors[copies[0]]
    rows = pd.DataFrame({"row_id": range(8192), "vec_id": range(8192), "vector": list(vectors), "label": "x", "width": 32, "shard": 0, "shards": 1})
    found = embeddings.link_shards(embeddings.build_shard(rows)).set_index("row_id")
    assert (found.loc[copies, "n_links"] == 59).all() and (found.loc[copies, "root"] == copies.min()).all()
