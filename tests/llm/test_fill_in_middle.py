"""Fill-in-the-middle texts against a plain version, on small made-up rows."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.llm.fill_in_middle import TextIndex, fill_in_middle, restored

UNIT = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")


def made_up_text(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return "".join(chosen.choice(["a", "é", "語", "😀", " ", "\n", "\t", "\x85", "word ", "<", "P>"]) for _ in range(n))


@pytest.mark.parametrize("block", [1, 3, 16, 1024])
def test_cuts_are_those_of_the_pattern(block):
    for seed in range(12):
        text = made_up_text(seed, 40 * seed)
        index = TextIndex(text.encode(), block)
        units = UNIT.findall(text)
        assert index.n_units == len(units)
        for k in range(len(units) + 1):
            head = "".join(units[:k])
            assert index.cut(k) == (len(head.encode()), len(head))


def plain_version(text, doc_id):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    units = UNIT.findall(text)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_documents_are_rearranged_and_restored(spark):
    texts = [None, "", " ", "\n\n", "one", "with <M> inside", "a<" * 9, "語 " * 50_000, " " * 1_000_000]
    texts += [made_up_text(i, 30 * i) for i in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id here", "x"), (4, "one", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, output string")
    made = docs.withColumn("made", fill_in_middle(F.col("text"), F.col("doc_id")))
    found = made.select("doc_id", "text", "made.*", restored(F.col("made.output"), F.col("made.form")).alias("back")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[2:7] == plain_version(r.text, r.doc_id)
        assert r.back == (r.text or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert made.where("false").count() == 0
