"""Removal of repeated passages against a plain version, on small made-up rows."""

import random
import re

import numpy as np
import pytest

from tessera.llm import passages

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_version(rows, window):
    owner = {}
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - window + 1) if doc_id is not None else ():
            run = tuple(words[i : i + window])
            owner[run] = min(owner.get(run, doc_id), doc_id)
    found = []
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1) if doc_id is not None else ():
            if owner[tuple(words[i : i + window])] < doc_id:
                gone.update(range(i, i + window))
        found.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(found, key=str)


def made_up_rows(window):
    chosen = random.Random(window)
    parts = [[chosen.choice("aA bé 語 x1 y, z".split(" ")) + str(chosen.randrange(9)) for _ in range(chosen.randrange(1, 3 * window))] for _ in range(12)]
    texts = [chosen.choice([" ", "\n", "  "]).join(w for p in chosen.choices(parts, k=chosen.randrange(1, 6)) for w in p) for _ in range(50)]
    rows = list(enumerate(texts, 3))
    rows += [(60, texts[0]), (61, texts[0]), (61, texts[0]), (61, texts[1]), (1, texts[2] + "\x85"), (62, texts[3].upper())]
    return rows + [(70, None), (71, ""), (72, " \n "), (None, texts[0]), (None, None), (73, "w" * 3_000_000), (-5, "same " * 200), (74, "same " * 300)]


@pytest.mark.parametrize("window, sketch_bits", [(50, 20), (7, 15), (3, 3), (1, 15)])
def test_removed_words_match_the_plain_version(spark, window, sketch_bits):
    rows = made_up_rows(window)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, starts int").repartition(3)
    found = passages.without_repeated_passages(docs, window, sketch_bits)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_version(rows, window)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert passages.without_repeated_passages(docs, sketch_bits=15).count() == 0


def test_word_hashes_do_not_depend_on_pieces(monkeypatch):
    data = np.frombuffer(("one two\n three" + " four" * 50 + "  one").encode(), np.uint8)
    whole = passages.word_hashes(data, *passages.word_bounds(data))
    monkeypatch.setattr(passages, "PIECE_BYTES", 4)
    assert (passages.word_hashes(data, *passages.word_bounds(data)) == whole).all()
    assert whole[0] == whole[-1] and len(set(whole.tolist())) == 4
