"""Operators on documents against plain versions, on small made-up rows."""

import os
import random
import re
from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

from tessera.llm import language, lines, mixing, packing, quality, secrets, simhash

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = "the of and river stone light under window green letter seven walk paper north cloud".split()


def prose(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 3000)
    texts = [None, "", " \t\n", "one", "Two words", long, long, long.upper(), long + " end", prose(2, 200), "é ü ß\x85x<|endoftext|> <|endoftext|>", "a\na\n\nb\na"]
    rows = [(i, t, "en", f"s{i % 3}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def _plain_fingerprint(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in _words(text)]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, empty):
    found = simhash.simhash_groups(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(found) == docs.count()
    assert all(r.fingerprint == f"{_plain_fingerprint(texts[r.doc_id]):016x}" for r in found)
    group = {r.doc_id: r.component_id for r in found}
    assert group[1] == group[2] == 0 and group[6] == group[7] == 5
    assert simhash.simhash_groups(empty).count() == 0
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(5) == 1 and None in ids and not {1, 2, 6, 7} & set(ids)


@pytest.mark.parametrize("long_list", [0, 200])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, long_list):
    monkeypatch.setattr(simhash, "LONG_LIST", long_list)
    chosen = random.Random(4)
    marks = {chosen.getrandbits(64) for _ in range(60)}
    for mark in list(marks):
        for _ in range(6):
            mark ^= sum(1 << b for b in chosen.sample(range(64), chosen.randrange(1, 4)))
            marks.add(mark)
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    from tessera.llm.components import connected_components
    from tessera.llm.scratch import Scratch

    frame = spark.createDataFrame([(m,) for m in signed], "fingerprint bigint")
    groups = connected_components(simhash.linked_fingerprints(frame, Scratch(spark, "t")), Scratch(spark, "t"))
    found = {r.node: r.component for r in groups.collect()}
    label = {m: m for m in signed}
    changed = True
    while changed:
        changed = False
        for a in signed:
            least = min(label[b] for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
            changed |= least != label[a]
            label[a] = least
    assert {m: found.get(m, m) for m in signed} == label


def test_packing_is_a_round_trip(docs, empty):
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs.coalesce(1), folder, 256).collect()
    tokens = Counter()
    for r in rows:
        tokens[r.doc_id] += r.length
    for r in docs.collect():
        ids = reference.encode(r.text or "", add_special_tokens=False).ids
        assert tokens[r.doc_id] == (len(ids) + 1) * (2 if r.doc_id == 5 else 1)
        assert packing.byte_bpe(folder).encode(r.text or "", allowed_special="all") == ids
    windows = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == windows.get(r.sequence_id, 0)
        windows[r.sequence_id] = r.offset + r.length
    assert sum(n < 256 for n in windows.values()) <= 1 and max(windows.values()) == 256
    assert packing.pack_documents(empty, folder).count() == 0


def test_quality_measures_and_policies(docs, empty):
    for r in quality.quality_ledger(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words = _words(r.text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        full = [line for line in (r.text or "").split("\n") if _words(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_dup_lines == len(full) - len(set(full))
    kept = quality.keep_quality(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {5, 6, 8, 9}
    table = {r.rule: r for r in quality.ablations(quality.quality_ledger(docs), "prose-1").collect()}
    assert table["few_words"].n_failed >= table["few_words"].n_removed_alone > 0
    assert quality.quality_ledger(empty).count() == 0


@pytest.mark.parametrize("few", [0, 64])
def test_repeated_windows_by_either_way(spark, monkeypatch, few):
    monkeypatch.setattr(quality, "FEW_REPEATS", few)
    df = spark.createDataFrame([(1, "a b c x a b c y a b c a b c"), (2, "z z z z z"), (3, "p q r s")], "doc_id int, text string")
    assert {r.doc_id: r.n_repeat_words for r in quality.measure(df).collect()} == {1: 12, 2: 5, 3: 0}


def test_lines_of_many_sites_stay_once(spark, empty):
    rows = [(i, f"own line {i}\n  Shared by all \nfew {i // 2}", "en", f"s{i}", 1) for i in range(8)]
    docs = spark.createDataFrame([*rows, (99, None, None, None, None)], SCHEMA)
    found = {r.doc_id: r for r in lines.drop_boilerplate(docs).collect()}
    assert found[0].text == rows[0][1] and found[3].text == "own line 3\nfew 1" and found[3].n_chars == 16
    assert found[99].text is None and len(found) == 9
    assert lines.drop_boilerplate(empty).count() == 0


def test_secrets_of_known_and_unknown_formats(spark, empty):
    # Made-up credentials.
    hexed, token = "0123456789abcdef0123", "gT7xQ2mZ9kLw4RbV8nYc1PdJ5s"
    texts = [f"ü password = '{hexed}' AKIA{'Q7' * 8}", f"see {token} now", "secret: short", None, "anothervery_longidentifier2_of_words", f"a:token: {hexed}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    chosen = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    samples = [("".join(chosen.choices(letters, k=40)), True) for _ in range(500)]
    samples += [(w, False) for w in "another very long identifier of words window letter paper under number value".split()] * 40
    found = secrets.find_secrets(docs, spark.createDataFrame(samples, "value string, is_random boolean")).collect()
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in found}
    assert spans[0] == [("assign", f"password = '{hexed}"), ("hex", hexed), ("access", "AKIA" + "Q7" * 8)]
    assert spans[1] == [("random", token)] and spans[2] == spans[3] == spans[4] == []
    assert secrets.find_secrets(empty).count() == 0


def test_short_and_letter_only_secrets(spark):
    # Made-up keys, and card numbers that card networks publish for tests.
    secret = ["q7Gx2ZkV9bTm", "Wq8ZtB3xKf7LmR2p", "xKqZvWbTgJpRfYhNcXdM", "378282246310005", "4111-1111-1111-1111"]
    plain = ["1718000000123", "378282246310006", "-" * 30, "letter/paper15756", "2024-01-15T12", "windowletterpaperunder", "anothernumber"]
    docs = spark.createDataFrame([(i, f"see {v} now") for i, v in enumerate(secret + plain)], "doc_id int, text string")
    chosen = random.Random(3)
    samples = [("".join(chosen.choices("0123456789abcdef", k=40)), True) for _ in range(200)]
    samples += [(w, False) for w in "another very long identifier of words window letter paper under number value".split()] * 40
    found = secrets.find_secrets(docs, spark.createDataFrame(samples, "value string, is_random boolean")).collect()
    assert {r.doc_id: [s.value for s in r.spans] for r in found} == {i: [v] if v in secret else [] for i, v in enumerate(secret + plain)}


def test_mix_meets_its_targets(spark, empty):
    vocabulary = {"a": "red blue green", "b": "un deux trois", "c": "eins zwei drei"}
    chosen = random.Random(5)
    rows = [(i, " ".join(chosen.choices(vocabulary[d].split(), k=30)), d) for i, d in enumerate("aaaaaabbbc" * 40)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, domain string")
    targets = {"a": 0.5, "b": 0.25, "c": 0.25}
    mixed = mixing.mix_to_targets(docs.drop("domain"), docs.select("text", "domain"), targets).collect()
    totals = [sum(r.rate * r.n_tokens * r.posteriors[k] for r in mixed) for k in range(3)]
    assert [t / sum(totals) for t in totals] == pytest.approx(list(targets.values()), abs=0.01)
    assert min(r.rate for r in mixed) >= 0.99
    assert mixing.mix_to_targets(empty, docs.select("text", "domain"), targets).count() == 0


def test_language_of_held_out_documents(spark, medium_dir):
    found = language.document_languages(spark, medium_dir)
    truth = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.95 and all(0 <= r.score <= 1 for r in rows)


def test_training_has_every_language_and_copies_once(spark):
    rows = [(f"common text {i}", "en") for i in range(3000)] + [("copied text", "en")] * 1500 + [("rare words", "xx"), ("seldom seen", "xx")]
    found = language.training_examples(spark.createDataFrame(rows, "text string, lang string"), 40)
    assert [words for words, name in found if name == "xx"] == [["rare", "words"], ["seldom", "seen"]]
    assert len(found) == 22 and sum(words == ["copied", "text"] for words, _ in found) <= 1


def test_texts_without_letters_have_no_language(docs):
    labelled = docs.selectExpr("text", "lang")
    found = {r.doc_id: r for r in language.identify_languages(docs, labelled).collect()}
    assert found[0].lang_pred == found[2].lang_pred == "und" and found[5].lang_pred == "en"
