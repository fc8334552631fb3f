"""Attack signatures against a plain search of all combinations."""

import random
from collections import Counter
from itertools import combinations

from tessera.operators.features import with_categories
from tessera.operators.signatures import category_signatures
from tessera.plans import connections as C


def _plain(rows, n_fields, min_support, min_confidence):
    """``rows`` are (category, values...); a signature is a set of (field number, value)."""
    sizes, of_category, matching = Counter(r[0] for r in rows), Counter(), Counter()
    for (category, *values), times in Counter(rows).items():
        for k in range(1, n_fields + 1):
            for chosen in combinations(enumerate(values), k):
                of_category[category, frozenset(chosen)] += times
                matching[frozenset(chosen)] += times
    telling = {
        (c, s): (n, matching[s]) for (c, s), n in of_category.items() if n / sizes[c] >= min_support and n / matching[s] >= min_confidence
    }
    return {(c, s): n for (c, s), n in telling.items() if not any(c == d and t < s for d, t in telling)}


def test_signatures_match_a_plain_search(spark):
    chosen = random.Random(4)
    rows = [(chosen.choice("xyz"), chosen.choice("ab"), chosen.choice("abc"), float(chosen.randrange(3)), chosen.choice("pq")) for _ in range(120)]
    fields = ["one", "two", "three", "four"]
    frame = spark.createDataFrame(rows, "category string, one string, two string, three double, four string")
    found = category_signatures(frame, fields, 0.03, 0.6).collect()
    mine = {
        (r.category, frozenset((i, r.signature[f]) for i, f in enumerate(fields) if r.signature[f] is not None)): (r.n, r.n_matching) for r in found
    }
    assert len(mine) == len(found) > 10
    assert mine == _plain(rows, 4, 0.03, 0.6)


def test_attack_signatures_of_the_table(spark, medium_dir):
    train = with_categories(C.read_connections(spark, medium_dir).where("split = 'train'"))
    rows = [tuple(r) for r in train.select("category", *C.SYMBOLIC_FIELDS).collect()]
    found = C.attack_signatures(spark, medium_dir).collect()
    mine = {
        (r.category, frozenset((i, r[f]) for i, f in enumerate(C.SYMBOLIC_FIELDS) if r[f] is not None)): (r.n, r.n_matching) for r in found
    }
    assert len(mine) == len(found) > 0
    assert mine == _plain(rows, 7, 0.05, 0.95)
    sizes = Counter(r[0] for r in rows)
    assert all((r.support, r.confidence) == (r.n / sizes[r.category], r.n / r.n_matching) for r in found)
