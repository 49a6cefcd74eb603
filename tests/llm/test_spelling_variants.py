"""Near words, forms and roots against a comparison of all pairs of made-up words."""

import random
from collections import Counter

from pyspark.sql import functions as F

from starforge.llm.spelling_variants import document_words, near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and (a[same + 1 :] if len(a) == len(b) else a[same:]) == b[same + 1 :]


def expected(counts):
    kept = {w: n for w, n in counts.items() if w and len(w) >= 7 and n >= 2}
    near = {w: [x for x in kept if one_edit(w, x)] for w in kept}
    forms = {}
    for word, others in near.items():
        if others:
            best = min(others, key=lambda x: (-kept[x], x))
            if kept[best] >= 10 * kept[word]:
                forms[word] = best
    rows = []
    for word, n in kept.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.append((word, n, len(near[word]), form, kept.get(form), root))
    return sorted(rows)


def made_up_words():
    """Few letters and many edits, so that words have near ones at every place and length."""
    rng = random.Random(8)
    words = set()
    for _ in range(60):
        word = "".join(rng.choices("abü", k=rng.randrange(6, 14)))
        for _ in range(6):
            words.add(word)
            at, kind = rng.randrange(len(word) + 1), rng.randrange(3)
            word = word[:at] + rng.choice(["", "b", "é"]) + word[at + (kind > 0) :]
    counts = Counter({w: rng.choice((1, 2, 3, 20, 30, 250)) for w in sorted(words)})
    return counts + Counter({"straight": 400, "straigth": 3, "straighd": 40, "straihd": 4, "traihd": 2, None: 5, "": 4, "aaaaaaa": 3, "aaaaaaaa": 3})


def test_variants_equal_a_comparison_of_all_pairs(spark):
    counts = made_up_words()
    rows = [(w, i) for w, n in counts.items() for i in range(n)]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n int").repartition(5)).select("word", "n", "n_near", "form", "form_n", "root")
    wanted = expected(counts)
    assert sum(r[3] is not None for r in wanted) > 20 and any(r[5] != r[3] for r in wanted if r[3])
    assert sorted(map(tuple, found.collect())) == wanted


def test_common_beginnings_do_not_meet(spark):
    """2,000 words with the same first half: only those that share more of the rest are compared."""
    words = spark.range(2000).select(F.concat(F.lit("beginning"), F.substring(F.translate(F.sha2(F.col("id").cast("string"), 256), "0123456789", "ghijklmnop"), 1, 9)).alias("word"), F.lit(1).alias("n"))
    assert near_words(words).count() == 0


def test_words_of_texts(spark):
    rows = [(1, "Don't stop, ÉCOLE école!\n7up×"), (2, None), (3, "")]
    found = document_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.word for r in found] == ["don", "t", "stop", "École", "école", "up×"]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
