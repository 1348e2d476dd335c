import random
from itertools import combinations

from sheetforge.llm.decontaminate import MASKS, WINDOW, contaminated, without_contaminated


def test_masks_see_past_any_two_substitutions():
    for changed in combinations(range(WINDOW), 2):
        assert any(not {at + o for o in mask} & set(changed) for mask in MASKS for at in range(WINDOW - mask[-1]))


def test_finds_passages_and_leaves_the_rest(spark):
    r = random.Random(4)
    words = lambda n: [f"w{r.randint(0, 400)}" for _ in range(n)]
    items = [words(40) for _ in range(20)] + [words(9), ["too", "short"]]
    docs, want = [(None, None), (500, None), (501, ""), (502, "too short")], set()
    for i, item in enumerate(items[:21]):
        part = item if len(item) < 13 else item[5:18]
        changed = list(part)
        if len(part) == 13:
            for at in r.sample(range(13), 2):
                changed[at] = "other"
        docs.append((i, " ".join(words(30) + [w.upper() + "," for w in changed] + words(30))))
        want.add((i, i))
        broken = list(part)
        for at in (1, 5, 8):
            broken[at] = "other"
        docs.append((100 + i, " ".join(words(30) + broken + words(30))))
    docs += [(0, docs[4][1]), (None, docs[4][1])]
    want.add((502, 21))
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, " ".join(items[0])), (98, None)], "item_id long, text string")
    got = contaminated(table, bench).collect()
    assert {(x.doc_id, x.item_id) for x in got} == want | {(None, 0)} and len(got) == len(want) + 2
    assert {(x.doc_id, x.item_id) for x in contaminated(table, bench, block_chars=500).collect()} == want | {(None, 0)}
    left = without_contaminated(table, bench)
    assert left.columns == table.columns and {x.doc_id for x in left.collect()} == {d[0] for d in docs} - set(range(21)) - {502}


def test_finds_short_items_with_any_one_word_changed(spark):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(7, 13)}
    docs, want = [], set()
    for n, item in items.items():
        for first in range(n):
            for second in (first, (first + 3) % n):
                text = ["other" if at in (first, second) else w for at, w in enumerate(item)]
                # Alone in the document, and between other words.
                for around in ([], ["before", "after"]):
                    if n >= 8 and first == second:
                        want.add((len(docs), n, len(around), n, n - 1))
                    docs.append((len(docs), " ".join(around + text + around)))
    bench = spark.createDataFrame([(n, " ".join(t)) for n, t in items.items()], "item_id long, text string")
    assert {tuple(x) for x in contaminated(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()} == want


def plain_hit(text, item):
    """Whether some window of the item lies in the text with no more words changed than its length allows."""
    size, changed = min(13, len(item)), 2 if len(item) >= 13 else 1 if len(item) >= 8 else 0
    return any(
        sum(a == b for a, b in zip(text[d:d + size], item[i:i + size])) >= size - changed
        for d in range(len(text) - size + 1) for i in range(len(item) - size + 1)
    )


def test_items_of_every_length_equal_a_plain_search(spark):
    r = random.Random(8)
    words = lambda n: [r.choice("abcdef") + r.choice("xy") for _ in range(n)]
    items = [words(n) for n in range(1, 18) for _ in range(3)]
    texts = [words(r.randint(0, 12)) for _ in range(40)]
    for item in items:
        copy = [r.choice([w] * 9 + ["new"]) for w in item]
        texts.append(words(r.randint(0, 4)) + copy + words(r.randint(0, 4)))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    first = {}
    for i, item in enumerate(items):
        first.setdefault(" ".join(item), i)
    bench = spark.createDataFrame([(i, t) for t, i in first.items()], "item_id long, text string")
    want = {(d, i) for d, t in enumerate(texts) for x, i in first.items() if plain_hit(t, x.split())}
    assert {(x.doc_id, x.item_id) for x in contaminated(docs, bench).collect()} == want


def test_rows_without_id_are_judged_by_their_text(spark):
    docs = spark.createDataFrame([(None, "so one two three"), (None, "clean"), (None, None), (4, "clean")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert sorted(map(str, (x.text for x in without_contaminated(docs, bench).collect()))) == ["None", "clean", "clean"]


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert contaminated(docs, bench).collect() == [] and contaminated(docs.limit(0), bench).collect() == []
