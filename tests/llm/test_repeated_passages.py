import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from paddock.llm import repeated_passages
from paddock.llm.repeated_passages import suffix_order, without_repeats


@given(st.lists(st.sampled_from(b"ab\x00\xff"), max_size=60).map(bytes))
def test_suffix_order_sorts_suffixes(data):
    assert suffix_order(data) == sorted(range(len(data)), key=lambda i: data[i:])


def plain_rule(texts, length):
    """Kept bytes of each text and its number of removed runs, by counting every string of ``length`` bytes."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((bytes(b for b, g in zip(t, gone) if not g), runs))
    return out


def made_up_texts():
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefgé", k=pick.randint(2, 8))) for _ in range(300)]

    def prose(n):
        return " ".join(pick.choices(words, k=n))

    shared = [prose(n) for n in (12, 40, 60, 200)]
    texts = [prose(pick.randint(1, 30)) + pick.choice(shared) + prose(pick.randint(0, 60)) for _ in range(60)]
    copy = texts[3]
    texts += [copy, copy[:150] + "X" + copy[151:], None, "", " ", "a" * 900, "a" * 199, "ab" * 300, "b" * 200, shared[3], shared[3]]
    return texts + [prose(400) + shared[2] + prose(3) + shared[2]]


def check(spark, texts):
    rows = [(None if i % 9 == 4 else i // 2, t, "x") for i, t in enumerate(texts)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id int, text string, kept string").repartition(3)).collect()
    expected = [(r[0], (r[1] or "").encode(), *e) for r, e in zip(rows, plain_rule(texts, 200))]
    assert Counter((r.doc_id, bytes(r.text), bytes(r.kept), len(r.removed)) for r in found) == Counter(expected)


def test_removes_what_the_plain_rule_removes(spark):
    check(spark, made_up_texts())


def test_anchors_with_many_units_and_cut_texts(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MANY_UNITS", 3)
    monkeypatch.setattr(repeated_passages, "BLOCK", 500)
    check(spark, made_up_texts())


def test_one_passage_among_thousands_of_texts(spark):
    """A made-up notice with something else around and inside it in each text."""
    pick = random.Random(8)
    passage = "".join(pick.choices("abcdefgh ", k=330))
    texts = [f"{k * 7919 % 3001:04}" * pick.randint(0, 9) + passage[:300 - k % 3 * 40] + f"<{k % 1500}>" + passage[300 - k % 5:] for k in range(3000)]
    check(spark, texts)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id int, text string")).count() == 0
