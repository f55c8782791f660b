"""Lexical search and phrase mining against their rules in SQL, and the toxicity model on held-out rows; all texts are made up."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from paddock.llm import lexical_search, phrases
from paddock.llm.lexical_search import RANKED_SEARCH_SQL, rank_documents
from paddock.llm.phrases import PHRASES_SQL, mine_phrases
from paddock.llm.toxicity import with_toxicity

DOCS = "doc_id bigint, text string, lang string, score int, rank string, item_id int, run string, n int, held_out int"


def made_up_documents():
    draw = random.Random(11)
    words = "the Of run é1 pit STOP car in fast 中文 x ß".split()
    texts = [" ".join(w + draw.choice(["", "", "", ",", "\t", "\n", "-"]) for w in draw.choices(words, range(12, 0, -1), k=draw.randint(1, 60))) for _ in range(150)]
    texts += [texts[0], texts[0], None, "", " \n.,;", "pit stop " * 3000, "x" * 3000, "İ K ſ run"]
    return [(k, t, [None, "en", "fr", "und"][k % 4], 7, "r", 1, "s", 2, 3) for k, t in enumerate(texts)]


def by_sql(sql, **tables):
    con = duckdb.connect()
    for name, (rows, columns) in tables.items():
        con.register(name, pa.table([pa.array(c, t) for c, t in zip(zip(*rows), columns.values())], list(columns)))
    found = con.execute(sql)
    return [d[0] for d in found.description], sorted(found.fetchall())


@pytest.mark.parametrize("block_terms", [1_000_000, 6])
def test_ranked_search(spark, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    docs = made_up_documents()
    items = [(1, "Pit stop, pit CAR"), (2, "of é1"), (3, None), (4, ""), (5, "nowhere"), (6, "the the the"), (7, "x 中文 fast ß the"), (7, "in"), (8, "İ")]
    columns, expected = by_sql(RANKED_SEARCH_SQL, documents=([d[:2] for d in docs], {"doc_id": pa.int64(), "text": pa.string()}),
                               benchmark=(items, {"item_id": pa.int32(), "text": pa.string()}))
    found = rank_documents(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, "item_id int, text string"))
    assert found.columns == columns
    assert sorted(map(tuple, found.collect())) == expected


def test_search_without_rows(spark):
    docs, items = spark.createDataFrame(made_up_documents(), DOCS), spark.createDataFrame([(1, "pit")], "item_id int, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


def test_runs_are_shuffled_once_and_without_a_hash(spark):
    plan = phrases.run_counts(spark.createDataFrame([("en", b"pit stop now")], "lang string, text binary"), 3, 1)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert len(shuffles) == 2 and not any("hashpartitioning(home" in line for line in shuffles)


def test_runs_are_added_up_once_some_nodes_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(phrases, "ROWS", 5)
    words = [f"w{k * k % 7}" for k in range(300)]
    texts = [" ".join(words[k:k + 20]) for k in range(0, 300, 20)]
    expected = Counter(" ".join(t.split()[i:i + n]) for t in texts for n in (1, 2, 3) for i in range(21 - n))
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        counts = phrases.run_counts(spark.createDataFrame([("en", t.encode()) for t in texts], "lang string, text binary"), 3, 4)
        found = {r["run"]: r["n"] for r in counts.where("size > 0").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert found == {run: n for run, n in expected.items() if n >= 4}
    assert counts._jdf.queryExecution().sparkPlan().toString().count("HashAggregate") == 2


@pytest.mark.parametrize("block", [1 << 23, 300])
def test_phrases(spark, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK", block)
    docs = made_up_documents()
    columns, expected = by_sql(PHRASES_SQL, documents=([d[:3] for d in docs], {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}))
    found = mine_phrases(spark.createDataFrame(docs, DOCS).repartition(5))
    assert expected and sorted(map(tuple, found.select(columns).collect())) == expected
    assert mine_phrases(spark.createDataFrame(docs[:0], DOCS)).count() == 0
    pairs = mine_phrases(spark.createDataFrame(docs, DOCS), longest=2).select("lang", "phrase", "a", "l", "r", "n", "score").collect()
    counts = {(r[0], r[2]): (r[2], *r[3:]) for r in expected if r[2].count(" ") == 1}
    assert all(counts.get((r[0], r[1]), tuple(r[1:])) == tuple(r[1:]) for r in pairs) and len(pairs) > len(counts)


def test_paths_tell_repeated_text_from_phrases(spark):
    notice = "all of these nine words stand here as one"
    rows = [(k, f"{notice}. red car {'abcdefgh'[k % 8]} red car", "en") for k in range(40)]
    found = mine_phrases(spark.createDataFrame(rows, "doc_id int, text string, lang string"), least=10)
    words = {r["phrase"]: r["path_words"] for r in found.collect()}
    assert words["these nine words"] == 9 and words["red car"] == 2


def test_toxicity_of_held_out_texts(spark):
    draw = random.Random(4)
    words = [a + b for a in "bdfgklmn" for b in ("ara", "ono", "isu", "ete")]
    rows = []
    for k in range(900):
        text = draw.choices(words, k=draw.randint(5, 60))
        if k % 6 == 0:  # made-up insults
            text[draw.randrange(len(text))] = draw.choice(["grumblehead", "Snotwit", "snotwits"])
        rows.append((k, " ".join(text), int(k % 6 == 0)))
    rows += [(900, None, 0), (901, "", 0), (902, "ara " * 100_000, None), (None, "ono", 1), (0, rows[0][1], 1)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    docs = table.drop("toxic").selectExpr("*", "1 as toxic", "0 as score")
    found = with_toxicity(docs, table.select("doc_id", "toxic").distinct()).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found)
    unseen = [r for r in found if r["held_out"] and r["doc_id"] is not None]
    assert len(unseen) > 150 and all(r["predicted"] == (r["doc_id"] % 6 == 0 and r["doc_id"] < 900) for r in unseen)
    assert {r["predicted"] for r in with_toxicity(docs, table.select("doc_id", "toxic").limit(0)).collect()} == {0}
    assert with_toxicity(docs.limit(0), table).count() == 0
