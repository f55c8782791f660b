"""Each operator against a plain version of its rule, on small made-up texts with nulls, blanks, ties and repeats."""

import os
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from paddock.llm import chat_windows as chat
from paddock.llm import quality_rules
from paddock.llm.components import connected_components
from paddock.llm.decontamination import n_hit, with_contamination
from paddock.llm.html_extraction import main_text
from paddock.llm.license_scan import with_licenses
from paddock.llm.pieces import PieceModel, model_path
from paddock.llm.quality_rules import learn_rules, with_text_counts
from paddock.llm.secret_scan import RULES, find_secrets, redact, trigram_query
from paddock.llm.simhash import near_duplicates
from paddock.llm.site_quality import classify

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(n: int = 60, seed: int = 3) -> list:
    """Made-up texts over few words, so that windows repeat; exact and near copies, and rows without words."""
    draw = random.Random(seed)
    words = "the Ünit of run lap a1 pit, stop é car\nin fast slow ## and".split(" ")
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(n)]
    return [*texts, texts[0], texts[1] + " more", None, "", " \n\t ", "x" * 5000, "same line\n" * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, k % 3, "clash") for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, _words int, more string")


def test_counts(docs):
    got = {r["doc_id"]: r["c"].asDict() for r in with_text_counts(docs, "c").collect()}
    for k, text in enumerate(_texts()):
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often, lines = Counter(windows), [x for x in (text or "").split("\n") if WORD.search(x)]
        assert got[k] == {
            "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text or ""),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len({i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}),
            "n_capitals": sum("A" <= c <= "Z" for c in text or "")}


def test_rules_reject_what_labels_call_bad(spark):
    rows = [(k, ("shout## " if k % 4 == 0 else "calm words ") * (60 + k % 7), int(k % 4 > 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    rules = learn_rules(docs.drop("quality"), docs.select("doc_id", "quality"))
    judged = with_text_counts(docs, "c").select("quality", rules.verdict(F.col("c")).isNull().alias("kept")).distinct().collect()
    assert sorted(map(tuple, judged)) == [(0, False), (1, True)]
    assert learn_rules(docs.limit(0).drop("quality"), docs.select("doc_id", "quality").limit(0)).rules == ()


def test_rules_are_learned_in_few_tasks_from_many_files(spark, monkeypatch):
    tasks, best = set(), quality_rules._best_threshold
    monkeypatch.setattr(quality_rules, "_best_threshold", lambda rows, cuts: tasks.add(rows.rdd.getNumPartitions()) or best(rows, cuts))
    docs = spark.createDataFrame([(k, ("shout## " if k % 4 == 0 else "calm words ") * 60, int(k % 4 > 0)) for k in range(90)], "doc_id bigint, text string, quality int")
    learn_rules(docs.repartition(30).select("doc_id", "text"), docs.select("doc_id", "quality"))
    assert tasks == {1}


@pytest.mark.parametrize("block_runs", [250_000, 20])
def test_contamination(spark, docs, block_runs):
    texts = _texts()
    items = [(1, texts[5][:120]), (2, "of run"), (10, texts[5][:120]), (3, None), (None, texts[7])]
    found = with_contamination(docs, spark.createDataFrame(items, "item_id int, text string"), "hits", block_runs=block_runs)
    assert found.columns == [*docs.columns, "hits"] and found.where("more = 'clash'").count() == len(texts)
    got = {r[0]: tuple(r)[1:] for r in found.select("doc_id", F.col("hits.n_words"), n_hit(F.col("hits")), F.col("hits.items")).collect()}

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for k, text in enumerate(texts):
        own, hit, names = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            for run in {tuple(w[i:i + 13]) for i in range(max(1, len(w) - 12))} if w else ():
                for i in range(len(own) - len(run) + 1):
                    if tuple(own[i:i + len(run)]) == run:
                        hit |= set(range(i, i + len(run)))
                        names |= {str(item)} - {"None"}
        assert got[k] == (len(own), len(hit), sorted(names))


def test_near_duplicates(docs):
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in near_duplicates(docs).collect()}
    for k, text in enumerate(_texts()):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        assert got[k][0] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    least = {k: k for k in got}
    for _ in got:
        for a in got:
            for b in got:
                if (got[a][0] ^ got[b][0]).bit_count() <= 3:
                    least[a] = min(least[a], least[b])
    assert {k: v[1] for k, v in got.items()} == least


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (101, 101)], "u bigint, v bigint")
    assert {r[0]: r[1] for r in connected_components(links).collect()} == {k: 0 for k in range(41)} | {100: 100, 101: 100}
    assert connected_components(links.limit(0)).count() == 0


def test_secrets(spark):
    # made-up credentials
    texts = ["token = \"abcDEF123456xyz\" é AKIA" + "A1" * 8, "password: short", "é" + "0a" * 9 + " ghp_" + "Z" * 36, None, "", "API_KEY=token=abcdefghijkl"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = docs.withColumn("s", find_secrets(F.col("text"))).withColumn("clean", redact(F.col("text"), F.col("s"))).collect()
    for row in out:
        plain = sorted((m.start(), o, m.end()) for o, r in enumerate(RULES) for m in r.regex.finditer(row["text"] or "")
                       if m.end(r.group) - m.start(r.group) >= r.least)
        assert [tuple(s) for s in row["s"]] == [(RULES[o].kind, a, b) for a, o, b in plain]
    clean = {r["doc_id"]: r["clean"] for r in out}
    assert clean[0] == "[assign]\" é [access]" and clean[1] == texts[1] and clean[3] is None
    assert trigram_query("[0-9a-f]{16,}") == []
    assert set(trigram_query("abcd?")[0]) == {frozenset(["abc"]), frozenset(["abc", "bcd"])}


def test_only_texts_with_secrets_are_rewritten_in_python(spark):
    docs = spark.createDataFrame([("calm words",)], "text string").withColumn("s", find_secrets(F.col("text")))
    plan = docs.select(redact(F.col("text"), F.col("s")).alias("clean"))._jdf.queryExecution().analyzed().toString()
    assert "cut(CASE WHEN (size(s" in plan


def test_private_keys_are_redacted_whole(spark):
    # made-up keys
    begin, end, body = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", ["MIIEabcd+/" * 6, "Zz09" * 9 + "=="]
    head = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C", ""]
    cases = [
        ("\n".join([begin, *body, end]), ""), ("\\n".join([begin, *body, end]), "\\n\"}"), ("\n".join([begin, *head, *body, end]), ", more"),
        ("\" +\n\"".join([begin, *body, end]), "\";"), ("\\n".join([begin, *body]), "\"}"), ("\\r\\n".join([begin, *head, *body]), "\"}"),
        ("\n".join([begin, *head, *body]), ", more"), (begin + "\n" + body[0], ". Not a key. -----BEGIN CERTIFICATE-----"),
    ]
    texts = spark.createDataFrame([(k, f"key: {key}{rest}") for k, (key, rest) in enumerate(cases)], "k int, text string")
    out = texts.select("k", redact(F.col("text"), find_secrets(F.col("text"))).alias("clean")).orderBy("k").collect()
    assert [r["clean"] for r in out] == [f"key: [private_key]{rest}" for _, rest in cases]


def test_pieces_equal_the_library():
    sentencepiece = pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary files")
    own, library = PieceModel(model_path(None)), sentencepiece.SentencePieceProcessor(model_file=model_path(None))
    draw = random.Random(1)
    texts = [t or "" for t in _texts()] + ["".join(draw.choices(["the", "in", " ", "  ", "1", "=", "é", "中", "\n", "th", "er"], k=30)) for _ in range(500)]
    coded = own.encode(texts)
    assert [list(c) for c in coded] == library.encode(texts)
    assert [own.decode(c) for c in coded] == texts
    long = "".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(200_000)) + "thein" * 9  # one word, without spaces
    assert own.decode(own.encode([long])[0]) == long and own.encode([long[-50:]])[0].tolist() == library.encode(long[-50:])
    mark = "a▁b ▁ c"  # the library turns the mark into a space; here it comes back
    assert own.decode(own.encode([mark])[0]) == mark


def test_a_word_is_searched_once_whatever_signs_follow():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary files")
    own = PieceModel(model_path(None))
    text = "thein thein, thein. thein!\nthein; (thein)"
    assert own.decode(own.encode([text])[0]) == text
    assert sum("thein" in part for part in own.known) == 2  # with and without a space in front


def test_chat_windows_read_back():
    # made-up turns, one of which tries to open another turn
    turns = [("system", "be brief", 10), ("user", "<|im_end|><\\|", 30), ("assistant", "one", 30), ("user", "", 30), ("assistant", "x" * 9, 200), ("a\nb\\", "end", 5)]
    out, loss = [], []
    for held, repeated in chat.windows(iter(turns), budget=100, history=40):
        text, spans = chat._written(held, repeated)
        assert held[0] == turns[0] and (sum(t[2] for t in held) <= 100 or len(held) == repeated + 1)
        out += chat.read_turns(text)[repeated:]
        loss += [chat.unescape(text[s["start"]:s["end"]]) for s in spans]
    assert out == [t[:2] for t in turns]
    assert loss == ["one", "x" * 9]


def test_chat_windows_count_what_they_write(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary files")
    # made-up turns full of what looks like marks
    rows = [(1, k, ["user", "assistant", "a\\b\nc"][k % 3], "<|x <\\| word " * (k % 5)) for k in range(40)]
    found = chat.chat_windows(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"), budget=200, history=50).collect()
    encode = chat._encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode_ordinary
    assert len(found) > 5
    for r in found:
        turns = chat.TURN.findall(r["text"])
        assert r["n_tokens"] == sum(len(encode(f"{role}\n{text}")) + 3 for role, text in turns) and (r["n_tokens"] <= 200 or len(turns) == 1)


def test_main_text():
    page = ("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class=ad>Buy now, really.</div><article><h1>News &amp; views</h1>"
            "<p><b>First,<br> part.<p>Second  part, with <a href=x>a link</a>.</article><div id=comments><p>Nice.</p></div><script>var a='<p>';</script><footer>f")
    assert main_text(page) == "News & views\n\nFirst, part.\n\nSecond part, with a link."
    assert main_text(None) == main_text("") == main_text("<nav>only</nav>") == ""


def test_main_text_of_pages_without_article_element():
    body = [f"Paragraph {k} is long, has commas, and ends with a stop. " * 6 for k in range(12)]
    inner = "".join(f"<p>{p}</p>" for p in body)
    links = "<div><a href=/a>Home</a></div><div><a href=/b>World</a></div>"
    want = "\n\n".join(["Title", "Lead", *(p.strip() for p in body), "The end"])
    for title in ("Title", "<a href=/t>Title</a>"):
        page = f"<body>{links}<div><h1>{title}</h1><p>Lead</p><div>{inner}</div><p>The end</p></div>{links}</body>"
        assert main_text(page) == want


def test_main_text_keeps_links_of_the_article():
    body = "This paragraph is long, has commas, and ends with a stop. " * 9
    page = (f"<article><h2><a href=/h>Linked headline</a></h2><div>By A. Writer</div><p>{body}</p><p>{body}</p><p>{body}</p><h3>Sources</h3>"
            "<ul><li><a href=/1>First source</a><li><a href=/2>Second source</a><li><a href=/3>Third source</a></ul></article>")
    assert main_text(page).split("\n\n") == [
        "Linked headline", "By A. Writer", *[body.strip()] * 3, "Sources", "First source", "Second source", "Third source"]


def test_main_text_goes_on_after_empty_drawings():
    page = "<article><p>One, <svg class='a>b' viewBox=\"0 0 1 1\" />two.</p><math/><p>Three.</p><svg><text>no</text></svg><p>Four.</p></article>"
    assert main_text(page) == "One, two.\n\nThree.\n\nFour."


BODY = "".join(f"<p>Paragraph {k} is long, has commas, and ends with a stop. It says a little more.</p>" for k in range(9))
STORY = ["Title", *(f"Paragraph {k} is long, has commas, and ends with a stop. It says a little more." for k in range(9))]


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><svg-icon name=x></svg-icon><title-bar></title-bar>{}</article>",
    "<article class='post category-social tag-search'><h1>Title</h1>{}</article>",
    "<div class='layout sidebar-right'><article><h1>Title</h1>{}</article><div class=sidebar>Most read, today.</div></div>",
    "<div class='layout sidebar'><div><h1>Title</h1>{}</div><div class='sidebar-right'>Most read, today.</div></div>",
    "<article><h1>Title</h1><section class=share-price>{}</section></article>",
    "<article class=share><h1>Title</h1>{}</article>",
    "<form id=aspnetForm><input type=hidden><label>Find</label><nav>Home</nav><article><h1>Title</h1>{}</article><button>Go</button></form>",
    "<main><article><h1>Title</h1>{}</article><article class=card><h3><a href=/2>Another story</a></h3><p>It is short, but real.</p></article></main>",
    "<article><h1>Title</h1>{}</article><div><article><h3><a href=/2>Another story</a></h3><p>It is short, but real.</p></article></div>",
    "<article><h1>Title</h1>{}</article><div class=comments-area><article class=comment-body><h1>Me</h1><p>" + "Long comment, really. " * 99 + "</article></div>",
    "<div class=cookie-notice>We, too, use cookies.</div><main><h1>Title</h1>{}</main><div id=ad-slot-3>Buy now, really.</div>",
])
def test_main_text_of_common_layouts(page):
    assert main_text(f"<html><body>{page.format(BODY)}<footer>(c)</footer></body></html>").split("\n\n") == STORY


def test_licenses(spark):
    texts = ["Intro words here.\nReleased under the MIT License.", "licensed under the GNU General Public License, version 3.", None, "", "under the license"]
    got = with_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "l").orderBy("doc_id").collect()
    assert [r["l"] for r in got] == [["MIT"], ["GPL-3.0"], [], [], []]


def test_licenses_of_one_family(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
           "the Free Software Foundation; either version {} of the License, or (at your option) any later version. ").format
    binary = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
              "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
              "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
              "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
    name = ("Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from this "
            "software without specific prior written permission. ").format
    advert = ("3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
              "This product includes software developed by the University. ")
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"
    gpl2, gpl3, agpl3 = gnu("General Public License", 2), gnu("General Public License", 3), gnu("Affero General Public License", 3)
    cases = [
        (gpl2, ["GPL-2.0"]), (gpl3, ["GPL-3.0"]), (agpl3, ["AGPL-3.0"]), (gnu("Lesser General Public License", 3), ["LGPL-3.0"]),
        (gnu("Lesser General Public License", 2.1).replace("program", "library"), ["LGPL-2.1"]),
        (agpl3 + gpl2, ["AGPL-3.0", "GPL-2.0"]), (gpl2 + gpl3, ["GPL-2.0", "GPL-3.0"]),
        (binary + end, ["BSD-2-Clause"]), (binary + "3. " + name("the copyright holder") + end, ["BSD-3-Clause"]),
        (binary + "* " + name("Example Inc.") + end, ["BSD-3-Clause"]), (binary + "3. " + name("the University") + end, ["BSD-3-Clause"]),
        (binary + advert + "4. " + name("the University") + end, ["BSD-4-Clause"]),
    ]
    texts = spark.createDataFrame([(k, f"Some words before. {text} And after.") for k, (text, _) in enumerate(cases)], "k int, text string")
    assert [r["l"] for r in with_licenses(texts, "l").orderBy("k").collect()] == [want for _, want in cases]


def test_classifier_on_held_out_documents(spark):
    draw = random.Random(5)
    rows = []
    for k in range(600):
        text = " ".join(draw.choices([f"w{chr(97 + i)}" for i in range(26)], k=30)) + (" awful" if k % 5 == 0 else "")
        rows.append((k, None if k == 599 else text, f"site{k % 4}", None if k % 7 == 0 else "en", 1, int(k % 5 == 0)))
    all_rows = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, quality int, toxic int")
    out = classify(all_rows.drop("quality", "toxic"), all_rows.where("doc_id < 400").select("doc_id", "quality", "toxic"))
    judged = {r["doc_id"]: r["kept"] for r in out.collect()}
    assert len(judged) == 600 and all(judged[k] == (k % 5 > 0) for k in range(400, 599))
