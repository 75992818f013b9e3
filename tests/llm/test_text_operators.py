"""Quality rules, languages, secrets, pages, lines and tool calls. All secrets and chats are made up."""

from __future__ import annotations

import base64
import bz2
import gzip
import random
import re
import time
import tracemalloc
from collections import Counter
from urllib.parse import quote

import pytest

from ordertide.llm import language_id, line_spread, main_text, quality_rules, secret_scan, tool_calls


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_counts_match_brute_force():
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a\n a\na\n\na", "a b c d e a b c d e", "x " * 40, "é ü\x85b\x1cc", "퟿𝒳 <b>|"]
    texts += ["".join(rng.choice("ab #\n") for _ in range(rng.randrange(300))) for _ in range(60)]
    for text in texts:
        assert quality_rules.text_counts(text)[:5] == plain_counts(text), text


def test_learned_rules_reject_bad_documents(spark, docs):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8)))
    good = [(i, " ".join(word() for _ in range(60)) + ".") for i in range(300)]
    bad = [(i, " ".join(word() + "###" for _ in range(60))) for i in range(300, 400)]
    table = docs([*good, *bad, (900, None), (901, "")])
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 400, 2)] + [(None, 1), (0, None)], "doc_id long, quality int")
    kept = quality_rules.keep_good(table, labels)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == set(range(300))
    assert quality_rules.keep_good(docs([]), labels).count() == 0
    assert quality_rules.keep_good(table, labels.limit(0)).count() == 400  # without labels only the base rules hold


def test_languages_of_held_out_texts(docs):
    rng = random.Random(6)
    words = {"en": "the and that with from this have which".split(), "de": "der und nicht über für eine mit auch".split()}
    rows = [(i, " ".join(rng.choices(words[x], k=12)), x) for i in range(200) for x in [("en", "de")[i % 2]]]
    table = docs(rows + [(500, None, "en"), (501, "12 !", "en"), (502, "DER UND", None)])
    model = language_id.fit_languages(table.where("doc_id < 150 or doc_id >= 500"))
    got = language_id.identify(table, model)
    assert [c for c in got.columns if c != "lang_pred"] == [c for c in table.columns if c != "score"] + ["score"]
    found = {r.doc_id: r for r in got.collect()}
    assert all(found[i].lang_pred == x for i, _, x in rows[150:])
    assert found[500].lang_pred == found[501].lang_pred == "und" and found[502].lang_pred == "de"
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.fit_languages(docs([]))
    assert language_id.identify(table, nothing).where("lang_pred <> 'und'").count() == 0


def test_rare_languages_are_learned(docs):
    rng = random.Random(7)
    words = {"en": "the and that with from this have which".split(), "sv": "och att det som inte med den har".split()}
    rows = [(i, " ".join(rng.choices(words[x], k=12)), x) for i in range(1500) for x in ["sv" if i % 100 == 0 else "en"]]
    model = language_id.fit_languages(docs(rows), training_rows=60)
    got = language_id.identify(docs([(1, "och det som inte den har", None), (2, "this and that", None), (3, "the " * 100_000, None)]), model)
    assert {r.doc_id: r.lang_pred for r in got.collect()} == {1: "sv", 2: "en", 3: "en"}


KEY = "AKIA" + "Z9" * 8  # made up
HIDDEN = f"password = hunter{'2' * 6}"  # made up


@pytest.mark.parametrize(
    "wrap",
    [
        quote,
        lambda s: quote(quote(s, safe=""), safe=""),
        lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
        lambda s: base64.b64encode(s.encode()).decode(),
        lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
        lambda s: quote(base64.b64encode(gzip.compress(base64.b64encode(s.encode()))).decode()),
        lambda s: "https://example.com/d/" + base64.urlsafe_b64encode(s.encode()).decode(),
        lambda s: "x/" + base64.b64encode(gzip.compress(gzip.compress(s.encode()))).decode(),
        lambda s: base64.encodebytes(b"some words before it, " * 9 + s.encode()).decode(),
        lambda s: base64.encodebytes(bz2.compress(random.Random(1).randbytes(200) + s.encode())).decode(),
    ],
)
def test_nested_secrets_map_to_their_place(wrap):
    wrapped = wrap(f"{HIDDEN} {KEY}")
    text = f"é before {wrapped} after"
    _, found = secret_scan.scan(text)
    assert {"assign", "access"} <= {kind for kind, _, _ in found}
    assert all(9 <= start < end <= 9 + len(wrapped) for _, start, end in found)


def test_memory_of_long_and_packed_texts():
    bomb = base64.b64encode(gzip.compress(b"words, " * 3_000_000 + HIDDEN.encode())).decode()
    for text in (f"a%20b {'word ' * 1_000_000} {quote(HIDDEN, safe='')}", f"see {bomb}"):
        tracemalloc.start()
        found = secret_scan.scan(text)[1]
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert any(kind == "assign" for kind, _, _ in found)
        assert peak < 60_000_000


def test_plain_secrets(docs):
    text = f'API_Key: "abc" token:"abcdef" secret: token: abcdefgh {KEY} AKIA12 {"a1" * 12}'
    base, found = secret_scan.scan(text)
    assert base == found
    assert [(k, text[a:b]) for k, a, b in base] == [("assign", 'token:"abcdef'), ("access", KEY), ("hex", "a1" * 12)]
    got = secret_scan.scan_documents(docs([(1, text), (2, None), (3, "")])).collect()
    assert [len(r.secrets) for r in got] == [3, 0, 0]
    assert secret_scan.scan_documents(docs([])).count() == 0


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header><p>Site, name.</p></header>
<nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies, many of them.</div>
<div id=content><h2>Tea &amp; cake</h2><p>First   one,
with <b>bold<br>words</b>. And more text, as it goes.<p>Second &eacute;. <ul><li>item one<li>item two</ul>
<form><p>Your mail:</p></form><div class="ad">Buy this, now.</div></div><script>var x = "</p>";</script>
<div class="comments"><p>Nice article, really. Thanks, all.</p></div><aside>More, more.</aside><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    want = "Tea & cake\n\nFirst one, with bold words. And more text, as it goes.\n\nSecond é.\n\nitem one\n\nitem two"
    rows = [(1, PAGE, "t"), (2, None, "t"), (3, "", "t"), (4, "<p>", "t"), (5, "plain < text", "t"), (5, "plain < text", "t")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, html string, text string")).collect()
    assert [(r.text, r.n_chars) for r in got] == [(t, len(t)) for t in (want, "", "", "", "plain < text", "plain < text")]


ARTICLE = "<p>" + "A long sentence, with some words in it. " * 9 + "</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<body><![foo[ b ]]>{ARTICLE}",
        f"<body><![if IE]>{ARTICLE}<![endif]></body>",
        f'<body><form id="aspnet"><nav>Home page, and more</nav>{ARTICLE}<div class="footer">Us, here.</div></form>',
        f'<body><div class="content no-sidebar">{ARTICLE}<div class="sidebar">More, here.</div></div>',
        f'<body><div class="layout has-comments">{ARTICLE}<div class="comments"><p>Nice, thanks.</p></div></div>',
        f'<body><div class="teasers"><article>Buy it</article></div><div class="body"><div>{ARTICLE}</div></div>',
        f"<body>{'<div>' * 50_000}{ARTICLE}",
    ],
)
def test_articles_of_odd_pages(page):
    started = time.monotonic()
    assert main_text.main_text(page) == ("A long sentence, with some words in it. " * 9).strip()
    assert time.monotonic() - started < 20


def test_a_million_shared_lines(docs):
    long = "\n".join(f"line {i % 50_000}" for i in range(300_000))
    rows = [(i, long, "en", f"s{i}") for i in range(6)]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_spread.drop_shared_lines(docs(rows)).collect()}
    assert got[0][1] == 250_000 and all(got[i][1:] == (300_000, "") for i in range(1, 6))


def test_lines_on_many_sites(docs):
    rows = [(i, f"own line of {i}\nAll rights are reserved.\nok", "en", f"s{i % 7}") for i in range(40)]
    rows += [(50 + i, f"Seen on four sites\nbody text of {i}", "en", f"s{i % 4}") for i in range(20)]
    rows += [(80, None), (81, ""), (None, "All rights are reserved.", "en", None)]
    got = {r.doc_id: r for r in line_spread.drop_shared_lines(docs(rows), min_words=3).collect()}
    assert got[None].text == "All rights are reserved."  # its first place
    assert all(got[i].text == f"own line of {i}\nok" and got[i].n_dropped == 1 for i in range(40))
    assert all(got[50 + i].n_dropped == 0 for i in range(20))
    assert got[80].text is None and got[81].text == "" and len(got) == len(rows)
    assert line_spread.drop_shared_lines(docs([])).count() == 0


def test_short_lines_on_many_sites(spark, docs, tmp_path):
    rows = [(i, f"Read more\n\n \nown {i}\nok", "en", f"s{i % 6}") for i in range(12)] + [(20 + i, "four", "en", f"s{i}") for i in range(4)]
    docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_spread.document_lines(spark, str(tmp_path)).collect()}
    assert got[0] == (rows[0][1], 0)  # their first place
    assert all(got[i] == (f"\n \nown {i}", 2) for i in range(1, 12))
    assert all(got[20 + i] == ("four", 0) for i in range(4))


def test_tool_calls(spark):
    # A made-up conversation.
    call = lambda id, arguments, name="add": (id, name, arguments)
    messages = [
        ("c", 1, None, [call("z", '{"b": "$y", "a": 1}'), call("y", '{"a":"$x"}'), call("x", '{ "b":"q", "a":2.5}')], None),
        ("c", 2, '{"z":1, "a":2}', None, "x"),
        ("c", 2, "plain", None, "y"),
        ("c", 3, None, [call("p", '{"a":1,"b":"$q"}'), call("q", '{"a":1,"b":"$p"}'), call(None, "oops"), call("x", "{}")], None),
        ("c", 4, "who", None, "lost"),
        (None, None, None, None, None),
    ]
    schema = "conv_id string, turn int, text string, tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
    table = spark.createDataFrame(messages, schema)
    got = {r.call_id: r for r in tool_calls.link_tool_calls(table, {"add": {"a": "number", "b": "string?"}}).collect()}
    assert {k: (r.level, r.status) for k, r in got.items()} == {
        "x": (0, "linked"),
        "y": (1, "linked"),
        "z": (2, "no result"),
        "p": (None, "cyclic"),
        "q": (None, "cyclic"),
        "call:3:2": (0, "no result"),
        "lost": (None, "no call"),
    }
    assert got["x"].record == '{"arguments":{"a":2.5,"b":"q"},"id":"x","name":"add","result":{"a":2,"z":1}}'
    assert got["x"].n_calls == 2 and got["x"].errors == [] and got["y"].errors == ["a is no number"]
    assert got["call:3:2"].errors == ["arguments are no object"]
    assert tool_calls.link_tool_calls(table.limit(0), {}).count() == 0
