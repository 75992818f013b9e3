"""Line removal, secrets and call order against plain versions on random rows. All of them are made up."""

from __future__ import annotations

import json
import random
import re

from ordertide.llm import line_spread, secret_scan, tool_calls


def test_shared_lines(docs):
    rng = random.Random(3)
    lines = ["", " ", "ok", "Read more", "é line", "é  line", "tail\r", "x" * 50_000] + [f"line {i}" for i in range(30)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(12))), "en", rng.choice([None, *"abcdefgh"])) for i in range(60)]
    rows += [(100, None, "en", "a"), (101, "", "en", "b"), (102, "\n\n", "en", "c")]
    sites, first = {}, {}
    for doc_id, text, _, site in rows:
        for at, line in enumerate((text or "").split("\n")):
            sites.setdefault(line, set()).add(site)
            first[line] = min(first.get(line, (doc_id, at)), (doc_id, at))

    def stays(doc_id, at, line):
        return not line.strip(" \t\n\r\v\f") or len(sites[line]) < 5 or first[line] == (doc_id, at)

    want = {
        i: None if text is None else "\n".join(x for at, x in enumerate(text.split("\n")) if stays(i, at, x)) for i, text, _, _ in rows
    }
    assert {r.doc_id: r.text for r in line_spread.drop_shared_lines(docs(rows).repartition(4)).collect()} == want


def test_secrets_in_plain_text():
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    rng = random.Random(5)
    parts = ["password", "SECRET", "token", "apikey", "API_KEY", "ſecret", "toKen", ":", "=", " ", '"', "'", "\n", "\t", "é", "𝒳", "AKIA", "AKIAABCD", "A1B2C3D4", "a1b2c3d4", "0123456789abcdef", "x.y-z", "+/="]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(30)))
        want = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        base, found = secret_scan.scan(text)
        assert base == [(kind, start, end) for start, _, kind, end in sorted(want)], text
        assert set(base) <= set(found)


def test_levels_of_random_calls(spark):
    rng = random.Random(8)
    sources = {(c, i): {rng.randrange(14) for _ in range(rng.choice([0, 0, 1, 2]))} for c in "abc" for i in range(12)}
    rows = [(c, f"k{i}", json.dumps([f"$k{s}" for s in known])) for (c, i), known in sources.items()]
    levels, before = {}, -1
    while len(levels) > before:
        before = len(levels)
        for (c, i), known in sources.items():
            there = [(c, s) for s in known if (c, s) in sources]
            if (c, i) not in levels and all(s in levels for s in there):
                levels[c, i] = 1 + max((levels[s] for s in there), default=-1)
    got = tool_calls.call_levels(spark.createDataFrame(rows, "conv_id string, call_id string, arguments string")).collect()
    assert {(r.conv_id, int(r.call_id[1:])): r.level for r in got} == levels and len(got) == len(levels)
