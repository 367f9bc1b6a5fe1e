"""Quality, url, licence and line rules on small rows, against plain Python."""

import collections
import random
import re

import pytest

from autoscope.llm import licenses, line_dedup, quality, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The river runs past the old mill and the children watch it from the bridge every warm evening in June."
TEXTS = [
    None, "", " \n\t ", "one", "a b c a b c", "x y\nx y\n\nx y z", "a a a a a", "é ü ñ #tag $5 | & <b>",
    "\n".join(" ".join(f"word{i}{k}" for k in "abcdefghij") + "." for i in range(9)),
    "Home | News | About | Contact | Help | Login\n" * 12, "GREAT!! DEALS!! NOW!! " * 30,
]


def expected(text):
    words = WORD.findall(text or "")
    seen = collections.Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed,
    )


def test_quality_statistics_and_verdicts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, kept string")
    got = {r.doc_id: r for r in quality.clean_documents(docs).collect()}
    for i, t in enumerate(TEXTS):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(t), t
    assert [i for i in got if got[i].kept] == [8]
    assert quality.clean_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("line,fails", [
    ("Home | News | About | Contact", True), ("BUY!! THIS!! NOW!!", True), ("Read more", True),
    ("© 2020 Example. All rights reserved.", True), (PROSE, False), ("He left.", False),
])
def test_line_rules(spark, line, fails):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(quality.line_fails(df.line)).first()[0] is fails


def test_url_rules(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "b.example.com/de/x")]
    urls = [
        None, "", "no scheme", "http://a.net", "http://A.NET/x?y", "https://example.net/en/1", "https://www.example.net/en/1",
        "https://badexample.net/en/1", "http://net/", "http://x.example.com/de/?q=://z", "http://b.example.com/de/xy",
        "http://example.com/fr/#://", "http://example.com", "http://internet/",
    ]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls + urls)], "id long, url string, verdict int")

    def judge(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fit = [(len(r), r, v) for v, r in rules for h, p in [(r.split("/")[0], r[r.index("/") :])]
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fit)[1:] if fit else (None, "allow")))

    got = url_rules.judge_urls(pages, url_rules.rule_table(spark, rules), salts=3).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == judge(r.url), r.url


def test_licences(spark):
    texts = [
        None, "", "nothing here", "Released under the MIT License.", "mit license mit license", "MIT-licenses",
        "Licensed under the Apache License, Version 2.0.", "GNU General Public License, version 3", "CC BY-NC 4.0 or CC-BY!",
        "All rights reserved. " * 40,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        at = [(k, v) for p, v in licenses.BASE_PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        starts = [k for k, _ in at]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == (
            len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({v for _, v in at})),
        )
    assert [got[i].labels for i in (3, 6, 7, 8, 9)] == [
        "mit", "apache,apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc-4.0", "all-rights-reserved",
    ]
    assert len(licenses.signatures()) > 300


def spellings(pattern):
    """All texts that a pattern of plain letters, choices and optional parts matches."""
    def expand(parts):
        texts = [""]
        for kind, value in parts:
            kind = str(kind)
            if kind == "LITERAL":
                own = [chr(value)]
            elif kind == "IN":
                own = [chr(x) for _, x in value]
            elif kind == "SUBPATTERN":
                own = expand(value[-1])
            elif kind == "BRANCH":
                own = [t for branch in value[1] for t in expand(branch)]
            else:
                assert kind == "MAX_REPEAT" and value[:2] == (0, 1)
                own = ["", *expand(value[2])]
            texts = [a + b for a in texts for b in own]
        return texts

    return expand(re._parser.parse(pattern))


def test_every_spelling_of_a_licence_is_searched_for():
    for label, keyword, pattern, priority, _ in licenses.signatures():
        if priority == 1:
            for text in spellings(pattern.removesuffix("(?= )")):
                assert f" {keyword}" in text, (label, text)
                assert set(text.split()) & set(licenses.TELLING_WORDS), (label, text)


def test_licence_versions_within_a_word(spark):
    texts = {"Code is licensed under GPLv3": "gpl-3.0", "LGPLv2.1": "lgpl-2.1", "AGPLv3 or later": "agpl-3.0", "GPLv2": "gpl-2.0", "0BSD": "0bsd"}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.labels for r in licenses.scan_licenses(docs).collect()} == texts


def test_short_licence_names_after_a_statement(spark):
    texts = {
        "SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: ISC\nint x;": "isc", "Licensed under Zlib.": "zlib",
        "SPDX-License-Identifier: MPL-2.0": "mpl-2.0", "SPDX-License-Identifier: MIT-0": "mit-0", "She studied at MIT": "",
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.labels for r in licenses.scan_licenses(docs).collect()} == texts


def test_site_lines(spark):
    rows = [(i, "a", f"Menu\nown {i}\nFooter ") for i in range(20)] + [(100 + i, "b", "Menu\nalone") for i in range(8)]
    rows += [(200, None, None), (201, "a", ""), (202, "c", "Menu")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r for r in line_dedup.drop_site_lines(docs, max_ratio=0.5).collect()}
    assert len(got) == len(rows)
    assert all((got[i].text, got[i].n_dropped_lines) == (f"own {i}", 2) for i in range(20))
    # Copies of one page are one page, and other sites keep the line.
    assert got[103].text == "Menu\nalone" and got[202].text == "Menu" and got[200].text is None and got[201].text == ""
    assert line_dedup.drop_site_lines(docs.limit(0)).count() == 0


def test_site_lines_on_few_pages_go_and_text_of_near_copies_stays(spark):
    rng = random.Random(3)
    say = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    # Made-up pages: a notice on 3 % of them, and 60 near copies of one page with a word changed in each.
    rows = [(i, "a", say(30) + "\n" + say(20) + ("\nShare this page" if i % 33 == 0 else "")) for i in range(540)]
    page = [say(15) for _ in range(6)]
    for i in range(540, 600):
        k = rng.randrange(6)
        rows.append((i, "a", "\n".join(page[:k] + [page[k].replace(" ", f" x{i} ", 1)] + page[k + 1 :])))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_site_lines(docs).collect()}
    assert got == {i: text.removesuffix("\nShare this page") for i, _, text in rows}


def test_a_long_text_of_distinct_words_repeats_none(spark):
    row = spark.range(1).selectExpr("array_join(sequence(1, 1000000), ' ') || ' 5 6 7' AS text")
    found = quality.clean_documents(row).select("n_words", "n_repeat_words").first()
    assert tuple(found) == (1_000_003, 6)
