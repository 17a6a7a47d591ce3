"""Operators that read each text on its own, against plain Python versions."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from macrospark.llm import licenses, pages, pii, quality, secrets

WORD = r"[^\x20\x09-\x0D]+"


def counted(text):
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered.update(range(i, i + 8))
    full = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(full) - len(set(full)), len(covered))


def test_measures_match_plain_counts(spark, odd, chance):
    rows = [("".join(chance.choice(["a ", "bé ", "c|", "\n", "a b c d e f g h "]) for _ in range(30)),)
            for _ in range(200)]
    docs = spark.createDataFrame(rows, "text string").union(odd.select("text"))
    for row in quality.judge(docs, measures=True).collect():
        assert tuple(row)[2:] == counted(row.text or "")


def test_rules_keep_prose_and_reject_debris(spark, odd):
    prose = " ".join(f"word{i} follows" for i in range(40))
    rows = [(1, prose), (2, "short"), (3, prose.replace(" ", " | ")), (4, "again " * 40), (5, prose.upper()), (6, prose)]
    kept = quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 6]
    assert quality.keep_good(odd).columns == odd.columns and quality.keep_good(odd).count() == 0
    assert quality.keep_good(odd.limit(0)).count() == 0


PERSONAL = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
            ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"))


def personal(text):
    for kind, pattern in PERSONAL:
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and max(map(int, m[0].split("."))) > 255
                    or kind == "card" and not (16 <= len(digits) <= 19 and pii.luhn(digits))
                    or kind == "phone" and not 8 <= len(digits) <= 15):
                continue
            yield kind, *m.span()


def test_personal_data_matches_plain_patterns(chance):
    # 4929348385146306 is made up and passes the checksum of payment cards.
    parts = ["a", "b.", "@", "@x.c", "1", "25", "4929348385146306", ".", "-", " ", "+", "+1 ", "(", "é", ".1.2", ".5.6.7"]
    for _ in range(20_000):
        text = "".join(chance.choice(parts) for _ in range(chance.randint(1, 14)))
        assert [s for s in pii.proposals(text) if s[0] != "iban"] == list(personal(text))


def test_personal_data_context_checksum_and_odd_rows(odd):
    account = "GB82 WEST 1234 5698 7654 32"  # a published example number
    assert list(pii.proposals(f"IBAN {account}.")) == [("iban", 5, 32)]
    assert not list(pii.proposals(account.replace("82", "83", 1)))
    assert pii.score("call +1 555 0100 00", "phone", 5, 19) > pii.score("x +1 555 0100 00", "phone", 2, 16)
    assert len(list(pii.proposals("1" * 200_000 + " a@" + "a" * 200_000))) == 0
    found = pii.find_personal_data(odd)
    assert found.where(F.size("pii") == 0).count() == odd.count()


def test_secrets_match_plain_patterns(spark, chance):
    # Made-up pieces that combine into things looking like credentials.
    parts = ["password", "Secret", "token", "API_KEY", "=", ": ", '"', "'", " ", "é", "𝄞", "0123456789abcdef",
             "AKIA", "ABCDEFGHIJKLMN", "abc", "x-y.z/", "=="]
    rows = [(i, "".join(chance.choice(parts) for _ in range(chance.randint(0, 16)))) for i in range(3000)]
    kinds = (("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
             ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for row in secrets.find_secrets(docs, secrets.KINDS[:3]).collect():
        spans = sorted((m.start(), k, m.end(), name) for k, (name, pattern, group, least) in enumerate(kinds)
                       for m in re.finditer(pattern, row.text) if len(m[group]) >= least)
        assert [(s.start, s.order, s.end, s.kind) for s in row.secrets] == spans


def test_copied_examples_differ_from_live_secrets(spark, odd):
    # Made-up values: one is copied by four owners, one stays with its owner.
    example, own = 'token = "exampleexample1"', 'token = "onlymineonlymine"'
    rows = [(i, example, f"owner{i}") for i in range(4)] + [(9, own, "owner1"), (10, own, "owner1")]
    found = secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                                 "doc_id", "source")
    assert {r.doc_id: (r.n_live, r.n_examples) for r in found.collect()} == {
        **{i: (0, 1) for i in range(4)}, 9: (1, 0), 10: (1, 0)}
    assert secrets.scan_secrets(odd.drop("row"), "doc_id", "source").count() == odd.count()


def test_license_notices_survive_markup_and_edits(spark, odd):
    notice = licenses.NOTICES[1][1]
    changed = notice.replace(" ", "\n * ").replace("modify", "change")
    rows = [(1, "x y z w " * 50 + changed + " q r s t" * 80), (2, "Released under the"), (3, notice[:150]),
            (4, "LICENSED UNDER THE APACHE LICENSE, version 2.0"), (4, "Licensed under CC BY-NC 4.0")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.license, r.first_word) for r in found.collect()) == [
        (1, "MIT", 200), (4, "Apache-2.0", 0), (4, "CC-BY-NC-4.0", 0)]
    assert licenses.find_licenses(odd).count() == 0
    with pytest.raises(ValueError):
        licenses.find_licenses(odd, notices=(("short", "too few words"),))


def page(body):
    return (f'<html><head><title>t</title></head><body><div class="top-nav"><a>Home</a></div><div>Site slogan</div>'
            f'<div>{body}</div><div id=comments><p>nice</p></div><div>All rights reserved</div>')


def test_pages_lose_what_their_neighbours_share(spark):
    rows = [(1, "http://a.b/x/1", page("<p>One &lt;b&gt; text<br>more</p><p>Two")),
            (2, "http://a.b/x/2", page("<p>Three</p>")), (3, None, None), (4, "http://a.b/x/3", ""),
            (5, "http://c/", "<p>a < b <!-- x --> c</p><p class='ad'>Buy<p class=notice>Hey</p><script>x<"),
            (6, "http://d/1", "<nav>m</nav><article><h1>T</h1><p>Same</article>"),
            (7, "http://d/2", "<nav>m</nav><article><h1>T</h1><p>Same</article>")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    assert {r.page_id: r.text for r in pages.extract_main_text(table).collect()} == {
        1: "One <b> text more\n\nTwo", 2: "Three", 3: "", 4: "", 5: "a < b c", 6: "T\n\nSame", 7: "T\n\nSame"}
    assert pages.extract_main_text(table.limit(0)).count() == 0


def test_shared_lines_are_a_longest_common_subsequence(chance):
    for _ in range(300):
        a, b = ([chance.choice("abcd") for _ in range(chance.randint(0, 9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for k, y in enumerate(b):
                best[i + 1][k + 1] = best[i][k] + 1 if x == y else max(best[i][k + 1], best[i + 1][k])
        shared = sorted(pages.shared_lines(a, b))
        rest = iter(b)
        assert len(shared) == best[-1][-1] and all(a[i] in rest for i in shared)
