import random
import re
from collections import Counter

from ledger_aging.llm import quality_classifier
from ledger_aging.llm.personal_data import find_personal_data, mask_personal_data
from ledger_aging.llm.quality_classifier import learn_rules, score_quality
from ledger_aging.llm.quality_rules import judge_quality
from ledger_aging.llm.url_filter import judge_urls
from tests.llm.texts import BLANK_WORD, corpus, documents, words


def _counts(text):
    text = text or ""
    found = re.findall(BLANK_WORD, text)
    triples = list(zip(found, found[1:], found[2:]))
    seen = Counter(triples)
    covered = {j for i, t in enumerate(triples) if seen[t] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(BLANK_WORD, x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_match_a_plain_count(spark):
    rows = [*corpus(), (90, "a b c a b c\na b c\n\na b c"), (91, "# | <x> && 100%\r\n# | <x> && 100%")]
    got = judge_quality(documents(spark, rows)).select("text", "quality.*").collect()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(r.text)
        assert r.base_failed == (r.n_words < 50 or r.n_repeat_words > 0.5 * r.n_words)
    assert len(got) == len(rows)


def test_quality_rules_keep_prose_and_reject_junk(spark):
    prose = "the cat and the dog went to a house in the wood for tea with their friends of old\n"
    fresh = lambda n: " ".join(f"{p} {w}" for p, w in zip(prose.split() * n, words(3, 17 * n, 10**6)))
    rows = [(1, fresh(5)), (2, fresh(5).replace(" ", "### ")), (3, fresh(5).upper().replace(" ", "!! ")), (4, fresh(1)), (5, "again and again " * 40)]
    kept = judge_quality(documents(spark, rows)).where("quality.kept").select("doc_id").collect()
    assert [r.doc_id for r in kept] == [1]


def test_personal_data_spans(spark):
    # Invented addresses and numbers; 4111... is a well-known test card, the IBANs are published examples.
    cases = {
        "write to é a.b@c.de%x@y.z, ok": [("email", "a.b@c.de"), ("email", "%x@y.z")],
        "1.2.3.4.5.6.7.8 001.2.3.255 999.1.1.1": [("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("ip", "001.2.3.255")],
        "4111 1111-1111 1111, 4111111111111112": [("card", "4111 1111-1111 1111")],
        "+1 (599) 555-3756. +1 22": [("phone", "+1 (599) 555-3756")],
        "DE89 3704 0044 0532 0130 00 or DE88 3704 0044 0532 0130 00": [("iban", "DE89 3704 0044 0532 0130 00")],
        f"token = {'ab12' * 10}": [("secret", "ab12" * 10)],
        f"sha {'ab12' * 10}": [],
        "": [],
        "x@y.zz " * 300: [("email", "x@y.zz")] * 300,
    }
    rows = documents(spark, [*enumerate(cases), (99, None)])
    for r in find_personal_data(rows).collect():
        spans = [(kind, r.text[s.start : s.end]) for kind, found in r.personal.asDict().items() for s in found or []]
        assert spans == cases.get(r.text, [])
    masked = {r.doc_id: r.text for r in mask_personal_data(rows).collect()}
    assert masked[0] == "write to é <email><email>, ok" and masked[2] == "<card>, 4111111111111112" and masked[99] is None


def test_ibans_end_where_their_country_says(spark):
    # Published example IBANs.
    german, british, norwegian, maltese = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947", "MT84MALT011000012345MTLCAST001S"
    cases = {
        f"{german} BIC COBADEFFXXX": [german],
        f"{british} 12 May": [british],
        f"{german} {british} {norwegian} 7 {maltese} EUR": [german, british, norwegian, maltese],
        f"REF AB12 {german}": [german],
        f"{british}1 {norwegian}X": [],
    }
    for r in find_personal_data(documents(spark, enumerate(cases))).collect():
        assert [r.text[s.start : s.end] for s in r.personal.iban] == cases[r.text]
    masked = {r.doc_id: r.text for r in mask_personal_data(documents(spark, enumerate(cases))).collect()}
    assert masked[0] == "<iban> BIC COBADEFFXXX" and masked[1] == "<iban> 12 May"


def test_secrets_are_told_from_digests_by_whole_words_nearby(spark):
    # Invented values, not real credentials.
    value = "ab12" * 10
    secret = ["we share this token = ", "thesha is here, token = ", "as of this commit the password is ", "apikey=", "accessToken: ", "DB_PASSWORD="]
    other = ["sha256 = ", "token checksum: ", "the monkey ate ", "gitSha ", "", "turkey" + " x" * 18 + " ", "a key that is much too far away to say anything of "]
    rows = [(i, before + value) for i, before in enumerate(secret + other)] + [(99, "token = " + "ab12" * 50)]
    found = {r.doc_id: [r.text[s.start : s.end] for s in r.personal.secret] for r in find_personal_data(documents(spark, rows)).collect()}
    assert found == {i: [value] if i < len(secret) else [] for i in range(len(rows) - 1)} | {99: ["ab12" * 50]}


def test_url_rules_and_model(spark):
    good, bad = [f"https://site{i}.example.org/en/{i}" for i in range(60)], [f"http://casino-win.example.com/x{i}" for i in range(20)]
    rows = [None, "no scheme", "HTTP://A.Example.NET/en/1?q#f", "x://example.net", "https://badnet/", "https://a.org/fr/é", *good, *bad, bad[0]]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(rows)], "page_id long, url string, host string")
    args = {"allow": ["example.net/en/", "org/fr/"], "block": ["net/", "example.com/de/"], "rejected_terms": ["casino"]}
    got = {r.page_id: r for r in judge_urls(pages, **args).collect()}
    assert len(got) == len(rows)
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(6)] == [
        ("", "", None), ("", "", None), ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "", None), ("badnet", "/", None), ("a.org", "/fr/é", "org/fr/")
    ]
    assert all(got[i].verdict == ("block" if "casino" in u else "allow") for i, u in enumerate(rows) if i > 5)
    assert judge_urls(pages.limit(0), **args).count() == 0


def test_an_unlisted_site_is_judged_by_what_other_sites_teach(spark):
    """Made-up sites: the names of unwanted ones share their parts, and one of them has no listed term."""
    draw = random.Random(4)
    ordinary = ["".join(draw.choice(["mon", "tal", "ver", "sil", "dor", "an", "el"]) for _ in range(4)) for _ in range(200)]
    unwanted = [f"{a}-{b}-casino" for a in ("free", "best", "big") for b in ("bets", "win", "cash")]
    hosts = [*ordinary, *unwanted, "free-cash-bets-win"]
    pages = spark.createDataFrame([(i, f"https://{h}.example.org/{n}") for i, h in enumerate(hosts) for n in range(3)], "page_id long, url string")
    got = {r.host.split(".")[0]: r.verdict for r in judge_urls(pages, allow=[], block=[], rejected_terms=["casino"]).collect()}
    assert {got[h] for h in [*unwanted, "free-cash-bets-win"]} == {"block"}
    assert sum(got[h] == "block" for h in ordinary) <= 4


def test_learnt_rules_on_held_out_texts(spark):
    clean = lambda i: " ".join(words(i, 60))
    rows = [(i, clean(i) if i % 3 else clean(i).replace(" ", "$$ ")) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), None) for i in range(200)] + [(None, 1, None), (5, None, None)], "doc_id long, quality int, text string")
    docs = documents(spark, [*rows, (400, None), (401, "")])
    scored = score_quality(docs, learn_rules(docs, labels)).collect()
    assert len(scored) == 302 and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored if 200 <= r.doc_id < 300)
    assert {round(r.score, 2) for r in score_quality(docs, learn_rules(docs, labels.limit(0))).collect()} == {0.5}


def test_learning_reads_the_documents_in_all_their_partitions(spark, monkeypatch):
    written, stored = [], quality_classifier.stored
    monkeypatch.setattr(quality_classifier, "stored", lambda df, purpose: written.append(df.rdd.getNumPartitions()) or stored(df, purpose))
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    learn_rules(documents(spark).repartition(9), labels)
    assert written == [9]
