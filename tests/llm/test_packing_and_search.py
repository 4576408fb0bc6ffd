"""Packing, collocations and ranked search against plain versions on small invented texts."""

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledger_aging.llm import collocations, ranked_search
from ledger_aging.llm.collocations import find_collocations
from ledger_aging.llm.packing import OpenSequences, encode_documents, pack_sequences
from ledger_aging.llm.ranked_search import search, share_sums
from tests.llm.texts import corpus, documents, words

SMALL = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
# Made up for the test: marks, contractions, accents, control tokens as text, unusual blanks and combining letters.
ODD_TEXT = "It's (very) odd... Don't! <|endoftext|> É́té, «naïve»…*** 3,14 km ́x öl ΟΔΟΣ a||b x<y> 中文 \U0001f600!?"


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_packed_pieces_give_every_document_back(spark):
    with open(TOKENIZER, encoding="utf-8") as file:
        content = file.read()
    coder = Tokenizer.from_str(content)
    rows = [*corpus(), (80, ODD_TEXT), (81, ODD_TEXT.replace(" ", "\n"))]
    pieces = encode_documents(documents(spark, rows), content, end_token=1, piece_tokens=512)
    packed = pack_sequences(pieces, length=512, open_sequences=4, group_tokens=8192).collect()

    expected = Counter((i, np.array([*coder.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for i, t in rows)
    by_document = defaultdict(list)
    for r in packed:
        by_document[r.doc_id, r.doc_tokens].append((r.start, bytes(r.ids)))
    for (doc_id, n), found in by_document.items():
        copies = sum(c for (i, ids), c in expected.items() if i == doc_id and len(ids) == 4 * n)
        if copies == 1:
            assert (doc_id, b"".join(ids for _, ids in sorted(found))) in expected
        assert sum(len(ids) for _, ids in found) == 4 * n * copies
    assert sum(len(r.ids) for r in packed) == sum(len(ids) * c for (_, ids), c in expected.items())

    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for found in sequences.values():
        ends = np.cumsum([n for _, n in sorted(found)])
        assert [o for o, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert sum(len(r.ids) for r in packed) / 4 > 0.9 * 512 * len(sequences)


def test_no_documents_give_no_sequences(spark):
    empty = spark.createDataFrame([], "doc_id long, start long, doc_tokens long, ids binary")
    assert pack_sequences(empty).count() == 0


def test_a_piece_goes_where_it_leaves_the_least_room():
    open_ = OpenSequences(10, 2)
    assert not list(open_.add("a", 6)) and not list(open_.add("b", 7))
    assert list(open_.add("c", 3)) == [(1, ["b", "c"])]
    assert not list(open_.add("d", 5))
    assert list(open_.add("e", 8)) == [(0, ["a"])]  # fits nowhere: the fullest is finished


def plain_collocations(rows, least, top):
    phrases, n, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(SMALL)):
            found = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(found)
            phrases[lang or "und"].update(tuple(found[i : i + k]) for k in range(1, 6) for i in range(len(found) - k + 1))
    for lang, count in phrases.items():
        frequent, longer = {p: a for p, a in count.items() if a >= least}, Counter()
        for p, a in frequent.items():
            for part in {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                longer[part] = max(longer[part], a)
        kept = []
        for p, a in frequent.items():
            if len(p) > 1 and longer[p] < a:
                score, k = min((1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1 << 20, 2_000])
def test_collocations_match_a_plain_count(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block_bytes)
    langs = ["en", None, "Fr"]
    texts = [t for _, t in corpus()] + ["New York, New York! new\tyork;\nnew york city"] * 9 + [" ".join(words(i, 400, 12)) for i in range(6)]
    rows = [(langs[i % 3], t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, word string")
    got = find_collocations(df, min_count=6, top=50)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 6, 50)


def test_rare_groups_are_not_counted_over_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(collocations, "HASHED_ROWS", 1000)
    # Groups 0 to 9 occur 5 times in each of 4 blocks, 5,000 others once.
    rows = spark.range(40).selectExpr("id % 10 as head", "0L as tail", "5L as n").union(spark.range(10, 5010).selectExpr("id", "id", "1L"))
    kept = collocations._maybe_frequent(rows.repartition(3), ["head", "tail"], 20).collect()
    assert sorted(r["head"] for r in kept if r["head"] < 10) == sorted(list(range(10)) * 4)
    assert len(kept) < 60


def test_only_words_of_frequent_phrases_are_counted_over_all_blocks(spark):
    # "often" is frequent, but next to another word each time; "new york" is frequent in one language only.
    rows = [("en", f"often w{i}, new york") for i in range(30)] + [("de", f"new w{i}, york") for i in range(30)]
    found, _ = collocations.frequent_phrases(spark.createDataFrame(rows, "lang string, text string"), min_count=20, longest=3)
    assert sorted((r["lang"], r["phrase"], r["a"]) for r in found[0].collect()) == [("en", "new", 30), ("en", "york", 30)]
    assert [(r["lang"], r["phrase"], r["heads"], r["tails"]) for r in found[1].collect()] == [("en", "new york", [30, 30], [30, 30])]


def test_no_texts_give_no_collocations(spark):
    for rows in ([], [("en", None), (None, "")]):
        assert find_collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0


def plain_search(docs, items, top):
    def terms(text):
        return Counter(re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(SMALL)))

    docs = [(i, terms(t)) for i, t in docs if terms(t)]
    n_docs, n_words = len(docs), sum(c.total() for _, c in docs)
    df, out = Counter(t for _, c in docs for t in c), []
    for item, text in items:
        scored = []
        for i, c in docs:
            m = 75 + 25 * c.total() * n_docs // n_words
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in c}
            scored.append((-sum(r * weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, r in terms(text).items() if t in c), i))
        best = sorted(s for s in scored if s[0] < 0 and s[1] is not None)[:top]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_queries, cells", [(4096, 1 << 22), (5, 64)])
def test_ranked_search_matches_plain_scoring(spark, monkeypatch, block_queries, cells):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    items = [(i, " ".join(words(10 + i, 60)[: 5 + 4 * i])) for i in range(12)] + [(20, None), (21, ""), (22, "unheard of"), (23, "SAME same é"), (24, "one")]
    queries = spark.createDataFrame([(*r, 1, 2) for r in items + items[:1]], "item_id long, text string, item int, score int")
    got = search(documents(spark), queries, top=4, block_queries=block_queries)
    assert sorted(map(tuple, got.collect())) == plain_search(corpus(), items, 4)


def test_search_without_documents_or_queries(spark):
    queries = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search(documents(spark, []), queries).count() == 0
    assert search(documents(spark), queries.limit(0)).count() == 0


def test_shared_sums_add_up_to_every_query():
    queries = [[(t, 1 + t % 2) for t in range(i, 30, 1 + i % 3)] for i in range(12)]
    plan = share_sums(queries)
    value = [10**t * r for t, r in plan.leaves]
    for left, right in plan.steps:
        value += [value[a] + value[b] for a, b in zip(left.tolist(), right.tolist())]
    assert [sum(value[i] for i in q) for q in plan.queries] == [sum(10**t * r for t, r in q) for q in queries]
    assert plan.size - len(plan.leaves) + sum(map(len, plan.queries)) < sum(map(len, queries))
