"""Personal data spans against the same patterns in plain Python, on random invented texts."""

import hashlib
import random
import re
import time

from ledger_aging.llm.jobs import document_personal_data
from ledger_aging.llm.personal_data import find_personal_data, mask_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _confirmed(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def test_spans_are_those_of_the_plain_patterns(spark):
    draw = random.Random(4)
    parts = ["4111 1111 1111 1111", "4111111111111111", "12", "3.4.5.6", "300.1.1.1", "+49 30 1234567", "+1", "a.b@c.de", "@", "é", " ", "-", ".", ",", "7" * 13, "0" * 15, "x"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(1, 60))) for _ in range(300)] + [None, "", "12,4111-1111-1111-1111;" * 150]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_personal_data(df).collect():
        for kind, pattern in PLAIN.items():
            expected = [m.span() for m in re.finditer(pattern, texts[r.doc_id] or "", re.ASCII) if _confirmed(kind, m[0])]
            assert [(s.start, s.end) for s in r.personal[kind]] == expected, (texts[r.doc_id], kind)


def test_listed_spans_name_their_kind(spark, tmp_path):
    # Made up for this test.
    text = "é a.b@c.de, 10.0.0.1 and 10.0.0.2, +49 30 1234567, 4111 1111 1111 1111"
    basic = ["email:2:10", "ip:12:20", "ip:25:33", "card:51:70", "phone:35:49"]
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    full, empty = document_personal_data(spark, str(tmp_path)).sort("doc_id").collect()
    for row, spans in ((full, basic), (empty, [])):
        assert row.spans == ",".join(spans)
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in spans) for k in ("email:", "ip:", "card:", "phone:")]


def test_a_text_full_of_numbers_takes_time_in_proportion(spark):
    def seconds(text, n):
        df = spark.createDataFrame([(text * n,)], "text string")
        begin = time.perf_counter()
        found = find_personal_data(df).select("personal.card").first()[0]
        mask_personal_data(df).collect()
        return time.perf_counter() - begin, len(found)

    for text, cards in (("12,", 0), ("4111111111111111,", 1)):
        seconds(text, 100)
        (short, _), (long, n) = seconds(text, 10_000), seconds(text, 40_000)
        assert n == 40_000 * cards and long < 10 * short + 2
