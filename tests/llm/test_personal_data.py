"""Personal data against the patterns as written, on texts made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from dealflow.llm.personal_data import (KINDS, find_personal_data, find_spans, luhn, mask_personal_data,
                                         personal_data_spans)


def plain_spans(text):
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if max(map(int, m[0].split("."))) <= 255:
            out.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def test_form_alone_matches_patterns():
    rng = random.Random(4)
    pieces = ["a.b@c.de", "@", "x@", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "4111 1111 1111 1111", "4111-1111 11111111",
              "+49 (0)30 123-456", "+1", "é", " ", "  ", "-", ".", "0", "7", "a@b@c.d", "..", "+", "me@x.y.", "٣٣"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        assert [s for s in find_spans(text) if s[1] < 4] == plain_spans(text), text


def test_validators_and_context():
    kinds = lambda text: [KINDS[k] for _, k, _ in find_spans(text)]
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert kinds("IBAN DE89 3704 0044 0532 0130 00.") == ["iban"]
    assert kinds("IBAN DE88 3704 0044 0532 0130 00.") == []
    assert kinds("her SSN is 078-05-1120") == ["national_id"]
    assert kinds("order 078-05-1120 of 3") == []
    assert kinds("call 030 1234 5678 now") == ["local_phone"]
    assert kinds("030 1234 5678 of them") == []


def test_accounts_before_other_capitals_and_digits():
    # Accounts that are printed as examples in many manuals; the texts are made up for the test.
    accounts = lambda text: [text[a:b] for a, k, b in find_spans(text) if KINDS[k] == "iban"]
    spain, austria, belgium = "ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68539007547034"
    assert accounts(f"IBAN {spain} BIC CAIXESBB") == [spain]
    assert accounts(f"{austria} EUR 50") == [austria]
    assert accounts(f"{belgium} BIC") == [belgium]
    assert accounts(f"{austria} {belgium} {spain} PAYMENT") == [austria, belgium, spain]
    assert accounts(f"DE12 3456 7890 {belgium}") == [belgium]
    assert accounts("NO93 8601 1117 947 NOK") == ["NO93 8601 1117 947"]
    assert accounts(f"{austria}0 EUR") == []


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 500_000 + "x", "1." * 500_000, "@" * 1_000_000, "+" * 1_000_000):
        assert [s for s in find_spans(text) if s[1] == 0] == []


def test_long_digit_runs_and_many_spans():
    zeros = "0" * 5000
    assert find_spans(f"{zeros}.1.1.1")[0] == (0, 1, 5006) and find_spans(f"1.{zeros}.{zeros}9.2")[0][:2] == (0, 1)
    assert [s for s in find_spans(f"{zeros}1000.1.1.1") if s[1] == 1] == []
    text = "SSN 078-05-1120 of a@b.co, " * 50_000
    spans = find_spans(text)
    assert len(spans) == 100_000 and spans[-2:] == [(len(text) - 23, 5, len(text) - 12), (len(text) - 8, 0, len(text) - 2)]


def test_odd_rows_and_masking(spark):
    rows = [(1, "mail é a@b.cd or 1.2.3.4"), (1, None), (None, ""), (2, "clean text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(3))
    found = {r.doc_id: r for r in find_personal_data(docs.where("text <> ''")).collect()}
    assert [tuple(s) for s in found[1].spans] == [("email", 7, 13), ("ip", 17, 24)]
    assert sorted((r.doc_id or 0, r.text, r.spans) for r in mask_personal_data(docs).fillna("-").collect()) == [
        (0, "", 3), (1, "-", 3), (1, "mail é [email] or [ip]", 3), (2, "clean text", 3)]
    assert find_personal_data(docs.where("false")).count() == 0


def test_counts_and_positions_of_stored_documents(spark, tmp_out):
    # Made-up contact data and a card number known from payment tests.
    text = "é mail a@b.co or +1 555 123 4567, card 4111 1111 1111 1111 from 10.0.0.1"
    spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id bigint, text string").write.parquet(f"{tmp_out}/documents.parquet")
    rows = {r.doc_id: r for r in personal_data_spans(spark, tmp_out).collect()}
    spans = "email:7:13,phone:17:32,card:39:58,ip:64:72"
    assert rows[1].spans == spans and rows[1].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert [rows[1][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [1, 1, 1, 1]
    for empty in (rows[2], rows[3]):
        assert empty.spans == "" and empty.base_sha256 == hashlib.sha256(b"").hexdigest() and empty.n_email == 0
