"""Pseudonyms keep their format and stay linked; all personal data here is made up for the test."""

import datetime
import re

from pyspark.sql import functions as F

from salesmart.llm import pseudonyms

DOCS = "doc_id long, text string, n_chars long, key string"


def run(spark, texts, key="k"):
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], DOCS)
    out = pseudonyms.pseudonymise(frame, key)
    assert out.columns == frame.columns
    return [r.text for r in out.orderBy("doc_id").collect()]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def luhn(number):
    digits = [int(d) for d in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10


def test_formats_survive(spark):
    values = ["4111 1111 1111 1111", "4012888888881881", "378282246310005", "+1 (017) 555-7713", "+4915112345678",
              "123-45-6789", "anna.smith77@mail7.example.com", "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"]
    for before, after in zip(values, run(spark, values)):
        assert after != before and shape(after) == shape(before)
    cards = run(spark, values[:3])
    assert [luhn(c) for c in cards] == [luhn(v) for v in values[:3]]


def test_dates_and_addresses_stay_valid_and_distinct(spark):
    days = [datetime.date(1900, 1, 1) + datetime.timedelta(n * 31) for n in range(2300)]
    out = run(spark, [d.isoformat() for d in days])
    assert len({datetime.date.fromisoformat(d) for d in out}) == len(days)
    for layout in ("%d.%m.%Y", "%d/%m/%Y"):
        (new,) = run(spark, [days[700].strftime(layout)])
        assert datetime.datetime.strptime(new, layout)
    hosts = [f"10.0.{a}.{b}" for a in range(20) for b in range(50)]
    new = run(spark, hosts)
    assert len(set(new)) == len(hosts)
    assert all(0 <= int(o) < 256 for h in new for o in h.split("."))


def test_equal_values_stay_linked_and_other_text_stays(spark):
    card = "4012888888881881"
    texts = [f"card {card}, v1.2 of 2021, page 12.", f"{card}", f"ä {card}{card[:3]}!! 3.14 a@b 12345", None, "", "plain"]
    out = run(spark, texts)
    new = out[1]
    assert out[0] == f"card {new}, v1.2 of 2021, page 12."
    assert out[2].startswith("ä ") and out[2].endswith("!! 3.14 a@b 12345")
    assert out[3:] == texts[3:]
    assert run(spark, [card], "other")[0] != new
    assert run(spark, ["3" * 15 + " " + "x" * 200000])[0].endswith("x" * 200000)
    assert run(spark, ["x@" + "a." * 50000 + "1"])[0].endswith("a.1")
    assert run(spark, []) == []


def test_only_valid_numbers_and_dates_change(spark):
    kept = ["9807915762804490", "the years 1990 1991 1992 1993", "ISBN 978-3-16-148410-0, 9783161484100", "30.02.1999",
            "2023-02-29", "31/04/2001", "4111 1111 1111 1112"]
    assert run(spark, kept) == kept
    card = "4111 1111 1111 1111"
    new, *around = run(spark, [card, f"1990 {card} 12", f"in 2020 {card}, 7", f"{card} {card}"])
    assert new != card
    assert around == [f"1990 {new} 12", f"in 2020 {new}, 7", f"{new} {new}"]


def test_common_forms_of_other_countries_change(spark):
    accounts = ["DE89370400440532013000", "FR14 2004 1010 0505 0001 3M02 606", "BE68 5390 0754 7034", "ES9121000418450200051332"]
    dates = ["12/31/1999", "3.4.1985", "7/4/1985"]
    phones = ["(555) 123-4567", "555-123-4567", "0171 1234567", "030/1234567", "01 23 45 67 89", "0612345678", "612 345 678",
              "0049 171 1234567"]
    names = ["иван@mail.example", "łukasz@mail.example", "山田@mail.example", "გია@mail.example"]
    values = accounts + dates + phones + names
    out = run(spark, [f"of {v} BANK" for v in values] + ["DE88370400440532013000"])
    assert out.pop() == "DE88370400440532013000"
    new = [o[3:-5] for o in out]
    assert not set(new) & set(values)
    for before, after in zip(accounts, new):
        digits = "".join(str(int(c, 36)) for c in (after[4:] + after[:4]).replace(" ", ""))
        assert int(digits) % 97 == 1 and shape(after) == shape(before)
    assert datetime.datetime.strptime(new[4], "%m/%d/%Y") and datetime.datetime.strptime(new[5], "%d.%m.%Y")
    assert [shape(n) for n in new[7:15]] == [shape(p) for p in phones]
    assert not any(set(a.split("@")[0]) & set(b.split("@")[0]) == set(b.split("@")[0]) for a, b in zip(new[15:], names))


def test_amounts_stay(spark):
    kept = ["population of 650 000 000", "700 000 000 euro", "+12 500 000 votes", "+12.512.345", "+1 250 000 000 in all"]
    assert run(spark, kept) == kept


def test_one_value_has_one_pseudonym_in_every_notation(spark):
    for notations in (["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
                      ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"],
                      ["+1 555 123 4567", "(555) 123-4567", "555-123-4567"], ["0171 1234567", "+49 171 1234567", "+491711234567"]):
        plain = [re.sub("[^A-Z0-9]", "", text) for text in run(spark, notations)]
        shortest = min(map(len, plain))
        assert len({text[1 - shortest:] for text in plain}) == 1 and plain[0] != re.sub("[^A-Z0-9]", "", notations[0])
    days = run(spark, ["1990-05-08", "08.05.1990", "08/05/1990", "8.5.1990"])
    read = [tuple(map(int, re.findall(r"\d+", day))) for day in days]
    assert {read[0][::-1]} == set(read[1:]) and read[0] != (1990, 5, 8)


def test_the_key_undoes_the_permutation(spark):
    values = ["4111 1111 1111 1111", "DE89370400440532013000", "+1 555 123 4567", "1990-05-08", "8.5.1990", "10.1.2.3",
              "123-45-6789", "anna.smith77@mail7.example.com"]
    frame = spark.createDataFrame([(values,)], "v array<string>")
    hidden = frame.select(pseudonyms.pseudonyms(F.col("v"), "k").alias("v"))
    hidden = spark.createDataFrame(hidden.collect(), "v array<string>")
    back = hidden.select(pseudonyms.pseudonyms(F.col("v"), "k", undo=True)).first()[0]
    assert not set(hidden.first()[0]) & set(values)
    assert back == [v if v != "8.5.1990" else back[4] for v in values] and re.fullmatch("0?8.0?5.1990", back[4])


def test_without_a_setting_every_run_has_its_own_key(spark):
    assert pseudonyms.pseudonym_key(spark) != pseudonyms.pseudonym_key(spark)


def test_clashing_column_names_stay(spark):
    frame = spark.createDataFrame([(1, "mail a.b@c.org", "mine")], "doc_id long, text string, _personal string")
    assert pseudonyms.pseudonymise(frame, "k").first()._personal == "mine"
