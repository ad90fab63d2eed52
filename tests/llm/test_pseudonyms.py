import datetime
import random
import re

from starkeep.llm import pseudonyms

KEY = b"k" * 32


def test_permutation_is_one_to_one():
    for size in (1, 2, 10, 1000):
        assert sorted(pseudonyms.permute(i, size, KEY, "x") for i in range(size)) == list(range(size))


def test_values_keep_their_format_and_other_text_stays():
    # Made-up personal values, and numbers that only look like some.
    text = "Pay 4111 1111 1111 1111, call +1 (017) 555-7713 or jo.34@mail7.example.com from 97.51.17.173 on 31.12.1999 é"
    new, found = pseudonyms.replace_values(text, KEY)
    assert [f["kind"] for f in found] == ["card", "phone", "email", "ip", "date"]
    for value in (text[f["start"] : f["end"]] for f in found):
        assert value not in new
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", new)[0]
    assert pseudonyms.luhn_sum(card.replace(" ", "")) % 10 == 0
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4} or [a-z]{2}\.\d\d@mail7\.example\.com from", new)
    datetime.datetime.strptime(re.search(r"on (\S+) é", new)[1], "%d.%m.%Y")
    plain = "order 4111111111111112, 31.02.1999, 999.1.1.1, version 1.2.3"
    assert pseudonyms.replace_values(plain, KEY) == (plain, [])


def test_account_numbers_stay_valid():
    new, found = pseudonyms.replace_values("to GB82 WEST 1234 5698 7654 32 now", KEY)
    assert [f["kind"] for f in found] == ["iban"] and pseudonyms.iban_remainder(new[3:-4].replace(" ", "")) == 1


def test_equal_values_stay_linked(spark):
    docs = spark.createDataFrame([(1, "a 97.51.17.173", 0), (2, "97.51.17.173 b", 0), (3, None, 0)], "doc_id long, text string, replaced int")
    one, two, none = (r.text for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect())
    assert one[2:] == two[:-2] != "97.51.17.173" and none is None
    assert pseudonyms.pseudonymise(docs.limit(0), "key").count() == 0


def test_values_next_to_other_numbers_and_words_are_found():
    # Made-up values; the card and account numbers are the usual examples.
    card, account = "4111 1111 1111 1111", "GB82 WEST 1234 5698 7654 32"
    cases = [(card, "card", f"{a}{card}{b}") for a in ("", "17 ", "2023 ") for b in ("", " 12/27", " 123", " 2027 55")]
    cases += [(account, "iban", f"{account}{b}") for b in (" EUR", " BIC", " PAID")]
    cases += [("DE89 3704 0044 0532 0130 00", "iban", "DE89 3704 0044 0532 0130 00 EUR"), ("NL91ABNA0417164300", "iban", "NL91ABNA0417164300 EUR")]
    cases += [("123-45-6789", "ssn", "555 123-45-6789 1235"), ("12/31/1999", "date", "12/31/1999"), ("31/12/1999", "date", "31/12/1999")]
    for value, kind, text in cases:
        new, found = pseudonyms.replace_values(text, KEY)
        assert (kind, value) in [(f["kind"], text[f["start"] : f["end"]]) for f in found], text
        assert value not in new


def test_dates_with_the_month_first_stay_different_from_others():
    days = [datetime.date(1999, 1, 1) + datetime.timedelta(i) for i in range(730)]
    texts = {day.strftime(form) for day in days for form in ("%d/%m/%Y", "%m/%d/%Y")}
    assert len({pseudonyms.date(text, KEY) for text in texts}) == len(texts)


def test_every_spelling_of_a_value_gets_the_same_pseudonym():
    rng = random.Random(4)
    digits = lambda text: re.sub(r"\D", "", text)
    for _ in range(300):
        day = datetime.date(1930, 1, 1) + datetime.timedelta(rng.randrange(40_000))
        forms = ["%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y"] + ["%m/%d/%Y"] * (day.day > 12)
        assert len({datetime.datetime.strptime(pseudonyms.date(day.strftime(f), KEY), f) for f in forms}) == 1
        # Made-up numbers.
        a, b, c = rng.randrange(100, 1000), rng.randrange(100, 1000), rng.randrange(1000, 10000)
        home = [f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"+1 {a} {b} {c}", f"+1{a}{b}{c}", f"+1 ({a}) {b}-{c}"]
        new = [pseudonyms.replace_values(f"call {text} now", KEY) for text in home]
        assert all([f["kind"] for f in found] == ["phone"] for _, found in new)
        assert len({digits(text)[-10:] for text, _ in new}) == 1
        abroad = [pseudonyms.phone(f"+49 30 {b}{c}", KEY), pseudonyms.phone(f"+4930{b}{c}", KEY)]
        assert digits(abroad[0]) == digits(abroad[1]) and abroad[0].startswith("+49 ")


def test_social_security_numbers_stay_valid_and_different():
    rng = random.Random(6)
    given = {f"{rng.choice([*range(1, 666), *range(667, 900)]):03}-{rng.randrange(1, 100):02}-{rng.randrange(1, 10_000):04}" for _ in range(2000)}
    given |= {"001-01-0001", "899-99-9999", "665-01-0001", "667-01-0001"}
    new = {pseudonyms.ssn(text, KEY) for text in given}
    assert len(new) == len(given) and all(pseudonyms.PATTERN.fullmatch(text)["ssn"] for text in new)
