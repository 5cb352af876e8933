"""Personal data and its surrogates.  All people, numbers and secrets here are made up for the test."""

from __future__ import annotations

import os
import re

from fhirlake.llm import surrogates as S

TEXTS = [
    "Write to ann.12@mail3.example.com, or ANN.12@MAIL3.EXAMPLE.COM!",
    "Call +1 (212) 555-0199 or 212-555-0199 from 10.20.30.40.",
    "Card 4111 1111 1111 1111 and 4111111111111111, not 4111111111111112 or 9999888877776666.",
    'token = "' + "0a" * 20 + '" and TOKEN = "' + "0A" * 20 + '"',
    "Frau Schmidt met Mr. Smith and Mrs Smith; Господин Иванов and Госпожа Иванова came later. Mr. Smith left.",
    "Version 1.2.3.4.5, in 2024 there were 12345678 of them",
    None,
    "",
    "x " * 60_000 + "bob.7@mail1.example.com",
    "ann.12@mail3.example.com",
]


def luhn(number: str) -> bool:
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_types_formats_and_coreference(spark):
    rows = [(i, t, "kept", 5) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "kept", 5), (None, TEXTS[9], "kept", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, entity string, n_replaced int")
    got = S.replace_personal_data(df).collect()
    assert len(got) == len(rows) and all(r.entity == "kept" for r in got)
    of = {r.doc_id: r for r in got}
    mail = re.fullmatch(r"Write to (\S+@\S+), or (\S+)!", of[0].text)
    assert mail[1].upper() == mail[2] and of[9].text == of[None].text == mail[1] and "ann" not in mail[1]
    phone = re.fullmatch(r"Call \+1 \((\d{3})\) (\d{3}-\d{4}) or (\d{3})-(\d{3}-\d{4}) from (\d+\.\d+\.\d+\.\d+)\.", of[1].text)
    assert phone[1] + phone[2] == phone[3] + phone[4] != "212555-0199" and phone[5] != "10.20.30.40"
    card = re.fullmatch(r"Card (4\d{3} \d{4} \d{4} \d{4}) and (\d{16}), not 4111111111111112 or 9999888877776666\.", of[2].text)
    assert card[1].replace(" ", "") == card[2] != "4111111111111111" and luhn(card[1])
    secret = re.fullmatch(r'token = "([0-9a-f]{40})" and TOKEN = "([0-9A-F]{40})"', of[3].text)
    assert secret[1].upper() == secret[2] != "0A" * 20
    name = re.fullmatch(r"Frau (\S+) met Mr\. (\S+) and Mrs (\S+); Господин (\S+ов) and Госпожа (\S+ова) came later\. Mr\. (\S+) left\.", of[4].text)
    assert name[2] == name[6] and name[1] != name[3] and "Smith" not in of[4].text
    assert [of[i].text for i in (5, 6, 7)] == TEXTS[5:8] and [of[i].n_replaced for i in (5, 6, 7, 4)] == [0, 0, 0, 6]
    assert "bob" not in of[8].text and of[8].text.startswith("x x ") and len(of[8].text) > 120_000


PHONES = ["555 123 4567", "+44 20 7946 0958", "+44 (0)20 7946 0958", "020 7946 0958", "01 23 45 67 89", "+33 1 23 45 67 89", "+1 212 555 0199", "0049 30 1234567", "8 (495) 123-45-67", "+74951234567", "612 34 56 78"]
CARDS = ["378282246310005", "3782 822463 10005", "30569309025904", "4222222222222", "2223003122003222", "2223 0031 2200 3222", "6304000000000000", "6205500000000000004", "4111 1111 1111 1111 123"]
NAMES = ["Mr John Smith", "Mr. J. R. Smith", "Frau Anna von Stein-Berg", "Mrs Mary Ann O'Brien", "Господин Иван Петров"]
NEITHER = ["01.02.2024 12 30 45", "2024-01-02 10 20 30", "1700000000000", "912 345 678", "9780306406157", "ISBN 0306406152", "Mr and Mrs"]


def test_all_forms_of_phones_cards_and_names(spark):
    texts = [f"See {x}, please." for x in PHONES + CARDS + NAMES + NEITHER]
    got = S.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    after = {texts[r.doc_id][4:-9]: r.text[4:-9] for r in got}
    shape = lambda x: re.sub(r"\d", "0", x)
    for x in PHONES + CARDS:
        assert after[x] != x and shape(after[x]) == shape(x), (x, after[x])
    for x in CARDS[:-1]:
        assert luhn(x) and luhn(after[x]), (x, after[x])
    assert after[CARDS[-1]].endswith(" 123") and luhn(after[CARDS[-1]][:-4])
    assert re.sub(r"\D", "", after[CARDS[0]]) == re.sub(r"\D", "", after[CARDS[1]])
    assert len({re.sub(r"\D", "", after[x])[-10:] for x in PHONES[1:4]}) == 1 and after[PHONES[4]][1:] == after[PHONES[5]][4:]
    for x in NAMES:
        left = set(re.findall(r"\w+", x)) & set(re.findall(r"\w+", after[x]))
        assert left <= {"Mr", "Frau", "von", "Mrs", "Господин", "J", "R"}, (x, after[x])
    assert after[NAMES[0]].split()[-1] == after[NAMES[1]].split()[-1]
    assert [after[x] for x in NEITHER] == NEITHER


def test_surrogates_stay_distinct(spark):
    names = [("name", f"n Name{chr(97 + i % 26)}{chr(97 + i // 26)}") for i in range(60)] + [("phone", f"{i:010d}") for i in range(50)]
    entities = spark.createDataFrame(names + names[:5], "kind string, entity string")
    got = S.distinct_surrogates(entities, "one").collect()
    assert len(got) == len(names) == len({(r.kind, r.surrogate) for r in got})
    assert not {r.surrogate for r in got} & {r.entity for r in got}
    assert set(got) == set(S.distinct_surrogates(entities.repartition(3), "one").collect())
    assert {r.surrogate for r in S.distinct_surrogates(entities, "other").collect()} != {r.surrogate for r in got}


def test_thousands_of_surnames_get_distinct_surrogates(spark):
    letters = [chr(97 + i) for i in range(16)]
    names = [f"{start}{a}{b}{c}" for start in ("n N", "n M", "m Ж") for a in letters[:12] for b in letters for c in letters]
    got = S.distinct_surrogates(spark.createDataFrame([("name", n) for n in names], "kind string, entity string"), "one").collect()
    assert len(got) == len(names) == len({r.surrogate for r in got}) and not {r.surrogate for r in got} & set(names)
    assert all(r.surrogate[:2] == r.entity[:2] and ("Ж" in r.entity) == r.surrogate.endswith("в") for r in got)


def test_a_known_name_goes_wherever_its_text_has_it(spark):
    texts = [
        "Mr John Smith came. Smith paid, said John Smith. Dr Jane Miller and SMITH left; Miller's bag stayed.",
        "Smith and John stay here: this text addresses nobody.",
        "Herr Dr. Weiß, Frau Weiss, WEISS. Профессор Иванова и Иванова.",
        "J. Adams wrote. Prof. J. Adams read.",
        None,
        "",
    ]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, "Miller and Mr Smith share an id with another text.")]
    got = S.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "one").collect()
    of = {(r.doc_id, len(r.text or "") > 60): r for r in got}
    first = re.fullmatch(r"Mr (\w+) (\w+) came\. (\w+) paid, said (\w+) (\w+)\. Dr (\w+) (\w+) and (\w+) left; (\w+)'s bag stayed\.", next(r.text for r in got if r.text and "bag" in r.text))
    given, surname, *rest = first.groups()
    assert rest[:3] == [surname, given, surname] and rest[5] == surname.upper() and rest[4] == rest[6]
    assert not {"John", "Smith", "Jane", "Miller", "SMITH"} & set(first.groups()) and len({given, surname, rest[3], rest[4]}) == 4
    other = next(r.text for r in got if r.text and "share" in r.text)
    assert other == f"Miller and Mr {surname} share an id with another text."
    assert of[1, False].text == texts[1] and of[1, False].n_replaced == 0
    assert not re.search("Wei|WEI|Иванова", next(r.text for r in got if r.doc_id == 2))
    assert "Adams" not in of[3, False].text and len(set(re.findall(r"\w\. \w+", of[3, False].text)[:1] + re.findall(r"Prof\. (\w\. \w+)", of[3, False].text))) == 1
    assert of[4, False].text is None and of[5, False].text == ""


def remainder(iban: str) -> int:
    iban = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def test_accounts_social_security_numbers_and_long_secrets(spark):
    ibans = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"]
    others = ["123-45-6789", "0aB1" * 10, "0a" * 200]
    neither = ["DE88 3704 0044 0532 0130 00", "000-45-6789", "123-45-67890"]
    texts = [f"See {x}, please." for x in ibans + others + neither]
    got = S.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    after = {texts[r.doc_id][4:-9]: r.text[4:-9] for r in got}
    shape = lambda x: re.sub(r"\d", "0", re.sub("[A-Z]", "A", x))
    for x in ibans:
        assert after[x] != x and shape(after[x]) == shape(x) and after[x][:2] == x[:2] and remainder(after[x]) == 1, (x, after[x])
    for x in others:
        assert after[x] != x and len(after[x]) == len(x), (x, after[x])
    assert re.fullmatch(r"\d{3}-\d\d-\d{4}", after[others[0]]) and re.fullmatch("[0-9a-f]{400}", after[others[2]])
    assert [after[x] for x in neither] == neither


def test_thousands_of_given_names_get_distinct_surrogates(spark):
    letters = [chr(97 + i) for i in range(16)]
    names = [f"{gender} N{a}{b}{c}" for gender in "fmn" for a in letters[:4] for b in letters for c in letters]
    got = S.distinct_surrogates(spark.createDataFrame([("given", n) for n in names], "kind string, entity string"), "one").collect()
    assert len(got) == len(names) == len({r.surrogate[2:] for r in got})
    assert all(r.surrogate[:2] == r.entity[:2] and r.surrogate.endswith({"f": "na", "m": "n", "n": ""}[r.entity[0]]) for r in got)


def test_the_key_comes_from_the_session_and_tables_may_be_empty(spark):
    people = spark.createDataFrame([(1, "Mr Smith, 212-555-0199")], "doc_id long, text string")
    spark.conf.set(S.KEY_SETTING, "made up")
    try:
        held = S.replace_personal_data(people).first().text
        assert held == S.replace_personal_data(people, "made up").first().text == S.replace_personal_data(people).first().text
    finally:
        spark.conf.unset(S.KEY_SETTING)
    assert S.replace_personal_data(people).first().text != held
    assert S.replace_personal_data(people.where("false")).collect() == []


def test_given_documents_change_only_where_data_was(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    before = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    after = S.documents_without_personal_data(spark, folder).collect()
    assert len(after) == len(before)
    for r in after:
        assert (r.text != before[r.doc_id]) == (r.n_replaced > 0)
        for found in re.findall(r"\S+@\S+\.example\.com|\(\d{3}\) 555-\d{4}", before[r.doc_id]):
            assert found not in r.text
