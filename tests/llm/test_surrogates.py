"""Surrogates keep type, form, distinctness and coreference; all personal data here is made up."""

from __future__ import annotations

import itertools
import random
import re

from relgraph.llm.surrogates import GIVEN_NAMES, Surrogates, _luhn, colliding_surrogates, replace_personal_data

S = Surrogates(b"test key")


def test_permutations_hit_every_value_once():
    for size in (2, 3, 30, 1000):
        assert sorted(S.permuted(i, size, "x") for i in range(size)) == [*range(size)]
    even = sorted(S.permuted(i, 100, "y", lambda v: v % 2 == 0) for i in range(0, 100, 2))
    assert len(set(even)) == 50


def test_types_and_forms_stay():
    text = "Mail ann.lee7@mail4.example.com or call +1 (559) 555-3817, from 38.101.105.188, card 4111 1111 1111 1111. Not 12345 or 3.14159265."
    new, entities = S.replace(text)
    assert [e[0] for e in entities] == ["email", "phone", "ip address", "card"]
    assert re.fullmatch(r"Mail [a-z]{3}\.[a-z]{3}\d@[a-z]{4}\d\.[a-z]{7}\.com or call \+1 \(\d{3}\) \d{3}-\d{4}, from [\d.]+, "
                        r"card 4\d{3} \d{4} \d{4} \d{4}\. Not 12345 or 3\.14159265\.", new)
    assert _luhn([int(c) for c in entities[3][1] if c.isdigit()]) == 0
    assert all(value not in new for value in ("ann.lee7", "555-3817", "38.101.105.188", "1111"))


def test_neighbours_are_found_each_by_itself():
    card, other, address, phone, social = "4111 1111 1111 1111", "5500 0000 0000 0004", "190.137.223.204", "+1 (826) 555-4081", "219-09-9999"
    abroad, national = "+49 30 1234567", "555-123-4567"
    kinds = {card: "card", other: "card", "378282246310005": "card", address: "ip address", phone: "phone", social: "social security number",
             abroad: "phone", national: "phone"}
    alone = {value: S.replace(value)[0] for value in kinds}
    for a, b in itertools.permutations(kinds, 2):
        for between in (" ", ", ", ". ", " - ", " ("):
            new, entities = S.replace(f"{a}{between}{b}")
            assert new == f"{alone[a]}{between}{alone[b]}" and [e[0] for e in entities] == [kinds[a], kinds[b]], (a, between, b)
    for value, new in alone.items():
        assert new != value and S.replace(f"It is {value}. 3 men came.")[0] == f"It is {new}. 3 men came."
        assert S.replace(f"It is {value} 3 times")[0] == f"It is {new} 3 times"
    assert S.replace(f"{address}-190.137.223.209")[0].startswith(f"{alone[address]}-") and len(S.replace(f"{address}-190.137.223.209")[1]) == 2


def test_private_addresses_stay_private_but_change():
    for network in ("10.", "192.168.", "127.", "169.254."):
        found = {S.replace(f"host {network}{'0.' * (2 - network.count('.'))}{i}.7 is up")[0] for i in range(50)}
        assert len(found) == 50 and all(x.startswith(f"host {network}") for x in found)
    assert S.replace("from 127.0.0.1 to 0.0.0.0") == ("from 127.0.0.1 to 0.0.0.0", [])
    assert all(not re.match(r"(10|127|192\.168)\.", S.address(f"8.8.{i}.8")) for i in range(200))


def test_account_numbers_keep_country_and_check_digits():
    for value in ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NL91 ABNA 0417 1643 00"):
        for after in ("", " OR NONE", ". 3 men"):
            new, ((kind, surrogate, _),) = S.replace(f"Pay to {value}{after}")
            assert new == f"Pay to {surrogate}{after}" and kind == "account" and surrogate[:2] == value[:2] and surrogate != value
            plain = surrogate.replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1 and len(surrogate) == len(value)
    assert S.replace("Part AB12 3456 7890 1234")[1] == []


def test_names_keep_gender_script_and_coreference():
    new, _ = S.replace("Frau Maria Keller met Иван Петров. Keller left; Dr. Keller and Mr Smithe-Jones stayed. A keller is a cellar.")
    m = re.fullmatch(r"Frau (\w+) (\w+) met (\w+) (\w+)\. (\w+) left; Dr\. (\w+) and Mr (\w+-\w+) stayed\. A keller is a cellar\.", new)
    assert m[1] in GIVEN_NAMES["female latin"] and m[1] != "Maria" and m[3] in GIVEN_NAMES["male cyrillic"]
    assert m[2] == m[5] == m[6] != "Keller" and m[2][0].isupper() and re.fullmatch("[А-Яа-яё]+", m[4])


def test_same_phone_in_two_forms_is_the_same_line():
    a, b = S.replace("+1 (559) 555-3817")[0], S.replace("559-555-3817")[0]
    assert re.sub(r"\D", "", a)[1:] == re.sub(r"\D", "", b)


def test_no_two_originals_share_a_surrogate(spark, documents):
    random.seed(9)
    texts = [f"{random.choice('abc')}{random.randint(0, 30)}@x{i % 3}.example.org, 555-{i % 90 + 10}-{i:04d}, 38.0.{i % 250}.{i % 9}" for i in range(800)]
    texts += ["", None, "clean text, nothing to do 2024-01-05 1.2.3 127.0.0.1"]
    rows = [*enumerate(texts), (None, texts[0]), (3, texts[3])]
    found = replace_personal_data(documents(rows).withColumnRenamed("lang", "entities"), "key").cache()
    assert found.columns == ["doc_id", "text", "entities", "source", "n_chars"] and found.count() == len(rows)
    assert colliding_surrogates(found).count() == 0
    kept = {r.doc_id: r.text for r in found.where("doc_id >= 800").collect()}
    assert kept == {800: "", 801: None, 802: texts[802]}
    assert replace_personal_data(documents([]), "key").count() == 0


def test_given_names_come_from_a_table(spark, documents):
    names = {"male latin": ["Kevin", "Liam", "Noah"], "female greek": ["Ελένη", "Σοφία"], "male arabic": ["خالد", "كريم"]}
    table = spark.createDataFrame([(n, *kind.split()) for kind, some in names.items() for n in some], "name string, gender string, script string")
    texts = ["Then Kevin Liam Smith came. Smith left.", "Ελένη Παππά", "خالد منصور"]
    found = {r.doc_id: r for r in replace_personal_data(documents(texts), "key", given_names=table).collect()}
    first = re.fullmatch(r"Then (\w+) (\w+) (\w+) came\. (\w+) left\.", found[0].text)
    assert {first[1], first[2]} <= {*names["male latin"]} and first[1] != "Kevin" and first[2] != "Liam" and first[3] == first[4] != "Smith"
    for i, kind in ((1, "female greek"), (2, "male arabic")):
        assert all(a != b for a, b in zip(found[i].text.split(), texts[i].split(), strict=True)) and found[i].text.split()[0] in names[kind]
