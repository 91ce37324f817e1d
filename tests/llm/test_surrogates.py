"""Personal data, all of it made up for the test, must go and keep its form."""

from __future__ import annotations

import re

from medtrail.llm.surrogates import distinct_surrogates, replace_personal_data

SCHEMA = "doc_id long, text string, kind string"


def test_values_are_replaced_alike_everywhere(spark):
    one = "Mail ann.b@mail1.example.com or +1 (755) 555-9729, from 42.144.35.254, card 4041894974608795."
    two = 'Mrs. Anna Smith met Mr. Smith; password=e3b3ed3cc8548923d6 and ann.b@mail1.example.com'
    rows = [(1, one, "x"), (1, one, "x"), (2, two, "x"), (3, None, "x"), (4, "", "x"), (5, "nothing " * 20000, "x")]
    got = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(rows, SCHEMA), "k").collect()}
    m = re.fullmatch(r"Mail (\w+@example\.org) or (\+\d \(\d{3}\) \d{3}-\d{4}), from ([\d.]+), card (4\d{15})\.", got[1].text)
    assert m and got[1].n_replaced == 4
    assert all(int(x) < 256 for x in m[3].split("."))
    n = re.fullmatch(r"Mrs\. (\w+) (\w+) met Mr\. (\w+); password=([0-9a-f]{18}) and (\S+)", got[2].text)
    assert n and n[2] == n[3] != "Smith" and n[5] == m[1] and n[4] != "e3b3ed3cc8548923d6"
    assert (got[3].text, got[4].text, got[5].text) == (None, "", rows[5][1])
    assert replace_personal_data(spark.createDataFrame([], SCHEMA), "k").count() == 0


def test_capital_secrets_and_later_mentions(spark):
    text = "Mr John Smith came. Smith said TOKEN=AB12CD34EF56AB78CD90 to John Smith, not to Smithson."
    got = replace_personal_data(spark.createDataFrame([(1, text, "x"), (2, "A Smith forges.", "x")], SCHEMA), "k").collect()
    got = {r.doc_id: r for r in got}
    m = re.fullmatch(r"Mr (\w+) (\w+) came\. (\w+) said TOKEN=([0-9A-F]{20}) to (\w+) (\w+), not to Smithson\.", got[1].text)
    assert m and m[2] == m[3] == m[6] != "Smith" and m[1] == m[5] and m[4] != "AB12CD34EF56AB78CD90"
    assert got[1].n_replaced == 4 and got[2].text == "A Smith forges."


def test_namesakes_stay_apart(spark):
    people = [f"Mr {chr(65 + i)}len Smith" for i in range(20)]
    docs = spark.createDataFrame([(i, name, "x") for i, name in enumerate(people)], SCHEMA)
    got = {r.text for r in replace_personal_data(docs, "k").collect()}
    assert len(got) == 20 and len({name.split()[2] for name in got}) == 1


def test_whole_names_go(spark):
    texts = ["Mr Jean-Paul Sartre", "Mr John Fitzgerald Kennedy met John Kennedy", "Mr O'Brien's dog", "Dr Anna Smith", "Prof. Lee",
             "Mr John Smith, JOHN SMITH", "Herr Prof. Dr. Karl von Stein", "Mrs J. Smith-Jones", "господин Пётр Орлов", "MRS SMITH"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    got = [r.text for r in sorted(replace_personal_data(docs, "k").collect())]
    forms = [r"Mr (\w+)-(\w+) (\w+)", r"Mr (\w+) (\w+) (\w+) met (\w+) (\w+)", r"Mr (\w+)'s dog", r"Dr (\w+) (\w+)", r"Prof\. (\w+)",
             r"Mr (\w+) (\w+), ([A-Z]+) ([A-Z]+)", r"Herr Prof\. Dr\. (\w+) von (\w+)", r"Mrs ([A-Z])\. (\w+)-(\w+)",
             r"господин ([А-Я][а-я]+) ([А-Я][а-я]+)", r"MRS ([A-Z]+)"]
    found = [re.fullmatch(form, text) for form, text in zip(forms, got)]
    assert all(found), got
    assert not re.search("sartre|kennedy|brien|smith|lee|stein|jones|орлов", " ".join(got).lower())
    kennedy, john = found[1], found[5]
    assert kennedy[1] == kennedy[4] != kennedy[2] and kennedy[3] == kennedy[5]
    assert (john[1].upper(), john[2].upper()) == (john[3], john[4])
    assert found[3][2] == john[2] == found[7][2] and found[9][1] == john[4]


def test_people_stay_apart_and_together(spark):
    """Every pair of mentions has equal surrogates just when the names are equal."""
    people = [(title, given, surname) for title in ("Mr", "Mrs") for given in ("Alex", "Kim", "Robin", "Sam")
              for surname in ("Adler", "Berg", "O'Hara", "Stone-Hill")]
    docs = spark.createDataFrame([(i, " ".join(p), "x") for i, p in enumerate(people * 2)], SCHEMA)
    got = {r.doc_id: r.text for r in replace_personal_data(docs, "k").collect()}
    for i, a in enumerate(people * 2):
        for j, b in enumerate(people * 2):
            assert (got[i] == got[j]) == (a == b)
            assert (got[i].split()[2] == got[j].split()[2]) == (a[2] == b[2])


def test_colliding_surrogates_are_drawn_again(spark):
    # A quarter of all values of this form: first draws must collide, with each other and with real values.
    values = spark.createDataFrame([("phone", f"({i:03d})") for i in range(0, 1000, 4)], "kind string, core string")
    got = distinct_surrogates(values, "k").collect()
    assert len({r.surrogate for r in got}) == 250 and not {r.surrogate for r in got} & {r.core for r in got}
