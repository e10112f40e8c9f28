"""The secret scan tells credentials from ids that look alike; all credentials here are made up."""

from __future__ import annotations

import hashlib

from relgraph.llm.secrets import find_candidates, scan_secrets


def made_up(n, seed):
    rows = []
    for i in range(n):
        digest = hashlib.sha1(f"{seed} {i}".encode()).hexdigest()
        form = ["the token = \"{}\" was", "a password={} in", "in commit {} we", "see /static/js/{}.js for", "with checksum {} of"][i % 5]
        rows.append((i, f"some words {form.format(digest)} other words", int(i % 5 < 2)))
    return rows


def test_forest_separates_held_out_findings(spark, documents):
    known, new = made_up(400, "a"), made_up(200, "b")
    labels = spark.createDataFrame([(i, s) for i, _, s in known], "doc_id long, secret int")
    findings = find_candidates(documents([(i, t) for i, t, _ in known])).join(labels, "doc_id")
    rows = [*((i, t) for i, t, _ in new), (None, new[0][1]), (900, None), (901, ""), (902, "no candidate in averylongwordwithoutanynumber")]
    found = scan_secrets(documents(rows).withColumnRenamed("lang", "candidate"), findings)
    assert "Python" not in found._jdf.queryExecution().toString() and "Arrow" not in found._jdf.queryExecution().toString()
    found = found.collect()
    assert len(found) == 201
    truth = {i: bool(s) for i, _, s in new} | {None: True}
    assert sum(r.secret == truth[r.doc_id] for r in found) >= 195
    assert scan_secrets(documents([]), findings).count() == 0


def test_candidates_keep_their_surroundings(spark, documents):
    (row,) = find_candidates(documents(["one two\nkey: \"abcdef0123456789abcdef\", three"])).collect()
    assert (row.word, row.candidate, row.before, row.after) == (3, "abcdef0123456789abcdef", "two key:", "three")


def test_every_candidate_of_a_word_counts(spark, documents):
    first, second, third = (hashlib.sha1(x).hexdigest() for x in (b"1", b"2", b"3"))
    texts = [f'see {{"commit":"{first}","password":"{second}"}} there', f"KEY={first};SECRET={second}", f"Bearer {first}.{second}.{third}"]
    found = {(r.doc_id, r.word, r.match): (r.candidate, r.rest) for r in find_candidates(documents(texts)).collect()}
    assert found == {
        (0, 1, 0): (first, '{"commit":" ","password":"'), (0, 1, 1): (second, '","password":" "}'),
        (1, 0, 0): (first, "KEY= ;SECRET="), (1, 0, 1): (second, ";SECRET= "),
        (2, 1, 0): (first, " ."), (2, 1, 1): (second, ". ."), (2, 1, 2): (third, ". ")}


def test_values_assigned_to_a_credential_count_whatever_their_form(spark, documents):
    forms = ['password="{}"', "password: {}", "PASSWORD = '{}'", '{{"user":"ann","password":"{}"}}', "DB_PASSWORD={};HOST=db", "--password {} now", "secret ={}"]
    values = ["Xk92fqaTz", "hunter", "aB3!x.y=z~w", "2741", "a!b0123456789abcdef01"]
    texts = [f"one {form.format(value)} two" for form in forms for value in values]
    found = [(r.doc_id, r.candidate) for r in find_candidates(documents([*texts, "The author has a secret garden; pass me the token."])).collect()]
    assert sorted(found) == [(i, value) for i, value in enumerate(values * len(forms))]


def test_passwords_in_addresses_count(spark, documents):
    texts = ["use postgres://ann:tiger@db.example/x now", "url=amqp://:p!w=1@host", "see https://example.com:8080/a@b and http://ann@host", "at 10:30 mail ann:x@host"]
    assert sorted((r.doc_id, r.candidate, r.rest) for r in find_candidates(documents(texts)).collect()) == [
        (0, "tiger", "postgres://ann: @db.example/x"), (1, "p!w=1", "url=amqp://: @host")]


def test_forest_judges_short_passwords(spark, documents):
    def rows(seed):
        short = [hashlib.sha1(f"{seed} {i}".encode()).hexdigest()[:9] for i in range(200)]
        return [(i, f'password="{x}"' if i % 2 else f"password: {x.translate(str.maketrans('0123456789', 'ghijklmnop'))}", i % 2) for i, x in enumerate(short)]

    labels = spark.createDataFrame([(i, s) for i, _, s in rows("a")], "doc_id long, secret int")
    findings = find_candidates(documents([(i, t) for i, t, _ in rows("a")])).join(labels, "doc_id")
    found = scan_secrets(documents([(i, t) for i, t, _ in rows("b")]), findings).collect()
    assert len(found) == 200 and sum(r.secret == bool(r.doc_id % 2) for r in found) >= 190
