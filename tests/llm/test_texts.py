"""Quality rules, personal data, languages and nearest neighbours.  All texts, numbers and addresses are made up."""

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from roadlake.llm.language_id import identify_language, learn_profiles
from roadlake.llm.neighbours import exact_neighbours
from roadlake.llm.personal_data import SPAN, find_personal_data, mask_personal_data, personal_data_report
from roadlake.llm.permutation_index import nearest_neighbours as indexed_neighbours
from roadlake.llm.quality_rules import DEFAULT_POLICY, ablation, apply_policy, good_documents, quality_ledger

ROWS = [
    (1, "x y z x y z x y z\n\n \n x\n x"), (2, " a b c " * 40), (3, None), (4, ""), (5, "## $$ *" * 30),
    (6, " ".join(f"word{i}" for i in range(120))), (7, "LOUD WORDS " + " ".join(f"ABC{i}" for i in range(99))),
]


def measured(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measurements_match_brute_force(table):
    found = {r.doc_id: r for r in quality_ledger(table(ROWS)).collect()}
    for i, text in ROWS:
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(text or "")


def test_policies_and_ablation_read_the_ledger(table):
    ledger = apply_policy(quality_ledger(table(ROWS)))
    assert [r.doc_id for r in ledger.where("kept").collect()] == [6]
    assert [r.doc_id for r in good_documents(table(ROWS)).collect()] == [6]
    rules = {r.rule: r for r in ablation(ledger).collect()}
    assert set(rules) == set(DEFAULT_POLICY.rules)
    assert (rules["capitals"].failed, rules["capitals"].only_this, rules["capitals"].rejected) == (1, 1, 6)


def test_spans_are_found_confirmed_and_masked(table):
    rows = [
        (1, "é write to a@b.c_d@e.f now"), (2, "1.2.3.4.5.6.7.8 256.1.1.1"), (3, "4111 1111 1111 1111x 4111 1111 1111 1112"),
        (4, "+1 (555) 555-1234) +12 3"), (5, "GB82 WEST 1234 5698 7654 32"), (6, "id 123-45-6789, part 123-45-6789" + " x" * 30),
        (7, None), (8, "1" * 50_000), (9, "a" * 50_000 + "@b.c"),
    ]
    found = {r.doc_id: r for r in personal_data_report(table(rows)).collect()}
    assert {i: found[i].spans for i in range(1, 10)} == {
        1: "email:11:16,email:16:22", 2: "ip:0:7,ip:8:15", 3: "card:0:19", 4: "phone:0:17", 5: "iban:0:27",
        6: "national_id:3:14,national_id:21:32", 7: "", 8: "", 9: "email:0:50004"}
    assert found[2].base_sha256 == hashlib.sha256(b"ip:0:7,ip:8:15").hexdigest()
    masked = {r.doc_id: r.text for r in mask_personal_data(find_personal_data(table(rows))).collect()}
    assert masked[1] == "é write to [EMAIL][EMAIL] now"
    assert masked[7] is None and masked[8] == rows[7][1]


def luhn(number):
    digits = [int(c) for c in reversed(number)]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_base_kinds_equal_python_patterns(table):
    rng = random.Random(11)
    parts = ["a.b@c.de", "x@y", "@", "1.2.3.4", "256.1.1.1", "0010.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 555-1234",
             "+12 3", " ", " ", "é", ".", "-", "7", "call ", "\n", "12345678901234567890", "+"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(400)]
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    found = {r.doc_id: r for r in personal_data_report(table(rows)).collect()}
    for i, text in rows:
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, (pattern, valid)) in enumerate(patterns.items())
                       for m in re.finditer(pattern, text) if valid(m[0]))
        assert found[i].base_sha256 == hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans).encode()).hexdigest()


def test_masking_equals_python_slices(spark):
    rng, rows = random.Random(13), []
    for i in range(60):
        text = "".join(rng.choices("abcé ", k=3000))
        starts = sorted(rng.sample(range(2900), rng.choice([0, 1, 5, 700])))
        rows.append((i, text, [(a, 0, a + rng.randint(1, 9), "ip", 1.0) for a in starts]))
    table = spark.createDataFrame(rows, f"doc_id long, text string, spans array<{SPAN}>")
    found = {r.doc_id: r.text for r in mask_personal_data(table).collect()}
    for i, text, spans in rows:
        expected, at = "", 0
        for start, _, end, _, _ in spans:
            if start >= at:
                expected += text[at:start] + "[IP]"
            at = max(at, end)
        assert found[i] == expected + text[at:]


def test_texts_full_of_numbers_take_linear_time(table):
    began = time.monotonic()
    text = " ".join(f"{i % 200}.{i % 7}.0.1" for i in range(100_000))
    found = find_personal_data(table([(1, text)]))
    assert found.select(F.size("spans")).first()[0] == 100_000
    assert mask_personal_data(found).first().text == " ".join(["[IP]"] * 100_000)
    assert time.monotonic() - began < 60


def test_account_numbers_end_where_their_country_says(table):
    # Published sample numbers, no real accounts.
    numbers = ["AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "GB82WEST12345698765432",
               "PL61 1090 1014 0000 0712 1981 2874", "SE45 5000 0000 0583 9825 7466", "NO93 8601 1117 947"]
    rows = [(i, f"{n} {after}") for i, n in enumerate(numbers) for after in ("BIC", "2024", "AB", numbers[0], "and")]
    for r in mask_personal_data(find_personal_data(table(rows))).collect():
        assert r.text in {"[IBAN] BIC", "[IBAN] 2024", "[IBAN] AB", "[IBAN] [IBAN]", "[IBAN] and"}


def test_languages_are_told_apart(spark, table):
    rng = random.Random(1)
    words = {"en": ["the", "road", "with", "thing", "other"], "fr": ["été", "route", "avec", "chose", "leur"]}
    text = {lang: [" ".join(rng.choices(ws, k=30)) for _ in range(40)] for lang, ws in words.items()}
    known = spark.createDataFrame([(t, lang) for lang, ts in text.items() for t in ts[:20]] + [(None, "en"), ("x", None)],
                                  "text string, lang string")
    rows = [(i + 100 * (lang == "fr"), t) for lang, ts in text.items() for i, t in enumerate(ts[20:])]
    found = {r.doc_id: r for r in identify_language(table(rows + [(900, None), (901, "12 34")]), learn_profiles(known)).collect()}
    assert all(found[i].lang_pred == ("fr" if i >= 100 else "en") and 0 < found[i].score <= 1 for i, _ in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert identify_language(table(rows), learn_profiles(known.limit(0))).first().lang_pred == "und"


@pytest.mark.parametrize("nearest_neighbours", [exact_neighbours, indexed_neighbours])
def test_neighbours_reach_nine_tenths_of_brute_force(spark, nearest_neighbours):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 16))
    vectors[100:110] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for i, ranked in found.items():
        assert sorted(ranked) == list(range(1, 11))
        scores = (vectors * vectors[i]).sum(axis=1)
        best = [j for j in np.lexsort((np.arange(1500), -scores)) if j != i][:10]
        hits += len(set(best) & set(ranked.values()))
    assert hits >= 0.9 * 10 * len(found)
    assert [found[100][r] for r in range(1, 10)] == list(range(101, 110))


def test_dense_groups_hide_no_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1::3] = vectors[1]
    vectors[2::3] = vectors[2] + rng.normal(size=(2000, 32)) * 0.01
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in exact_neighbours(table, table.where("vec_id % 100 = 0 or vec_id % 100 = 1"), k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert len(found) == 120
    for i, ranked in found.items():
        scores = (vectors * vectors[i]).sum(axis=1)
        assert [ranked[r] for r in range(1, 11)] == [j for j in np.lexsort((np.arange(6000), -scores)) if j != i][:10]


@pytest.mark.parametrize("longest", [1, 3])
def test_the_index_finds_neighbours_inside_and_outside_dense_groups(spark, longest):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(9000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1::3] = vectors[1]
    vectors[2::3] = vectors[2] + rng.normal(size=(3000, 32)) * 0.01
    vectors *= rng.uniform(1, longest, size=(9000, 1))
    if longest > 1:
        vectors[1::3] = vectors[1]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in indexed_neighbours(table, table.where("vec_id % 50 = 0"), k=10).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id])
    hits = {0: [], 1: [], 2: []}
    for i, got in found.items():
        scores = (vectors * vectors[i]).sum(axis=1)
        hits[i % 3].append(len(got & set([j for j in np.lexsort((np.arange(9000), -scores)) if j != i][:10])) / 10)
    assert len(found) == 180 and all(np.mean(share) >= 0.9 for share in hits.values()), hits


@pytest.mark.parametrize("dimensions, spread", [(384, 0), (64, 2)])
def test_the_index_finds_neighbours_of_vectors_without_groups(spark, dimensions, spread):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(5000, dimensions)) * rng.lognormal(0, spread, size=(5000, 1))
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(5000), "embedding": list(vectors)}))
    found = {}
    for r in indexed_neighbours(table, table.where("vec_id % 50 = 0"), k=20).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    scores = vectors[::50] @ vectors.T
    scores[np.arange(100), np.arange(0, 5000, 50)] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(found[50 * i] & set(best)) / 20 for i, best in enumerate(nearest.tolist())]) >= 0.9


@pytest.mark.parametrize("nearest_neighbours", [exact_neighbours, indexed_neighbours])
def test_few_vectors_are_all_neighbours(spark, nearest_neighbours):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    rows = nearest_neighbours(table, table.where("vec_id = 0")).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in rows) == [(1, 1, 0.0), (2, 2, 0.0)]
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
