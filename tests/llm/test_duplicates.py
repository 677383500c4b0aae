"""Near-duplicate join, line and passage deduplication, on texts made up for the tests."""

import random

import numpy as np
from roadlake.llm import hashing
from roadlake.llm.line_dedup import remove_repeated_lines
from roadlake.llm.ngram_join import similar_documents
from roadlake.llm.prefix_tree import similar_groups
from roadlake.llm.sentence_dedup import remove_repeated_passages
from roadlake.operators.components import connected_components

WORDS = ["".join(random.Random(i).choices("abcdefgh", k=2 + i % 7)) for i in range(3000)]


def prose(rng, sentences):
    return " ".join(" ".join(rng.choices(WORDS, k=rng.randint(3, 15))) + "." for _ in range(sentences))


def brute_force_groups(sets, percent):
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                group[max(a, b)] = min(a, b)
    return {i: find(i) for i in sets}


def test_prefix_tree_groups_like_brute_force():
    rng = random.Random(4)
    sets = {}
    for i in range(300):
        base = set(sets[rng.randrange(i)]) if i and rng.random() < 0.7 else set(rng.sample(range(400), 40))
        for _ in range(rng.randint(0, 6)):
            base ^= {rng.randrange(400)}
        sets[i] = frozenset(base)
    for percent in (60, 85, 100):
        groups = similar_groups([np.array(list(sets[i])) for i in sets], percent)
        assert dict(enumerate(groups.tolist())) == brute_force_groups(sets, percent)


def test_near_duplicates_match_brute_force(table):
    rng = random.Random(1)
    rows = []
    for i in range(150):
        if i % 3 and rows:
            words = rows[rng.randrange(len(rows))][1].split(" ")
            for _ in range(rng.randint(0, 5)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            rows.append((i, " ".join(words)))
        else:
            rows.append((i, prose(rng, rng.randint(1, 25))))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "One two"), (204, "one  TWO"), (205, "x" * 100_000)]
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        grams = {tuple(words[j:j + 4]) for j in range(len(words) - 3)} if len(words) >= 4 else {tuple(words)} - {()}
        sets[i] = grams
    found = {r.doc_id: r for r in similar_documents(table(rows), words=4, percent=85).collect()}
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in found.items()} == brute_force_groups(sets, 85)


def test_large_blocks_are_split_without_losing_links(table, monkeypatch):
    rng = random.Random(2)
    text = prose(rng, 20)
    rows = [(i, " ".join(text.split(" ")[:-i] + WORDS[i:2 * i])) for i in range(1, 12)]
    monkeypatch.setattr("roadlake.llm.ngram_join.TASK_NGRAMS", 600)
    assert {r.component_id for r in similar_documents(table(rows)).collect()} == {1}


def test_no_documents_give_no_groups(table):
    assert similar_documents(table([]).where("doc_id is null")).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(51)}, 100: 100, 101: 100}


def test_repeated_passages_go_from_all_but_the_first(table):
    rng = random.Random(3)
    passage = "\n".join(prose(rng, 2) for _ in range(8))
    rows = [(i, prose(rng, 6) + "\n" + (passage + "\n" if i % 4 == 0 else "") + prose(rng, 6)) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "\n\n\n")]
    for clean in (remove_repeated_passages, remove_repeated_lines):
        found = {r.doc_id: r.text for r in clean(table(rows)).collect()}
        assert len(found) == len(rows)
        assert found[0] == rows[0][1]
        assert all(found[i] == text for i, text in rows if i % 4 or i > 49)
        left = [sum(line in found[i] for line in passage.split("\n")) for i in range(4, 40, 4)]
        assert max(left) == 0


def test_short_passages_of_lines_go_whole(table):
    rng = random.Random(6)
    passages = ["\n".join(prose(rng, 4) for _ in range(n)) + "\n" for n in (2, 3, 4, 6) for _ in range(10)]
    rows, rest = [], {}
    for i, passage in enumerate(passages):
        for doc_id in (i, i + 100):
            before, after = prose(rng, 2) + "\n\n", prose(rng, 2)
            rows.append((doc_id, before + passage + after))
            rest[doc_id] = before + after if doc_id >= 100 else rows[-1][1]
    a, b, d = "a" * 50, "b " * 50, "d" * 90
    rows += [(300, f"{a}\n{b}\n\nc\n{a}\n{b}"), (301, f"{d}\n{d}\n{d}"), (302, "\n\ne\n\n\n"), (303, "f\n\n\ne\n\n")]
    rest |= {300: f"{a}\n{b}\n\nc\n", 301: f"{d}\n{d}\n{d}", 302: rows[-2][1], 303: rows[-1][1]}
    found = {r.doc_id: r for r in remove_repeated_lines(table(rows)).collect()}
    assert {i: r.text for i, r in found.items()} == rest
    assert [found[i].n_removed_lines for i in (0, 100, 110, 120, 130, 300)] == [0, 2, 3, 4, 6, 2]


def test_passages_go_without_latin_sentences(table):
    rng = random.Random(7)

    def unpunctuated(n):
        return " ".join(rng.choices(WORDS, k=n))

    def chinese(n):
        return "".join(chr(rng.randrange(0x4E00, 0x9000)) + "。" * (i % 15 == 14) for i in range(n))

    def hindi(n):
        return " ".join("".join(chr(rng.randrange(0x915, 0x939)) for _ in range(4)) + "।" * (i % 8 == 7) for i in range(n))

    for write, join, n in ((unpunctuated, " ", 80), (chinese, "", 160), (hindi, " ", 80)):
        rows, passages = [], [write(n) for _ in range(30)]
        for i, passage in enumerate(passages):
            rows += [(i, join.join([write(20 + i), passage, write(31)])), (i + 100, join.join([write(47), passage, write(20)]))]
        found = {r.doc_id: r.text for r in remove_repeated_passages(table(rows)).collect()}
        texts = dict(rows)
        assert all(found[i] == texts[i] for i in range(30))
        gone = [(len(texts[i + 100]) - len(found[i + 100])) / len(passages[i]) for i in range(30)]
        assert min(gone) > 0.4 and sum(gone) / 30 > 0.8 and max(gone) <= 1.05


def test_passages_go_up_to_short_last_sentences(table):
    rng = random.Random(8)
    passages = [prose(rng, 8) + " " + " ".join(f"{w}." for w in rng.choices(WORDS, k=i % 5)) for i in range(20)]
    rows = [(i + n, f"{prose(rng, 5)}\n{passage}\n{prose(rng, 5)}") for i, passage in enumerate(passages) for n in (0, 100)]
    found = {r.doc_id: r.text for r in remove_repeated_passages(table(rows)).collect()}
    assert found == {i: text if i < 100 else text.replace(passages[i - 100] + "\n", "") for i, text in rows}


def test_deduplication_keeps_all_columns(table):
    rows = [(1, "a b\nc d\ne f\ng h"), (2, "a b\nc d\ne f\ng h")]
    assert remove_repeated_lines(table(rows)).columns == ["doc_id", "text", "n_tokens", "spans", "n_removed_lines"]


def test_hashes_do_not_depend_on_slices(monkeypatch):
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 5000).astype(np.uint8)
    starts = np.sort(rng.choice(5000, 40, replace=False))
    whole = hashing.byte_hashes(data, starts, hashing._VALUE)
    monkeypatch.setattr(hashing, "SLICE_BYTES", 64)
    assert (hashing.byte_hashes(data, starts, hashing._VALUE) == whole).all()


def test_deduplicating_a_result_again_changes_nothing(table):
    rng = random.Random(9)
    text = "\n".join(prose(rng, 1) for _ in range(30))
    for clean in (remove_repeated_lines, remove_repeated_passages):
        once = clean(table([(1, text), (2, text)]))
        again = clean(once)
        assert again.columns == once.columns
        assert sorted((r.doc_id, r.text) for r in again.collect()) == [(1, text), (2, "")]


def test_program_code_keeps_its_closing_lines(table):
    python = "def {0}(x):\n    if x > {1}:\n        return x * {1}\n    else:\n        return None\n"
    braces = "int {0}(int x) {{\n  for (;;) {{\n    if (x > {1}) {{\n      x -= {1};\n    }}\n  }}\n}}\n"
    notice = "".join(f"# Line {i} of a notice that every file of the project has.\n" for i in range(6))
    rows = [(10 * j + i, notice * (i > 2) + code.format(f"f{i}", i)) for i in range(6) for j, code in enumerate((python, braces))]
    found = {r.doc_id: r.text for r in remove_repeated_lines(table(rows)).collect()}
    assert found == {i: text if i == 3 else text.replace(notice, "") for i, text in rows}


def test_repeated_lines_equal_brute_force(table):
    rng = random.Random(12)
    pool = [prose(rng, 3) for _ in range(60)]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 12)))) for i in range(60)]
    firsts, expected = {}, {}
    for i, text in rows:
        lines, gone = text.split("\n"), set()
        own = {}
        for j, pair in enumerate(zip(lines, lines[1:])):
            k = own.setdefault(pair, j)
            if firsts.get(pair, i) < i or j > k + 1:
                gone |= {j, j + 1}
        for pair in own:
            firsts.setdefault(pair, i)
        expected[i] = [line for j, line in enumerate(lines) if j not in gone]
    found = {r.doc_id: r.text for r in remove_repeated_lines(table(rows)).collect()}
    assert {i: [line for line in text.split("\n") if line] for i, text in found.items()} == expected


def test_no_documents_are_left_empty(table):
    for clean in (remove_repeated_lines, remove_repeated_passages):
        assert clean(table([])).count() == 0
