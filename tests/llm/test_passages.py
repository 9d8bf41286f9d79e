"""Repeated passages, spelling variants and the filter audit, each against a plain definition."""

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from flightdeck.llm import audit, repeats, spelling

SPACES = " \t\n\r\x0b\x0c"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts(seed, count=150, passages=6):
    """Random word texts, made up for the test, that share passages, copies and near copies."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(60)]
    shared = [rng.choices(vocabulary, k=rng.randint(10, 60)) for _ in range(passages)]
    texts = []
    for _ in range(count):
        words = rng.choices(vocabulary, k=rng.randint(0, 80))
        for _ in range(rng.choice([0, 0, 1, 2])):
            at, passage = rng.randint(0, len(words)), rng.choice(shared)
            words[at:at] = passage[rng.randint(0, 5) :]
        texts.append("".join(w + rng.choice(SPACES) * rng.randint(1, 2) for w in words))
        if rng.random() < 0.2:
            texts.append(rng.choice(texts))
    return texts + ["", None, "  \n", "x " * 500, "x " * 20, "one"]


def cleaned_by_definition(rows, size):
    first = {}
    for doc_id, text in rows:
        words = words_of(text)
        for at in range(len(words) - size + 1):
            run = tuple(words[at : at + size])
            if doc_id is not None:
                first[run] = min(first.get(run, doc_id), doc_id)
    cleaned = []
    for doc_id, text in rows:
        words = words_of(text)
        gone = set()
        for at in range(len(words) - size + 1):
            if doc_id is not None and first[tuple(words[at : at + size])] < doc_id:
                gone.update(range(at, at + size))
        cleaned.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return cleaned


def by_id(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("common", [repeats.COMMON, 1 / 20])
def test_repeats_are_those_of_the_definition(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    monkeypatch.setattr(repeats, "RUNS", 500)
    rows = list(enumerate(made_up_texts(1)))
    random.Random(2).shuffle(rows)
    rows += rows[:5] + [(None, rows[7][1]), (3, "another text under a number that is taken " * 3)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, place int").repartition(5)
    assert by_id(repeats.drop_repeats(docs, size=13).collect()) == by_id(cleaned_by_definition(rows, 13))


def test_no_documents_have_no_repeats(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert repeats.drop_repeats(empty).collect() == []
    assert spelling.group_spellings(empty).collect() == []
    assert audit.audit_filters(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def spellings_by_definition(texts, shortest, fewest):
    lowered = (re.sub("[A-Z]", lambda c: c[0].lower(), text or "") for text in texts)
    counts = Counter(word for text in lowered for word in re.findall("[A-Za-zÀ-ÿ]+", text))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= fewest}
    near = {w: [v for v in counts if one_apart(v, w)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None
    rows = []
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, form, root, counts[word], len(near[word]), counts.get(form)))
    return rows


def test_spellings_are_those_of_the_definition(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(60):
        # Made-up words with few letters have many neighbours and repeated letter pairs.
        word = "".join(rng.choices("abÉé", k=rng.randint(5, 9)))
        for often in (700, 100, 12, 2):
            texts.append(" ".join([word] * rng.randint(1, often)))
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "éa"]) + word[at + 1 :]
    texts += [None, "", "Abbbbbbb-aBbbbbbb_abbbbbbb 7", "z" * 50_000]
    docs = spark.createDataFrame([(text, "x") for text in texts], "text string, word string").repartition(4)
    found = spelling.group_spellings(docs, fewest=2).collect()
    expected = spellings_by_definition(texts, 6, 2)
    assert by_id(found) == by_id(expected)
    assert any(row["root"] not in (row["word"], row["form"]) for row in found)


def audit_by_definition(docs, labels):
    texts = {}
    for doc_id, _, text in docs:
        if doc_id is not None:
            texts[text or ""] = min(texts.get(text or "", doc_id), doc_id)
    rows = []
    for doc_id, lang, text in docs:
        words, text = words_of(text), text or ""
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and texts[text] < doc_id,
        }
        good = any(doc_id == i is not None and quality == 1 for i, quality, _ in labels)
        toxic = any(doc_id == i is not None and t == 1 for i, _, t in labels)
        rows.append((lang or "", {f for f in fails if fails[f]}, good, toxic))
    table, removed_by = {}, Counter()
    for part in {row[0] for row in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [row for row in rows if row[0] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                removed = [row for row in left if letter in row[1]]
                left = [row for row in left if letter not in row[1]]
                removed_by[part, letter] += len(removed)
                table[part, order, step] = [
                    len(left), len(removed), sum(letter in row[1] for row in gone),
                    sum(row[0] == part and row[1] == {letter} for row in rows),
                    sum(row[2] for row in removed), sum(row[3] for row in removed),
                ]
                gone += removed
    return [(*key, *values, removed_by[key[0], key[1][key[2] - 1]]) for key, values in table.items()]


def test_audit_counts_what_each_order_removes(spark):
    rng = random.Random(4)
    docs = []
    for doc_id in range(120):
        words = [rng.choice(["Ab", "c", "dé", "#", "EF"]) + str(rng.randint(0, rng.choice([20, 900]))) for _ in range(rng.randint(80, 130))]
        text = " ".join(w for w in words if "#" not in w or doc_id % 3)
        docs.append((doc_id, rng.choice(["de", "fr", None, ""]), text if rng.random() < 0.7 or not docs else rng.choice(docs)[2]))
    docs += [docs[40], (None, "de", docs[0][2]), (500, "de", None), (501, "fr", ""), (502, "fr", " \n\x0b")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 130, 2)] + [(4, 1, 1), (4, 0, 0), (None, 1, 1)]
    table = spark.createDataFrame([(*doc, 0) for doc in docs], "doc_id long, lang string, text string, failed int").repartition(3)
    found = audit.audit_filters(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert by_id(found.collect()) == by_id(audit_by_definition(docs, labels))


def test_digest_of_kept_words_is_that_of_their_text():
    text = "é b  c\x1fd\x85"
    assert repeats.word_hashes(text.encode()).size == len(words_of(text)) == len(text.encode().split())
    assert hashlib.sha256(" ".join(words_of(text)).encode()).hexdigest() == hashlib.sha256(b" ".join(text.encode().split())).hexdigest()
