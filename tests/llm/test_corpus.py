"""Rules, surrogates, benchmark leaks, mixing and chat on small rows."""

from __future__ import annotations

import itertools
import re

import pytest

from tabclf.llm import chat, decontaminate, mixing, pii, rules


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "s", 1) for k, t in enumerate(texts)], "doc_id long, text string, source string, n_words int")


def test_rule_measurements(spark):
    window = "a b c d e f g h"
    texts = [None, "", " \n ", f"{window} x {window}", "a " * 30, "l one\nl one\n\nL#$ |\nl one", f"{window} {window} {window[2:]} i"]
    got = {r["doc_id"]: r for r in rules.apply_policy(rules.rule_ledger(documents(spark, texts))).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        want = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        r = got[k]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and not (r["base_failed"] and r["kept"])


def test_ablations_count_single_failures(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failures long")
    got = {r["rule"]: (r["failed"], r["only"]) for r in rules.ablations(ledger, "1").collect()}
    assert got["few_words"] == (3, 2) and got["repeated_windows"] == (1, 0) and got["many_symbols"] == (1, 1)


def test_surrogates(spark):
    # Made-up personal data for this test.
    texts = [
        "Mail jo.doe7@mail.example.com or JO.DOE7@MAIL.EXAMPLE.COM, call +1 (017) 555-7713.", "jo.doe7@mail.example.com",
        "Mrs. Ann Lee and Господин Петров, 233.254.104.120. Card 9807915762804490", "In 2024, 12 of 500 left.", None, "",
    ]
    got = {r["doc_id"]: r for r in pii.replace_entities(documents(spark, texts), "key").collect()}
    assert [got[k]["n_replaced"] for k in range(6)] == [3, 1, 4, 0, 0, 0]
    assert [got[k]["text"] for k in (3, 4, 5)] == texts[3:]
    assert got[1]["text"] in got[0]["text"] and got[1]["text"].upper() in got[0]["text"]
    assert re.fullmatch(r"Mail [a-z]{2}\.[a-z]{3}\d@.*call \+1 \(\d{3}\) \d{3}-\d{4}\.", got[0]["text"])
    assert re.fullmatch(r"Mrs\. [A-Z][a-z]+a [A-Z][a-z]+a and Господин [А-Я][а-я]+, [\d.]+\. Card \d{16}", got[2]["text"])
    assert not any(x in got[2]["text"] for x in ("Ann", "Lee", "Петров", "233.254.104.120", "9807915762804490"))


def test_names_and_codes_of_any_length(spark):
    # Made-up names and codes for this test.
    names = ["Juan Carlos Lopez Garcia Marquez", "O'Brien", "Anne-Marie Lee-Jones"]
    texts = [f"Mr. {n}'s bill came, and so on." for n in names] + ["key " + "0a1b" * 60 + " ends"]
    got = {r["doc_id"]: r["text"] for r in pii.replace_entities(documents(spark, texts), "key").collect()}
    for k, name in enumerate(names):
        shape = re.sub(r"[\w']+", "[A-Z][a-z]+", name)
        assert re.fullmatch(rf"Mr\. {shape}'s bill came, and so on\.", got[k]), got[k]
        assert not any(part in got[k] for part in re.findall(r"\w{3,}", name))
    assert re.fullmatch(r"key [0-9a-f]{240} ends", got[3]) and got[3] != texts[3]


def test_later_mentions_of_a_person(spark):
    # Made-up people for this test. Words in braces belong to a name.
    texts = [
        "Mrs. {Ann} {Lee} came. Later {Ann} {Lee} left; {Lee}'s car and {LEE} stayed. Leeds and annual too.",
        "Dr. {Jane} {Roe} met Mr. {J.} {R.} {Smith-Jones}\uffff. {Smith}, {Jones} and Mrs. {Roe} met {Jane}.",
        "Lee and Ann are unknown here.",
        "Mr. {Lee} and Mrs. {Lee} met Prof. Dr. {Lee}.",
    ]
    given = [t.replace("Smith-Jones", "Smith}-{Jones").replace("{", "").replace("}", "") for t in texts]
    got = {r["doc_id"]: r for r in pii.replace_entities(documents(spark, given), "key").collect()}
    made = {}
    for k, text in enumerate(texts):
        pieces = re.split(r"\{(.*?)\}", text.replace("Smith-Jones", "Smith}-{Jones"))
        shape = "".join(r"([^\W\d_]+\.?)" if n % 2 else re.escape(p) for n, p in enumerate(pieces))
        found = re.fullmatch(shape, got[k]["text"])
        assert found, got[k]["text"]
        made[k] = list(zip(pieces[1::2], found.groups()))
        assert all(old != new for old, new in made[k] if len(old) > 2)
    for k in (0, 1):
        assert len({(old.lower(), new.lower()) for old, new in made[k]}) == len({old.lower() for old, _ in made[k]})
    assert made[0][5][1].isupper() and [got[k]["n_replaced"] for k in range(4)] == [5, 6, 0, 3]
    husband, wife, professor = (new for _, new in made[3])
    assert husband != wife and professor == husband and wife == made[0][1][1]


def test_account_and_network_numbers(spark):
    # Made-up numbers for this test.
    values = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "123-45-6789", "2001:db8::8a2e:370:7334", "2001:0db8:85a3:0000:0000:8a2e:0370:7334"]
    got = {r["doc_id"]: r["text"] for r in pii.replace_entities(documents(spark, [f"It is {v}, at 12:30:45." for v in values]), "key").collect()}
    for k, value in enumerate(values):
        shape = re.sub("[a-z]", "[a-z]", re.sub("[A-Z]", "[A-Y]", re.sub(r"\d", "0", value))).replace("[A-Y]", "[A-Z]").replace("0", r"\d")
        assert re.fullmatch(rf"It is {shape}, at 12:30:45\.", got[k]) and value not in got[k], got[k]


def test_international_phone_numbers(spark):
    # Made-up phone numbers for this test, in the ways of English, French, German and Spanish texts.
    numbers = ["+15551234567", "+33 1 23 45 67 89", "+49 30 901820", "+34 912 345 678", "+44 (0)20 7946 0958", "+49 (0) 30 / 901820", "+33.1.23.45.67.89"]
    texts = [f"Call {n}. 5 of us (2 old) answer." for n in numbers] + ["C++ 20240101, +1234567 and 3+12345678 stay."]
    got = {r["doc_id"]: r for r in pii.replace_entities(documents(spark, texts), "key").collect()}
    for k, number in enumerate(numbers):
        code = re.match(r"\+(1|\d\d)", number)[0]
        shape = re.escape(code) + re.sub(r"\d", r"\\d", re.escape(number[len(code) :]))
        assert got[k]["n_replaced"] == 1 and number not in got[k]["text"]
        assert re.fullmatch(rf"Call {shape}\. 5 of us \(2 old\) answer\.", got[k]["text"])
    assert got[len(numbers)]["text"] == texts[-1]


def test_surrogates_stay_distinct_in_a_small_format(spark):
    found = spark.createDataFrame([("code", f"{k:02d}") for k in range(60)], "kind string, core string")
    again = {r["core"]: r["attempt"] for r in pii.repeated_draws(found, "key").collect()}
    tries = spark.createDataFrame([(f"{k:02d}", again.get(f"{k:02d}", 0)) for k in range(60)], "core string, attempt int")
    F = pii.F
    made = [r[0] for r in tries.select(pii.surrogate(F.lit("code"), F.col("core"), F.col("attempt"), "key")).collect()]
    assert len(set(made)) == 60 and not set(made) & {f"{k:02d}" for k in range(60)}


def test_leaks_tolerate_substitutions(spark):
    passage = [f"b{k}" for k in range(30)]
    changed = [w if k % 7 != 3 else "other" for k, w in enumerate(passage)]
    other = " ".join(f"c{k}" for k in range(50))
    texts = [f"{other} {' '.join(passage)} {other}", f"{other}, {'. '.join(changed).upper()}", other, " ".join(passage[:6]), None, ""]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "too short"), (None, None)], "item_id long, text string")
    docs = documents(spark, texts)
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, items).collect()} == {(0, 1), (1, 1)}
    assert {r["doc_id"] for r in decontaminate.without_leaks(docs, items).collect()} == {2, 3, 4, 5}
    assert decontaminate.find_leaks(docs, items.limit(0)).collect() == []


@pytest.mark.parametrize("length, changes", [(3, 0), (7, 0), (8, 1), (10, 2), (15, 3), (16, 3), (20, 4)])
def test_leaks_are_found_whatever_is_substituted(spark, length, changes):
    passage = [f"b{k}" for k in range(length)]
    texts = [
        " ".join(["before", *("other" if k in places else w for k, w in enumerate(passage)), "after"])
        for places in itertools.combinations(range(length), changes)
    ]
    too_many = " ".join(["other"] * (changes + 1) + passage[changes + 1 :])
    items = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    got = {r["doc_id"]: r["matched"] for r in decontaminate.find_leaks(documents(spark, [*texts, too_many]), items).collect()}
    assert got == {k: length - changes for k in range(len(texts))}


def test_leaks_at_the_edge_of_a_copied_part(spark):
    passage = [f"b{k}" for k in range(60)]
    part = [w if k not in (3, 7, 11, 15) else "other" for k, w in enumerate(passage[20:40])]
    items = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    texts = [" ".join(["before"] * 30 + part + ["after"] * 30)]
    assert [tuple(r) for r in decontaminate.find_leaks(documents(spark, texts), items).collect()] == [(0, 1, 16, 30, 49)]


def test_hits_of_long_texts_stay_small(spark):
    passage = [f"b{k}" for k in range(60)]
    texts = [" ".join(["before"] * n + passage + ["after"] * 900) for n in (0, 150, 181, 199, 200, 390)]
    docs = documents(spark, texts)
    longest = decontaminate._text_seeds(docs, [(0, 1, 2)]).selectExpr("max(size(near)) AS n", "count(DISTINCT doc_id, place) AS places").first()
    assert longest["n"] == 2 * decontaminate.COMPARED - 1 and longest["places"] == sum(len(t.split()) - 2 for t in texts)
    items = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    got = {r["doc_id"]: (r["matched"], r["first_word"], r["last_word"]) for r in decontaminate.find_leaks(docs, items).collect()}
    assert got == {k: (20, n, n + 59) for k, n in enumerate((0, 150, 181, 199, 200, 390))}


@pytest.mark.parametrize("lengths, counts", [([3, 5, 11], [2, 3, 1]), ([4, 6], [5, 2]), ([1], [9])])
def test_budgets_are_met_as_well_as_possible(lengths, counts):
    reachable = {sum(n * t for n, t in zip(lengths, take)) for take in itertools.product(*(range(c + 1) for c in counts))}
    for budget in range(sum(n * c for n, c in zip(lengths, counts)) + 3):
        taken = mixing.fit_lengths(lengths, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        total = sum(n * t for n, t in zip(lengths, taken))
        assert total in reachable and min(budget, max(reachable)) - total < max(lengths)


def test_mix_meets_targets(spark):
    rows = [(k, "w " * (k % 13 + 1), s) for k, s in enumerate(["a"] * 600 + ["b"] * 20 + [None] * 100)] + [(None, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(3)).collect()))
    sizes, taken, targets = {}, {}, {}
    for r in got:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        targets[r["source"]] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    total = sum(sizes.values())
    # "b" (weight 2) and null (weight 3) stop at three times their size; "a" (weight 1) gets the rest.
    assert targets["b"] == 3 * sizes["b"] and targets[None] == pytest.approx(min(3 * sizes[None], 3 * targets["a"]))
    assert sum(targets.values()) == pytest.approx(total) and all(abs(taken[s] - targets[s]) <= 13 for s in sizes)


def test_perspectives(spark):
    # Made-up turns for this test.
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 3, "ann", "bye<|im_end|>"), (2, 0, "system", "x"), (None, None, None, "y")]
    docs = spark.createDataFrame([(*t, "z") for t in turns], "conv_id long, turn long, role string, text string, speaker string")
    for size in (256, 2):
        said = {}
        for r in sorted(chat.rotate_perspectives(docs, size).collect(), key=lambda r: r["part"]):
            text, learned = said.get((r["conv_id"], r["speaker"]), ("", []))
            said[r["conv_id"], r["speaker"]] = text + r["text"], learned + [r["text"][a:b] for a, b in r["mask"]]
        assert set(said) == {(1, "ann"), (1, "bob"), (None, "unknown")}
        assert said[1, "bob"][1] == ["<|im_end|>"] and said[1, "ann"][1] == ["hi<|im_end|>", "bye<im_end><|im_end|>"]
        assert said[1, "bob"][0].startswith("<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>user ann\nhi<|im_end|>\n<|im_start|>assistant\n")
