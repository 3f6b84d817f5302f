"""Quality counts against plain Python, and verdicts on made-up texts."""

from __future__ import annotations

import base64
import random
import re
from collections import Counter

from careflow.llm.quality import quality_verdicts


def counts(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(w[i: i + 8]) for i in range(len(w) - 7)]
    n = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if n[r] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def prose(rng, n):
    syllables = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "r")]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


def test_counts_match_plain_python(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\n \t", "a", "x\nx\n x\nx\r\nx\n", "end\n", "\nsame\nsame", "é# ü|<é>", "z" * 700]
    texts += ["".join(rng.choices(["a", "b", "é", " ", "\n", "#", "\t", "the same eight words come here once more "], k=rng.randint(1, 90))) for _ in range(300)]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(3)
    got = {r.doc_id: r for r in quality_verdicts(df).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        want = counts(t)
        assert tuple(got[i])[1:6] == want, repr(t)
        assert got[i].base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (got[i].kept and got[i].base_failed)


def test_prose_is_kept_and_extremes_are_not(spark):
    rng = random.Random(9)
    noise = lambda n: " ".join("".join(chr(rng.randrange(33, 0x250)) for _ in range(12)) for _ in range(n))
    texts = {i: prose(rng, n) for i, n in enumerate((25, 60, 200, 900, 5000))}
    texts |= {10: "again " * 19 + "and again", 11: "\n".join(f"row {i % 7} of one table | 0 | 0" for i in range(300)), 12: noise(400)}
    kept = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert kept == {i: i < 10 for i in texts}


def test_incompressible_stretches(spark):
    rng = random.Random(3)
    words = prose(rng, 3000).split(" ")
    random_words = [base64.b64encode(rng.randbytes(9)).decode() for _ in range(1600)]  # made up, stands for encoded data
    mixed = words + random_words
    rng.shuffle(mixed)
    texts = {1: " ".join(words), 2: " ".join(mixed), 3: " ".join(words[:1500] + random_words[:500] + words[1500:]), 4: " ".join(words[:1200] + random_words[:150])}
    rows = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {i: r.kept for i, r in rows.items()} == {1: True, 2: False, 3: False, 4: False}
    assert all(1.5 < r.ratio < 2.7 for r in rows.values())  # the whole text's ratio doesn't tell them apart


RUSSIAN = """Все счастливые семьи похожи друг на друга, каждая несчастливая семья несчастлива по-своему. Все смешалось в доме Облонских. Жена узнала,
что муж был в связи с бывшею в их доме француженкою-гувернанткой, и объявила мужу, что не может жить с ним в одном доме. Положение это продолжалось уже третий
день и мучительно чувствовалось и самими супругами, и всеми членами семьи, и домочадцами. Все члены семьи и домочадцы чувствовали, что нет смысла в их сожительстве
и что на каждом постоялом дворе случайно сошедшиеся люди более связаны между собой, чем они, члены семьи и домочадцы Облонских. Жена не выходила из своих комнат,
мужа третий день не было дома. Дети бегали по всему дому, как потерянные; англичанка поссорилась с экономкой и написала записку приятельнице, прося приискать ей
новое место; повар ушел еще вчера со двора, во время обеда; черная кухарка и кучер просили расчета. На третий день после ссоры князь Степан Аркадьич Облонский
проснулся в обычный час, то есть в восемь часов утра, не в спальне жены, а в своем кабинете, на сафьянном диване."""  # Tolstoy, in the public domain
PHRASES = """under the terms of this section|provided that you also meet|a copy of this agreement|without charge to all third parties|carries a notice of the change|any person who receives
the work|may in turn exercise these rights|to the extent that the law allows|in whole or in part|the holder of the rights|shall not be held liable|for any damages that arise|from the use of the work|
by way of written notice|within thirty days of receipt|each of the parties to this agreement""".replace("\n", " ").split("|")  # made up, stand for a formulaic text


def test_other_alphabets_and_formulaic_prose_are_kept(spark):
    rng = random.Random(5)
    contract = ", ".join(f"{rng.choice(PHRASES).strip()} {prose(rng, 9)}" for _ in range(300))
    texts = [(1, RUSSIAN), (2, contract), (3, RUSSIAN[:-300])]
    rows = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert {i: (r.base_failed, r.kept) for i, r in rows.items()} == {1: (False, True), 2: (False, True), 3: (False, True)}, rows


def test_empty_table(spark):
    assert quality_verdicts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
